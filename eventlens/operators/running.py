"""Skew-resistant running aggregates per key.

``Window.partitionBy(key)`` sorts all rows of a key in a single task, which fails once one key
holds a large share of the data. This module splits each hot key into ordered slices. A first window
runs over the per-slice totals to compute each slice's starting value. That value is added to the
slice as a seed row, and a second window runs within each slice.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, col, desc, lit, spark_partition_id

from eventlens.functions.columns import ColumnOrName, as_column
from eventlens.functions.times import MINUTE_MS, floor_div
from eventlens.operators.hot_keys import isolate_hot_keys
from eventlens.operators.keyed import KEY_HASH, aggregate_by, with_key_hash
from eventlens.sources.scratch import stage

Aggregate = Callable[[ColumnOrName], Column]

SLICE_MS = 5 * MINUTE_MS

_SLICE_COLUMN = "_slice"
_IS_SEED_COLUMN = "_is_seed"


class RunningAggregate(NamedTuple):
    """An aggregate over the rows preceding or following each row; null if the frame is empty.

    ``aggregate`` must accept its own results as input, as ``sum``, ``min`` and ``max`` do.
    """

    aggregate: Aggregate
    value: Column
    direction: Callable[[str], Column]
    inclusive: bool


def cumulative(aggregate: Aggregate, value: ColumnOrName) -> RunningAggregate:
    """Aggregate the current row and all preceding rows of its key."""
    return RunningAggregate(aggregate, as_column(value), asc, inclusive=True)


def over_preceding(aggregate: Aggregate, value: ColumnOrName) -> RunningAggregate:
    """Aggregate the preceding rows of a key.

    To emulate ``lag``, take the ``max`` of a struct that starts with the ordering columns.
    """
    return RunningAggregate(aggregate, as_column(value), asc, inclusive=False)


def over_following(aggregate: Aggregate, value: ColumnOrName) -> RunningAggregate:
    """Aggregate the following rows of a key.

    To emulate ``lead``, take the ``min`` of a struct that starts with the ordering columns.
    """
    return RunningAggregate(aggregate, as_column(value), desc, inclusive=False)


class TimelineAggregator(Protocol):
    """A callable that adds running aggregates like ``along_time``, with the keys already bound."""

    def __call__(
        self, rows: DataFrame, order: Sequence[str], **columns: RunningAggregate
    ) -> DataFrame: ...


def apply_per_timeline(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, TimelineAggregator], DataFrame],
    slice_ms: int = SLICE_MS,
) -> DataFrame:
    """Apply ``transform`` to each key's timeline, processing hot keys separately.

    The transform is written once against the ``TimelineAggregator`` it receives. Regular keys use
    a plain window and need only one shuffle in total, while hot keys use ``along_time``.
    """

    def aggregate_unsliced(
        df: DataFrame, order: Sequence[str], **columns: RunningAggregate
    ) -> DataFrame:
        return _accumulate(_with_values(df, columns), keys, order, columns)

    def aggregate_sliced(
        df: DataFrame, order: Sequence[str], **columns: RunningAggregate
    ) -> DataFrame:
        return along_time(df, keys, order, slice_ms=slice_ms, **columns)

    return isolate_hot_keys(
        rows,
        keys,
        usual=lambda df: transform(df, aggregate_unsliced),
        hot=lambda df: transform(df, aggregate_sliced),
    )


def along_time(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    slice_ms: int = SLICE_MS,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over an ordering whose first column is a time in milliseconds.

    Pre-aggregate the input to a few rows per key and millisecond. Both window partitions are then
    bounded regardless of data volume: a five-minute slice has 300,000 milliseconds, and a year has
    about 100,000 slices.
    """
    sliced_df = rows.withColumn(_SLICE_COLUMN, floor_div(order[0], slice_ms))
    return _accumulate_in_slices(sliced_df, keys, order, columns)


def along_order(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over any ordering that is unique within a key.

    Hot keys are sliced by range partitioning, which balances the slices for any distribution but
    costs an extra shuffle and a scratch table to pin the sampled boundaries. ``rows`` is read
    several times.
    """

    def aggregate_sliced(df: DataFrame) -> DataFrame:
        sliced_df = df.repartitionByRange(*keys, *order).withColumn(
            _SLICE_COLUMN, spark_partition_id()
        )
        return _accumulate_in_slices(stage(sliced_df, "slices"), keys, order, columns)

    def aggregate_unsliced(df: DataFrame) -> DataFrame:
        return _accumulate(_with_values(df, columns), keys, order, columns)

    return (
        isolate_hot_keys(rows, keys, usual=aggregate_unsliced, hot=aggregate_sliced)
        if keys
        else aggregate_sliced(rows)
    )


def _accumulate_in_slices(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: dict[str, RunningAggregate],
) -> DataFrame:
    values_df = _with_values(sliced_df, columns)
    slice_totals_df = aggregate_by(
        values_df,
        [_SLICE_COLUMN, *keys],
        *(agg.aggregate(name).alias(name) for name, agg in columns.items()),
    )
    exclusive_aggs = {
        name: agg._replace(inclusive=False) for name, agg in columns.items()
    }
    start_values_df = _accumulate(
        slice_totals_df, keys, [_SLICE_COLUMN], exclusive_aggs
    )
    seeds_df = start_values_df.dropna(how="all", subset=list(columns)).withColumn(
        _IS_SEED_COLUMN, lit(True)
    )

    seeded_df = values_df.withColumn(_IS_SEED_COLUMN, lit(False)).unionByName(
        seeds_df, allowMissingColumns=True
    )
    result_df = _accumulate(
        seeded_df, [_SLICE_COLUMN, *keys], order, columns, first=[desc(_IS_SEED_COLUMN)]
    )
    return result_df.filter(~col(_IS_SEED_COLUMN)).drop(_SLICE_COLUMN, _IS_SEED_COLUMN)


def _with_values(rows: DataFrame, columns: dict[str, RunningAggregate]) -> DataFrame:
    return rows.withColumns({name: agg.value for name, agg in columns.items()})


def _accumulate(
    values_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: dict[str, RunningAggregate],
    first: Sequence[Column] = (),
) -> DataFrame:
    """Replace each value with its running aggregate, using one window partition per key."""

    def build_window_expr(name: str, agg: RunningAggregate) -> Column:
        window = Window.partitionBy(KEY_HASH, *keys).orderBy(
            *first, *map(agg.direction, order)
        )
        frame = window.rowsBetween(
            Window.unboundedPreceding, 0 if agg.inclusive else -1
        )
        return agg.aggregate(name).over(frame)

    window_exprs = {name: build_window_expr(name, agg) for name, agg in columns.items()}
    return with_key_hash(values_df, keys).withColumns(window_exprs).drop(KEY_HASH)
