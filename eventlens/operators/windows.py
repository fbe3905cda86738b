"""Sliding event-time windows over epoch milliseconds."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    inline,
    lead,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from eventlens.functions.columns import ColumnOrName
from eventlens.functions.times import event_time, floor_div, to_millis
from eventlens.operators.keyed import aggregate_by
from eventlens.operators.measures import Measure, count, of_rows

TIME_COLUMN = "timestamp_ms"

_LONG_MAX = 2**63 - 1
_ENTERS, _CARRIES_OVER, _LEAVES = range(3)


@dataclass(frozen=True)
class WindowGrid:
    """Windows of length ``duration`` that start at every multiple of ``period`` since the epoch.

    A window includes its start and excludes its end, and window ``k`` starts at ``k * period``.
    Equal arguments give tumbling windows; a longer period leaves gaps between them.
    """

    duration: timedelta
    period: timedelta

    def __post_init__(self) -> None:
        if self.duration_ms <= 0 or self.period_ms <= 0:
            raise ValueError("window duration and period must be positive")

    @property
    def duration_ms(self) -> int:
        """The window length in milliseconds."""
        return to_millis(self.duration)

    @property
    def period_ms(self) -> int:
        """The slide interval in milliseconds."""
        return to_millis(self.period)

    @property
    def pane_ms(self) -> int:
        """The length of the largest tumbling panes that evenly divide every window."""
        return math.gcd(self.duration_ms, self.period_ms)

    def covers(self, time: str) -> Column:
        """Return whether a timestamp is in a window, with room for the window bounds in 64 bits."""
        limit = _LONG_MAX - self.duration_ms
        in_range = col(time).between(-limit, limit)
        if self.duration >= self.period:
            return in_range
        return in_range & (pmod(time, lit(self.period_ms)) < self.duration_ms)

    def last_holding(self, time: ColumnOrName) -> Column:
        """Return the index of the last window containing ``time``, which must satisfy ``covers``."""
        return floor_div(time, self.period_ms)

    def first_holding(self, time: ColumnOrName) -> Column:
        """Return the index of the first window containing ``time``, which must satisfy ``covers``."""
        remaining_ms = self.duration_ms - 1 - pmod(time, lit(self.period_ms))
        return self.last_holding(time) - floor_div(remaining_ms, self.period_ms)


TWO_HOURS_HOURLY = WindowGrid(timedelta(hours=2), timedelta(hours=1))
TWO_DAYS_HOURLY = WindowGrid(timedelta(hours=48), timedelta(hours=1))


def with_event_time(
    rows: DataFrame, time: str = TIME_COLUMN, output_column: str = "event_time"
) -> DataFrame:
    """Add a timestamp column from epoch milliseconds, for watermarks and Spark's time functions."""
    return rows.withColumn(output_column, event_time(time))


def sliding_windows(
    rows: DataFrame, grid: WindowGrid, time: str = TIME_COLUMN
) -> DataFrame:
    """Explode each row into one row per window containing its timestamp.

    Adds ``window_start_ms`` and ``window_end_ms``. Rows with a null timestamp are dropped.
    Supports streaming DataFrames.
    """
    window_indices = sequence(grid.first_holding(time), grid.last_holding(time))
    window_start = col("_window") * grid.period_ms
    return (
        rows.filter(grid.covers(time))
        .withColumn("_window", explode(window_indices))
        .withColumns(
            {
                "window_start_ms": window_start,
                "window_end_ms": window_start + grid.duration_ms,
            }
        )
        .drop("_window")
    )


def aggregate_windows(
    rows: DataFrame,
    keys: Sequence[str],
    grid: WindowGrid,
    time: str = TIME_COLUMN,
    **measures: Measure
) -> DataFrame:
    """Compute the measures per key and non-empty window, identified by ``window_start_ms``."""
    runs_df = window_runs(rows, keys, grid, time, **measures)
    window_starts = sequence(
        "first_start_ms", "last_start_ms", lit(grid.period_ms).cast("long")
    )
    return runs_df.select(
        *keys, explode(window_starts).alias("window_start_ms"), *measures
    )


def window_runs(
    rows: DataFrame,
    keys: Sequence[str],
    grid: WindowGrid,
    time: str = TIME_COLUMN,
    **measures: Measure
) -> DataFrame:
    """Compute the measures per key and run of consecutive windows that contain the same rows.

    The window starts in a run range from ``first_start_ms`` to ``last_start_ms``. Rows are not
    exploded per window, so the cost does not grow with window overlap:

    1. Pre-aggregate rows that belong to the same set of windows into one pane.
    2. Group the windows into blocks one duration long. Within a block, a pane either enters
       and remains until the end, or is present from the start and leaves.
    3. For each window, combine two running aggregates over the block: the panes that have entered
       and those that have yet to leave. The block size is bounded by the grid alone.
    """
    block_size = max(grid.duration_ms // grid.period_ms, 1)
    all_measures = {**measures, "_rows": count()}
    spans_df = rows.filter(grid.covers(time)).withColumns(
        {"_first": grid.first_holding(time), "_last": grid.last_holding(time)}
    )
    panes_df = aggregate_by(
        spans_df, [*keys, "_first", "_last"], *of_rows(all_measures)
    )
    changes_df = panes_df.select(
        *keys, *all_measures, inline(_pane_changes(block_size))
    )

    block_window = Window.partitionBy("_block", *keys)
    entry_frame = block_window.orderBy("_at").rangeBetween(Window.unboundedPreceding, 0)
    exit_frame = block_window.orderBy(desc("_at")).rangeBetween(
        Window.unboundedPreceding, -1
    )

    def merge_active_panes(name: str, measure: Measure) -> Column:
        entry_value, exit_value = (
            when(col("_change") == c, col(name)) for c in (_ENTERS, _LEAVES)
        )
        return measure.combine(
            measure.merge(entry_value).over(entry_frame),
            measure.merge(exit_value).over(exit_frame),
        )

    block_end = (col("_block") + 1) * block_size
    run_end = coalesce(lead("_at").over(block_window.orderBy("_at")), block_end)
    return (
        changes_df.withColumns(
            {
                "_until": run_end,
                **{n: merge_active_panes(n, m) for n, m in all_measures.items()},
            }
        )
        .filter((col("_at") < col("_until")) & col("_rows").isNotNull())
        .select(
            *keys,
            (col("_at") * grid.period_ms).alias("first_start_ms"),
            ((col("_until") - 1) * grid.period_ms).alias("last_start_ms"),
            *measures,
        )
    )


def _pane_changes(block_size: int) -> Column:
    """Build a pane's entry, carry-over and exit events, each with its block and window index."""

    def build_change(
        block_index: Column, window_index: Column, change_type: int
    ) -> Column:
        return struct(
            block_index.alias("_block"),
            window_index.alias("_at"),
            lit(change_type).alias("_change"),
        )

    block_index = floor_div("_first", block_size)
    block_end = (block_index + 1) * block_size
    entry_event = build_change(block_index, col("_first"), _ENTERS)
    carry_event = build_change(block_index + 1, block_end, _CARRIES_OVER)
    exit_event = build_change(block_index + 1, col("_last") + 1, _LEAVES)
    spans_blocks = col("_last") >= block_end
    return when(spans_blocks, array(entry_event, carry_event, exit_event)).otherwise(
        array(entry_event)
    )
