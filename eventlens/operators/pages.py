"""Collect all values for each key, paginated to keep the row size bounded."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from eventlens.functions.times import floor_div
from eventlens.operators.hot_keys import isolate_hot_keys
from eventlens.operators.keyed import aggregate_by, union_all
from eventlens.operators.running import along_order, along_time, cumulative
from eventlens.session import get_shuffle_partitions

PAGE_SIZE = 250

_PAGES_PER_BUNDLE = 100


def group_values(
    df: DataFrame,
    keys: Sequence[str],
    *,
    time: str | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Collect the non-key columns into pages of sorted ``values`` per key; see ``cogroup``."""
    return cogroup({"values": df}, keys, time=time, page_size=page_size)


def cogroup(
    inputs: Mapping[str, DataFrame],
    keys: Sequence[str],
    *,
    time: str | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Group several inputs by key, without the row explosion of a join.

    Each input contributes one bag per key: sorted structs of its non-key columns, with duplicates
    kept. The result has one row per key and ``page_no``, with one possibly empty array per input.

    ``time`` names a millisecond column shared by all inputs. If given, it is the leading sort
    column, and the pages of hot keys are numbered without sampling the data.
    """

    def to_elements(bag: str) -> DataFrame:
        fields = [
            column for column in inputs[bag].columns if column not in (*keys, time)
        ]
        element = struct(time, *fields) if time else struct(*fields)
        return inputs[bag].select(*keys, element.alias(bag))

    return cogroup_elements(
        union_all(map(to_elements, inputs)), keys, time=time, page_size=page_size
    )


def cogroup_elements(
    elements: DataFrame,
    keys: Sequence[str],
    *,
    time: str | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Cogroup a single input that has a struct column per bag, exactly one non-null in each row."""
    if page_size <= 0:
        raise ValueError(f"the page size must be positive, got {page_size}")
    bags = [column for column in elements.columns if column not in keys]
    return isolate_hot_keys(
        elements,
        keys,
        usual=lambda df: _paginate_collected_bags(df, keys, bags, page_size),
        hot=lambda df: _fill_pages(
            _assign_positions(df, keys, bags, time), keys, bags, page_size
        ),
    )


def _paginate_collected_bags(
    elements: DataFrame, keys: Sequence[str], bags: list[str], page_size: int
) -> DataFrame:
    """Collect each bag in full and slice it into pages. Only safe for keys known not to be hot."""

    def build_page(page_no: Column) -> Column:
        start = (page_no * page_size + 1).cast("int")
        slices = (F.slice(bag, start, page_size).alias(bag) for bag in bags)
        return struct(page_no.alias("page_no"), *slices)

    collected_df = aggregate_by(
        elements, keys, *(sort_array(collect_list(b)).alias(b) for b in bags)
    )
    max_bag_size = array_max(array(*map(size, bags)))
    page_numbers = sequence(lit(0), floor_div(max_bag_size - 1, page_size))
    return collected_df.select(*keys, inline(transform(page_numbers, build_page)))


def _assign_positions(
    elements: DataFrame, keys: Sequence[str], bags: list[str], time: str | None
) -> DataFrame:
    """Run-length encode each bag: one row per distinct element, spanning ``_first`` to ``_last``."""
    bag_index = coalesce(*(when(col(bag).isNotNull(), i) for i, bag in enumerate(bags)))
    grouped = elements.groupBy(*keys, *bags)
    counts = grouped.agg(count("*").alias("_copies"), bag_index.alias("_bag"))
    bag_keys = [*keys, "_bag"]
    running_count = cumulative(F.sum, "_copies")
    if time:
        timestamped_df = counts.withColumn(
            "_time", coalesce(*(col(bag)[time] for bag in bags))
        )
        cumulative_df = along_time(
            timestamped_df, bag_keys, ["_time", *bags], _filled=running_count
        )
    else:
        cumulative_df = along_order(counts, bag_keys, bags, _filled=running_count)
    return cumulative_df.select(
        *keys,
        *bags,
        (col("_filled") - col("_copies")).alias("_first"),
        (col("_filled") - 1).alias("_last"),
    )


def _fill_pages(
    positions: DataFrame, keys: Sequence[str], bags: list[str], page_size: int
) -> DataFrame:
    """Expand runs of duplicates into pages, distributing very long runs across tasks."""

    def split_runs(runs: DataFrame, chunk_col: str, chunk_size: int) -> DataFrame:
        chunk_ids = sequence(
            floor_div("_first", chunk_size), floor_div("_last", chunk_size)
        )
        return runs.withColumn(chunk_col, explode(chunk_ids)).withColumns(
            {
                "_first": greatest("_first", col(chunk_col) * chunk_size),
                "_last": least("_last", col(chunk_col) * chunk_size + chunk_size - 1),
            }
        )

    def collect_page(bag: str) -> Column:
        run_length = (col("_last") - col("_first") + 1).cast("int")
        copies = when(col(bag).isNotNull(), array_repeat(bag, run_length))
        return sort_array(flatten(collect_list(copies))).alias(bag)

    # Runs grow far larger once expanded, so these partitions must not be coalesced by size.
    n_partitions = get_shuffle_partitions(positions.sparkSession)
    bundles = split_runs(positions, "_bundle", page_size * _PAGES_PER_BUNDLE)
    page_runs = split_runs(
        bundles.repartition(n_partitions, *keys, "_bundle"), "page_no", page_size
    )
    return aggregate_by(
        page_runs, [*keys, "_bundle", "page_no"], *map(collect_page, bags)
    ).drop("_bundle")
