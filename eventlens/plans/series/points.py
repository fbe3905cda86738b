"""Collection and reporting of time-series points per sliding window.

Each window is keyed by ``max_timestamp_ms``, its last millisecond, whether or not a point has that
timestamp.

Windows are range-partitioned so that tasks get similar point counts. An output row holds every
point in its window, but no task sorts a large window in full. Duplicate timestamps are first
run-length encoded as (timestamp, count) pairs. These runs are sorted within time slices of at most
a minute (the ``piece`` column), and each window concatenates its slices in order. The runs are
expanded only in the final step.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    flatten,
    format_string,
    least,
    lit,
    regexp_extract,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from eventlens.functions.columns import ColumnOrName, let
from eventlens.functions.times import (
    MINUTE_MS,
    floor_div,
    parse_iso_instant,
    format_iso_instant,
)
from eventlens.operators.pages import PAGE_SIZE, group_values
from eventlens.operators.ranges import RANGE_COLUMN, KeyRanges, compute_key_weights
from eventlens.operators.windows import TIME_COLUMN, WindowGrid, sliding_windows
from eventlens.schemas import WINDOW_POINTS
from eventlens.sources.sinks import read_avro, write_avro, write_text
from eventlens.sources.storage import require_paths

WINDOW_KEY = "max_timestamp_ms"

_WINDOWS_PER_SLICE = 10_000
_POINTS_PER_TASK = 2**22
_POINTS_SORTED_AT_ONCE = 2**19
_FORMAT_CHUNK_SIZE = 4096
# Materializing a window with more points than this takes over a gigabyte of heap.
_LARGE_WINDOW_THRESHOLD = 2**24


def points_per_window(points: DataFrame, grid: WindowGrid) -> DataFrame:
    """Return one row per non-empty window, with ``timestamps_ms`` sorted in ascending order.

    Rows are limited to 2 GB, so use ``paginate_window_points`` for windows with hundreds of
    millions of points.
    """
    return _to_window_records(
        _aggregate_windows(
            points,
            grid,
            _compute_partition_ranges(_compute_window_weights(points, grid), grid),
        )
    )


def format_window_points(
    points: DataFrame, grid: WindowGrid, *, ordered: bool = False
) -> DataFrame:
    """Return each non-empty window's ``n_points`` and sorted, comma-separated timestamps.

    If ``ordered`` is set, sort by window. The windows are already range-partitioned, so this needs
    no extra shuffle.
    """
    windows = _aggregate_windows(
        points,
        grid,
        _compute_partition_ranges(_compute_window_weights(points, grid), grid),
    )
    windows = windows.sortWithinPartitions(WINDOW_KEY) if ordered else windows
    return windows.select(
        WINDOW_KEY, "n_points", _format_timestamps("pieces").alias("timestamps_ms")
    )


def paginate_window_points(
    points: DataFrame, grid: WindowGrid, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Split each window's sorted timestamps into numbered pages to support windows of any size."""
    windowed_points = _assign_windows(points.select(TIME_COLUMN), grid)
    pages = group_values(
        windowed_points, [WINDOW_KEY], time=TIME_COLUMN, page_size=page_size
    )
    return pages.select(
        WINDOW_KEY, "page_no", col("values")[TIME_COLUMN].alias("timestamps_ms")
    )


def write_window_report(
    points: DataFrame, output_path: str, grid: WindowGrid
) -> DataFrame:
    """Write ``windows`` as Avro and ``report`` as text, and return the numbered report lines.

    Lines have the format ``[FROM, TO): T1,T2`` in UTC. ``TO`` is the window's last millisecond and
    ``FROM`` is one window duration earlier, so both are a millisecond before the true bounds. The
    report is sorted when its files are read in filename order. Each line is formatted only once,
    from the stored Avro record, and the result is read back from the report.
    """
    require_paths(output_path=output_path)
    spark = points.sparkSession
    windows_path = f"{output_path}/windows"
    report_path = f"{output_path}/report"
    window_weights = _compute_window_weights(points, grid)
    key_ranges = _compute_partition_ranges(window_weights, grid)
    write_avro(
        _to_window_records(_aggregate_windows(points, grid, key_ranges)),
        windows_path,
        WINDOW_POINTS,
    )
    stored_windows = key_ranges.deal(
        read_avro(spark, windows_path, WINDOW_POINTS)
    ).sortWithinPartitions(WINDOW_KEY)
    write_text(stored_windows.select(_format_report_line(grid)), report_path)

    max_timestamp = parse_iso_instant(
        regexp_extract(substring("value", 1, 80), r", (\S+)\)", 1)
    )
    lines = spark.read.text(report_path).select(
        max_timestamp.alias(WINDOW_KEY), col("value").alias("report_line")
    )
    return window_weights.select(WINDOW_KEY, col("rank").alias("line_no")).join(
        lines, WINDOW_KEY, "right"
    )


def aggregate_window_slices(points: DataFrame, grid: WindowGrid) -> DataFrame:
    """Return each window slice's index (``place``), ``n_points`` and encoded runs (``piece``)."""
    runs = (
        points.filter(grid.covers(TIME_COLUMN))
        .groupBy(TIME_COLUMN)
        .agg(count("*").alias("n_points"))
    )
    slices = runs.groupBy(slice_number(grid)).agg(
        F.min(TIME_COLUMN).alias(TIME_COLUMN),
        F.sum("n_points").alias("n_points"),
        collect_sorted_runs(),
    )
    return _assign_windows(slices, grid)


def slice_number(grid: WindowGrid) -> Column:
    """Return the time slice index as ``place``.

    A slice spans at most a minute, and all its points belong to the same windows.
    """
    return floor_div(TIME_COLUMN, math.gcd(grid.pane_ms, MINUTE_MS)).alias("place")


def collect_sorted_runs() -> Column:
    """Collect a slice's sorted distinct timestamps and their counts into a ``piece`` struct."""
    run = struct(TIME_COLUMN, col("n_points").cast("int").alias("n"))
    return let(
        sort_array(collect_list(run)),
        lambda runs: struct(
            runs[TIME_COLUMN].alias("times"), runs["n"].alias("counts")
        ),
    ).alias("piece")


def collect_sorted_slices() -> Column:
    """Collect a window's slices into a ``pieces`` array, in time order."""
    return sort_array(collect_list(struct("place", "piece")))["piece"].alias("pieces")


def expand_timestamps(slices: ColumnOrName) -> Column:
    """Expand run-length encoded slices into a flat array of timestamps."""
    return flatten(
        transform(
            slices,
            lambda time_slice: _repeated(time_slice["times"], time_slice["counts"]),
        )
    )


def _format_timestamps(slices: ColumnOrName) -> Column:
    """Format run-length encoded slices as comma-separated timestamps.

    ``concat_ws`` allocates only what its result needs, whereas ``array_join`` keeps doubling its
    buffer.
    """

    def format_slice(time_slice: Column) -> Column:
        return concat_ws(
            ",",
            _repeated(time_slice["times"].cast("array<string>"), time_slice["counts"]),
        )

    return concat_ws(",", transform(slices, format_slice))


def _repeated(values: Column, counts: Column) -> Column:
    return flatten(zip_with(values, counts, lambda value, n: array_repeat(value, n)))


def _to_window_records(windows: DataFrame) -> DataFrame:
    return windows.select(
        WINDOW_KEY, expand_timestamps("pieces").alias("timestamps_ms")
    )


def _format_report_line(grid: WindowGrid) -> Column:
    """Format a window's report line in chunks to limit memory use.

    Until it is concatenated, each formatted timestamp takes several times its length in memory.
    """
    timestamps = col("timestamps_ms")
    max_timestamp = col(WINDOW_KEY)
    bounds = format_string(
        "[%s, %s): ",
        format_iso_instant(max_timestamp - grid.duration_ms),
        format_iso_instant(max_timestamp),
    )

    def format_chunk(offset: Column) -> Column:
        indices = sequence(
            offset, least(offset + _FORMAT_CHUNK_SIZE, size(timestamps)) - 1
        )
        chunk_text = concat_ws(
            ",", transform(indices, lambda i: format_iso_instant(timestamps[i]))
        )
        return concat(when(offset == 0, bounds).otherwise(","), chunk_text)

    chunk_offsets = sequence(lit(0), size(timestamps) - 1, lit(_FORMAT_CHUNK_SIZE))
    return concat_ws("", transform(chunk_offsets, format_chunk))


def _compute_window_weights(points: DataFrame, grid: WindowGrid) -> DataFrame:
    windowed_points = _assign_windows(points.select(TIME_COLUMN), grid)
    return compute_key_weights(
        windowed_points, WINDOW_KEY, _WINDOWS_PER_SLICE * grid.period_ms
    )


def _compute_partition_ranges(window_weights: DataFrame, grid: WindowGrid) -> KeyRanges:
    """Compute balanced window key ranges, merging those that hold very large windows.

    A burst inflates every window that overlaps it, and an executor could run out of memory
    processing those windows concurrently.
    """
    windows_per_point = math.ceil(grid.duration_ms / grid.period_ms)
    return KeyRanges.of(window_weights, WINDOW_KEY, _POINTS_PER_TASK).joining_heavy(
        _LARGE_WINDOW_THRESHOLD, windows_per_point
    )


def _aggregate_windows(
    points: DataFrame, grid: WindowGrid, key_ranges: KeyRanges
) -> DataFrame:
    """Compute each window's ``n_points`` and ``pieces``, partitioned by ``key_ranges``.

    If all ranges are small enough to sort directly, each window is a single slice and only one
    shuffle is needed.
    """
    if max(key_ranges.weights) > _POINTS_SORTED_AT_ONCE:
        windows = key_ranges.deal(aggregate_window_slices(points, grid)).groupBy(
            RANGE_COLUMN, WINDOW_KEY
        )
        return windows.agg(F.sum("n_points").alias("n_points"), collect_sorted_slices())
    windows = key_ranges.deal(
        _assign_windows(points.select(TIME_COLUMN), grid)
    ).groupBy(RANGE_COLUMN, WINDOW_KEY)
    n_points = count("*")
    timestamps = sort_array(collect_list(TIME_COLUMN)).alias("times")
    time_slice = struct(
        timestamps, array_repeat(lit(1), n_points.cast("int")).alias("counts")
    )
    return windows.agg(n_points.alias("n_points"), array(time_slice).alias("pieces"))


def _assign_windows(rows: DataFrame, grid: WindowGrid) -> DataFrame:
    max_timestamp = (col("window_end_ms") - 1).alias(WINDOW_KEY)
    return sliding_windows(rows, grid).select(max_timestamp, *rows.columns)
