"""Time-series and window queries over ``series_points`` and the other timestamped tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, size

from eventlens.functions.columns import join_with_commas
from eventlens.operators import windows
from eventlens.operators.keyed import union_all
from eventlens.operators.windows import TWO_HOURS_HOURLY, WindowGrid
from eventlens.plans.series import points, volume
from eventlens.plans.series.delays import (
    compute_arrival_delays,
    compute_window_completeness,
)
from eventlens.sources.scratch import scratch_path
from eventlens.sources.tables import read_table

# (duration, period) in minutes: tumbling, overlapping, non-divisible, gapped and fine-grained.
_COUNTED_GRIDS = [(60, 60), (2880, 60), (100, 45), (10, 60), (1440, 1)]
_TIMED_TABLES = ["job_messages", "session_entries", "series_points"]


def _read_series_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "series_points")


def with_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an event-time timestamp to each point."""
    return windows.with_event_time(_read_series_points(spark, data_dir))


def sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign timestamped job messages to 2-hour windows that slide hourly, one row per match."""
    messages = read_table(spark, data_dir, "job_messages").select(
        "job_id", "timestamp_ms"
    )
    return windows.sliding_windows(messages, TWO_HOURS_HOURLY)


def window_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect points into 2-hour windows that slide hourly."""
    return points.format_window_points(
        _read_series_points(spark, data_dir), TWO_HOURS_HOURLY
    )


def window_point_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each window's points to keep row size bounded."""
    pages = points.paginate_window_points(
        _read_series_points(spark, data_dir), TWO_HOURS_HOURLY
    )
    return pages.select(
        "max_timestamp_ms",
        "page_no",
        size("timestamps_ms").cast("long").alias("n_points"),
        join_with_commas("timestamps_ms").alias("timestamps_ms"),
    )


def sort_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows and their points, both sorted in ascending order."""
    return points.format_window_points(
        _read_series_points(spark, data_dir), TWO_HOURS_HOURLY, ordered=True
    )


def window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the window report and return its numbered lines, one per window."""
    output_path = scratch_path(spark, "window-report")
    return points.write_window_report(
        _read_series_points(spark, data_dir), output_path, TWO_HOURS_HOURLY
    )


def window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points per window for five window configurations."""
    grids = [
        WindowGrid(timedelta(minutes=d), timedelta(minutes=p))
        for d, p in _COUNTED_GRIDS
    ]
    counts = volume.counts_per_window(_read_series_points(spark, data_dir), *grids)
    return union_all(
        df.select(
            lit(duration).alias("duration_min"), lit(period).alias("period_min"), "*"
        )
        for (duration, period), df in zip(_COUNTED_GRIDS, counts, strict=True)
    )


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than 30 minutes between points."""
    return volume.detect_outages(_read_series_points(spark, data_dir))


def window_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours whose point count spikes relative to the previous two days."""
    return volume.detect_spikes(_read_series_points(spark, data_dir))


def arrival_delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate arrival delay quantiles per timestamped table and day."""
    return compute_arrival_delays(
        {name: read_table(spark, data_dir, name) for name in _TIMED_TABLES}
    )


def window_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each 2-hour window's on-time fraction and the delay until its last point arrived."""
    return compute_window_completeness(
        _read_series_points(spark, data_dir), TWO_HOURS_HOURLY
    )
