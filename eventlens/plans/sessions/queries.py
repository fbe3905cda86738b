"""Session jobs that read the ``session_entries`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size, struct

from eventlens.functions.columns import join_with_commas
from eventlens.operators import pages
from eventlens.operators.windows import TWO_DAYS_HOURLY
from eventlens.plans.sessions import building, reports, splitting
from eventlens.sources.tables import read_table


def _read_session_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "session_entries")


def build_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one session per ID with its start time, end time and latest status."""
    return building.whole_sessions(_read_session_entries(spark, data_dir))


def windowed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one session per ID and 48-hour window, sliding hourly."""
    return building.sessions_per_window(
        _read_session_entries(spark, data_dir), TWO_DAYS_HOURLY
    )


def fullest_windowed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest windowed session for each ID."""
    return building.select_longest_sessions(
        _read_session_entries(spark, data_dir), TWO_DAYS_HOURLY
    )


def group_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paginated entry timestamps grouped by session and status."""
    key = struct("session_id", "status").alias("key")
    timestamps = _read_session_entries(spark, data_dir).select(key, "timestamp_ms")
    return pages.group_values(timestamps, ["key"], time="timestamp_ms").select(
        "key.*",
        "page_no",
        size("values").cast("long").alias("n_values"),
        join_with_commas("values.timestamp_ms").alias("timestamps_ms"),
    )


def session_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split reused session IDs into one session per start flag."""
    return splitting.split_at_starts(_read_session_entries(spark, data_dir))


def session_gap_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each ID's entries into visits at inactivity gaps longer than 30 minutes."""
    return splitting.split_at_gaps(_read_session_entries(spark, data_dir))


def session_start_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find session IDs with a missing, repeated or late start flag."""
    return reports.audit_start_flags(_read_session_entries(spark, data_dir))


def session_daily_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize final session statuses and durations by start day."""
    return reports.daily_outcomes(build_sessions(spark, data_dir))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that reach editing, submitted and done in order, by start day."""
    return reports.compute_funnel(_read_session_entries(spark, data_dir))


def active_sessions_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct session IDs per 48-hour window, sliding hourly."""
    return reports.active_sessions(
        _read_session_entries(spark, data_dir), TWO_DAYS_HOURLY
    )
