"""Use epoch milliseconds, including pre-1970 values, as event time for watermarks and windows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, try_add, unix_millis, window

from eventlens.functions.times import DAY_MS, event_time

# The watermark starts at 1970 and would drop earlier rows, so event time is shifted forward by
# 400 years. That is one full Gregorian calendar cycle, which keeps progress reports readable.
_EVENT_TIME_OFFSET_MS = 146_097 * DAY_MS


def with_watermark(
    df: DataFrame, millis_col: str, event_time_col: str, delay_ms: int
) -> DataFrame:
    """Derive ``event_time_col`` from ``millis_col`` and watermark it with the given delay."""
    return df.withColumn(
        event_time_col, _to_shifted_event_time(millis_col)
    ).withWatermark(event_time_col, format_interval(delay_ms))


def emit_expired_deadlines(
    df: DataFrame, event_time_col: str, deadline_col: str
) -> DataFrame:
    """Emit each distinct millisecond value of ``deadline_col`` when the watermark reaches it.

    Copying the ``withWatermark`` metadata from ``event_time_col`` ties a column to the watermark.
    """
    deadlines = df.select(
        _to_shifted_event_time(deadline_col).alias(
            "due_at", metadata=df.schema[event_time_col].metadata
        )
    )
    return (
        deadlines.groupBy("due_at")
        .count()
        .select(event_time_to_millis("due_at").alias(deadline_col))
    )


def event_time_window(event_time_col: str, duration_ms: int, period_ms: int) -> Column:
    """Build a Spark ``window`` over shifted event time, aligned to the unshifted epoch."""
    start_offset = format_interval(_EVENT_TIME_OFFSET_MS % period_ms)
    return window(
        event_time_col,
        format_interval(duration_ms),
        format_interval(period_ms),
        start_offset,
    )


def event_time_to_millis(event_time_col: str) -> Column:
    """Convert shifted event time back to epoch milliseconds."""
    return unix_millis(event_time_col) - _EVENT_TIME_OFFSET_MS


def format_interval(millis: int) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{millis} milliseconds"


def _to_shifted_event_time(millis_col: str) -> Column:
    return event_time(try_add(millis_col, lit(_EVENT_TIME_OFFSET_MS)))
