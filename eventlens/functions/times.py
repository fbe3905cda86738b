"""Arithmetic on epoch milliseconds.

Sender clocks cannot be trusted, so these functions are exact for any 64-bit value, including
times before 1970. None of them depends on the session time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    pmod,
    struct,
    timestamp_millis,
    to_csv,
    try_subtract,
    unix_millis,
    when,
)

from eventlens.functions.columns import ColumnOrName, as_column

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

_LONG_MAX = 2**63 - 1
_TIMESTAMP_MAX_MS = _LONG_MAX // 1000

# Options for ``to_csv``, which accepts a time zone, unlike ``date_format``.
_ISO_UTC_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
    "timeZone": "UTC",
}


def to_millis(duration: timedelta) -> int:
    """Convert ``duration`` to milliseconds, raising ValueError if it is not a whole number."""
    millis, remainder = divmod(duration, timedelta(milliseconds=1))
    if remainder:
        raise ValueError(f"{duration} is not a whole number of milliseconds")
    return millis


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Compute ``floor(value / divisor)`` using integer arithmetic."""
    value = as_column(value)
    return call_function("div", value, lit(divisor).cast("long")) - (
        value % divisor < 0
    ).cast("long")


def floor_to(value: ColumnOrName, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``; return null on 64-bit overflow."""
    return try_subtract(value, pmod(value, lit(step)))


def day_start(time_ms: ColumnOrName) -> Column:
    """Truncate to the start of the UTC day, aliased as ``day_start_ms``."""
    return floor_to(time_ms, DAY_MS).alias("day_start_ms")


def elapsed_millis(start_ms: ColumnOrName, end_ms: ColumnOrName) -> Column:
    """Compute ``end_ms - start_ms``, clamped to 64 bits so a bad timestamp cannot fail the job."""
    start = as_column(start_ms)
    end = as_column(end_ms)
    limit = when(end > start, _LONG_MAX).when(end < start, -_LONG_MAX)
    return coalesce(try_subtract(end, start), limit)


def event_time(time_ms: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp; return null if out of range."""
    time_ms = as_column(time_ms)
    return timestamp_millis(when(_fits_timestamp(time_ms), time_ms))


def format_iso_instant(time_ms: ColumnOrName) -> Column:
    """Format epoch milliseconds as ISO 8601 in UTC, e.g. ``2024-02-01T07:59:59.999Z``.

    Values outside the timestamp range are formatted as plain integers.
    """
    time_ms = as_column(time_ms)
    formatted = to_csv(struct(timestamp_millis(time_ms)), _ISO_UTC_OPTIONS)
    return when(_fits_timestamp(time_ms), formatted).otherwise(time_ms.cast("string"))


def parse_iso_instant(text: Column) -> Column:
    """Parse the output of ``format_iso_instant`` back to epoch milliseconds."""
    return coalesce(text.try_cast("long"), unix_millis(text.try_cast("timestamp_ltz")))


def _fits_timestamp(time_ms: Column) -> Column:
    return time_ms.between(-_TIMESTAMP_MAX_MS, _TIMESTAMP_MAX_MS)
