"""Build sessions by explicit session ID, over the full log or within sliding windows.

A session requires at least one entry with the start flag. It spans from its earliest timestamp,
flagged or not, to its latest. Its status comes from the latest entry, with ties resolved to the
lexicographically greatest status. Inactivity gaps never split a session.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from eventlens.functions.times import floor_div
from eventlens.operators.keyed import aggregate_by
from eventlens.operators.measures import Measure, max_measure, min_measure, of_rows
from eventlens.operators.windows import (
    TIME_COLUMN,
    WindowGrid,
    aggregate_windows,
    window_runs,
)

ENTRY_COLUMNS = ["session_id", "status", "session_start", "timestamp_ms"]


def session_measures() -> dict[str, Measure]:
    """Return the measures that aggregate a group of entries into a session."""
    return {
        "start_time_ms": min_measure("timestamp_ms"),
        "latest": max_measure(struct("timestamp_ms", "status")),
        "has_start": max_measure("session_start"),
    }


def session_end_columns() -> list[Column]:
    """Return the ``end_time_ms`` and ``status`` columns derived from the session measures."""
    return [col("latest.timestamp_ms").alias("end_time_ms"), col("latest.status")]


def select_started_sessions(aggregated: DataFrame, *keys: str) -> DataFrame:
    """Filter to groups with a start flag and select their session columns."""
    return aggregated.filter("has_start").select(
        *keys, "start_time_ms", *session_end_columns()
    )


def whole_sessions(entries: DataFrame) -> DataFrame:
    """Build one session per ID. Also supports streaming input in update mode."""
    aggregated = aggregate_by(entries, ["session_id"], *of_rows(session_measures()))
    return select_started_sessions(aggregated, "session_id")


def sessions_per_window(
    entries: DataFrame, grid: WindowGrid, time_col: str = TIME_COLUMN
) -> DataFrame:
    """Build one session per ID and window with a start flag, using only that window's entries.

    ``time_col`` is the millisecond timestamp column used to assign entries to windows.
    """
    aggregated = aggregate_windows(
        entries, ["session_id"], grid, time_col, **session_measures()
    )
    return select_started_sessions(aggregated, "session_id", "window_start_ms")


def select_longest_sessions(entries: DataFrame, grid: WindowGrid) -> DataFrame:
    """Select the longest windowed session per ID, breaking ties by earliest window.

    ``n_windows`` counts the ID's windowed sessions. ``cut_short`` is true if other windows
    contain entries for the ID that fall outside the selected window.
    """
    runs = window_runs(entries, ["session_id"], grid, **session_measures())
    candidate = struct(
        (col("start_time_ms") - col("latest.timestamp_ms")).alias("negated_length"),
        col("first_start_ms").alias("window_start_ms"),
        "start_time_ms",
        *session_end_columns(),
    )
    run_length = (
        floor_div(col("last_start_ms") - col("first_start_ms"), grid.period_ms) + 1
    )
    sessions = aggregate_by(
        runs,
        ["session_id"],
        F.min(when(col("has_start"), candidate)).alias("best"),
        F.sum(when(col("has_start"), run_length)).alias("n_windows"),
        F.min("start_time_ms").alias("first_ms"),
        F.max("latest.timestamp_ms").alias("last_ms"),
    )
    is_start_truncated = col("best.start_time_ms") > col("first_ms")
    is_end_truncated = col("best.end_time_ms") < col("last_ms")
    return (
        sessions.filter(col("best").isNotNull())
        .withColumn("cut_short", is_start_truncated | is_end_truncated)
        .select("session_id", "best.*", "n_windows", "cut_short")
        .drop("negated_length")
    )
