"""Session reports: start flag audit, daily outcomes, active sessions and funnel analysis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    hll_sketch_estimate,
    when,
)

from eventlens.functions.times import HOUR_MS, day_start, elapsed_millis
from eventlens.operators.keyed import join_aggregates
from eventlens.operators.measures import count, distinct_sketch, max_measure
from eventlens.operators.quantiles import aggregate_with_median
from eventlens.operators.running import (
    TimelineAggregator,
    over_following,
    over_preceding,
    apply_per_timeline,
    cumulative,
)
from eventlens.operators.windows import WindowGrid, aggregate_windows
from eventlens.plans.sessions.building import ENTRY_COLUMNS
from eventlens.sources.scratch import stage


def audit_start_flags(entries: DataFrame) -> DataFrame:
    """Find session IDs whose start flag is missing, repeated or not on the first entry."""
    start_ms = when(col("session_start"), col("timestamp_ms"))
    session_stats = (
        entries.select(ENTRY_COLUMNS)
        .distinct()
        .groupBy("session_id")
        .agg(
            F.count("*").alias("n_entries"),
            count_distinct(start_ms).alias("n_starts"),
            F.min("timestamp_ms").alias("first_ms"),
            F.min(start_ms).alias("first_start_ms"),
        )
    )
    problem = (
        when(col("n_starts") == 0, "no_start")
        .when(col("n_starts") > 1, "several_starts")
        .when(col("first_start_ms") > col("first_ms"), "late_start")
    )
    return session_stats.filter(problem.isNotNull()).select(
        "session_id", problem.alias("problem"), *session_stats.columns[1:]
    )


def daily_outcomes(sessions: DataFrame) -> DataFrame:
    """Compute session count, daily share and median/max duration by start day and final status."""
    length_ms = elapsed_millis("start_time_ms", "end_time_ms").alias("length_ms")
    aggregated = aggregate_with_median(
        sessions.select(day_start("start_time_ms"), "status", length_ms),
        ["day_start_ms", "status"],
        "length_ms",
        n_sessions=count(),
        max_length_ms=max_measure("length_ms"),
    )
    outcomes = stage(aggregated, "outcomes")
    daily_totals = outcomes.groupBy("day_start_ms").agg(
        F.sum("n_sessions").alias("day_sessions")
    )
    return join_aggregates(outcomes, daily_totals, ["day_start_ms"]).select(
        "day_start_ms",
        "status",
        "n_sessions",
        (col("n_sessions") / col("day_sessions")).alias("day_share"),
        col("median").alias("median_length_ms"),
        "max_length_ms",
    )


def active_sessions(entries: DataFrame, grid: WindowGrid) -> DataFrame:
    """Return the entry count and approximate distinct session count per non-empty window.

    Only one HyperLogLog sketch per task and pane is shuffled; the standard error is below 1%.
    """
    windows = aggregate_windows(
        entries, [], grid, n_entries=count(), sketch=distinct_sketch("session_id")
    )
    estimate = hll_sketch_estimate("sketch").alias("approx_sessions")
    return windows.select("window_start_ms", "n_entries", estimate)


def compute_funnel(
    entries: DataFrame,
    stages: tuple[str, str, str] = ("editing", "submitted", "done"),
    conversion_window_ms: int = 48 * HOUR_MS,
) -> DataFrame:
    """Count the sessions started each day and those that reach each of three stages in order.

    A session starts at its first start flag, and only entries in the next ``conversion_window_ms``
    count. A single pass is enough because each middle-stage entry looks up the preceding
    first-stage entry and the following last-stage entry.
    """
    first_stage, middle_stage, last_stage = stages

    def in_conversion_window(time_col: str) -> Column:
        return elapsed_millis("begin_ms", time_col).between(0, conversion_window_ms - 1)

    def timestamp_if(flag_col: str) -> Column:
        return when(col(flag_col), col("timestamp_ms"))

    reached_middle = col("is_middle") & in_conversion_window("previous_first_ms")
    stage_conditions = {
        f"n_{first_stage}": col("is_first"),
        f"n_{middle_stage}": reached_middle,
        f"n_{last_stage}": reached_middle & in_conversion_window("next_last_ms"),
    }

    def flag_reached_stages(
        df: DataFrame, aggregate_timeline: TimelineAggregator
    ) -> DataFrame:
        per_timestamp = df.groupBy("session_id", "timestamp_ms").agg(
            F.max("session_start").alias("starts"),
            F.max(col("status") == first_stage).alias("is_first"),
            F.max(col("status") == middle_stage).alias("is_middle"),
            F.max(col("status") == last_stage).alias("is_last"),
        )
        timeline = aggregate_timeline(
            per_timestamp,
            ["timestamp_ms"],
            begin_ms=cumulative(F.min, timestamp_if("starts")),
            previous_first_ms=over_preceding(F.max, timestamp_if("is_first")),
            next_last_ms=over_following(F.min, timestamp_if("is_last")),
        )
        sessions = timeline.filter(in_conversion_window("timestamp_ms")).groupBy(
            "session_id", "begin_ms"
        )
        return sessions.agg(
            *(
                F.max(condition).alias(name)
                for name, condition in stage_conditions.items()
            )
        )

    funnel_entries = entries.filter(col("session_start") | col("status").isin(*stages))
    return (
        apply_per_timeline(funnel_entries, ["session_id"], flag_reached_stages)
        .groupBy(day_start("begin_ms"))
        .agg(
            F.count("*").alias("n_started"),
            *(count_if(name).alias(name) for name in stage_conditions),
        )
    )
