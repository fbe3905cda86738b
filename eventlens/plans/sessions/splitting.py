"""Split each session ID's entries into multiple sessions, deduplicating redelivered entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from eventlens.functions.times import MINUTE_MS, elapsed_millis, floor_div
from eventlens.operators.keyed import aggregate_by
from eventlens.operators.measures import count, merge_aggregates, of_rows
from eventlens.operators.running import (
    TimelineAggregator,
    over_preceding,
    apply_per_timeline,
    cumulative,
)
from eventlens.plans.sessions.building import (
    ENTRY_COLUMNS,
    session_end_columns,
    session_measures,
)

_BUCKETS_PER_SLICE = 10_000


def split_at_starts(entries: DataFrame) -> DataFrame:
    """Split each ID's entries into runs, starting a new run at every timestamp with a start flag.

    ``run_no`` starts at 1 for each ID. Entries before an ID's first start flag are dropped.
    """
    measures = {**session_measures(), "n_entries": count()}

    def aggregate_runs(
        df: DataFrame, aggregate_timeline: TimelineAggregator
    ) -> DataFrame:
        per_timestamp = aggregate_by(
            df.distinct(), ["session_id", "timestamp_ms"], *of_rows(measures)
        )
        cumulative_starts = cumulative(F.sum, when(col("has_start"), 1))
        numbered = aggregate_timeline(
            per_timestamp, ["timestamp_ms"], run_no=cumulative_starts
        ).dropna(subset="run_no")
        return aggregate_by(
            numbered, ["session_id", "run_no"], *merge_aggregates(measures)
        )

    runs = apply_per_timeline(
        entries.select(ENTRY_COLUMNS), ["session_id"], aggregate_runs
    )
    return runs.select(
        "session_id", "run_no", "start_time_ms", *session_end_columns(), "n_entries"
    )


def split_at_gaps(entries: DataFrame, gap_ms: int = 30 * MINUTE_MS) -> DataFrame:
    """Split each ID's entries into visits at inactivity gaps longer than ``gap_ms``.

    Such a gap cannot occur within a bucket of width ``gap_ms``, so only the bucket aggregates
    need to be sorted.
    """
    measures = {**session_measures(), "n_entries": count()}

    def aggregate_visits(
        df: DataFrame, aggregate_timeline: TimelineAggregator
    ) -> DataFrame:
        bucketed = df.distinct().withColumn("bucket", floor_div("timestamp_ms", gap_ms))
        buckets = aggregate_by(bucketed, ["session_id", "bucket"], *of_rows(measures))
        with_previous_end = aggregate_timeline(
            buckets,
            ["start_time_ms"],
            last_ms=over_preceding(F.max, "latest.timestamp_ms"),
        )
        is_new_visit = col("last_ms").isNull() | (
            elapsed_millis("last_ms", "start_time_ms") > gap_ms
        )
        numbered = aggregate_timeline(
            with_previous_end,
            ["start_time_ms"],
            visit_no=cumulative(F.sum, when(is_new_visit, 1)),
        )
        return aggregate_by(
            numbered, ["session_id", "visit_no"], *merge_aggregates(measures)
        )

    visits = apply_per_timeline(
        entries.select(ENTRY_COLUMNS),
        ["session_id"],
        aggregate_visits,
        _BUCKETS_PER_SLICE * gap_ms,
    )
    end_time, status = session_end_columns()
    return visits.select(
        "session_id", "start_time_ms", end_time, "n_entries", "has_start", status
    )
