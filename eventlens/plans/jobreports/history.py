"""Job status history: intervals, transitions and outcome probabilities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    equal_null,
    lit,
    stack,
    struct,
    when,
)

from eventlens.functions.times import elapsed_millis
from eventlens.operators.keyed import aggregate_by
from eventlens.operators.markov import absorption_probabilities
from eventlens.operators.measures import count, max_measure
from eventlens.operators.quantiles import aggregate_with_median
from eventlens.operators.running import (
    TimelineAggregator,
    over_following,
    over_preceding,
    apply_per_timeline,
    cumulative,
)
from eventlens.plans.joblogs.messages import (
    FINAL_STATUSES,
    has_job,
    is_event,
    is_final,
    status_events,
)
from eventlens.sources.scratch import stage

UNFINISHED = "unfinished"


def status_intervals(messages: DataFrame, kind: str = "job_status") -> DataFrame:
    """Return one row per interval during which a job's status was unchanged.

    An interval runs from ``valid_from_ms`` up to ``valid_to_ms``, when ``next_status`` begins;
    the latter two are null in a job's last interval. ``spell_no`` is the 1-based interval number.
    """
    order_by = ["timestamp_ms"]
    status_event = struct("timestamp_ms", "status")

    def build_intervals(events: DataFrame, aggregator: TimelineAggregator) -> DataFrame:
        timeline = aggregator(
            _deduplicate_by_timestamp(events),
            order_by,
            last=over_preceding(F.max, status_event),
        )
        changes = timeline.filter(~equal_null("status", "last.status")).drop("last")
        return aggregator(
            changes,
            order_by,
            spell_no=cumulative(F.sum, lit(1)),
            next=over_following(F.min, status_event),
        )

    intervals = apply_per_timeline(
        status_events(messages, kind), ["job_id"], build_intervals
    )
    return intervals.select(
        "job_id",
        "spell_no",
        "status",
        col("timestamp_ms").alias("valid_from_ms"),
        col("next.timestamp_ms").alias("valid_to_ms"),
        col("next.status").alias("next_status"),
    )


def status_transitions(intervals: DataFrame) -> DataFrame:
    """Return transition and distinct job counts, and median and max dwell time, per status pair."""
    keys = ["from_status", "to_status"]
    closed_intervals = intervals.filter(col("next_status").isNotNull()).select(
        "job_id",
        col("status").alias("from_status"),
        col("next_status").alias("to_status"),
        elapsed_millis("valid_from_ms", "valid_to_ms").alias("stay_ms"),
    )
    transitions = stage(closed_intervals, "transitions")
    dwell_stats = aggregate_with_median(
        transitions,
        keys,
        "stay_ms",
        n_transitions=count(),
        max_stay_ms=max_measure("stay_ms"),
    )
    job_counts = transitions.groupBy(*keys).agg(
        count_distinct("job_id").alias("n_jobs")
    )
    return dwell_stats.join(job_counts, keys).select(
        *keys,
        "n_transitions",
        "n_jobs",
        col("median").alias("median_stay_ms"),
        "max_stay_ms",
    )


def status_at_workflow_events(messages: DataFrame) -> DataFrame:
    """Join each distinct workflow event to the latest job status at or before its timestamp.

    This as-of join has no lookback limit and runs in one pass over each job's merged timeline.
    """
    order_by = ["timestamp_ms", "workflow_status"]
    null_status = lit(None).cast("string")
    stacked_statuses = stack(
        lit(2), "job_status", null_status, null_status, "workflow_status"
    )
    events = (
        messages.filter(
            has_job() & (is_event("job_status") | is_event("workflow_status"))
        )
        .select(
            "job_id",
            "timestamp_ms",
            stacked_statuses.alias("status", "workflow_status"),
        )
        .dropna(how="all", subset=["status", "workflow_status"])
    )

    def forward_fill_status(df: DataFrame, aggregator: TimelineAggregator) -> DataFrame:
        # Job status rows have a null workflow_status, so they sort first within a timestamp.
        timeline = aggregate_by(
            df, ["job_id", *order_by], F.max("status").alias("status")
        )
        status_event = when(col("status").isNotNull(), struct("timestamp_ms", "status"))
        return aggregator(timeline, order_by, held=cumulative(F.max, status_event))

    return (
        apply_per_timeline(events, ["job_id"], forward_fill_status)
        .filter(col("workflow_status").isNotNull())
        .select(
            "job_id",
            *order_by,
            col("held.status").alias("job_status"),
            col("held.timestamp_ms").alias("job_status_ms"),
        )
    )


def count_workflow_transitions(messages: DataFrame) -> DataFrame:
    """Count workflow status transitions up to each job's first terminal status.

    A transition goes from ``state`` to either ``next_state`` or an ``ending``: a terminal status,
    or ``UNFINISHED`` if the job has no further status events.
    """

    def add_next_status(events: DataFrame, aggregator: TimelineAggregator) -> DataFrame:
        return aggregator(
            _deduplicate_by_timestamp(events),
            ["timestamp_ms"],
            has_ended=cumulative(F.max, is_final("status")),
            next=over_following(F.min, struct("timestamp_ms", "status")),
        )

    timeline = apply_per_timeline(
        status_events(messages, "workflow_status"), ["job_id"], add_next_status
    )
    next_status = col("next.status")
    is_last_transition = next_status.isNull() | is_final("next.status")
    return (
        timeline.filter(~col("has_ended"))
        .groupBy(
            col("status").alias("state"),
            when(~is_last_transition, next_status).alias("next_state"),
            when(is_last_transition, coalesce(next_status, lit(UNFINISHED))).alias(
                "ending"
            ),
        )
        .agg(F.count("*").alias("weight"))
    )


def outcome_probabilities(messages: DataFrame) -> DataFrame:
    """Estimate outcome probabilities per workflow status from observed Markov transitions."""
    outcomes = [*FINAL_STATUSES, UNFINISHED]
    transitions = stage(count_workflow_transitions(messages), "moves")
    probabilities = (
        absorption_probabilities(transitions)
        .groupBy("state")
        .pivot("ending", outcomes)
        .sum("probability")
        .fillna(0.0)
        .withColumnsRenamed({outcome: f"p_{outcome.lower()}" for outcome in outcomes})
    )
    totals = transitions.groupBy("state").agg(F.sum("weight").alias("n_moves"))
    return totals.join(probabilities, "state").withColumnRenamed("state", "status")


def _deduplicate_by_timestamp(events: DataFrame) -> DataFrame:
    """Deduplicate events by job and timestamp, keeping the greatest status string."""
    return aggregate_by(
        events, ["job_id", "timestamp_ms"], F.max("status").alias("status")
    )
