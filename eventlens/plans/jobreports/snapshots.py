"""Point-in-time snapshots of job statuses at the end of each day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lead, lit, sequence, stack

from eventlens.functions.times import DAY_MS, day_start
from eventlens.operators.keyed import aggregate_by
from eventlens.operators.running import along_time, cumulative
from eventlens.plans.joblogs.messages import event, has_job, is_event
from eventlens.sources.scratch import stage_and_count


def daily_status_counts(
    messages: DataFrame, kind: str = "workflow_status"
) -> DataFrame:
    """Count jobs per arrival day and status, using each job's latest event received by that day.

    To avoid one row per job per day, each status change contributes -1 to the old status and +1
    to the new one, and only the running totals are forward-filled. Every window partition holds
    at most one row per day.
    """
    arrival_days = messages.select(day_start("received_ms")).distinct()
    numbered_days = along_time(
        arrival_days,
        [],
        ["day_start_ms"],
        slice_ms=365 * DAY_MS,
        day_no=cumulative(F.sum, lit(1)),
    )
    days, n_days = stage_and_count(numbered_days, "days")

    status_window = Window.partitionBy("status").orderBy("day_no")
    valid_until = lead("day_no", default=n_days + 1).over(status_window) - 1
    return (
        _daily_changes(messages, kind)
        .join(days, "day_start_ms")
        .withColumns(
            {"n_jobs": F.sum("change").over(status_window), "until": valid_until}
        )
        .filter(col("n_jobs") > 0)
        .select(
            explode(sequence("day_no", "until")).alias("day_no"), "status", "n_jobs"
        )
        .join(days, "day_no")
        .select("day_start_ms", "status", "n_jobs")
    )


def _daily_changes(messages: DataFrame, kind: str) -> DataFrame:
    """Compute the net change in job count per day and status."""
    events = messages.filter(has_job() & is_event(kind)).select(
        "job_id", day_start("received_ms"), event(kind).alias("event")
    )
    latest_daily_events = aggregate_by(
        events, ["job_id", "day_start_ms"], F.max("event").alias("event")
    )
    job_window = Window.partitionBy("job_id").orderBy("day_start_ms")
    transitions = latest_daily_events.select(
        "day_start_ms",
        F.max("event")
        .over(job_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("old"),
        F.max("event")
        .over(job_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("new"),
    )
    deltas = stack(lit(2), "old.status", lit(-1), "new.status", lit(1))
    return (
        transitions.select("day_start_ms", deltas.alias("status", "change"))
        .filter(col("status").isNotNull())
        .groupBy("day_start_ms", "status")
        .agg(F.sum("change").alias("change"))
    )
