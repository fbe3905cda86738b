"""Resource usage per project, measured in worker hours."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    try_add,
    when,
)

from eventlens.functions.times import (
    DAY_MS,
    HOUR_MS,
    WEEK_MS,
    elapsed_millis,
    floor_div,
)
from eventlens.plans.joblogs.messages import CANCELLED, FAILED
from eventlens.plans.jobreports.requests import unpack_request
from eventlens.plans.jobreports.runs import job_runs


def worker_hours(messages: DataFrame) -> DataFrame:
    """Compute the active job count, ``worker_hours`` and ``wasted_hours`` per project and UTC day.

    A job uses its requested workers from its earliest creation to its latest workflow status.
    Hours count as wasted if that status is failed or cancelled. Jobs without a valid worker count
    are counted in ``n_unsized`` and add no hours. Messages whose event time is more than a week
    from their arrival time are ignored, since clock skew could otherwise add years of usage.
    """
    valid_messages = messages.filter(
        elapsed_millis("received_ms", "timestamp_ms").between(-WEEK_MS, WEEK_MS)
    )
    runs = job_runs(valid_messages, with_request=True).filter(col("run_ms") > 0)
    active_days = sequence(
        floor_div("start_ms", DAY_MS), floor_div(col("end_ms") - 1, DAY_MS)
    )
    day_start = col("day") * DAY_MS
    n_workers = col("n_workers")
    day_end = try_add(day_start, lit(DAY_MS))
    daily_run_ms = least("end_ms", day_end) - greatest("start_ms", day_start)
    hours = when(n_workers >= 0, n_workers * (daily_run_ms / HOUR_MS))
    wasted_hours = when(col("outcome").isin(FAILED, CANCELLED), hours)
    return (
        unpack_request(runs, "n_workers")
        .withColumn("day", explode(active_days))
        .groupBy("project_id", day_start.alias("day_start_ms"))
        .agg(
            count("*").alias("n_jobs"),
            count_if(hours.isNull()).alias("n_unsized"),
            coalesce(F.sum(hours), lit(0.0)).alias("worker_hours"),
            coalesce(F.sum(wasted_hours), lit(0.0)).alias("wasted_hours"),
        )
    )
