"""Job health checks for inconsistent lifecycles, stalled jobs and noisy jobs."""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    call_function,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from eventlens.functions.times import DAY_MS, day_start, elapsed_millis
from eventlens.operators.keyed import aggregate_by
from eventlens.plans.joblogs.messages import (
    STATUS_KINDS,
    creation,
    event,
    has_job,
    is_creation,
    is_event,
    is_final,
)

# Tracking this many jobs per possible noisy job keeps sketch error below 20% of the threshold.
_TRACKED_PER_NOISY_JOB = 20


def lifecycle_audit(messages: DataFrame) -> DataFrame:
    """Return jobs with incomplete or inconsistent messages, with one flag per check."""
    timestamp = col("timestamp_ms")
    records = messages.filter(has_job()).select(
        "job_id",
        is_creation().alias("creates"),
        when(is_creation(), col("project_id")).alias("project"),
        when(is_creation(), timestamp).alias("created_ms"),
        when(is_event("job_status") | is_event("workflow_status"), timestamp).alias(
            "event_ms"
        ),
        when(is_final("workflow_status"), timestamp).alias("ended_ms"),
        *(event(kind).alias(kind) for kind in STATUS_KINDS),
    )
    checks = {
        "no_creation": ~F.max("creates"),
        "several_projects": F.min("project") != F.max("project"),
        "event_before_creation": F.min("event_ms") < F.min("created_ms"),
        "tied_latest": _latest_is_tied("job_status")
        | _latest_is_tied("workflow_status"),
        "event_after_end": F.max("event_ms") > F.min("ended_ms"),
    }
    flags = (
        coalesce(condition, lit(False)).alias(name)
        for name, condition in checks.items()
    )
    return aggregate_by(records, ["job_id"], *flags).filter(
        reduce(operator.or_, map(col, checks))
    )


def _latest_is_tied(kind: str) -> Column:
    """Return whether multiple distinct statuses share the latest timestamp."""
    status = col(kind)
    latest_first_key = struct(
        bitwise_not(status["timestamp_ms"]), status["status"].alias("status")
    )
    return (
        F.max(status)["status"]
        != F.min(when(status.isNotNull(), latest_first_key))["status"]
    )


def find_stalled_jobs(messages: DataFrame, idle_timeout_ms: int = DAY_MS) -> DataFrame:
    """Return unfinished jobs idle for over ``idle_timeout_ms`` as of the log's latest arrival."""
    records = messages.filter(has_job()).select(
        "job_id",
        "received_ms",
        creation().alias("creation"),
        event("workflow_status").alias("event"),
    )
    jobs = aggregate_by(
        records,
        ["job_id"],
        F.min("creation")["project_id"].alias("project_id"),
        F.max("event")["status"].alias("workflow_status"),
        F.max("received_ms").alias("last_heard_ms"),
    )
    max_received_ms = messages.select(F.max("received_ms")).scalar()
    return jobs.withColumn(
        "silent_ms", elapsed_millis("last_heard_ms", max_received_ms)
    ).filter((col("silent_ms") > idle_timeout_ms) & ~is_final("workflow_status"))


def noisy_jobs(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return estimated counts for jobs that send about ``min_share`` or more of a day's messages.

    All jobs at or above the threshold are included, and none below half of it. Only one
    frequent-items sketch per task and day is shuffled, regardless of the number of jobs.
    """
    max_noisy_jobs = math.ceil(1 / min_share)
    sketch_sizes = lit(2 * max_noisy_jobs), lit(_TRACKED_PER_NOISY_JOB * max_noisy_jobs)
    daily_top_jobs = (
        messages.filter(has_job())
        .groupBy(day_start("received_ms"))
        .agg(
            count("*").alias("day_messages"),
            call_function("approx_top_k", col("job_id"), *sketch_sizes).alias(
                "loudest"
            ),
        )
    )
    return (
        daily_top_jobs.select("*", inline("loudest").alias("job_id", "approx_messages"))
        .filter(col("approx_messages") >= 0.75 * min_share * col("day_messages"))
        .select("day_start_ms", "job_id", "day_messages", "approx_messages")
    )
