"""Summarize each job with its project and latest job and workflow statuses.

A job's *state* is its earliest creation and its latest status of each kind. Merging states is
associative, commutative and idempotent, so the same aggregation works for full tables, batches
and streams, and high-volume jobs are partially aggregated before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from eventlens.operators.keyed import aggregate_by, latest_by_key, union_all
from eventlens.plans.joblogs.messages import (
    REQUEST,
    STATUS_KINDS,
    creation,
    event,
    has_content,
    has_job,
)

STATE_SCHEMA = (
    "job_id string, "
    "creation struct<untimed:boolean,timestamp_ms:bigint,project_id:string>, "
    "job_status struct<timestamp_ms:bigint,status:string>, "
    "workflow_status struct<timestamp_ms:bigint,status:string>"
)


def summarize_jobs(messages: DataFrame) -> DataFrame:
    """Summarize each job that has a creation or a status event, in one scan and one shuffle.

    ``job_status`` and ``workflow_status`` are nullable structs of ``timestamp_ms`` and
    ``status``; timestamp ties are broken by the greatest status string. ``project_id`` comes only
    from the earliest creation. Jobs without a creation are included with ``has_create`` false.
    ``job_name`` is reserved and always null.
    """
    return as_summaries(job_states(messages))


def latest_statuses(events: DataFrame) -> DataFrame:
    """Return the latest status event for each job."""
    return latest_by_key(events, ["job_id"], "timestamp_ms", ["status"])


def merge_summaries(
    creations: DataFrame, job_statuses: DataFrame, workflow_statuses: DataFrame
) -> DataFrame:
    """Apply ``summarize_jobs`` to messages that are already split.

    This acts as a full outer join of the three inputs, but returns one row per job even when an
    input has duplicate join keys.
    """
    branches = [
        creations.withColumn(REQUEST, lit("")),
        job_statuses.withColumnRenamed("status", "job_status"),
        workflow_statuses.withColumnRenamed("status", "workflow_status"),
    ]
    return summarize_jobs(union_all(branches))


def job_states(messages: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Aggregate messages into ``STATE_SCHEMA``, grouped by job ID and the ``within`` columns."""
    keys = ["job_id", *within]
    state_updates = messages.filter(has_job() & has_content()).select(
        *keys, *state_columns()
    )
    return aggregate_by(state_updates, keys, *state_aggregates())


def state_columns() -> list[Column]:
    """Return the columns that a single message contributes to its job's state."""
    return [
        creation().alias("creation"),
        *(event(kind).alias(kind) for kind in STATUS_KINDS),
    ]


def state_aggregates() -> list[Column]:
    """Return the aggregate expressions that reduce ``state_columns`` to a job state."""
    return [
        F.min("creation").alias("creation"),
        *(F.max(k).alias(k) for k in STATUS_KINDS),
    ]


def as_summaries(states: DataFrame) -> DataFrame:
    """Convert states to summaries, passing through any extra columns."""
    return states.select(
        "job_id",
        "creation.project_id",
        lit(None).cast("string").alias("job_name"),
        col("creation").isNotNull().alias("has_create"),
        *(name for name in states.columns if name not in ("job_id", "creation")),
    )


def flatten_summaries(summaries: DataFrame) -> DataFrame:
    """Flatten each status struct into a status column and a timestamp column suffixed ``_ms``."""
    columns = []
    for name in summaries.columns:
        if name in STATUS_KINDS:
            status = col(name)
            columns += [
                status["status"].alias(name),
                status["timestamp_ms"].alias(f"{name}_ms"),
            ]
        else:
            columns.append(name)
    return summaries.select(columns)
