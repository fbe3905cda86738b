"""Job runs with start and end times, the base dataset for most reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from eventlens.functions.times import elapsed_millis
from eventlens.operators.keyed import aggregate_by
from eventlens.plans.joblogs.messages import (
    REQUEST,
    creation,
    event,
    has_job,
    is_creation,
    is_event,
)


def job_runs(messages: DataFrame, *, with_request: bool = False) -> DataFrame:
    """Return one row per job that has a timestamped creation or workflow status message.

    ``project_id``, ``start_ms`` and the request come from the earliest timestamped creation;
    ``outcome`` and ``end_ms`` come from the latest workflow status, whether or not it is final.
    ``run_ms`` is the time between them. Missing values are null.
    """
    extra_cols = [REQUEST] if with_request else []
    has_job_and_timestamp = has_job() & col("timestamp_ms").isNotNull()
    events = messages.filter(
        has_job_and_timestamp & (is_creation() | is_event("workflow_status"))
    ).select(
        "job_id",
        creation(*extra_cols).alias("first"),
        event("workflow_status").alias("last"),
    )
    agg_exprs = F.min("first").alias("first"), F.max("last").alias("last")
    return aggregate_by(events, ["job_id"], *agg_exprs).select(
        "job_id",
        "first.project_id",
        col("first.timestamp_ms").alias("start_ms"),
        col("last.status").alias("outcome"),
        col("last.timestamp_ms").alias("end_ms"),
        elapsed_millis("first.timestamp_ms", "last.timestamp_ms").alias("run_ms"),
        *(f"first.{name}" for name in extra_cols),
    )
