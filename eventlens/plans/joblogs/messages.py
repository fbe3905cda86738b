"""Classify job log messages as creations, job statuses, workflow statuses, or any combination.

Empty strings are valid IDs, statuses and requests. All functions also support streaming input.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, when

from eventlens.operators.keyed import union_all

REQUEST = "create_workflow_job_request"
STATUS_KINDS = ("job_status", "workflow_status")

SUCCEEDED, FAILED, CANCELLED = FINAL_STATUSES = ("SUCCEEDED", "FAILED", "CANCELLED")


class SplitMessages(NamedTuple):
    """The three outputs of ``split_messages``."""

    creation: DataFrame
    job_status: DataFrame
    workflow_status: DataFrame

    def tagged(self) -> DataFrame:
        """Union all outputs, tagging each row with its output's name in ``branch``."""
        branches = self._asdict().items()
        return union_all(
            df.select(lit(name).alias("branch"), "*") for name, df in branches
        )


def has_job() -> Column:
    """Return whether a message has a job ID."""
    return col("job_id").isNotNull()


def is_creation() -> Column:
    """Return whether a message creates a job; a timestamp is not required."""
    return col(REQUEST).isNotNull()


def is_event(kind: str) -> Column:
    """Return whether a message has both a timestamp and a status of the given kind."""
    return col("timestamp_ms").isNotNull() & col(kind).isNotNull()


def has_content() -> Column:
    """Return whether a message is a creation or a status event."""
    return is_creation() | is_event("job_status") | is_event("workflow_status")


def is_final(status_column: str) -> Column:
    """Return whether a column holds a terminal workflow status; false for null."""
    return coalesce(col(status_column).isin(*FINAL_STATUSES), lit(False))


def event(kind: str) -> Column:
    """Return a struct that sorts by timestamp, then status, or null if not a ``kind`` event."""
    return when(is_event(kind), struct("timestamp_ms", col(kind).alias("status")))


def creation(*extra_columns: str) -> Column:
    """Return a sortable creation struct, or null if the message is not a creation.

    The minimum is the earliest creation, with null timestamps last and ties broken by project ID.
    """
    missing_timestamp = col("timestamp_ms").isNull().alias("untimed")
    return when(
        is_creation(),
        struct(missing_timestamp, "timestamp_ms", "project_id", *extra_columns),
    )


def status_events(
    messages: DataFrame, kind: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``job_id``, ``timestamp_ms`` and ``status`` from every event of the given kind."""
    events = messages.filter(has_job() & is_event(kind))
    return events.select(*keep, "job_id", "timestamp_ms", col(kind).alias("status"))


def split_messages(messages: DataFrame, keep: Sequence[str] = ()) -> SplitMessages:
    """Route each message with a job ID to every output it matches (zero to three)."""
    creations = messages.filter(has_job() & is_creation())
    return SplitMessages(
        creations.select(*keep, "job_id", "project_id", "timestamp_ms"),
        *(status_events(messages, kind, keep) for kind in STATUS_KINDS),
    )


def tag_messages(messages: DataFrame) -> DataFrame:
    """Compute the equivalent of ``split_messages(messages).tagged()`` in a single scan."""
    branch = col("branch")
    conditions = {"creation": is_creation()} | {
        kind: is_event(kind) for kind in STATUS_KINDS
    }
    branch_names = (when(condition, name) for name, condition in conditions.items())
    return (
        messages.filter(has_job() & has_content())
        .withColumn("branch", explode(array(*branch_names)))
        .filter(branch.isNotNull())
        .select(
            "branch",
            "job_id",
            when(branch == "creation", col("project_id")).alias("project_id"),
            "timestamp_ms",
            coalesce(*(when(branch == k, col(k)) for k in STATUS_KINDS)).alias(
                "status"
            ),
        )
    )
