"""A persistent job log that expires old messages without changing any job's summary."""

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    greatest,
    inline,
    struct,
    when,
)

from eventlens.functions.times import DAY_MS, floor_div, to_millis
from eventlens.operators.keyed import aggregate_by, join_aggregates
from eventlens.plans.joblogs.messages import STATUS_KINDS, has_content, has_job
from eventlens.plans.joblogs.summary import job_states, state_columns
from eventlens.sources.scratch import stage
from eventlens.sources.sinks import rebalance_by_folder, write_parquet
from eventlens.sources.storage import Storage, require_paths
from eventlens.sources.tables import TABLE_SCHEMAS, empty_dataframe

_SCHEMA = TABLE_SCHEMAS["job_messages"]
_DAY_COLUMN = "arrival_day"
_STATE_FIELDS = ["creation", *STATUS_KINDS]

_logger = logging.getLogger(__name__)


class JobLog:
    """Typed messages stored as Parquet, partitioned by arrival day (days since the Unix epoch).

    Expiration rewrites only partitions with messages to delete. They are staged in ``_draft`` and
    committed by renaming it to ``_next``, after which reads use them instead of the old partitions.
    They are then moved into place one by one, and the old partitions are moved to ``_replaced``.
    Only a single writer is supported.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        require_paths(path=path)
        self._spark, self._storage = spark, Storage(spark)
        self._path, self._next = path, f"{path}/_next"

    def append(self, messages: DataFrame) -> None:
        """Append messages, each of which must have a non-null ``received_ms``."""
        self._finish_expiry()
        _partition_by_day(messages).write.partitionBy(_DAY_COLUMN).mode(
            "append"
        ).parquet(self._path)

    def read(self) -> DataFrame:
        """Return all stored messages."""
        partition_paths = self._days(self._path) | self._days(self._next)
        if not partition_paths:
            return empty_dataframe(self._spark, _SCHEMA)
        return self._spark.read.schema(_SCHEMA).parquet(
            *partition_paths.values(), recursiveFileLookup=True
        )

    def expire(self, retention: timedelta) -> int:
        """Delete old messages that no summary depends on and return the number deleted.

        A message is old if it arrived more than ``retention`` before the latest one. The operation
        is atomic: an interruption leaves either the old or the new version of the log, and the
        next call finishes the work.
        """
        if retention < timedelta(0):
            raise ValueError("the retention period must not be negative")
        self._finish_expiry()
        messages = self.read()
        (latest_ms,) = messages.agg(F.max("received_ms")).first()
        if latest_ms is None:
            return 0
        cutoff_ms = max(latest_ms - to_millis(retention), -(2**63))
        is_old = col("received_ms") < cutoff_ms
        retained = stage(
            select_state_defining_messages(
                messages.filter(is_old), job_states(messages)
            ),
            "spared",
        )
        old_counts = _count_by_day(messages.filter(is_old))
        retained_counts = _count_by_day(retained)
        expired_counts = {
            day: n - retained_counts.get(day, 0) for day, n in old_counts.items()
        }
        if affected_days := [day for day, n in expired_counts.items() if n]:
            # The time range is pushed down to the scan, skipping days after the last affected one.
            day_end_ms = min((max(affected_days) + 1) * DAY_MS - 1, latest_ms)
            recent = messages.filter(col("received_ms").between(cutoff_ms, day_end_ms))
            self._replace(
                affected_days,
                retained.union(recent).filter(_arrival_day().isin(affected_days)),
            )
        _logger.info(
            "expired %d messages of %d days",
            sum(expired_counts.values()),
            len(affected_days),
        )
        return sum(expired_counts.values())

    def _replace(self, days: list[int], messages: DataFrame) -> None:
        staging_path = f"{self._path}/_draft"
        write_parquet(_partition_by_day(messages), staging_path, folders=[_DAY_COLUMN])
        for day in days:
            self._storage.make_folder(f"{staging_path}/{_DAY_COLUMN}={day}")
        self._storage.rename(staging_path, self._next)
        self._finish_expiry()

    def _finish_expiry(self) -> None:
        for name, partition_path in self._days(self._next).items():
            self._storage.set_aside(f"{self._path}/{name}")
            self._storage.rename(partition_path, f"{self._path}/{name}")
        self._storage.set_aside(self._next)

    def _days(self, base_path: str) -> dict[str, str]:
        names = self._storage.names(base_path)
        return {
            name: f"{base_path}/{name}"
            for name in names
            if name.startswith(f"{_DAY_COLUMN}=")
        }


def select_state_defining_messages(messages: DataFrame, states: DataFrame) -> DataFrame:
    """Return the distinct messages that define a job's earliest creation or latest statuses.

    If several messages match the same state field, the earliest arrival is selected. Ties are
    broken by the remaining columns in schema order, ascending with nulls first.
    """
    columns = messages.columns
    sort_key = struct(
        "received_ms", *(name for name in columns if name != "received_ms")
    )
    candidates = messages.filter(has_job() & has_content()).withColumn(
        "own", struct(*state_columns())
    )
    joined = join_aggregates(
        candidates,
        states.select("job_id", struct(*_STATE_FIELDS).alias("state")),
        ["job_id"],
    )
    field_matches = [
        col(f"own.{field}") == col(f"state.{field}") for field in _STATE_FIELDS
    ]
    first_matches = array(
        *(F.min(when(is_match, sort_key)) for is_match in field_matches)
    ).alias("firsts")
    selected = aggregate_by(
        joined.filter(greatest(*field_matches)), ["job_id"], first_matches
    )
    return selected.select(inline(array_distinct(array_compact("firsts")))).select(
        columns
    )


def _arrival_day() -> Column:
    return floor_div("received_ms", DAY_MS)


def _partition_by_day(messages: DataFrame) -> DataFrame:
    return rebalance_by_folder(
        messages.withColumn(_DAY_COLUMN, _arrival_day()), _DAY_COLUMN
    )


def _count_by_day(messages: DataFrame) -> dict[int, int]:
    """Count messages by arrival day, collecting one row per daily partition."""
    return dict(messages.groupBy(_arrival_day()).count().collect())
