"""Maintain a session table incrementally from a stream of log entries."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from eventlens.plans.sessions.building import whole_sessions
from eventlens.sources.batch_tables import KeyedTable
from eventlens.streaming.base import StreamingJob, foreach_batch_idempotent

_SCHEMA = "session_id string, start_time_ms bigint, end_time_ms bigint, status string"


class CurrentSessions(StreamingJob):
    """Upserts the sessions updated in each micro-batch.

    One small state row per session ID is retained indefinitely. Entries that arrive before the
    start flag are aggregated in state and included when the flag arrives and the session is emitted.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._table = KeyedTable(spark, f"{path}/sessions", _SCHEMA, ["session_id"])

    def start(self, rows: DataFrame) -> Self:
        """Start building sessions from a stream of log entries."""
        writer = foreach_batch_idempotent(
            whole_sessions(rows), self._table, self._table.upsert
        )
        return self._run("sessions", writer.outputMode("update"))

    def read(self) -> DataFrame:
        """Return one row per session whose start flag has arrived."""
        return self._table.read()
