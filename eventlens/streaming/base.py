"""Shared lifecycle for streaming jobs: starting, waiting and stopping."""

import time
from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventlens.session import settings
from eventlens.sources.batch_tables import BatchTable
from eventlens.sources.sinks import force_evaluation
from eventlens.sources.storage import require_paths

NO_DATA_BATCHES_KEY = "spark.sql.streaming.noDataMicroBatches.enabled"

_POLL_INTERVAL_SECONDS = 1
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class LateDataError(RuntimeError):
    """Raised when a job has dropped rows that arrived behind the watermark."""


class StreamingJob(ABC):
    """One or more streaming queries that write under ``path`` and stop on context manager exit.

    Queries start with ``default_settings`` unless the session overrides them. The defaults keep
    state off-heap, enable changelog checkpointing and avoid one state lookup per write.
    ``waits_for_watermark`` indicates whether output is emitted in a later batch than its input.
    Waiting on a job raises ``LateDataError`` if it has dropped late rows.
    """

    waits_for_watermark: ClassVar[bool] = False
    default_settings: ClassVar[dict[str, str]] = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }

    def __init__(self, spark: SparkSession, path: str) -> None:
        require_paths(path=path)
        self.spark, self.path = spark, path
        self.queries: list[StreamingQuery] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.stop()

    @abstractmethod
    def start(self, rows: DataFrame) -> Self:
        """Start processing a stream in the background."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the main output written so far."""

    def catch_up(self) -> None:
        """Block until all available input has been processed."""
        for query in self.queries:
            query.processAllAvailable()
        self._refuse_late_rows()

    def finish(self) -> None:
        """Finalize the output after the last input has arrived."""
        self.catch_up()

    def wait(self, timeout_seconds: float) -> bool:
        """Wait up to the timeout and return whether the job is still active. Raise if it failed."""
        deadline = time.monotonic() + timeout_seconds
        while self.queries and not any(
            q.awaitTermination(_POLL_INTERVAL_SECONDS) for q in self.queries
        ):
            self._refuse_late_rows()
            if time.monotonic() >= deadline:
                return True
        return False

    def stop(self) -> None:
        """Stop all queries."""
        while self.queries:
            self.queries.pop().stop()

    def _refuse_late_rows(self) -> None:
        """Raise if the watermark dropped rows, which Spark reports only in ``recentProgress``."""
        for progress in (
            report for query in self.queries for report in query.recentProgress
        ):
            if any(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            ):
                raise LateDataError(
                    f"batch {progress.batchId} of {self.path} has rows behind the watermark, "
                    "which were not counted; input must come in its order of arrival"
                )

    def _run(self, name: str, writer: DataStreamWriter) -> Self:
        conf = {
            key: self.spark.conf.get(key, v) for key, v in self.default_settings.items()
        }
        with settings(self.spark, conf):
            self.queries.append(
                writer.start(checkpointLocation=f"{self.path}/checkpoints/{name}")
            )
        return self

    def _append_to(
        self, name: str, rows: DataFrame, form: str = "parquet", **options: str
    ) -> Self:
        writer = rows.writeStream.format(form).options(
            path=f"{self.path}/{name}", **options
        )
        return self._run(name, writer)


def foreach_batch_idempotent(
    rows: DataFrame, table: BatchTable, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``write_batch`` on each batch not yet committed to ``table``.

    A replayed batch is still evaluated, because evaluation is what commits the stream's state.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in table:
            force_evaluation(batch_df)
        else:
            write_batch(batch_df, batch_id)

    return rows.writeStream.foreachBatch(process_batch)
