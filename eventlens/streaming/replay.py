"""Replay a stored table through a streaming job in arrival order, e.g. for a backfill."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from eventlens.session import SHUFFLE_PARTITIONS, settings
from eventlens.sources.scratch import scratch_path, stage_partitioned
from eventlens.sources.storage import Storage
from eventlens.sources.tables import empty_dataframe
from eventlens.streaming.base import NO_DATA_BATCHES_KEY, StreamingJob

BATCHES = 3

_BYTES_PER_STATE_PARTITION = 64 * 2**20


def replay(
    rows: DataFrame,
    job: StreamingJob,
    order_by: str = "received_ms",
    batches: int = BATCHES,
) -> DataFrame:
    """Run a job over all rows, batch by batch, and return its final output."""
    source = ReplaySource(rows, order_by, batches)
    with source.start(job):
        while source.release():
            job.catch_up()
        job.finish()
        if job.waits_for_watermark:
            source.release_nothing()
            job.catch_up()
    return job.read()


def batch_number(rows: DataFrame, order_by: str, batches: int = BATCHES) -> Column:
    """Assign zero-based batch numbers by approximate quantile, with nulls in the first batch."""
    boundaries = rows.approxQuantile(
        order_by, [i / batches for i in range(1, batches)], 0.1 / batches
    )
    batch_expr = when(col(order_by).isNull(), 0)
    for i, boundary in enumerate(boundaries):
        batch_expr = batch_expr.when(col(order_by) <= boundary, i)
    return batch_expr.otherwise(len(boundaries))


class ReplaySource:
    """A file source that moves a table's rows into a watched directory one batch at a time.

    Each batch is published by a single rename, so the scratch file system must rename atomically.
    """

    def __init__(self, rows: DataFrame, order_by: str, batches: int = BATCHES) -> None:
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._storage = Storage(self._spark)
        batched = rows.withColumn("batch", batch_number(rows, order_by, batches))
        self._waiting = stage_partitioned(batched, "batch")
        self._size = sum(map(self._storage.size, self._waiting.values()))
        self._watched = scratch_path(self._spark, "feed")
        self._storage.make_folder(self._watched)

    def start(self, job: StreamingJob) -> StreamingJob:
        """Start a job on this source, scaling its state partition count to the table size.

        No-data micro-batches are disabled, since the next batch applies the watermark soon enough.
        """
        reader = self._spark.readStream.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        parallelism = self._spark.sparkContext.defaultParallelism
        num_partitions = max(parallelism, self._size // _BYTES_PER_STATE_PARTITION)
        with settings(
            self._spark,
            {SHUFFLE_PARTITIONS: str(num_partitions), NO_DATA_BATCHES_KEY: "false"},
        ):
            return job.start(reader.parquet(self._watched))

    def release(self) -> bool:
        """Publish the next batch atomically. Return ``False`` if none was left."""
        if not self._waiting:
            return False
        batch_index = min(self._waiting)
        self._storage.rename(
            self._waiting.pop(batch_index), f"{self._watched}/{batch_index}"
        )
        return True

    def release_nothing(self) -> None:
        """Publish an empty batch."""
        empty_dataframe(self._spark, self._schema).write.mode("append").parquet(
            self._watched
        )
