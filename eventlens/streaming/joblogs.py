"""Streaming jobs that split job log lines, deduplicate messages and upsert job summaries."""

from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, sha2, struct, to_json, unhex

from eventlens.avro_schema import spark_type
from eventlens.operators.keyed import aggregate_by
from eventlens.plans.joblogs.archive import QUARANTINE_SCHEMA
from eventlens.plans.joblogs.messages import SplitMessages, split_messages
from eventlens.plans.joblogs.parsing import (
    MESSAGE_COLUMNS,
    parse_lines,
    drop_large_fields,
)
from eventlens.plans.joblogs.summary import STATE_SCHEMA, as_summaries, job_states
from eventlens.schemas import JOB_LOG_MESSAGE
from eventlens.session import run_concurrently
from eventlens.sources.batch_tables import AppendTable, KeyedTable
from eventlens.sources.scratch import cached
from eventlens.streaming.base import StreamingJob, foreach_batch_idempotent

_STATUS_SCHEMA = "line_id bigint, job_id string, timestamp_ms bigint, status string"
_OUTPUT_SCHEMAS = {
    "creation": "line_id bigint, job_id string, project_id string, timestamp_ms bigint",
    "job_status": _STATUS_SCHEMA,
    "workflow_status": _STATUS_SCHEMA,
    "quarantine": QUARANTINE_SCHEMA,
}


class LogSplitter(StreamingJob):
    """Parses raw lines once and routes them to three message tables and a quarantine table.

    Each table commits a batch exactly once, so a restart mid-batch completes the remaining writes.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._tables = {
            name: AppendTable(spark, f"{path}/{name}", schema)
            for name, schema in _OUTPUT_SCHEMAS.items()
        }

    def start(self, rows: DataFrame) -> Self:
        """Start splitting a stream with ``line_id`` and ``raw_line`` columns."""
        parsed = drop_large_fields(parse_lines(rows, permissive=True))
        return self._run("split", parsed.writeStream.foreachBatch(self._split))

    def outputs(self) -> SplitMessages:
        """Return the three message tables."""
        return SplitMessages(
            *(self._tables[name].read() for name in SplitMessages._fields)
        )

    def quarantined(self) -> DataFrame:
        """Return the malformed lines with their raw text."""
        return self._tables["quarantine"].read()

    def read(self) -> DataFrame:
        """Return the union of all four tables, with each row's source table in ``branch``."""
        quarantined = self.quarantined().select(
            "line_id", lit("quarantine").alias("branch")
        )
        return quarantined.unionByName(
            self.outputs().tagged(), allowMissingColumns=True
        )

    def _split(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            outputs = split_messages(batch_df, keep=["line_id"])._asdict()
            outputs["quarantine"] = batch_df.filter("malformed").select(
                "line_id", "raw_line"
            )
            appends = (
                partial(table.append, outputs[name], batch_id)
                for name, table in self._tables.items()
            )
            run_concurrently(self.spark, appends)


class DistinctMessages(StreamingJob):
    """Deduplicates messages, appending each on first arrival with ``first_received_ms``.

    The deduplication key is the whole record. Duplicates can arrive at any time, so state is never
    evicted, but it stores only a SHA-256 digest and a count per message.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        schema = spark_type(JOB_LOG_MESSAGE).add("first_received_ms", "long")
        self._table = AppendTable(spark, f"{path}/messages", schema.toDDL())

    def start(self, rows: DataFrame) -> Self:
        """Start deduplicating a message stream.

        ``dropDuplicates`` would shuffle all of a batch's copies to one task and keep an arbitrary
        one. Instead, each batch is unioned with the running count per message, and a message is
        new if its count within the batch equals its running count.
        """
        digest = unhex(sha2(to_json(struct(MESSAGE_COLUMNS)), 256))
        messages = rows.withColumn("digest", digest)
        running_counts = messages.groupBy("digest").agg(
            count("*").alias("copies_so_far")
        )
        messages_and_counts = messages.unionByName(
            running_counts, allowMissingColumns=True
        )
        writer = foreach_batch_idempotent(
            messages_and_counts, self._table, self._append_new
        )
        return self._run("messages", writer.outputMode("update"))

    def read(self) -> DataFrame:
        """Return one row per distinct message."""
        return self._table.read()

    def _append_new(self, batch_df: DataFrame, batch_id: int) -> None:
        messages = aggregate_by(
            batch_df,
            ["digest"],
            *(F.max(name).alias(name) for name in MESSAGE_COLUMNS),
            F.min("received_ms").alias("first_received_ms"),
            (count("received_ms") == F.max("copies_so_far")).alias("is_new"),
        )
        self._table.append(messages.filter("is_new").drop("digest", "is_new"), batch_id)


class JobSummaries(StreamingJob):
    """Upserts the summaries of the jobs updated in each micro-batch.

    Late messages are always accepted and a job can still change after any status, so one small
    state row per job is retained indefinitely.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._table = KeyedTable(spark, f"{path}/summaries", STATE_SCHEMA, ["job_id"])

    def start(self, rows: DataFrame) -> Self:
        """Start aggregating a message stream into job summaries."""
        writer = foreach_batch_idempotent(
            job_states(rows), self._table, self._table.upsert
        )
        return self._run("summaries", writer.outputMode("update"))

    def read(self) -> DataFrame:
        """Return one summary per job."""
        return as_summaries(self._table.read())
