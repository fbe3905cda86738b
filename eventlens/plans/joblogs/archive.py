"""Job log archives: raw lines partitioned by arrival day, typed messages by event day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    try_multiply,
    when,
)

from eventlens.avro_schema import spark_type
from eventlens.functions.times import DAY_MS, day_start, floor_div
from eventlens.operators.batches import iter_batches, filter_pending_rows
from eventlens.plans.joblogs.messages import is_creation
from eventlens.plans.joblogs.parsing import parse_lines
from eventlens.schemas import ARCHIVED_MESSAGE, field_names
from eventlens.sources.batch_tables import AppendTable
from eventlens.sources.scratch import cached
from eventlens.sources.sinks import (
    avro_reader,
    avro_writer,
    rebalance_by_folder,
    write_parquet,
    write_text,
)
from eventlens.sources.storage import Storage, require_paths
from eventlens.sources.tables import empty_dataframe
from eventlens.sources.text_lines import restore_byte_order_marks

QUARANTINE_SCHEMA = "line_id bigint, raw_line string"


def archive_raw_lines(lines: DataFrame, path: str) -> None:
    """Overwrite the archive at ``path`` with the unmodified lines, partitioned by arrival day.

    Null values and values containing line breaks are written to the ``set_aside`` table.
    """
    require_paths(path=path)
    is_single_line = coalesce(~col("raw_line").rlike(r"[\n\r]"), lit(False))
    valid_lines = lines.filter(is_single_line).select(
        day_start("received_ms"), "raw_line"
    )
    write_text(
        rebalance_by_folder(valid_lines, "day_start_ms"),
        f"{path}/lines",
        folders=["day_start_ms"],
    )
    write_parquet(
        lines.filter(~is_single_line).select("line_id", "raw_line"), f"{path}/set_aside"
    )


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``day_start_ms`` and ``raw_line`` from an archive written by ``archive_raw_lines``."""
    lines_path = f"{path}/lines"
    schema = "day_start_ms bigint, raw_line string"
    if not any(
        name.startswith("day_start_ms=") for name in Storage(spark).names(lines_path)
    ):
        return empty_dataframe(spark, schema)
    raw_lines = spark.read.schema(schema).text(lines_path, lineSep="\n")
    return restore_byte_order_marks(raw_lines, lines_path, "raw_line").select(
        "day_start_ms", "raw_line"
    )


class MessageArchive:
    """An Avro archive of typed messages, with a ``quarantine`` table for malformed lines.

    Messages are partitioned as ``messages/day_no=D/batch_id=B``, where ``D`` is days since the Unix
    epoch. Each batch writes only its own partition within a day, so late-arriving messages do not
    rewrite existing data. The quarantine is written last, even if empty, and serves as the
    batch's commit marker.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._folder = f"{path}/messages"
        self._quarantine = AppendTable(spark, f"{path}/quarantine", QUARANTINE_SCHEMA)

    @property
    def batch_ids(self) -> list[int]:
        """The IDs of the committed batches."""
        return self._quarantine.batch_ids

    def catch_up(self, lines: DataFrame) -> None:
        """Load all pending batches, one per arrival week. Pass complete weeks only."""
        for batch_id, batch in iter_batches(
            _parse_for_archive(filter_pending_rows(lines, self.batch_ids))
        ):
            self._commit(batch, batch_id)

    def load(self, lines: DataFrame, batch_id: int) -> None:
        """Parse and store one batch of raw lines, skipping it if already committed."""
        if batch_id not in self._quarantine:
            with cached(_parse_for_archive(lines)) as batch:
                self._commit(batch, batch_id)

    def messages(self) -> DataFrame:
        """Return the messages of all committed batches with their ``day_no`` and ``batch_id``."""
        schema = (
            spark_type(ARCHIVED_MESSAGE).add("day_no", "long").add("batch_id", "long")
        )
        if not Storage(self._spark).exists(self._folder):
            return empty_dataframe(self._spark, schema)
        stored = avro_reader(self._spark).schema(schema).load(self._folder)
        return stored.filter(col("batch_id").isin(self.batch_ids))

    def quarantined(self) -> DataFrame:
        """Return the malformed lines from the quarantine table."""
        return self._quarantine.read()

    def days(self) -> DataFrame:
        """Return counts per event day; messages without a timestamp fall under a null day."""
        return (
            self.messages()
            .groupBy(try_multiply("day_no", lit(DAY_MS)).alias("day_start_ms"))
            .agg(
                count("*").alias("n_messages"),
                count_distinct("job_id").alias("n_jobs"),
                count_if(is_creation()).alias("n_creations"),
                count_distinct("batch_id").alias("n_batches"),
            )
        )

    def _commit(self, parsed: DataFrame, batch_id: int) -> None:
        self._store(parsed.filter(~col("malformed")), batch_id)
        self._quarantine.append(
            parsed.filter("malformed").select("line_id", "raw_line"), batch_id
        )

    def _store(self, messages: DataFrame, batch_id: int) -> None:
        records = messages.select(
            *field_names(ARCHIVED_MESSAGE),
            floor_div("timestamp_ms", DAY_MS).alias("day_no"),
            lit(batch_id).alias("batch_id"),
        )
        self._begin_attempt(batch_id)
        writer = avro_writer(rebalance_by_folder(records, "day_no"), ARCHIVED_MESSAGE)
        writer.partitionBy("day_no", "batch_id").mode("append").save(self._folder)

    def _begin_attempt(self, batch_id: int) -> None:
        """Move aside partial output from an interrupted load so a retry does not duplicate it."""
        storage = Storage(self._spark)
        marker_path = f"{self._path}/_attempts/{batch_id}"
        storage.set_aside(f"{self._folder}/_temporary", self._path)
        if not storage.exists(marker_path):
            storage.create(marker_path)
            return
        for partition in storage.names(self._folder):
            if partition.startswith("day_no="):
                storage.set_aside(
                    f"{self._folder}/{partition}/batch_id={batch_id}", self._path
                )


def _parse_for_archive(lines: DataFrame) -> DataFrame:
    """Parse lines in permissive mode, retaining ``raw_line`` only for malformed ones."""
    malformed_text = when(col("malformed"), col("raw_line"))
    return parse_lines(lines, permissive=True).withColumn("raw_line", malformed_text)
