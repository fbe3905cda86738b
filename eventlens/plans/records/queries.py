"""Record queries over the ``mixed_records``, ``record_texts`` and ``job_messages`` tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from eventlens.operators import keyed, variants
from eventlens.plans.joblogs.summary import flatten_summaries, summarize_jobs
from eventlens.plans.records.conversion import (
    decode_json_texts,
    nest_variants,
    with_json_text,
)
from eventlens.schemas import (
    JOB_LOG_MESSAGE,
    JOB_SUMMARY,
    LEFT,
    LEFT_AND_RIGHT,
    RIGHT,
    field_names,
)
from eventlens.session import run_concurrently
from eventlens.sources.scratch import scratch_path
from eventlens.sources.sinks import read_avro, write_avro
from eventlens.sources.tables import read_table, ensure_min_partitions

_COMPARED_SHARD_COUNTS = (0, 1, 8)


def _build_wide_records(spark: SparkSession, data_dir: str) -> DataFrame:
    nested_records = nest_variants(
        read_table(spark, data_dir, "mixed_records"), LEFT_AND_RIGHT
    )
    return variants.widen_variants(nested_records, LEFT_AND_RIGHT)


def widen_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each left or right record to a wide record, filling the missing side with -1."""
    return _build_wide_records(spark, data_dir).select("left.*", "right.*")


def sum_by_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group identical records and return their counts and field sums."""
    records = read_table(spark, data_dir, "mixed_records")
    return keyed.sum_by_record(
        records, {"left_sum": "left_value", "right_sum": "right_value"}
    )


def sharded_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the wide records through Avro with three shard counts and summarize each."""
    records = _build_wide_records(spark, data_dir)

    def run_round_trip(n_shards: int) -> DataFrame:
        path = scratch_path(spark, "shards")
        write_avro(records, path, LEFT_AND_RIGHT, shards=n_shards)
        stored_records = read_avro(spark, path, LEFT_AND_RIGHT)
        return stored_records.select(
            lit(n_shards).alias("requested_shards"),
            lit(len(stored_records.inputFiles())).cast("long").alias("n_files"),
            count("*").alias("n_records"),
            F.sum("left.left_value").alias("left_sum"),
            F.sum("right.right_value").alias("right_sum"),
        ).fillna(0)

    tasks = (partial(run_round_trip, n_shards) for n_shards in _COMPARED_SHARD_COUNTS)
    return keyed.union_all(run_concurrently(spark, tasks))


def avro_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip job summaries through Avro files with nested, nullable status records."""
    summaries = summarize_jobs(read_table(spark, data_dir, "job_messages"))
    path = scratch_path(spark, "summaries")
    write_avro(summaries.select(field_names(JOB_SUMMARY)), path, JOB_SUMMARY)
    return flatten_summaries(read_avro(spark, path, JOB_SUMMARY))


def records_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each job message deterministically with Avro's JSON encoding."""
    json_records = with_json_text(
        read_table(spark, data_dir, "job_messages"), JOB_LOG_MESSAGE
    )
    return json_records.select("job_id", "received_ms", "json_text")


def records_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode left, right and wide records from JSON and validate them against their schemas."""
    json_records = ensure_min_partitions(read_table(spark, data_dir, "record_texts"))
    return decode_json_texts(json_records, [LEFT, RIGHT, LEFT_AND_RIGHT]).select(
        "text_id",
        "record_type",
        "valid",
        coalesce("left_value", "left.left_value").alias("left_value"),
        coalesce("right_value", "right.right_value").alias("right_value"),
    )


def job_messages_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode job messages from JSON and validate them against the schema."""
    json_records = ensure_min_partitions(read_table(spark, data_dir, "record_texts"))
    return decode_json_texts(json_records, [JOB_LOG_MESSAGE]).drop("record_type")
