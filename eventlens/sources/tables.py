"""Schemas and helpers for a directory of Parquet tables, each stored as ``NAME.parquet``."""

from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

TABLE_SCHEMAS = {
    "job_messages": (
        "project_id string, job_id string, job_name string, job_status string, "
        "timestamp_ms bigint, workflow_status string, create_workflow_job_request string, "
        "received_ms bigint"
    ),
    "job_log_lines": "line_id bigint, received_ms bigint, raw_line string",
    "session_entries": (
        "session_id string, status string, session_start boolean, timestamp_ms bigint, "
        "received_ms bigint"
    ),
    "series_points": "timestamp_ms bigint, received_ms bigint",
    "mixed_records": "record_type string, left_value int, right_value int",
    "record_texts": "text_id bigint, record_type string, json_text string",
    "avro_files": "file_path string, file_bytes binary, modified_ms bigint",
    "remote_files": (
        "server string, source_path string, listed_bytes bigint, modified_ms bigint, "
        "file_bytes binary"
    ),
    "target_files": "target_path string, file_bytes binary",
    "transfer_requests": "request_id bigint, input_uri string, output_dir string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan with few splits across all cores, ahead of expensive per-row work.

    A large input has enough splits already and is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def from_rows(
    spark: SparkSession, rows: list[dict[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame of known size from a few local rows, such as a job's arguments."""
    struct = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct)), struct
    )


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return from_rows(spark, [], schema)
