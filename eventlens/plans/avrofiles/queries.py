"""Queries that run the Avro jobs on files extracted from the ``avro_files`` table."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.functions.paths import relative_to
from eventlens.operators.variants import variants_of
from eventlens.plans.avrofiles.catalog import describe_files, schema_drift
from eventlens.plans.avrofiles.compaction import compact_files
from eventlens.plans.avrofiles.conversion import (
    export_as_json,
    merge_files,
    sum_equal_records,
)
from eventlens.plans.avrofiles.profile import profile_fields
from eventlens.plans.avrofiles.salvage import salvage_files
from eventlens.schemas import LEFT_AND_RIGHT, LOG_ENTRY
from eventlens.sources.avro_folder import catalog_files, scan_avro, scan_avro_mixed
from eventlens.sources.blobs import write_blobs_to_files
from eventlens.sources.listing import list_files
from eventlens.sources.scratch import scratch_path
from eventlens.sources.sinks import write_parquet
from eventlens.sources.tables import read_table


class _Inbox:
    """A scratch folder of files extracted from the ``avro_files`` table."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.table = read_table(spark, data_dir, "avro_files")
        self._root = scratch_path(spark, "inbox")
        self.pattern = f"{self._root}/**/*.avro"
        write_blobs_to_files(self.table, self._root, "file_path")

    def files(self) -> DataFrame:
        return list_files(self.table.sparkSession, self.pattern)

    def with_table_paths(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("file_path", relative_to("file_path", self._root))


def avro_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read log entries of all schema versions, using the current version as the reader schema."""
    inbox = _Inbox(spark, data_dir)
    records_df, rejected_df = scan_avro(inbox.files(), LOG_ENTRY)
    write_parquet(rejected_df, scratch_path(spark, "rejected"))
    return inbox.with_table_paths(records_df)


def avro_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog the files, reading each with the writer schema in its header."""
    inbox = _Inbox(spark, data_dir)
    return inbox.with_table_paths(describe_files(catalog_files(inbox.files())))


def avro_scan_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the left and right records into one DataFrame, tagging each row with its record type."""
    inbox = _Inbox(spark, data_dir)
    mixed_df = scan_avro_mixed(inbox.files(), variants_of(LEFT_AND_RIGHT)).records
    return inbox.with_table_paths(mixed_df).select(
        "file_path", "record_type", "left.*", "right.*"
    )


def avro_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift per record type, using the files' original modification times."""
    inbox = _Inbox(spark, data_dir)
    catalog_df = inbox.with_table_paths(catalog_files(inbox.files())).drop(
        "modified_ms"
    )
    return schema_drift(
        catalog_df.join(inbox.table.select("file_path", "modified_ms"), "file_path")
    )


def avro_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the value types, counts and ranges of every record field, at any nesting depth."""
    return profile_fields(
        spark, _Inbox(spark, data_dir).pattern, scratch_path(spark, "profile")
    )


def avro_union_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the left and right records, then write and return them as one wide dataset."""
    merged_df = merge_files(
        spark, _Inbox(spark, data_dir).pattern, scratch_path(spark, "merged")
    )
    return merged_df.select("left.*", "right.*")


def avro_record_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the field sums for each group of identical left records."""
    return sum_equal_records(
        spark, _Inbox(spark, data_dir).pattern, scratch_path(spark, "sums")
    )


def avro_to_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all records and return them as compact JSON."""
    inbox = _Inbox(spark, data_dir)
    return inbox.with_table_paths(
        export_as_json(spark, inbox.pattern, scratch_path(spark, "json"))
    )


def avro_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the files and return the input file, output file and record counts per group."""
    return compact_files(
        spark, _Inbox(spark, data_dir).pattern, scratch_path(spark, "compacted")
    )


def avro_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salvage corrupt files and report recovered blocks, recovered records and lost bytes per file."""
    inbox = _Inbox(spark, data_dir)
    return inbox.with_table_paths(
        salvage_files(spark, inbox.pattern, scratch_path(spark, "saved"))
    )
