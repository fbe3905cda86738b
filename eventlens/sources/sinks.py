"""Write Avro, text and Parquet output directories, and read them back.

A write replaces previous Spark output at its path, and fails if the path holds anything else.
Nothing is deleted: the previous output is archived in a sibling ``_replaced`` directory.
"""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import col

from eventlens.avro_schema import Schema, resolve, to_json
from eventlens.sources.storage import Storage, require_paths

# The full class name works with and without the optional package that registers "avro".
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"

# Entries in a Spark output directory: part files, partition directories and committer metadata.
_OUTPUT_NAME_PATTERN = re.compile(r"part-.*|\w+=.*|_SUCCESS|_temporary|__magic.*")
_MARK_SUCCESS_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def avro_options(schema: Schema | None) -> dict[str, str]:
    """Return the Spark options for reading or writing Avro with an explicit schema."""
    return {} if schema is None else {"avroSchema": to_json(resolve(schema))}


def avro_reader(spark: SparkSession, schema: Schema | None = None) -> DataFrameReader:
    """Return a reader for valid Avro files of one record type. Use ``AvroFolder`` otherwise."""
    return spark.read.format(AVRO).options(**avro_options(schema))


def avro_writer(records: DataFrame, schema: Schema | None = None) -> DataFrameWriter:
    """Return an Avro writer. Without a schema, Spark derives one from the columns."""
    return records.write.format(AVRO).options(**avro_options(schema))


def read_avro(
    spark: SparkSession, path: str, schema: Schema | None = None
) -> DataFrame:
    """Read a directory written by ``write_avro``."""
    return avro_reader(spark, schema).load(path)


def write_avro(
    records: DataFrame, path: str, schema: Schema | None = None, *, shards: int = 0
) -> None:
    """Write records, which may have nested or array fields, to ``shards`` Avro files."""
    _replace(
        records.sparkSession,
        avro_writer(repartition_into_shards(records, shards), schema),
        path,
    )


def write_parquet(rows: DataFrame, path: str, *, folders: Sequence[str] = ()) -> None:
    """Write Parquet partitioned by the ``folders`` columns, with a ``_SUCCESS`` marker."""
    writer = (
        rows.write.format("parquet")
        .option(_MARK_SUCCESS_KEY, True)
        .partitionBy(*folders)
    )
    _replace(rows.sparkSession, writer, path)


def is_complete(storage: Storage, path: str) -> bool:
    """Return whether ``path`` has the ``_SUCCESS`` marker of a finished ``write_parquet``."""
    return storage.exists(f"{path}/_SUCCESS")


def write_text(
    lines: DataFrame, path: str, *, folders: Sequence[str] = (), shards: int = 0
) -> None:
    """Write a single string column as UTF-8 lines, partitioned by the ``folders`` columns."""
    writer = (
        repartition_into_shards(lines, shards)
        .write.format("text")
        .partitionBy(*folders)
    )
    _replace(lines.sparkSession, writer, path)


def force_evaluation(rows: DataFrame) -> None:
    """Evaluate all rows for their side effects and discard the results."""
    rows.write.format("noop").mode("append").save()


def repartition_into_shards(rows: DataFrame, shards: int) -> DataFrame:
    """Repartition evenly for ``shards`` output files; 0 keeps the partitions and avoids a shuffle.

    Empty shards produce no file.
    """
    validate_shard_count(shards)
    return rows.repartition(shards) if shards else rows


def validate_shard_count(shards: int) -> None:
    """Raise ``ValueError`` if the shard count is negative."""
    if shards < 0:
        raise ValueError(f"the shard count must not be negative, got {shards}")


def rebalance_by_folder(rows: DataFrame, *folders: str) -> DataFrame:
    """Rebalance rows so that few tasks write each output partition, while splitting skewed ones."""
    return rows.hint("rebalance", *map(col, folders))


def _replace(spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
    """Write to ``path``, leaving any previous output in place until the new one is complete."""
    require_paths(path=path)
    storage = Storage(spark)
    names = storage.names(path)
    if not names:
        writer.mode("append").save(path)
        return
    if "_SUCCESS" not in names and not all(map(_OUTPUT_NAME_PATTERN.fullmatch, names)):
        raise FileExistsError(f"{path} holds something other than an earlier output")
    staging_path = (
        f"{storage.qualify(path).rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    writer.save(staging_path)
    storage.set_aside(path)
    storage.rename(staging_path, storage.qualify(path))
    spark.catalog.refreshByPath(path)
