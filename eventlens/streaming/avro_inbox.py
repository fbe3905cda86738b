"""Merge Avro files with mixed schemas into one dataset as they land in a directory."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat,
    count,
    lit,
    regexp_extract,
    xxhash64,
)

from eventlens.avro_schema import Schema, resolve, spark_type
from eventlens.plans.avrofiles.conversion import scan_wide
from eventlens.schemas import LEFT_AND_RIGHT
from eventlens.sources.batch_tables import AppendTable
from eventlens.sources.listing import FILE_SCHEMA, list_files
from eventlens.sources.scratch import RollingStage, scratch_scope, stage
from eventlens.sources.storage import Storage, require_paths
from eventlens.sources.tables import empty_dataframe
from eventlens.streaming.base import StreamingJob, foreach_batch_idempotent

_FOLDER_SCHEMA = "folder string, n_files bigint, names_hash bigint"


class FolderWatcher:
    """Discovers files matching a glob pattern and emits each path to a stream exactly once.

    Spark's file source would silently skip empty and hidden files. Discovered paths are stored in
    the table at ``path``. A file must be fully written before its name matches the pattern.

    Each poll hashes the file names in every directory. Only directories whose hash has changed
    since the previous poll are compared with the table file by file.
    """

    def __init__(self, spark: SparkSession, pattern: str, path: str) -> None:
        require_paths(pattern=pattern, path=path)
        self._spark = spark
        self._pattern = pattern
        self._path = path
        self._announced = empty_dataframe(spark, _FOLDER_SCHEMA)
        self._remember = RollingStage("folders", lasting=True)
        Storage(spark).make_folder(path)

    def arrivals(self) -> DataFrame:
        """Return a stream of new files with ``file_path``, ``size_bytes`` and ``modified_ms``."""
        return self._spark.readStream.schema(FILE_SCHEMA).parquet(self._path)

    def poll(self) -> None:
        """Run a distributed file listing and append newly discovered files to the table."""
        with scratch_scope(self._spark):
            files = _with_folder(list_files(self._spark, self._pattern))
            names_hash = bit_xor(xxhash64("file_path")).alias("names_hash")
            folders = files.groupBy("folder").agg(
                count("*").alias("n_files"), names_hash
            )
            changed = stage(
                folders.join(self._announced, folders.columns, "left_anti"), "changed"
            )
            prefix_end = concat("folder", lit(chr(ord("/") + 1)))
            lower_bound, upper_bound = changed.agg(
                F.min("folder"), F.max(prefix_end)
            ).first()
            if lower_bound is not None:
                self._announce(files, changed, lower_bound, upper_bound)
                self._announced = self._remember(folders)

    def _announce(
        self, files: DataFrame, changed: DataFrame, lower_bound: str, upper_bound: str
    ) -> None:
        """Append unseen files. Pushing down the path bounds lets Parquet skip earlier days."""
        known = self._spark.read.schema(FILE_SCHEMA).parquet(self._path)
        known_in_range = _with_folder(
            known.filter(col("file_path").between(lower_bound, upper_bound))
        )
        listed, known_in_range = (
            df.join(changed, "folder", "left_semi") for df in (files, known_in_range)
        )
        new_files = listed.join(known_in_range, "file_path", "left_anti").select(
            known.columns
        )
        staged = stage(new_files.orderBy("file_path"), "arrived")
        if not staged.isEmpty():
            staged.write.mode("append").parquet(self._path)


class AvroMerger(StreamingJob):
    """Appends each incoming file's records using the wide schema and tracks rejected files."""

    def __init__(
        self, spark: SparkSession, path: str, wide_schema: Schema = LEFT_AND_RIGHT
    ) -> None:
        super().__init__(spark, path)
        self._wide = resolve(wide_schema)
        schema = f"file_path string, {spark_type(self._wide).toDDL()}"
        self._records = AppendTable(spark, f"{path}/records", schema)
        self._rejected = AppendTable(
            spark, f"{path}/rejected", "file_path string, reason string"
        )

    def start(self, rows: DataFrame) -> Self:
        """Start merging the files listed in a stream, such as ``FolderWatcher.arrivals()``."""
        return self._run(
            "records", foreach_batch_idempotent(rows, self._records, self._merge)
        )

    def read(self) -> DataFrame:
        """Return the wide records, each with its source file path."""
        return self._records.read()

    def rejected(self) -> DataFrame:
        """Return the files that produced no records, with the rejection reason."""
        return self._rejected.read()

    def _merge(self, files: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            records, rejected = scan_wide(files, self._wide)
            self._rejected.append(rejected, batch_id)
            self._records.append(records, batch_id)


def _with_folder(files: DataFrame) -> DataFrame:
    return files.withColumn("folder", regexp_extract("file_path", "(?s)(.*)/", 1))
