"""Decode Avro files in place with Spark and identify the files that fail to decode.

A file is valid if it yields as many valid records as its blocks declare. The counts are compared in
Spark, so the only per-file data collected to the driver is the path needed for a scan.

Avro trusts every length prefix it reads, so one corrupt byte could cause an out-of-memory error.
Files whose lengths have not been validated yet are therefore first read with an empty reader
schema, which makes Avro skip every value without allocating memory for it.
"""

import json
import logging
import re
import threading
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from hashlib import md5, sha256
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from eventlens.avro_evolution import spark_form
from eventlens.avro_schema import Schema, is_recursive, resolve, spark_type, to_json
from eventlens.functions.avro_values import has_invalid_utf8
from eventlens.functions.paths import decode_file_path
from eventlens.operators.keyed import union_all
from eventlens.session import run_concurrently, settings, get_conf_bytes
from eventlens.sources.avro_container import SYNC_BYTES, open_container, write_container
from eventlens.sources.avro_headers import (
    ReaderSchemaSelector,
    split_into_byte_ranges,
    parse_header_schema,
)
from eventlens.sources.avro_layout import Layout
from eventlens.sources.avro_readers import ReadPlan, merge_read_plans, to_storage_schema
from eventlens.sources.scratch import scratch_path, stage
from eventlens.sources.sinks import AVRO, avro_reader
from eventlens.sources.tables import empty_dataframe
from eventlens.sources.tasks import Row, map_partitions

# Maps a value and its schema to the output columns, which must be consistent across schemas.
Projector = Callable[[Column, Schema], list[Column]]

_EMPTY_RECORD_SCHEMA = {"type": "record", "name": "eventlens.Skipped", "fields": []}
_NO_GLOB_OPTIONS = {"__globPaths__": "false"}
_SPLIT_SIZE = "spark.sql.files.maxPartitionBytes"
_OPEN_COST = "spark.sql.files.openCostInBytes"
_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Opening a file on an object store takes roughly as long as decoding this many bytes.
_OPEN_COST_BYTES = 2**20
_PART_SCHEMA = "file_path string, version string, lengths string, read_path string, n_records bigint"
_SCAN_ERRORS = Py4JJavaError, PySparkException, RecursionError
# Errors caused by a file, as opposed to infrastructure failures like a lost executor or full disk.
_FILE_ERROR_PATTERN = re.compile(
    "FAILED_READ_FILE|SchemaParseException|IncompatibleSchemaException|StreamConstraintsException|"
    "StackOverflowError|RecursionError"
)

_logger = logging.getLogger(__name__)
_setting_lock = threading.Lock()


class ScanSource(NamedTuple):
    """A path for Spark to scan, the hash of its writer schema, and whether it is a copy."""

    version: str
    is_copy: bool
    path: str


class _SchemaVersion(NamedTuple):
    text: str
    n_records: int
    weight: int
    needs_copy: bool
    is_risky: bool


class Decoder:
    """Decodes the files from ``inspect_files`` that have a schema and no known corruption."""

    def __init__(self, files: DataFrame, split_bytes: int) -> None:
        self._spark = files.sparkSession
        files = files.withColumn("version", F.md5("schema_json"))
        non_empty = files.filter(col("n_records") > 0)
        self._copies = None
        in_place = non_empty.filter(~col("needs_copy")).withColumn(
            "read_path", col("file_path")
        )
        self._parts = in_place.select(StructType.fromDDL(_PART_SCHEMA).names)
        queries = partial(_collect_schema_versions, files), partial(
            _sources, self._parts
        )
        versions, self._sources = run_concurrently(self._spark, queries)

        self.schema_texts = {md5(v.text.encode()).hexdigest(): v.text for v in versions}
        self._n_records = sum(version.n_records for version in versions)
        self._weight = sum(version.weight for version in versions)
        self._is_risky = any(version.is_risky for version in versions)
        if any(version.needs_copy for version in versions):
            self._copies = _write_readable_copies(
                split_into_byte_ranges(non_empty.filter("needs_copy"), split_bytes)
            )
            self._parts = self._parts.union(self._copies)
            self._sources = sorted(self._sources + _sources(self._copies))

    def decode(
        self, choose_reader: ReaderSchemaSelector, present: Projector | None
    ) -> tuple[DataFrame, DataFrame]:
        """Decode every file once and return the staged rows and each failed file's ``file_path``.

        Each row has its ``file_path`` and the columns projected by ``present``. The rows may
        include records from failed files.
        """

        def stage_valid_rows(sources: list[ScanSource], tolerant: bool) -> DataFrame:
            read = partial(
                self._good_rows, sources=sources, present=present, tolerant=tolerant
            )
            reads = (
                partial(read, plan) for plan in self._readings(sources, choose_reader)
            )
            rows = union_all(run_concurrently(self._spark, reads))
            return stage(rows if present else _count_rows_per_file(rows), "decoded")

        empty_df = empty_dataframe(self._spark, "file_path string, n_rows bigint")
        with self._splitting_alike():
            sources, failed_dfs = self._safe_sources(), []
            try:
                decoded_dfs = (
                    [stage_valid_rows(sources, tolerant=False)] if sources else []
                )
            except _SCAN_ERRORS as error:
                _raise_unless_file_error(error)
                decoded_dfs = _read_skipping_corrupt_files(
                    partial(stage_valid_rows, tolerant=True), sources
                )
                failed_dfs = self._with_surplus_bytes()
        rows = union_all(decoded_dfs or [empty_df])
        if rows.agg(F.sum("n_rows")).first()[0] != self._n_records:
            failed_dfs.append(self._incomplete(self._parts, rows))
        failed_files = (
            stage(union_all(failed_dfs).distinct(), "undecodable")
            if failed_dfs
            else empty_df
        )
        return rows.drop("n_rows"), failed_files.select("file_path")

    def scan(self, files: DataFrame, schema: Schema) -> DataFrame:
        """Read the given valid files with ``schema`` into ``file_path`` and ``row`` columns."""
        sources = _sources(self._parts.join(files, "file_path", "left_semi"))
        with self._splitting_alike():
            return self._scan(sources, schema, tolerant=False)

    @contextmanager
    def _splitting_alike(self) -> Iterator[None]:
        """Pin each file's split boundaries, regardless of which other files a scan includes.

        File listing and reading are spread evenly across cores; by default Spark would run one
        listing task per path. These settings are session-wide, so a lock serializes threads.
        """
        spark = self._spark
        cores = self._spark.sparkContext.defaultParallelism
        with _setting_lock:
            split_bytes = min(
                self._weight // cores + _OPEN_COST_BYTES,
                get_conf_bytes(spark, _SPLIT_SIZE),
            )
            split_conf = {
                _SPLIT_SIZE: str(split_bytes),
                _OPEN_COST: str(_OPEN_COST_BYTES),
            }
            with settings(
                spark,
                split_conf
                | {_MIN_PARTITIONS_KEY: "1", _LISTING_PARALLELISM_KEY: str(cores)},
            ):
                yield

    def _safe_sources(self) -> list[ScanSource]:
        """Return the sources, excluding files in which Avro cannot skip every declared record."""
        if not self._is_risky:
            return self._sources
        unchecked_parts = self._parts.filter(col("lengths") == "unchecked")
        skipped_rows = self._scan(
            _sources(unchecked_parts), _EMPTY_RECORD_SCHEMA, tolerant=True
        )
        unsafe_files = self._incomplete(
            unchecked_parts, skipped_rows.withColumn("n_rows", lit(1))
        )
        return _sources(self._parts.join(unsafe_files, "file_path", "left_anti"))

    def _readings(
        self, sources: list[ScanSource], choose_reader: ReaderSchemaSelector
    ) -> list[ReadPlan]:
        def build_plan(version: str) -> ReadPlan:
            writer_schema = resolve(
                json.loads(self.schema_texts[version]), logical_types=False
            )
            return ReadPlan.of(version, writer_schema, choose_reader(writer_schema))

        return merge_read_plans(
            list(map(build_plan, sorted({source.version for source in sources})))
        )

    def _good_rows(
        self,
        plan: ReadPlan,
        sources: list[ScanSource],
        present: Projector | None,
        tolerant: bool,
    ) -> DataFrame:
        versions, row = set(plan.versions), col("row")
        rows = self._scan(
            [s for s in sources if s.version in versions], plan.schema, tolerant
        )
        valid_rows = rows.filter(~has_invalid_utf8(row, plan.schema).eqNullSafe(True))
        projected_columns = present(plan.value(row), plan.wanted) if present else []
        return valid_rows.select(
            "file_path", lit(1).alias("n_rows"), *projected_columns
        )

    def _scan(
        self, sources: list[ScanSource], schema: Schema, tolerant: bool
    ) -> DataFrame:
        def scan_sources(is_copy: bool) -> DataFrame:
            paths = [source.path for source in sources if source.is_copy == is_copy]
            return _scan_paths(self._spark, paths, schema, tolerant)

        rows = scan_sources(is_copy=False).select(
            col("read_path").alias("file_path"), "row"
        )
        if not any(source.is_copy for source in sources):
            return rows
        return rows.union(
            scan_sources(is_copy=True)
            .join(self._copies, "read_path")
            .select(rows.columns)
        )

    @staticmethod
    def _incomplete(parts: DataFrame, rows: DataFrame) -> DataFrame:
        """Return the files that yielded fewer rows than they declare; none can yield more."""
        negated_counts = parts.select("file_path", (-col("n_records")).alias("n_rows"))
        count_diffs = _count_rows_per_file(
            negated_counts.union(rows.select(negated_counts.columns))
        )
        return count_diffs.filter(col("n_rows") != 0).select("file_path")

    def _with_surplus_bytes(self) -> list[DataFrame]:
        """Find files where the last block of a split has trailing bytes after its records.

        Avro only detects this when reading the next record, so row counts do not reveal it. Each
        split's last block is therefore re-read from a probe file that contains it twice.
        """
        spark = self._spark
        unchecked_parts = self._parts.filter(col("lengths") != "checked")
        paths = [source.path for source in _sources(unchecked_parts)]
        splits = (
            _scan_paths(spark, paths, _EMPTY_RECORD_SCHEMA, tolerant=True)
            .drop("row")
            .distinct()
        )
        probes = _write_last_block_probes(splits.join(unchecked_parts, "read_path"))
        (max_size,) = probes.agg(F.max("size")).first()
        if not max_size:
            return []
        with settings(spark, dict.fromkeys([_SPLIT_SIZE, _OPEN_COST], str(max_size))):
            paths = [source.path for source in _sources(probes)]
            rows = _scan_paths(spark, paths, _EMPTY_RECORD_SCHEMA, tolerant=True).join(
                probes, "read_path"
            )
            return [
                stage(
                    self._incomplete(probes, rows.withColumn("n_rows", lit(1))),
                    "surplus",
                )
            ]


def count_records(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return the record and file counts for a folder of valid Avro files with record schemas."""
    records = avro_reader(spark, spark_form(_EMPTY_RECORD_SCHEMA)).load(folder)
    return records.count(), len(records.inputFiles())


def _read_skipping_corrupt_files(
    read_sources: Callable[[list[ScanSource]], DataFrame], sources: list[ScanSource]
) -> list[DataFrame]:
    """Read the sources, bisecting on failure to isolate and skip unreadable files."""
    try:
        return [read_sources(sources)]
    except _SCAN_ERRORS as error:
        _raise_unless_file_error(error)
    if len(sources) == 1:
        _logger.warning("Spark cannot read %s", sources[0].path)
        return []
    halves = sources[: len(sources) // 2], sources[len(sources) // 2 :]
    return [
        rows
        for half in halves
        for rows in _read_skipping_corrupt_files(read_sources, half)
    ]


def _raise_unless_file_error(error: Exception) -> None:
    if not _FILE_ERROR_PATTERN.search(f"{type(error).__name__} {error}"):
        raise error


def _collect_schema_versions(files: DataFrame) -> list[_SchemaVersion]:
    totals = files.groupBy("schema_json").agg(
        F.sum("n_records"),
        F.sum(col("size_bytes") + _OPEN_COST_BYTES),
        F.max("needs_copy"),
        F.max(col("lengths") == "unchecked"),
    )
    return [_SchemaVersion(*row) for row in totals.collect()]


def _sources(parts: DataFrame) -> list[ScanSource]:
    is_copy = (col("read_path") != col("file_path")).alias("is_copy")
    return sorted(
        ScanSource(*row)
        for row in parts.select("version", is_copy, "read_path").collect()
    )


def _count_rows_per_file(rows: DataFrame) -> DataFrame:
    return rows.groupBy("file_path").agg(F.sum("n_rows").alias("n_rows"))


def _write_readable_copies(ranges: DataFrame) -> DataFrame:
    """Copy byte ranges of files Spark cannot read directly, applying ``to_storage_schema``."""
    folder = scratch_path(ranges.sparkSession, "avro-copies")

    def copy_ranges(rows: Iterator[Row]) -> Iterator[Row]:
        for row in rows:
            path = _build_part_path(row, folder)
            with open_container(row["file_path"]) as reader:
                schema = parse_header_schema(reader.schema_text)
                storage_schema_text = to_json(
                    to_storage_schema(schema), defaults=False
                ).encode()
                blocks = [
                    b for b in reader.blocks(row["start"], row["end"]) if b.n_records
                ]
                if is_recursive(schema):
                    flatten = Layout(schema).flattened
                    flattened_runs = (
                        (b.n_records, flatten(reader.content(b), b.n_records))
                        for b in blocks
                    )
                    write_container(path, storage_schema_text, flattened_runs)
                else:
                    reader.excerpt(blocks, path, storage_schema_text)
            yield row | {
                "read_path": path,
                "n_records": sum(b.n_records for b in blocks),
            }

    return stage(
        map_partitions(ranges, copy_ranges, _PART_SCHEMA).filter(col("n_records") > 0),
        "copies",
    )


def _write_last_block_probes(splits: DataFrame) -> DataFrame:
    folder = scratch_path(splits.sparkSession, "avro-probes")

    def write_probes(rows: Iterator[Row]) -> Iterator[Row]:
        for row in rows:
            path = _build_part_path(row, folder)
            with open_container(row["read_path"]) as reader:
                (last_block,) = deque(
                    reader.blocks(row["start"] + SYNC_BYTES, row["end"] + SYNC_BYTES), 1
                )
                size = reader.excerpt([last_block, last_block], path)
            yield row | {
                "read_path": path,
                "n_records": 2 * last_block.n_records,
                "size": size,
            }

    repartitioned = splits.repartition(
        splits.sparkSession.sparkContext.defaultParallelism
    )
    return stage(
        map_partitions(repartitioned, write_probes, f"{_PART_SCHEMA}, size bigint"),
        "probes",
    )


def _build_part_path(row: Row, folder: str) -> str:
    return f"{folder}/{sha256(str(row).encode()).hexdigest()}.avro"


def _scan_paths(
    spark: SparkSession, paths: Sequence[str], record: Schema, tolerant: bool
) -> DataFrame:
    """Read each record as a ``row``, with its ``read_path`` and its split's ``start`` and ``end``.

    If ``tolerant``, reading a split stops at the first error instead of failing the job. Logical
    types are not applied.
    """
    reader_schema = spark_form(record)
    spark_schema = spark_type(reader_schema)
    row = struct(*spark_schema.names).alias("row")
    if not paths:
        placeholders = (
            lit("").alias("read_path"),
            lit(0).alias("start"),
            lit(0).alias("end"),
        )
        return empty_dataframe(spark, spark_schema).select(row, *placeholders)
    reader = spark.read.format(AVRO).schema(spark_schema)
    reader.options(
        avroSchema=to_json(reader_schema),
        ignoreCorruptFiles=tolerant,
        **_NO_GLOB_OPTIONS,
    )
    records = reader.load(list(paths))
    metadata = records.metadataColumn("_metadata")
    return records.select(
        row,
        decode_file_path(metadata["file_path"]).alias("read_path"),
        metadata["file_block_start"].alias("start"),
        (metadata["file_block_start"] + metadata["file_block_length"]).alias("end"),
    )
