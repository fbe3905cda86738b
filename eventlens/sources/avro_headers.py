"""Inspect the headers and block framing of listed Avro files in Spark tasks."""

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
)

from eventlens.avro_evolution import SchemaMismatch
from eventlens.avro_schema import (
    Schema,
    is_recursive,
    kind,
    walk_schema,
    resolve,
    to_json,
    type_name,
)
from eventlens.operators.keyed import aggregate_by
from eventlens.sources.avro_container import CorruptFileError, open_container
from eventlens.sources.avro_layout import Layout, needs_layout
from eventlens.sources.listing import FILE_SCHEMA
from eventlens.sources.tasks import Row, map_partitions, estimate_task_count

# Maps a file's writer schema to its reader schema, or to None to skip the file. Raises
# ``SchemaMismatch`` to reject the file.
ReaderSchemaSelector = Callable[[Schema], Schema | None]

SPLIT_BYTES = 64 * 2**20

_METADATA_SCHEMA = (
    "record_name string, fields array<struct<name:string,type:string>>, codec string, "
    "schema_json string, mismatch string, needs_copy boolean, lengths string, damage string"
)
_SIZED_KINDS = {"string", "bytes", "fixed"}
# Up to this size, validating a file's value lengths is cheaper than reopening it for another scan.
_SMALL_FILE_BYTES = 2**17
# File names that Spark ignores as hidden or still being written, or that Hadoop cannot open.
_UNSUPPORTED_PATH_PATTERN = re.compile(r"/[._][^/]*\Z|\._COPYING_\Z|/[^/]*:[^/]*\Z")


def inspect_files(
    files: DataFrame, choose_reader: ReaderSchemaSelector, split_bytes: int
) -> DataFrame:
    """Return one row per file with its header metadata and any framing error in ``damage``.

    Files selected for reading get a normalized ``schema_json`` without defaults, and the
    ``n_records`` their blocks declare. ``lengths`` is the validation status of the value lengths:
    ``none``, ``checked`` or ``unchecked``. ``needs_copy`` flags the rare files that Spark cannot
    read directly: those with an unsupported name, a recursive or non-record schema, or an empty
    block, at which Avro would stop reading.
    """
    ranges, has_split_files = _plan_ranges(files, split_bytes)
    schema = f"{FILE_SCHEMA}, {_METADATA_SCHEMA}, n_records bigint"
    reports = map_partitions(
        ranges, partial(_inspect_ranges, choose_reader, _SMALL_FILE_BYTES), schema
    )
    if not has_split_files:
        return reports
    keys = reports.columns[:3]
    metadata_names = reports.columns[3:-1]
    n_records = F.sum("n_records").alias("n_records")
    return aggregate_by(
        reports, keys, *(F.max(name).alias(name) for name in metadata_names), n_records
    )


def split_into_byte_ranges(files: DataFrame, split_bytes: int) -> DataFrame:
    """Split a staged file listing into ``[start, end)`` byte ranges, partitioned across tasks."""
    return _plan_ranges(files, split_bytes)[0]


def parse_header_schema(schema_text: bytes) -> Schema:
    """Parse and resolve the writer schema from a file header."""
    try:
        return resolve(json.loads(schema_text))
    except (RecursionError, ValueError) as error:
        raise CorruptFileError(f"unreadable schema: {error}") from error


def _plan_ranges(files: DataFrame, split_bytes: int) -> tuple[DataFrame, bool]:
    last_byte = greatest(col("size_bytes") - 1, lit(0))
    start_offsets = sequence(lit(0), last_byte, lit(split_bytes))
    ranges = files.withColumn("start", explode(start_offsets)).withColumn(
        "end", least(col("start") + split_bytes, "size_bytes")
    )
    n_bytes = coalesce(F.sum(col("end") - col("start")), lit(0))
    *totals, max_start = ranges.agg(count("*"), n_bytes, F.max("start")).first()
    return ranges.repartition(estimate_task_count(files.sparkSession, *totals)), bool(
        max_start
    )


def _inspect_ranges(
    choose_reader: ReaderSchemaSelector, small_file_bytes: int, ranges: Iterator[Row]
) -> Iterator[Row]:
    describe_schema = lru_cache(partial(_describe_schema, choose_reader))
    for report in ranges:
        try:
            with open_container(report["file_path"]) as reader:
                metadata, layout = describe_schema(reader.schema_text)
                report.update(metadata, codec=reader.codec, n_records=0)
                report["needs_copy"] |= bool(
                    _UNSUPPORTED_PATH_PATTERN.search(report["file_path"])
                )
                if report["lengths"] == "unchecked" and reader.size <= small_file_bytes:
                    report["lengths"] = "checked"
                should_read = "schema_json" in report
                for block in (
                    reader.blocks(report["start"], report["end"]) if should_read else ()
                ):
                    report["n_records"] += block.n_records
                    report["needs_copy"] |= not block.n_records
                    if report["lengths"] == "checked":
                        layout.check(reader.content(block), block.n_records)
        except CorruptFileError as error:
            report["damage"] = str(error)
        except RecursionError:
            report["damage"] = "unreadable schema: it is nested too deeply"
        yield report


def _describe_schema(
    choose_reader: ReaderSchemaSelector, schema_text: bytes
) -> tuple[Row, Layout]:
    schema = parse_header_schema(schema_text)
    fields = schema["fields"] if kind(schema) == "record" else []
    has_lengths = _SIZED_KINDS & set(map(kind, walk_schema(schema)))
    metadata = {
        "record_name": type_name(schema),
        "fields": [
            {"name": field["name"], "type": kind(field["type"])} for field in fields
        ],
        "needs_copy": kind(schema) != "record" or is_recursive(schema),
        "lengths": (
            "checked"
            if needs_layout(schema)
            else "unchecked" if has_lengths else "none"
        ),
    }
    try:
        if choose_reader(schema):
            metadata["schema_json"] = to_json(schema, defaults=False)
    except SchemaMismatch as error:
        metadata["mismatch"] = str(error)
    return metadata, Layout(schema)
