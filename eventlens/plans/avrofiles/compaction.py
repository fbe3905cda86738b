"""Compaction of many small Avro files into a few large ones."""

import hashlib
import json
import uuid
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, count, transform

from eventlens.avro_evolution import as_record, spark_form
from eventlens.avro_merging import group_compatible_schemas, merge_schemas
from eventlens.avro_schema import Schema, is_recursive, kind, resolve, to_json
from eventlens.session import run_concurrently
from eventlens.sources.avro_container import open_container, write_container
from eventlens.sources.avro_decoding import count_records
from eventlens.sources.avro_folder import AvroFolder, catalog_files
from eventlens.sources.avro_headers import (
    SPLIT_BYTES,
    split_into_byte_ranges,
    parse_header_schema,
)
from eventlens.sources.avro_layout import Layout
from eventlens.sources.listing import list_files
from eventlens.sources.scratch import scratch_path
from eventlens.sources.sinks import force_evaluation, write_avro, write_parquet
from eventlens.sources.storage import Storage, require_paths
from eventlens.sources.tables import from_rows
from eventlens.sources.tasks import Row, map_partitions

FILE_BYTES = 256 * 2**20

_RESULT_SCHEMA = "record_name string, signature string, n_files_in bigint, n_records bigint, n_files_out bigint"


class RecordCountMismatchError(RuntimeError):
    """Raised when the compacted files and their source files have different record counts."""


@dataclass
class _Target:
    """An output schema and the totals for each input schema version assigned to it."""

    schema: Schema
    versions: list[Row]

    def total(self, name: str) -> int:
        return sum(version[name] for version in self.versions)


def compact_files(
    spark: SparkSession,
    input_pattern: str,
    output_path: str,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Compact the valid files into a new folder and return file and record counts per group.

    Files are grouped by record name and by ``signature``, the names and kinds of their top-level
    fields. Each group gets a folder. Its schemas are merged into as few as possible by adding union
    branches and enum symbols, and each merged schema gets a subfolder. The output is published
    only after all record counts are validated, and the source files are not modified. Corrupt
    files are listed in the output's ``_rejected`` table.
    """
    require_paths(input_pattern=input_pattern, output_path=output_path)
    storage = Storage(spark)
    if storage.exists(output_path):
        raise FileExistsError(
            f"{output_path} exists; compaction writes to a new folder"
        )
    staging_path = f"{storage.qualify(output_path)}.unpublished-{uuid.uuid4().hex}"

    folder = AvroFolder(list_files(spark, input_pattern))
    write_parquet(folder.rejected, f"{staging_path}/_rejected")
    rewrite = partial(_rewrite, folder, staging_path, file_bytes)
    results = run_concurrently(
        spark, (partial(rewrite, t) for t in _plan_targets(folder.catalog))
    )
    storage.rename(staging_path, output_path)

    count_columns = ("n_files_in", "n_records", "n_files_out")
    groups = from_rows(spark, results, _RESULT_SCHEMA).groupBy(
        "record_name", "signature"
    )
    return groups.agg(*(F.sum(name).alias(name) for name in count_columns))


def _plan_targets(catalog_df: DataFrame) -> list[_Target]:
    field_signatures = transform(
        "fields", lambda field: concat_ws(":", field["name"], field["type"])
    )
    versions_df = (
        catalog_df.filter(col("damage").isNull())
        .groupBy(
            "schema_json",
            "record_name",
            array_join(field_signatures, ",").alias("signature"),
        )
        .agg(
            count("*").alias("n_files_in"),
            F.sum("n_records").alias("n_records"),
            F.sum("size_bytes").alias("size_bytes"),
        )
    )
    groups = defaultdict(list)
    for version in sorted(versions_df.collect()):
        groups[version.record_name, version.signature].append(version.asDict())
    return [
        target for group in groups.values() for target in _merge_schema_versions(group)
    ]


def _merge_schema_versions(versions: list[Row]) -> list[_Target]:
    """Merge compatible schema versions into compaction targets.

    The version with the most records keeps its encoding. Versions without records are compatible
    with any target, so they are assigned to the first.
    """
    versions = sorted(versions, key=lambda version: -version["n_records"])
    n_to_merge = max(sum(version["n_records"] > 0 for version in versions), 1)
    schemas = [
        resolve(json.loads(version["schema_json"])) for version in versions[:n_to_merge]
    ]
    targets = [
        _Target(
            merge_schemas([schemas[i] for i in group]), [versions[i] for i in group]
        )
        for group in group_compatible_schemas(schemas)
    ]
    targets[0].versions += versions[n_to_merge:]
    return targets


def _rewrite(
    folder: AvroFolder, output_path: str, file_bytes: int, target: _Target
) -> Row:
    base_version = target.versions[0]
    schemas = [version["schema_json"] for version in target.versions]
    group_name = f"{base_version['record_name']}-{_digest(base_version['signature'])}"
    path = f"{output_path}/{group_name}/schema-{_digest(base_version['schema_json'])}"
    write = _copy_records if is_recursive(target.schema) else _reencode_files
    n_files = 1 + target.total("size_bytes") // file_bytes
    n_records, n_files_out = write(folder, schemas, target.schema, path, n_files)
    if n_records != target.total("n_records"):
        raise RecordCountMismatchError(
            f"{group_name}: wrote {n_records} of {target.total('n_records')} records"
        )
    file_counts = {"n_files_in": target.total("n_files_in"), "n_files_out": n_files_out}
    return base_version | file_counts | {"n_records": n_records}


def _reencode_files(
    folder: AvroFolder, schemas: list[str], schema: Schema, path: str, n_files: int
) -> tuple[int, int]:
    """Re-encode the files matching ``schemas`` with Spark.

    Returns the record and file counts read back from the written files.
    """
    values_df = folder.values(schemas, schema)
    records_df = values_df.select("value.*" if kind(schema) == "record" else "value")
    spark = records_df.sparkSession
    writable_schema = spark_form(as_record(schema))
    write_path = (
        path if writable_schema == schema else scratch_path(spark, "avro-stand-ins")
    )
    write_avro(records_df.coalesce(n_files), write_path, writable_schema)
    if write_path != path:
        _copy_with_true_schema(spark, write_path, path, schema)
    return count_records(spark, write_path)


def _copy_records(
    folder: AvroFolder, schemas: list[str], schema: Schema, path: str, n_files: int
) -> tuple[int, int]:
    """Copy encoded records, remapping only union branch and enum symbol indices.

    Used instead of ``_reencode_files`` for recursive schemas, which Spark cannot write.
    """
    schema_text = to_json(schema).encode()

    def remap_blocks(ranges: Iterator[Row]) -> Iterator[tuple[int, bytes]]:
        get_layout = cache(
            lambda writer_schema: Layout(
                parse_header_schema(writer_schema), wider=schema
            )
        )
        for row in ranges:
            with open_container(row["file_path"]) as file:
                for block in file.blocks(row["start"], row["end"]):
                    if n := block.n_records:
                        yield n, get_layout(file.schema_text).renumbered(
                            file.content(block), n
                        )

    def write_partition(ranges: Iterator[Row]) -> Iterator[Row]:
        part_path = f"{path}/part-{TaskContext.get().partitionId():05d}.avro"
        write_container(part_path, schema_text, remap_blocks(ranges))
        yield {"file_path": part_path}

    ranges_df = split_into_byte_ranges(
        folder.files_of(schemas).select("file_path", "size_bytes"), SPLIT_BYTES
    )
    force_evaluation(
        map_partitions(
            ranges_df.repartition(n_files), write_partition, "file_path string"
        )
    )
    output_catalog_df = catalog_files(
        list_files(ranges_df.sparkSession, f"{path}/part-*")
    )
    return output_catalog_df.agg(F.sum("n_records"), count("*")).first()


def _copy_with_true_schema(
    spark: SparkSession, stand_ins: str, path: str, schema: Schema
) -> None:
    """Copy the files in ``stand_ins`` to ``path``, replacing the header schema with ``schema``.

    Spark cannot write every Avro schema, but it can write a substitute with the same encoding.
    """
    schema_text = to_json(schema).encode()

    def rewrite_headers(rows: Iterator[Row]) -> Iterator[Row]:
        for row in rows:
            with open_container(row["file_path"]) as file:
                file_name = row["file_path"].rpartition("/")[2]
                file.excerpt(
                    file.blocks(0, file.size), f"{path}/{file_name}", schema_text
                )
            yield row

    force_evaluation(
        map_partitions(
            list_files(spark, f"{stand_ins}/part-*"),
            rewrite_headers,
            "file_path string",
        )
    )


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]
