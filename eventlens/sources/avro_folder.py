"""Read Avro files with mixed schemas, some of which may be corrupt.

Spark tasks parse the headers and validate the framing. Spark's Avro reader then decodes each file
in place, validating it and producing its rows in a single pass. Every job decodes all fields, even
those it does not select, so all jobs agree on which files are corrupt.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import DataType, StructType

from eventlens.avro_evolution import as_record, check_readable
from eventlens.avro_schema import (
    Schema,
    SchemaError,
    branches,
    is_recursive,
    kind,
    named_types,
    resolve,
    spark_type,
    type_name,
)
from eventlens.functions.avro_values import union_members
from eventlens.operators.keyed import union_all
from eventlens.sources.avro_decoding import Decoder, Projector
from eventlens.sources.avro_headers import (
    SPLIT_BYTES,
    ReaderSchemaSelector,
    inspect_files,
)
from eventlens.sources.avro_readers import reduced
from eventlens.sources.scratch import stage
from eventlens.sources.tables import empty_dataframe

_UNDECODABLE_REASON = "the records cannot be decoded by the file's schema"


class Scan(NamedTuple):
    """A scan result: records with their ``file_path``, and rejected files with a ``reason``."""

    records: DataFrame
    rejected: DataFrame


class AvroFolder:
    """Listed Avro files, each read with the schema ``choose_reader`` picks for its writer schema.

    A file is corrupt, and yields no records at all, if it is empty, not Avro, truncated or partly
    unreadable. Validation results are materialized as staged tables. ``rows`` holds the
    ``file_path`` and the columns projected by ``present`` for each record of the valid files, and
    ``schemas`` holds their schemas as JSON.
    """

    def __init__(
        self,
        files: DataFrame,
        choose_reader: ReaderSchemaSelector = reduced,
        present: Projector | None = None,
        split_bytes: int = SPLIT_BYTES,
    ) -> None:
        headers = stage(inspect_files(files, choose_reader, split_bytes), "avro-files")
        files_to_decode = headers.filter(
            col("damage").isNull() & col("schema_json").isNotNull()
        )
        self._decoder = Decoder(files_to_decode, split_bytes)
        rows, failed_files = self._decoder.decode(choose_reader, present)
        file_status = headers.join(
            failed_files.withColumn("fault", lit(_UNDECODABLE_REASON)),
            "file_path",
            "left",
        )
        self._files = file_status.withColumn("damage", coalesce("damage", "fault"))
        self.rows = rows.join(failed_files, "file_path", "left_anti")
        self.schemas = sorted(self._decoder.schema_texts.values())

    @property
    def catalog(self) -> DataFrame:
        """One row per file: ``damage`` if corrupt, otherwise header metadata and record count."""
        metadata_names = ("record_name", "fields", "codec", "schema_json", "n_records")
        metadata_if_valid = (
            when(col("damage").isNull(), col(name)).alias(name)
            for name in metadata_names
        )
        return self._files.select(
            "file_path", "size_bytes", "modified_ms", "damage", *metadata_if_valid
        )

    @property
    def rejected(self) -> DataFrame:
        """The ``file_path`` and ``reason`` for each corrupt or schema-incompatible file."""
        reason = coalesce("damage", "mismatch").alias("reason")
        return self._files.select("file_path", reason).dropna()

    def files_of(self, schemas: Sequence[str]) -> DataFrame:
        """Return the ``catalog`` rows of valid files whose schema is in ``schemas``."""
        return self.catalog.filter(col("schema_json").isin(*schemas))

    def values(self, schemas: Sequence[str], schema: Schema) -> DataFrame:
        """Re-read ``files_of(schemas)`` with ``schema`` into ``file_path`` and ``value``."""
        record_schema = as_record(resolve(schema, logical_types=False))
        value = col("row" if kind(schema) == "record" else "row.value").alias("value")
        return self._decoder.scan(self.files_of(schemas), record_schema).select(
            "file_path", value
        )


def catalog_files(files: DataFrame) -> DataFrame:
    """Return ``AvroFolder.catalog`` for the files without retaining any records."""
    return AvroFolder(files).catalog


def scan_as_written(files: DataFrame, present: Projector, output_ddl: str) -> Scan:
    """Read each file with its writer schema and project it to ``output_ddl`` using ``present``.

    Values of a recursive schema are passed in the form defined by ``flatten_schema``.
    """
    return _scan(files, lambda schema: schema, present, DataType.fromDDL(output_ddl))


def scan_avro(files: DataFrame, schema: Schema) -> Scan:
    """Read the files of one record type against a declared schema; see ``scan_avro_mixed``."""
    records, rejected = scan_avro_mixed(files, {"record": schema})
    return Scan(records.select("file_path", "record.*"), rejected)


def scan_avro_mixed(files: DataFrame, variants: Mapping[str, Schema]) -> Scan:
    """Read files of several record types as one DataFrame.

    Each row has its ``record_type`` and one struct column per entry of ``variants``. Files of
    other types are skipped. An entire file is rejected if it is corrupt or if its writer schema
    is incompatible with the declared schema. Extra fields are validated and dropped.
    """
    declared = {
        name: resolve(schema, logical_types=False) for name, schema in variants.items()
    }
    if any(map(is_recursive, declared.values())):
        raise SchemaError("no column can hold a declared type that contains itself")
    output_schema = StructType().add("record_type", "string")
    for column, schema in declared.items():
        output_schema.add(column, spark_type(schema))
    choose_reader = partial(_choose_declared_schema, list(declared.values()))
    records, rejected = _scan(
        files, choose_reader, partial(_project_by_record_type, declared), output_schema
    )
    return Scan(records.dropna(subset="record_type"), rejected)


def _scan(
    files: DataFrame,
    choose_reader: ReaderSchemaSelector,
    present: Projector,
    output_schema: StructType,
) -> Scan:
    folder = AvroFolder(files, choose_reader, present)
    empty_df = empty_dataframe(
        files.sparkSession, StructType([files.schema["file_path"], *output_schema])
    )
    return Scan(union_all([empty_df, folder.rows]), folder.rejected)


def _choose_declared_schema(declared: list[Schema], written: Schema) -> Schema | None:
    declared_by_name = {type_name(schema): schema for schema in declared}
    matching_branches = [
        branch for branch in branches(written) if type_name(branch) in declared_by_name
    ]
    for branch in matching_branches:
        check_readable(branch, declared_by_name[type_name(branch)])
    return reduced(written, named_types(declared)) if matching_branches else None


def _project_by_record_type(
    declared: Mapping[str, Schema], value: Column, schema: Schema
) -> list[Column]:
    members = {
        type_name(branch): member
        for branch, member in union_members(value, branches(schema))
    }
    matched_types = {
        name: type_name(variant)
        for name, variant in declared.items()
        if type_name(variant) in members
    }
    record_type = coalesce(
        *(when(members[t].isNotNull(), t) for t in matched_types.values())
    )
    return [
        record_type.alias("record_type"),
        *(members[matched_types[name]].alias(name) for name in matched_types),
    ]
