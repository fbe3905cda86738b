"""Jobs that convert the Avro files matching a pattern into a single dataset.

Each job overwrites two folders under its output path: ``records``, and the ``rejected`` table,
which lists each skipped file and the reason.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from eventlens.avro_schema import Schema, resolve, type_name
from eventlens.functions.avro_json import to_avro_json
from eventlens.operators.keyed import sum_by_record
from eventlens.operators.variants import variants_of, widen_variants
from eventlens.schemas import LEFT, LEFT_AND_RIGHT, field_names, record_schema
from eventlens.session import run_concurrently
from eventlens.sources.avro_folder import (
    Scan,
    scan_as_written,
    scan_avro,
    scan_avro_mixed,
)
from eventlens.sources.listing import list_files
from eventlens.sources.sinks import (
    validate_shard_count,
    read_avro,
    write_avro,
    write_parquet,
    write_text,
)
from eventlens.sources.storage import require_paths

_TEXT_SCHEMA = "record_name string, json_text string, indented string"


def scan_wide(files_df: DataFrame, wide: Schema = LEFT_AND_RIGHT) -> Scan:
    """Read files whose record types are nested in the ``wide`` schema as wide records."""
    wide = resolve(wide)
    mixed_df, rejected_df = scan_avro_mixed(files_df, variants_of(wide))
    return Scan(widen_variants(mixed_df, wide), rejected_df)


def merge_files(
    spark: SparkSession,
    input_pattern: str,
    output_path: str,
    shards: int = 0,
    wide: Schema = LEFT_AND_RIGHT,
) -> DataFrame:
    """Merge files of several record types into wide records, write them as Avro and return them."""
    require_paths(input_pattern=input_pattern, output_path=output_path)
    validate_shard_count(shards)
    records_df, rejected_df = scan_wide(list_files(spark, input_pattern), wide)
    merged_df = records_df.drop("file_path")
    path = _publish(
        output_path,
        lambda dest: write_avro(merged_df, dest, wide, shards=shards),
        rejected_df,
    )
    return read_avro(spark, path, wide)


def sum_equal_records(
    spark: SparkSession, input_pattern: str, output_path: str, schema: Schema = LEFT
) -> DataFrame:
    """Group identical records of integers and write each group's 64-bit field sums as Avro."""
    require_paths(input_pattern=input_pattern, output_path=output_path)
    fields = field_names(schema)
    records_df, rejected_df = scan_avro(list_files(spark, input_pattern), schema)
    sums_df = sum_by_record(
        records_df.select(fields), {name: name for name in fields}
    ).select(fields)
    sum_schema = record_schema(
        f"{resolve(schema)['name']}Sum", **dict.fromkeys(fields, "long")
    )
    path = _publish(
        output_path, lambda dest: write_avro(sums_df, dest, sum_schema), rejected_df
    )
    return read_avro(spark, path, sum_schema)


def export_as_json(
    spark: SparkSession, input_pattern: str, output_path: str
) -> DataFrame:
    """Write records of any schema and depth as indented JSON and return them as compact JSON."""
    require_paths(input_pattern=input_pattern, output_path=output_path)
    json_df, rejected_df = scan_as_written(
        list_files(spark, input_pattern), _json_text_columns, _TEXT_SCHEMA
    )
    _publish(
        output_path,
        lambda dest: write_text(json_df.select("indented"), dest),
        rejected_df,
    )
    return json_df.drop("indented")


def _json_text_columns(value: Column, schema: Schema) -> list[Column]:
    return [
        lit(type_name(schema)).alias("record_name"),
        to_avro_json(value, schema).alias("json_text"),
        to_avro_json(value, schema, indented=True).alias("indented"),
    ]


def _publish(
    output_path: str, write_records: Callable[[str], None], rejected_df: DataFrame
) -> str:
    path = f"{output_path}/records"
    writes = [
        lambda: write_records(path),
        lambda: write_parquet(rejected_df, f"{output_path}/rejected"),
    ]
    run_concurrently(rejected_df.sparkSession, writes)
    return path
