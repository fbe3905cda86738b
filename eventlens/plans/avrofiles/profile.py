"""Field-level data profiling for Avro files of any schema and nesting depth."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    flatten,
    inline,
    lit,
    map_values,
    octet_length,
    size,
    struct,
    transform,
    when,
)

from eventlens.avro_recursion import is_link, linked, node_types
from eventlens.avro_schema import (
    Schema,
    column_names,
    element,
    is_recursive,
    kind,
    walk_schema,
)
from eventlens.functions.avro_values import union_members
from eventlens.session import run_concurrently
from eventlens.sources.avro_folder import scan_as_written
from eventlens.sources.listing import list_files
from eventlens.sources.sinks import write_parquet
from eventlens.sources.storage import require_paths

_FIELD_KEYS = ["record_name", "field_name", "value_type"]
_OBSERVATIONS_TYPE = (
    "array<struct<record_name string, field_name string, value_type string, depth bigint, "
    "content binary, amount bigint>>"
)
_UNCOUNTED_TYPES = ["null", "float", "double", "record", "array", "map"]


def profile_fields(
    spark: SparkSession, input_pattern: str, output_path: str
) -> DataFrame:
    """Write and return statistics per ``record_name``, ``field_name`` and ``value_type``.

    Every record, including nested and recursive ones, contributes one value per field. A union
    value has the type of its branch. ``n_values`` is the value count, and ``max_depth`` is the
    maximum number of records enclosing a value. ``n_distinct`` is exact, and null for nulls,
    floating-point numbers, records and collections. ``low`` and ``high`` are the minimum and maximum
    integer value, byte length of strings and binary values, or collection size.

    Overwrites the ``profile`` table and the ``rejected`` table, which lists the corrupt files.
    """
    require_paths(input_pattern=input_pattern, output_path=output_path)
    files_df = list_files(spark, input_pattern)
    path = f"{output_path}/profile"
    records_df, rejected_df = scan_as_written(
        files_df, _extract_observations, f"facts {_OBSERVATIONS_TYPE}"
    )
    profile_df = _summarize_observations(records_df.select(inline("facts")))
    writes = [
        lambda: write_parquet(profile_df, path),
        lambda: write_parquet(rejected_df, f"{output_path}/rejected"),
    ]
    run_concurrently(spark, writes)
    return spark.read.schema(profile_df.schema).parquet(path)


def _summarize_observations(observations_df: DataFrame) -> DataFrame:
    """Compute field statistics, pre-aggregating by value to avoid skew from hot fields or values."""
    value_counts_df = observations_df.groupBy(*_FIELD_KEYS, "content", "amount").agg(
        count("*").alias("copies"), F.max("depth").alias("depth")
    )
    return value_counts_df.groupBy(_FIELD_KEYS).agg(
        F.sum("copies").alias("n_values"),
        F.max("depth").alias("max_depth"),
        when(~col("value_type").isin(_UNCOUNTED_TYPES), count("*")).alias("n_distinct"),
        F.min("amount").alias("low"),
        F.max("amount").alias("high"),
    )


def _extract_observations(value: Column, schema: Schema) -> list[Column]:
    if not is_recursive(schema):
        return [_nested_observations(value, schema, lit(0)).alias("facts")]

    def extract_from_node(node: Column) -> Column:
        return _nested_observations(node["value"], node_types(schema), node["depth"])

    root_obs = _nested_observations(value["value"], linked(schema), lit(0))
    return [
        concat(root_obs, flatten(transform(value["nodes"], extract_from_node))).alias(
            "facts"
        )
    ]


def _nested_observations(value: Column, schema: Schema, depth: Column) -> Column:
    """Return one observation per field of each record in ``value``.

    ``depth`` is the number of records enclosing ``value``.
    """
    empty_array = array().cast(_OBSERVATIONS_TYPE)
    if not _contains_records(schema):
        return empty_array
    match kind(schema):
        case "union":
            members = (
                m for m in union_members(value, schema) if _contains_records(m[0])
            )
            branch_obs = (
                when(m.isNotNull(), _nested_observations(m, branch, depth))
                for branch, m in members
            )
            return coalesce(*branch_obs, empty_array)
        case "array" | "map":
            items = value if kind(schema) == "array" else map_values(value)
            return flatten(
                transform(
                    items, lambda x: _nested_observations(x, element(schema), depth)
                )
            )
    fields = list(
        zip(schema["fields"], map(value.getField, column_names(schema)), strict=True)
    )
    field_obs = (
        _build_observation(c, f["type"], [schema["name"], f["name"]], depth + 1)
        for f, c in fields
    )
    nested_obs = (
        _nested_observations(c, f["type"], depth + 1)
        for f, c in fields
        if _contains_records(f["type"])
    )
    return concat(array(*field_obs).cast(_OBSERVATIONS_TYPE), *nested_obs)


def _build_observation(
    value: Column, schema: Schema, names: list[str], depth: Column
) -> Column:
    """Build the observation struct for one field value.

    Two values count as equal when both ``content`` and ``amount`` match.
    """
    content = amount = lit(None)
    match kind(schema):
        case "union":
            members = union_members(value, schema)
            branch_obs = (
                when(m.isNotNull(), _build_observation(m, branch, names, depth))
                for branch, m in members
            )
            return coalesce(
                *branch_obs, _build_observation(value, "null", names, depth)
            )
        case "int" | "long":
            amount = value
        case "string" | "bytes" | "fixed":
            content, amount = value, octet_length(value)
        case "enum" | "boolean":
            content = value.cast("string")
        case "array" | "map":
            amount = size(value)
    key_columns = (
        lit(text).alias(n)
        for n, text in zip(_FIELD_KEYS, [*names, kind(schema)], strict=True)
    )
    return struct(
        *key_columns,
        depth.cast("long").alias("depth"),
        content.cast("binary").alias("content"),
        amount.cast("long").alias("amount"),
    )


def _contains_records(schema: Schema) -> bool:
    return any(
        kind(subschema) == "record" and not is_link(subschema)
        for subschema in walk_schema(schema)
    )
