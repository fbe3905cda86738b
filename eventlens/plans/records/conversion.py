"""Conversions between flat rows, typed variants and JSON, for batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, when

from eventlens.avro_schema import Schema, resolve, spark_type
from eventlens.functions.avro_json import from_avro_json, to_avro_json
from eventlens.functions.columns import let, once
from eventlens.operators.variants import variants_of
from eventlens.schemas import field_names


def nest_variants(df: DataFrame, wide_schema: Schema) -> DataFrame:
    """Nest flat columns into the variant structs of ``wide_schema``, based on ``record_type``.

    Rows with a null in any field of their own variant are dropped.
    """
    variants = variants_of(wide_schema)
    for variant in variants.values():
        for name in field_names(variant):
            df = df.filter(
                (col("record_type") != variant["name"]) | col(name).isNotNull()
            )
    variant_cols = (
        when(col("record_type") == variant["name"], struct(field_names(variant))).alias(
            name
        )
        for name, variant in variants.items()
    )
    return df.select("record_type", *variant_cols)


def with_json_text(records: DataFrame, schema: Schema | None = None) -> DataFrame:
    """Add a canonical ``json_text`` column that can serve as a key.

    The values are equal if and only if the records are equal. With a schema, its fields are
    serialized with Avro's JSON encoding; otherwise, all columns are serialized as plain JSON.
    """
    if schema is None:
        json_text = to_json(struct("*"), {"ignoreNullFields": "false"})
    else:
        json_text = to_avro_json(struct(field_names(schema)), resolve(schema))
    return records.withColumn("json_text", json_text)


def decode_json_texts(df: DataFrame, schemas: Sequence[Schema]) -> DataFrame:
    """Decode ``json_text`` with the schema named by ``record_type``, dropping unknown types.

    ``json_text`` is replaced by a ``valid`` flag and the fields of all schemas. Fields outside a
    row's schema are null, and all fields are null if the JSON fails schema validation.
    """
    schemas_by_name = {schema["name"]: schema for schema in map(resolve, schemas)}
    field_types = {
        f.name: f.dataType
        for schema in schemas_by_name.values()
        for f in spark_type(schema)
    }

    def decode_record(schema: Schema) -> Column:
        def align_fields(parsed: Column) -> Column:
            values = {
                name: lit(None).cast(data_type)
                for name, data_type in field_types.items()
            }
            values.update({name: parsed["value"][name] for name in field_names(schema)})
            return when(
                parsed.isNotNull(), struct(*(v.alias(n) for n, v in values.items()))
            )

        record = let(from_avro_json(col("json_text"), schema), align_fields)
        return when(col("record_type") == schema["name"], record)

    passthrough_cols = [name for name in df.columns if name != "json_text"]
    return (
        df.filter(col("record_type").isin(list(schemas_by_name)))
        .withColumn(
            "_record", once(coalesce(*map(decode_record, schemas_by_name.values())))
        )
        .select(
            *passthrough_cols, col("_record").isNotNull().alias("valid"), "_record.*"
        )
    )
