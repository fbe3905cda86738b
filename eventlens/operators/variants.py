"""Operators for DataFrames that mix several record types.

A mixed DataFrame has a ``record_type`` column with each row's fully qualified type name, and one
struct column per type, which is populated for rows of that type.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from eventlens.avro_schema import Schema, spark_type

ABSENT = -1


def variants_of(wide_schema: Schema) -> dict[str, Schema]:
    """Map each field name of a wide record to its nested record schema."""
    return {field["name"]: field["type"] for field in wide_schema["fields"]}


def widen_variants(
    mixed_df: DataFrame, wide_schema: Schema, fill_value: int = ABSENT
) -> DataFrame:
    """Convert rows of the types nested in ``wide_schema`` to wide records and drop all other rows.

    Variants that do not match a row's type have every field set to ``fill_value``. Columns other
    than ``record_type`` pass through. Supports streaming DataFrames.
    """
    variants = variants_of(wide_schema)

    def build_variant_column(name: str, variant: Schema) -> Column:
        default_fields = (
            lit(fill_value).cast(f.dataType).alias(f.name) for f in spark_type(variant)
        )
        matches_type = col("record_type") == variant["name"]
        return when(matches_type, col(name)).otherwise(struct(*default_fields))

    return (
        mixed_df.filter(
            col("record_type").isin([variant["name"] for variant in variants.values()])
        )
        .withColumns(
            {
                name: build_variant_column(name, variant)
                for name, variant in variants.items()
            }
        )
        .drop("record_type")
    )
