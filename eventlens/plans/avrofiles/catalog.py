"""File metadata and schema drift reports. Both functions take the result of ``catalog_files``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, inline


def describe_files(catalog_df: DataFrame) -> DataFrame:
    """Return each file's size and, unless it is corrupt, its record type, codec and record count."""
    return catalog_df.select(
        "file_path",
        "size_bytes",
        col("damage").isNotNull().alias("damaged"),
        "record_name",
        array_join("fields.name", ",").alias("field_names"),
        "codec",
        "n_records",
    )


def schema_drift(catalog_df: DataFrame) -> DataFrame:
    """Summarize the valid files by record type, top-level field name and field type.

    ``n_files_without`` counts the files of that record type that lack the field, and
    ``type_conflict`` flags fields declared with more than one type.
    """
    valid_df = catalog_df.filter(col("damage").isNull())
    field_stats_df = (
        valid_df.select("*", inline("fields").alias("field_name", "field_type"))
        .groupBy("record_name", "field_name", "field_type")
        .agg(
            count("*").alias("n_files"),
            F.sum("n_records").alias("n_records"),
            F.min("modified_ms").alias("first_seen_ms"),
            F.max("modified_ms").alias("last_seen_ms"),
        )
    )
    file_counts_df = valid_df.groupBy("record_name").agg(
        count("*").alias("n_all_files")
    )
    field_window = Window.partitionBy("record_name", "field_name")
    return field_stats_df.join(file_counts_df, "record_name").select(
        *field_stats_df.columns,
        (col("n_all_files") - F.sum("n_files").over(field_window)).alias(
            "n_files_without"
        ),
        (count("*").over(field_window) > 1).alias("type_conflict"),
    )
