"""Daily data quality metrics for raw log lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    sha2,
    unhex,
    when,
)

from eventlens.functions.times import HOUR_MS, day_start, elapsed_millis
from eventlens.plans.joblogs.messages import STATUS_KINDS, has_content, has_job
from eventlens.plans.joblogs.parsing import parse_lines


def daily_log_quality(lines: DataFrame, late_threshold_ms: int = HOUR_MS) -> DataFrame:
    """Count lines by arrival day and quality category, along with late and duplicate lines.

    Each line is assigned to the first matching category, so the categories sum to ``n_lines``.
    """
    categories = {
        "n_malformed": col("malformed"),
        "n_no_job": ~has_job(),
        "n_used": has_content(),
        "n_untimed": coalesce(*STATUS_KINDS).isNotNull(),
        "n_no_content": lit(True),
    }
    category = coalesce(
        *(when(condition, name) for name, condition in categories.items())
    )
    counts = (
        parse_lines(lines, permissive=True)
        .withColumn("class", category)
        .groupBy(day_start("received_ms"))
        .agg(
            count("*").alias("n_lines"),
            *(count_if(col("class") == name).alias(name) for name in categories),
            count_if(
                elapsed_millis("timestamp_ms", "received_ms") > late_threshold_ms
            ).alias("n_late"),
            count("raw_line").alias("n_texts"),
        )
    )
    return (
        counts.join(_count_first_seen_lines(lines), "day_start_ms", "left")
        .withColumn("n_repeats", col("n_texts") - coalesce("n_new_texts", lit(0)))
        .drop("n_texts", "n_new_texts")
    )


def _count_first_seen_lines(lines: DataFrame) -> DataFrame:
    """Count distinct lines by the day first seen, shuffling SHA-256 digests instead of text."""
    return (
        lines.filter(col("raw_line").isNotNull())
        .groupBy(unhex(sha2("raw_line", 256)))
        .agg(min_by("received_ms", "line_id").alias("received_ms"))
        .groupBy(day_start("received_ms"))
        .agg(count("*").alias("n_new_texts"))
    )
