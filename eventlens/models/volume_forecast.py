"""Forecast the hourly point counts of a time series from its daily and weekly seasonality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    map_from_entries,
    median,
    percentile,
    pmod,
    sequence,
    struct,
    try_divide,
    try_element_at,
)

from eventlens.functions.times import DAY_MS, HOUR_MS, WEEK_MS, floor_div
from eventlens.plans.series.volume import hourly_counts
from eventlens.sources.scratch import stage


def forecast_week(points: DataFrame, start_ms: int) -> DataFrame:
    """Return ``predicted_points`` for the 168 hours from ``start_ms``, which must be hour-aligned.

    Uses all points whose event time and arrival time precede ``start_ms``. Each forecast is the
    weekday's level multiplied by the hour's share of daily volume. Both are weighted medians, with
    each day weighted by its median hourly volume. This makes them robust to bursts, outages and
    the nearly empty days caused by clock errors.
    """
    observed_points = points.filter(greatest("timestamp_ms", "received_ms") < start_ms)
    history = stage(
        _fill_missing_hours(_with_calendar_features(hourly_counts(observed_points))),
        "history",
    )

    def weighted_median(value: Column) -> Column:
        return percentile(value, 0.5, col("day_weight"))

    share_of_day = col("n_points") / col("day_total")
    hourly_shares = history.groupBy("hour").agg(
        weighted_median(share_of_day).alias("share")
    )
    weekday_levels = (
        history.join(hourly_shares, "hour")
        .groupBy("weekday")
        .agg(weighted_median(try_divide("n_points", "share")).alias("level"))
    )
    return (
        _with_calendar_features(_hour_range(points, start_ms, start_ms + WEEK_MS))
        .join(hourly_shares, "hour", "left")
        .join(weekday_levels, "weekday", "left")
        .select(
            "hour_start_ms", (col("level") * col("share")).alias("predicted_points")
        )
        .fillna(0.0)
    )


def count_points_by_hour(points: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """Return ``n_points`` for every hour in ``[start_ms, end_ms)``, with 0 for empty hours."""
    counts = hourly_counts(
        points.filter(col("timestamp_ms").between(start_ms, end_ms - 1))
    )
    return (
        _hour_range(points, start_ms, end_ms)
        .join(counts, "hour_start_ms", "left")
        .fillna(0)
    )


def _hour_range(points: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    return points.sparkSession.range(start_ms, end_ms, HOUR_MS, 1).toDF("hour_start_ms")


def _fill_missing_hours(hourly_df: DataFrame) -> DataFrame:
    """Zero-fill each non-empty day to 24 hours, and add ``day_total`` and ``day_weight``."""
    counts = map_from_entries(collect_list(struct("hour", "n_points"))).alias("counts")
    day_window = Window.partitionBy("day", "weekday")
    return (
        hourly_df.dropna()
        .groupBy("day", "weekday")
        .agg(counts, F.sum("n_points").alias("day_total"))
        .withColumn("hour", explode(sequence(lit(0), lit(DAY_MS - 1), lit(HOUR_MS))))
        .withColumn("n_points", coalesce(try_element_at("counts", "hour"), lit(0)))
        .withColumn(
            "day_weight", (24 * median("n_points").over(day_window) + 1).cast("long")
        )
        .drop("counts")
    )


def _with_calendar_features(hourly_df: DataFrame) -> DataFrame:
    day = floor_div("hour_start_ms", DAY_MS)
    time_of_day_ms = pmod("hour_start_ms", lit(DAY_MS))
    return hourly_df.withColumns(
        {"day": day, "weekday": pmod(day, lit(7)), "hour": time_of_day_ms}
    )
