"""Time series volume metrics, with outage and spike detection."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from eventlens.functions.times import (
    HOUR_MS,
    MINUTE_MS,
    elapsed_millis,
    floor_div,
    floor_to,
)
from eventlens.operators.measures import (
    count,
    max_measure,
    min_measure,
    to_merge_measures,
    of_rows,
    total,
)
from eventlens.operators.running import along_time, over_preceding
from eventlens.operators.windows import TIME_COLUMN, WindowGrid, aggregate_windows

_BUCKETS_PER_SLICE = 10_000


def counts_per_window(points: DataFrame, *grids: WindowGrid) -> list[DataFrame]:
    """For each grid, return the point count and min/max timestamps of every non-empty window.

    Points are pre-aggregated into panes shared by all grids, so a plan that uses several of the
    results still scans the input only once.
    """
    measures = {
        "n_points": count(),
        "first_ms": min_measure(TIME_COLUMN),
        "last_ms": max_measure(TIME_COLUMN),
    }
    pane_ms = math.gcd(*(grid.pane_ms for grid in grids))
    panes = points.groupBy(floor_div(TIME_COLUMN, pane_ms).alias("pane")).agg(
        *of_rows(measures)
    )
    return [
        aggregate_windows(panes, [], grid, "first_ms", **to_merge_measures(measures))
        for grid in grids
    ]


def hourly_counts(points: DataFrame) -> DataFrame:
    """Return ``n_points`` per ``hour_start_ms``, omitting empty hours."""
    by_hour = points.groupBy(floor_to(TIME_COLUMN, HOUR_MS).alias("hour_start_ms"))
    return by_hour.agg(F.count("*").alias("n_points"))


def detect_outages(points: DataFrame, gap_ms: int = 30 * MINUTE_MS) -> DataFrame:
    """Find gaps longer than ``gap_ms`` between consecutive points.

    Such a gap cannot occur within a bucket of width ``gap_ms``, so only the bucket aggregates
    need to be sorted.
    """
    buckets = points.groupBy(floor_div(TIME_COLUMN, gap_ms).alias("bucket")).agg(
        F.min(TIME_COLUMN).alias("gap_end_ms"), F.max(TIME_COLUMN).alias("last_ms")
    )
    candidate_gaps = along_time(
        buckets,
        [],
        ["gap_end_ms"],
        slice_ms=_BUCKETS_PER_SLICE * gap_ms,
        gap_start_ms=over_preceding(F.max, "last_ms"),
    )
    return candidate_gaps.select(
        "gap_start_ms",
        "gap_end_ms",
        elapsed_millis("gap_start_ms", "gap_end_ms").alias("gap_ms"),
    ).filter(col("gap_ms") > gap_ms)


def detect_spikes(
    points: DataFrame, baseline_hours: int = 48, factor: int = 4
) -> DataFrame:
    """Find hours whose count exceeds ``factor`` times the mean of the previous ``baseline_hours``.

    Empty hours count as 0. An hour is skipped if its entire baseline period is empty.
    """
    windows = aggregate_windows(
        hourly_counts(points),
        [],
        WindowGrid(timedelta(hours=baseline_hours + 1), timedelta(hours=1)),
        "hour_start_ms",
        n_all=total("n_points"),
        last=max_measure(struct("hour_start_ms", "n_points")),
    ).select("*", "last.*")
    n_points = col("n_points")
    n_preceding = col("n_all") - col("n_points")
    baseline = n_preceding / baseline_hours
    return (
        windows.filter(
            col("hour_start_ms") == col("window_start_ms") + baseline_hours * HOUR_MS
        )
        .filter((n_preceding > 0) & (n_points * baseline_hours > n_preceding * factor))
        .select(
            "hour_start_ms",
            "n_points",
            baseline.alias("baseline"),
            (n_points / baseline).alias("ratio"),
        )
    )
