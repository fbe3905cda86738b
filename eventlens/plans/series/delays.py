"""Arrival delay metrics for deciding how long a feed's windows must stay open for late data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from eventlens.functions.punctuality import DEFAULT_ARRIVAL_TOLERANCE, ArrivalTolerance
from eventlens.functions.times import day_start, elapsed_millis
from eventlens.operators.keyed import union_all
from eventlens.operators.measures import count, max_measure
from eventlens.operators.quantiles import approximate_quantiles
from eventlens.operators.windows import WindowGrid, aggregate_windows

_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def compute_arrival_delays(
    feeds: Mapping[str, DataFrame],
    late_after_ms: int = DEFAULT_ARRIVAL_TOLERANCE.late_ms,
    rank_error: float = 0.0002,
) -> DataFrame:
    """Compute total and late row counts and approximate delay quantiles per feed and arrival day.

    Rows without an event timestamp are excluded.
    """
    delays = union_all(
        df.filter(col("timestamp_ms").isNotNull()).select(
            lit(name).alias("source_table"),
            day_start("received_ms"),
            elapsed_millis("timestamp_ms", "received_ms").alias("delay_ms"),
        )
        for name, df in feeds.items()
    )
    return delays.groupBy("source_table", "day_start_ms").agg(
        F.count("*").alias("n_rows"),
        count_if(col("delay_ms") > late_after_ms).alias("n_late"),
        *approximate_quantiles("delay_ms", _QUANTILES, rank_error),
    )


def compute_window_completeness(
    points: DataFrame,
    grid: WindowGrid,
    tolerance: ArrivalTolerance = DEFAULT_ARRIVAL_TOLERANCE,
) -> DataFrame:
    """Compute the fraction of each window's points that arrived in time for a streaming query.

    ``complete_after_ms`` is the time from the window's end to the arrival of its last point.
    Windows with an ``on_time_share`` below 1 would need a batch backfill.
    """
    window_stats = aggregate_windows(
        points,
        [],
        grid,
        n_points=count(),
        n_on_time=count(tolerance.on_time()),
        last_arrival_ms=max_measure("received_ms"),
    )
    window_end = col("window_start_ms") + grid.duration_ms
    return window_stats.withColumns(
        {
            "on_time_share": col("n_on_time") / col("n_points"),
            "complete_after_ms": elapsed_millis(window_end, "last_arrival_ms"),
        }
    ).drop("last_arrival_ms")
