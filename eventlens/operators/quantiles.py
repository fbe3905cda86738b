"""Exact medians and approximate quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, percentile_approx, when

from eventlens.operators.measures import Measure, merge_aggregates, of_rows
from eventlens.operators.running import over_following, along_time, cumulative


def aggregate_with_median(
    rows: DataFrame, keys: Sequence[str], span_ms: str, **measures: Measure
) -> DataFrame:
    """Aggregate the measures by key and add ``median``, the exact lower median of a duration.

    Rows with a null duration contribute to the measures but not to the median. Spark's built-in
    exact percentiles hold a group's values in one task's memory, so this instead computes
    cumulative counts over a histogram partitioned into value ranges.
    """
    histogram = rows.groupBy(*keys, span_ms).agg(
        count(span_ms).alias("_n"), *of_rows(measures)
    )
    ranked_df = along_time(
        histogram,
        keys,
        [span_ms],
        _up_to=cumulative(F.sum, "_n"),
        _above=over_following(F.sum, "_n"),
    )
    in_upper_half = col("_up_to") >= coalesce("_above", lit(0))
    median = F.min(when(in_upper_half, col(span_ms))).alias("median")
    return ranked_df.groupBy(*keys).agg(median, *merge_aggregates(measures))


def approximate_quantiles(
    value_col: str, quantiles: Mapping[str, float], rank_error: float
) -> list[Column]:
    """Return one aggregate expression per named quantile.

    Each yields an observed value with a relative rank error of at most ``rank_error``. The
    aggregates share one sketch per group.
    """
    estimates = percentile_approx(
        value_col, list(quantiles.values()), int(1 / rank_error)
    )
    return [estimates[i].alias(name) for i, name in enumerate(quantiles)]
