"""Run outcome metrics per project. Every report takes the output of ``job_runs``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, stack, struct, try_divide, when

from eventlens.operators.measures import count
from eventlens.operators.quantiles import aggregate_with_median, approximate_quantiles
from eventlens.operators.running import along_time, cumulative
from eventlens.operators.windows import TWO_DAYS_HOURLY, WindowGrid, aggregate_windows
from eventlens.plans.joblogs.messages import CANCELLED, FAILED, SUCCEEDED, is_final

_RUN_TIME_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def project_outcomes(runs: DataFrame) -> DataFrame:
    """Count each project's started jobs by outcome, with failure rate and exact median run time."""
    outcome = col("outcome")
    started_runs = runs.filter(col("start_ms").isNotNull())
    counts = {
        "n_jobs": count(),
        "n_succeeded": count(outcome == SUCCEEDED),
        "n_failed": count(outcome == FAILED),
        "n_cancelled": count(outcome == CANCELLED),
        "n_open": count(~is_final("outcome")),
    }
    cleaned_runs = started_runs.withColumn(
        "run_ms", when(_has_valid_run_time(), col("run_ms"))
    )
    return aggregate_with_median(
        cleaned_runs, ["project_id"], "run_ms", **counts
    ).select(
        "project_id",
        *counts,
        try_divide("n_failed", col("n_jobs") - col("n_open")).alias("failure_rate"),
        col("median").alias("median_run_ms"),
    )


def run_time_quantiles(runs: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute approximate p50, p90 and p99 run times per project and outcome."""
    quantiles = approximate_quantiles("run_ms", _RUN_TIME_QUANTILES, rank_error)
    grouped_runs = runs.filter(_has_valid_run_time()).groupBy("project_id", "outcome")
    return grouped_runs.agg(F.count("*").alias("n_jobs"), *quantiles)


def failure_windows(runs: DataFrame, grid: WindowGrid = TWO_DAYS_HOURLY) -> DataFrame:
    """Compute each project's failure rate for the jobs that end in each sliding window."""
    window_counts = aggregate_windows(
        runs.filter(is_final("outcome")),
        ["project_id"],
        grid,
        "end_ms",
        n_ended=count(),
        n_failed=count(col("outcome") == FAILED),
    )
    return window_counts.withColumn("failure_rate", col("n_failed") / col("n_ended"))


def concurrency_peaks(runs: DataFrame) -> DataFrame:
    """Return each project's peak job concurrency and the time it was first reached.

    A job is active from its start (inclusive) to its latest workflow status (exclusive).
    """
    deltas = stack(lit(2), "start_ms", lit(1), "end_ms", lit(-1)).alias(
        "at_ms", "change"
    )
    net_changes = (
        runs.filter(col("run_ms") > 0)
        .select("project_id", deltas)
        .groupBy("project_id", "at_ms")
        .agg(
            F.sum("change").alias("change"), count_if(col("change") > 0).alias("starts")
        )
    )
    concurrency = along_time(
        net_changes, ["project_id"], ["at_ms"], running=cumulative(F.sum, "change")
    )
    peak = F.min(struct((-col("running")).alias("negated"), "at_ms"))
    return concurrency.groupBy("project_id").agg(
        F.sum("starts").alias("n_jobs"),
        (-peak["negated"]).alias("peak_jobs"),
        peak["at_ms"].alias("peak_at_ms"),
    )


def _has_valid_run_time() -> Column:
    """Match finished runs with a non-negative run time; negative values indicate clock skew."""
    return is_final("outcome") & (col("run_ms") >= 0)
