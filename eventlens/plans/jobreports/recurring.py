"""Comparisons between runs of a recurring job, identified by project ID and job name.

Every function takes the output of ``job_runs(with_request=True)``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    equal_null,
    inline,
    lit,
    struct,
    try_multiply,
    when,
)

from eventlens.operators.keyed import aggregate_by, join_aggregates
from eventlens.operators.measures import count
from eventlens.operators.quantiles import aggregate_with_median
from eventlens.operators.running import over_following, along_order, over_preceding
from eventlens.plans.joblogs.messages import FAILED, SUCCEEDED
from eventlens.plans.jobreports.requests import unpack_request
from eventlens.sources.scratch import stage

_RECURRING_JOB_KEYS = ["project_id", "job_name"]
_RUN_ORDER = ["start_ms", "job_id"]
_SETTINGS = ["sdk_version", "streaming", "n_steps", "n_workers"]


def failure_streaks(runs: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive failures, with any successful run that ended it.

    Streaks are identified by grouping failed runs on their next successful run.
    """
    completed_runs = _stage_recurring_runs(
        runs.filter(col("outcome").isin(SUCCEEDED, FAILED))
    )
    run_struct = struct("start_ms", "job_id", "end_ms")
    next_success = over_following(F.min, when(col("outcome") == SUCCEEDED, run_struct))
    runs_with_recovery = along_order(
        completed_runs, _RECURRING_JOB_KEYS, _RUN_ORDER, recovery=next_success
    )
    streaks = aggregate_by(
        runs_with_recovery.filter(col("outcome") == FAILED),
        [*_RECURRING_JOB_KEYS, "recovery"],
        F.min(run_struct).alias("first"),
        F.count("*").alias("n_failures"),
    )
    return streaks.select(
        col("first.job_id").alias("first_job_id"),
        *_RECURRING_JOB_KEYS,
        col("first.start_ms").alias("first_start_ms"),
        "n_failures",
        col("recovery.job_id").alias("recovered_job_id"),
        col("recovery.end_ms").alias("recovered_ms"),
    )


def slow_runs(runs: DataFrame, factor: int = 3, min_runs: int = 5) -> DataFrame:
    """Return successful runs that took over ``factor`` times their recurring job's exact median."""
    successful_runs = _stage_recurring_runs(
        runs.filter((col("outcome") == SUCCEEDED) & (col("run_ms") > 0))
    )
    baselines = aggregate_with_median(
        successful_runs, _RECURRING_JOB_KEYS, "run_ms", n_runs=count()
    )
    return (
        join_aggregates(
            successful_runs,
            baselines.filter(col("n_runs") >= min_runs),
            _RECURRING_JOB_KEYS,
        )
        .filter(col("run_ms") > try_multiply("median", lit(factor)))
        .select("job_id", *_RECURRING_JOB_KEYS, "run_ms", "median", "n_runs")
        .withColumnRenamed("median", "median_run_ms")
    )


def setting_changes(runs: DataFrame) -> DataFrame:
    """Return one row per setting that changed since the previous run, with both runs' outcomes."""

    def build_change_struct(setting: str) -> Column:
        return struct(
            lit(setting).alias("setting"),
            col("previous")[setting].cast("string").alias("old_value"),
            col(setting).cast("string").alias("new_value"),
        )

    previous_run = over_preceding(F.max, struct(*_RUN_ORDER, "outcome", *_SETTINGS))
    return (
        along_order(
            _stage_recurring_runs(runs, *_SETTINGS),
            _RECURRING_JOB_KEYS,
            _RUN_ORDER,
            previous=previous_run,
        )
        .filter(col("previous").isNotNull())
        .select(
            "job_id",
            *_RECURRING_JOB_KEYS,
            inline(array(*map(build_change_struct, _SETTINGS))),
            col("previous.outcome").alias("previous_outcome"),
            "outcome",
        )
        .filter(~equal_null("old_value", "new_value"))
    )


def _stage_recurring_runs(runs: DataFrame, *detail_names: str) -> DataFrame:
    """Stage the runs that have a project ID and job name, since they are read more than once."""
    parsed_runs = unpack_request(runs, "job_name", *detail_names)
    return stage(parsed_runs.dropna(subset=_RECURRING_JOB_KEYS), "named-runs")
