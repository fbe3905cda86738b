"""Predict job failure and run time using only the information available at job creation.

The models are Spark ML pipelines. ``train_models`` saves them so that ``score_jobs`` can score
new jobs without retraining.
"""

import math

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    size,
    sqrt,
)

from eventlens.functions.times import HOUR_MS
from eventlens.plans.joblogs.messages import FAILED, REQUEST, SUCCEEDED
from eventlens.plans.jobreports.requests import earliest_requests, unpack_request
from eventlens.plans.jobreports.runs import job_runs
from eventlens.sources.scratch import stage
from eventlens.sources.storage import require_paths
from eventlens.sources.tables import from_rows

# Step types that shuffle data, which makes them slow and prone to failure.
_HEAVY_STEPS = ("group", "combine")
_FEATURES = [
    "project",
    "recurring_job",
    "version",
    "mode",
    "has_workers",
    "log_workers",
    "log_steps",
    "heavy_steps",
]
_N_HASHED_FEATURES = 2**16
_PENALTY_IN_EXAMPLES = 2.0
_MAX_LOG_RUN_TIME = 43.0


def train_models(messages: DataFrame, path: str) -> None:
    """Train both models on completed jobs and save them under a new ``path``."""
    require_paths(path=path)
    runs = stage(
        with_features(filter_labeled_runs(job_runs(messages, with_request=True))),
        "features",
    )
    train_failure_model(runs).save(f"{path}/failure")
    train_run_time_model(filter_successful_runs(runs)).save(f"{path}/run_time")


def score_jobs(messages: DataFrame, models_path: str) -> DataFrame:
    """Predict ``p_failed`` and ``predicted_ms`` for each created job using the saved models."""
    jobs = with_features(earliest_requests(messages))
    jobs = predict_failure(PipelineModel.load(f"{models_path}/failure"), jobs)
    jobs = predict_run_time(PipelineModel.load(f"{models_path}/run_time"), jobs)
    return jobs.select("job_id", "p_failed", "predicted_ms")


def with_features(jobs: DataFrame) -> DataFrame:
    """Replace the request column with non-null features derived from it and ``project_id``."""
    request_fields = ("job_name", "sdk_version", "streaming", "n_workers", "step_types")
    steps = coalesce("step_types", array())
    features = {
        "project": _to_category(col("project_id")),
        "recurring_job": _to_category(concat("project_id", lit("/"), "job_name")),
        "version": _to_category(col("sdk_version")),
        "mode": _to_category(col("streaming")),
        "has_workers": col("n_workers").isNotNull(),
        "log_workers": log1p(greatest("n_workers", lit(0))),
        "log_steps": log1p(size(steps)),
        "heavy_steps": sqrt(
            size(F.filter(steps, lambda step: step.isin(*_HEAVY_STEPS)))
        ),
    }
    return (
        unpack_request(jobs, *request_fields)
        .withColumns(features)
        .drop(*request_fields)
    )


def filter_labeled_runs(runs: DataFrame) -> DataFrame:
    """Return the started runs that succeeded or failed, with a boolean ``failed`` label."""
    completed_runs = runs.filter(
        col("start_ms").isNotNull() & col("outcome").isin(SUCCEEDED, FAILED)
    )
    return completed_runs.withColumn("failed", col("outcome") == FAILED)


def filter_successful_runs(runs: DataFrame) -> DataFrame:
    """Return the successful runs with a positive run time."""
    return runs.filter((col("outcome") == SUCCEEDED) & (col("run_ms") > 0))


def split_by_time(runs: DataFrame, cutoff_ms: int) -> tuple[DataFrame, DataFrame]:
    """Split runs into train (finished before the cutoff) and test (started at or after it) sets."""
    train_runs = runs.filter(
        (col("start_ms") < cutoff_ms) & (col("end_ms") < cutoff_ms)
    )
    return train_runs, runs.filter(col("start_ms") >= cutoff_ms)


def train_failure_model(runs: DataFrame) -> PipelineModel:
    """Fit a logistic regression on labeled runs with features. With no runs, it predicts 0.5."""
    examples = runs.withColumn("label", col("failed").cast("double"))
    return _fit_pipeline(
        LogisticRegression(family="binomial"), examples, first_guesses=[0.0, 1.0]
    )


def train_run_time_model(runs: DataFrame) -> PipelineModel:
    """Fit log run time on successful runs with features. With no runs, the model predicts one hour.

    Clock errors can make a run appear to last decades, so labels are first clipped to the 1st and
    99th percentiles.
    """
    labeled_runs = runs.withColumn("label", log("run_ms"))
    low, high = labeled_runs.approxQuantile("label", [0.01, 0.99], 0.001) or (
        None,
        None,
    )
    examples = labeled_runs.withColumn(
        "label", least(greatest("label", lit(low)), lit(high))
    )
    return _fit_pipeline(
        LinearRegression(solver="l-bfgs"), examples, first_guesses=[math.log(HOUR_MS)]
    )


def predict_failure(model: PipelineModel, jobs: DataFrame) -> DataFrame:
    """Add the failure probability ``p_failed`` to jobs with features."""
    failure_probability = vector_to_array(col("probability"))[1]
    return model.transform(jobs).select(
        *jobs.columns, failure_probability.alias("p_failed")
    )


def predict_run_time(model: PipelineModel, jobs: DataFrame) -> DataFrame:
    """Add ``predicted_ms`` to jobs with features, clipped to be positive and fit in 64 bits."""
    log_ms = least(greatest("prediction", lit(0.0)), lit(_MAX_LOG_RUN_TIME))
    return model.transform(jobs).select(
        *jobs.columns, exp(log_ms).alias("predicted_ms")
    )


def _to_category(value: Column) -> Column:
    return coalesce(value.cast("string"), lit("(unknown)"))


def _fit_pipeline(
    estimator: Estimator, examples: DataFrame, first_guesses: list[float]
) -> PipelineModel:
    """Fit ``estimator`` on hashed features, which fix the model size and allow unseen categories.

    Regularization carries the weight of a fixed number of examples, which shrinks rare categories
    toward the mean and has little effect on frequent ones. If ``examples`` is empty, the model is
    fitted to ``first_guesses``, the fallback labels for a job with no known attributes.
    """
    n_examples = examples.count()
    if not n_examples:
        fallback_rows = [{"label": label} for label in first_guesses]
        schema = f"label double, project_id string, {REQUEST} string"
        examples = with_features(
            from_rows(examples.sparkSession, fallback_rows, schema)
        )
    reg_param = _PENALTY_IN_EXAMPLES / max(n_examples, 1)
    estimator.setParams(regParam=reg_param, standardization=False, tol=1e-4)
    hasher = FeatureHasher(
        inputCols=_FEATURES, outputCol="features", numFeatures=_N_HASHED_FEATURES
    )
    return Pipeline(stages=[hasher, estimator]).fit(examples)
