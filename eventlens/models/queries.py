"""Queries that train the models on the stored tables and evaluate them on held-out data."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from eventlens.functions.times import SECOND_MS, WEEK_MS
from eventlens.models import job_prediction as prediction
from eventlens.models.session_clusters import cluster_sessions, session_profiles
from eventlens.models.unusual_histories import rank_histories
from eventlens.models.volume_forecast import count_points_by_hour, forecast_week
from eventlens.plans.jobreports.runs import job_runs
from eventlens.sources.scratch import scratch_path, stage
from eventlens.sources.tables import read_table

NEW_JOBS_FROM_MS = int(datetime(2024, 3, 18, tzinfo=UTC).timestamp()) * SECOND_MS
FORECAST_FROM_MS = int(datetime(2024, 3, 25, tzinfo=UTC).timestamp()) * SECOND_MS


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return job_runs(read_table(spark, data_dir, "job_messages"), with_request=True)


def _train_test_split(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    return prediction.split_by_time(
        stage(prediction.with_features(runs), "features"), NEW_JOBS_FROM_MS
    )


def job_failure_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted failure probability and actual outcome of each job in the test set."""
    train_df, test_df = _train_test_split(
        prediction.filter_labeled_runs(_read_runs(spark, data_dir))
    )
    model = prediction.train_failure_model(train_df)
    model.save(scratch_path(spark, "failure-model"))
    return prediction.predict_failure(model, test_df).select(
        "job_id", "failed", "p_failed"
    )


def job_run_time_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual run time of each successful job in the test set."""
    train_df, test_df = _train_test_split(
        prediction.filter_successful_runs(_read_runs(spark, data_dir))
    )
    model = prediction.train_run_time_model(train_df)
    model.save(scratch_path(spark, "run-time-model"))
    return prediction.predict_run_time(model, test_df).select(
        "job_id", "run_ms", "predicted_ms"
    )


def session_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each session to one of four behavioural clusters."""
    return cluster_sessions(
        session_profiles(read_table(spark, data_dir, "session_entries"))
    )


def window_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and forecast hourly point counts for one week."""
    points = read_table(spark, data_dir, "series_points")
    actual = count_points_by_hour(points, FORECAST_FROM_MS, FORECAST_FROM_MS + WEEK_MS)
    return actual.join(forecast_week(points, FORECAST_FROM_MS), "hour_start_ms")


def unusual_job_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all jobs by how anomalous the order and timing of their statuses are."""
    return rank_histories(read_table(spark, data_dir, "job_messages"))
