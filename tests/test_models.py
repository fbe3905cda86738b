"""Tests that evaluate the models on held-out data."""

import math
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql.functions import col, greatest, lit

from eventlens.functions.times import HOUR_MS, MINUTE_MS, SECOND_MS, WEEK_MS
from eventlens.models import job_prediction as prediction
from eventlens.models import queries
from eventlens.models.queries import FORECAST_FROM_MS, NEW_JOBS_FROM_MS
from eventlens.models.session_clusters import cluster_sessions, session_profiles
from eventlens.models.unusual_histories import rank_histories
from eventlens.models.volume_forecast import forecast_week
from eventlens.operators.hot_keys import TASK_ROWS_SETTING
from eventlens.plans.joblogs.messages import REQUEST
from eventlens.session import settings
from eventlens.sources.tables import read_table
from tests.support.tables import Tables, assert_rows, make_table_df


def get_started_runs(tables, *outcomes):
    runs = tables.rows("job_runs")
    return [
        run
        for run in runs
        if run["start_ms"] is not None and run["outcome"] in outcomes
    ]


def test_saved_models_score_unseen_projects_and_empty_requests(
    spark, samples, tmp_path
):
    prediction.train_models(
        read_table(spark, f"{samples}/sf0.001", "job_messages"), str(tmp_path)
    )
    new_jobs = [
        {"job_id": "a", "project_id": "unseen", REQUEST: ""},
        {"job_id": "b", REQUEST: "[]"},
    ]
    scores = prediction.score_jobs(
        make_table_df(spark, "job_messages", *new_jobs), str(tmp_path)
    ).collect()
    assert len(scores) == 2
    assert all(
        0 < job.p_failed < 1 and 0 < job.predicted_ms < WEEK_MS for job in scores
    )


def test_scores_jobs_without_training_history(spark, tmp_path):
    job = {"job_id": "first", "received_ms": 0}
    messages = [
        job | {"timestamp_ms": NEW_JOBS_FROM_MS, REQUEST: ""},
        job | {"timestamp_ms": NEW_JOBS_FROM_MS + 1, "workflow_status": "SUCCEEDED"},
    ]
    path = Tables.create(tmp_path, job_messages=messages).path
    assert_rows(queries.job_failure_prediction(spark, path), [("first", False, 0.5)])
    assert_rows(queries.job_run_time_prediction(spark, path), [("first", 1, HOUR_MS)])


def test_session_clusters_have_low_within_cluster_variance(spark, large_tables):
    sessions_pdf = queries.session_clusters(spark, large_tables.path).toPandas()
    features = [
        np.log1p(sessions_pdf.n_entries),
        np.log1p(sessions_pdf.length_ms / 1000),
        sessions_pdf.error_share,
    ]
    scaled_features = np.column_stack(
        [(feature - feature.mean()) / feature.std(ddof=0) for feature in features]
    )
    labels = sessions_pdf.cluster_no.to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [scaled_features[labels == label].mean(axis=0) for label in range(4)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert ((scaled_features - centroids[labels]) ** 2).sum() <= 0.35 * (
        scaled_features**2
    ).sum()


def test_session_profiles_deduplicate_redelivered_entries(spark, tables):
    statuses_by_session = defaultdict(list)
    for entry in tables.rows("distinct_entries"):
        statuses_by_session[entry["session_id"]].append(entry["status"])
    expected = [
        (
            row["session_id"],
            len(statuses),
            row["end_time_ms"] - row["start_time_ms"],
            n_errors / len(statuses),
        )
        for row in tables.rows("build_sessions")
        for statuses in [statuses_by_session[row["session_id"]]]
        for n_errors in [statuses.count("error")]
    ]
    assert_rows(
        session_profiles(read_table(spark, tables.path, "session_entries")), expected
    )


def test_identical_sessions_form_one_cluster(spark):
    entry = {"status": "", "session_start": True, "timestamp_ms": 0}
    entries_df = make_table_df(
        spark,
        "session_entries",
        *(entry | {"session_id": session_id} for session_id in "abc"),
    )
    assert_rows(
        cluster_sessions(session_profiles(entries_df)).select("cluster_no"), [(0,)] * 3
    )


def test_forecast_outperforms_previous_week_mean_baseline(spark, large_tables):
    hourly_counts = Counter(
        row["timestamp_ms"] // HOUR_MS for row in large_tables.rows("series_points")
    )
    forecast_hours = range(
        FORECAST_FROM_MS // HOUR_MS, (FORECAST_FROM_MS + WEEK_MS) // HOUR_MS
    )
    forecast_rows = sorted(
        queries.window_volume_forecast(spark, large_tables.path).collect()
    )
    assert [row[:2] for row in forecast_rows] == [
        (hour * HOUR_MS, hourly_counts[hour]) for hour in forecast_hours
    ]
    baseline = mean(
        hourly_counts[hour - len(forecast_hours)] for hour in forecast_hours
    )
    total_abs_error = sum(
        abs(row.predicted_points - row.n_points) for row in forecast_rows
    )
    assert total_abs_error <= 0.6 * sum(
        abs(baseline - row.n_points) for row in forecast_rows
    )
    assert min(row.predicted_points for row in forecast_rows) >= 0


def test_forecast_ignores_data_unavailable_before_cutoff(spark, large_tables):
    points_df = read_table(spark, large_tables.path, "series_points")
    before_cutoff_df = points_df.where(
        greatest("timestamp_ms", "received_ms") < FORECAST_FROM_MS
    )
    with_late_points_df = points_df.union(
        points_df.withColumn("received_ms", lit(FORECAST_FROM_MS))
    )
    assert_rows(
        forecast_week(with_late_points_df, FORECAST_FROM_MS),
        forecast_week(before_cutoff_df, FORECAST_FROM_MS),
    )


def test_forecast_trains_on_old_weeks_but_ignores_outlier_timestamps(spark):
    start_ms = FORECAST_FROM_MS - 10 * WEEK_MS
    steady_rate_df = spark.range(start_ms, start_ms + WEEK_MS, HOUR_MS // 20)
    sparse_outliers_df = spark.range(-100 * WEEK_MS, 0, 23 * HOUR_MS)
    near_epoch_df = spark.range(50_000)
    points_df = (
        steady_rate_df.union(sparse_outliers_df)
        .union(near_epoch_df)
        .select(col("id").alias("timestamp_ms"))
    )
    forecast_df = forecast_week(
        points_df.withColumn("received_ms", lit(0)), FORECAST_FROM_MS
    )
    assert_rows(forecast_df.select("predicted_points"), [(20.0,)] * 168)


def test_jobs_with_anomalous_order_or_timing_rank_first(spark):
    normal_statuses = ["QUEUED", "RUNNING", "STOPPED"]
    histories = {
        f"usual-{i}": (normal_statuses, MINUTE_MS + 100 * i) for i in range(60)
    }
    histories |= {
        "backwards": (normal_statuses[::-1], MINUTE_MS),
        "slow": (normal_statuses, WEEK_MS),
    }
    messages = (
        {"job_id": job_id, "job_status": status, "timestamp_ms": i * step_ms}
        for job_id, (statuses, step_ms) in histories.items()
        for i, status in enumerate(statuses)
    )
    ranked_jobs = (
        rank_histories(make_table_df(spark, "job_messages", *messages))
        .orderBy("rank")
        .collect()
    )
    assert [job.rank for job in ranked_jobs] == list(range(1, len(histories) + 1))
    anomalies = {job.job_id: job for job in ranked_jobs[:2]}
    assert (
        anomalies["backwards"].order_surprise > anomalies["backwards"].timing_surprise
    )
    assert anomalies["slow"].order_surprise < anomalies["slow"].timing_surprise


def compute_expected_scores(histories):
    """Compute each job's anomaly score from its statuses and the seconds between them."""
    steps_by_job = {
        job_id: list(
            zip(
                pairwise([None, *statuses, None]), [None, *durations, None], strict=True
            )
        )
        for job_id, (statuses, durations) in histories.items()
    }
    durations_by_transition = defaultdict(list)
    outgoing_counts = Counter()
    for history in steps_by_job.values():
        for transition, duration in history:
            durations_by_transition[transition].append(duration)
            outgoing_counts[transition[0]] += 1

    def compute_surprisal(transition, duration):
        order_surprisal = math.log(
            (outgoing_counts[transition[0]] + 5)
            / len(durations_by_transition[transition])
        )
        if duration is None:
            return order_surprisal
        log_durations = np.log1p(durations_by_transition[transition])
        p25, p50, p75 = np.quantile(
            log_durations, [0.25, 0.5, 0.75], method="inverted_cdf"
        )
        return order_surprisal + 2 * math.log1p(
            ((math.log1p(duration) - p50) / max(p75 - p25, 0.25)) ** 2
        )

    surprisals_by_job = {
        job_id: [compute_surprisal(*step) for step in steps_by_job[job_id]]
        for job_id in steps_by_job
    }
    return {
        job_id: mean(surprisals) + max(surprisals) - math.log(len(surprisals))
        for job_id, surprisals in surprisals_by_job.items()
    }


def test_rare_transitions_and_long_histories_are_fully_scored_when_split_across_tasks(
    spark,
):
    histories = {
        f"usual-{i}": (["QUEUED", "RUNNING", "STOPPED"], [5 + i, 90]) for i in range(50)
    }
    for i in range(210):
        histories[f"odd-{i}"] = ["QUEUED", f"error {i % 70}", "STOPPED"], [
            1 + i,
            300 - i,
        ]
    histories["endless"] = ["RUNNING", "RESIZING"] * 1100, [
        1 + i % 37 for i in range(2199)
    ]
    messages = (
        {
            "job_id": job_id,
            "job_status": status,
            "timestamp_ms": elapsed_seconds * SECOND_MS,
        }
        for job_id, (statuses, durations) in histories.items()
        for status, elapsed_seconds in zip(
            statuses, accumulate(durations, initial=0), strict=True
        )
    )
    with settings(spark, {TASK_ROWS_SETTING: "500"}):
        ranked_jobs = rank_histories(
            make_table_df(spark, "job_messages", *messages)
        ).collect()
    assert sorted((job.job_id, job.n_steps) for job in ranked_jobs) == sorted(
        (job_id, len(statuses) + 1) for job_id, (statuses, _) in histories.items()
    )
    scores = {job.job_id: job.score for job in ranked_jobs}
    assert scores == pytest.approx(compute_expected_scores(histories), abs=1e-6)


def test_every_job_with_a_status_is_ranked_by_its_score(spark, tables):
    ranked_jobs = (
        queries.unusual_job_histories(spark, tables.path).orderBy("rank").collect()
    )
    events = tables.rows("job_status_events") + tables.rows("workflow_status_events")
    assert sorted(job.job_id for job in ranked_jobs) == sorted(
        {event["job_id"] for event in events}
    )
    scores = [job.score for job in ranked_jobs]
    assert all(map(math.isfinite, scores)) and scores == sorted(scores, reverse=True)
