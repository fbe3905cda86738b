"""Tests that approximate results match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from eventlens.functions.times import DAY_MS, HOUR_MS
from eventlens.plans.jobreports.queries import (
    job_run_time_quantiles_approx,
    noisy_jobs_approx,
)
from eventlens.plans.series.queries import arrival_delay_quantiles_approx
from eventlens.plans.sessions.queries import active_sessions_approx


@pytest.fixture(params=["tables", "large_tables"])
def data(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(values, estimates, rank_error):
    values = sorted(values)
    for quantile, estimate in estimates.items():
        lower_rank = bisect_left(values, estimate)
        upper_rank = bisect_right(values, estimate)
        assert lower_rank < upper_rank
        assert (
            lower_rank / len(values) - rank_error
            <= quantile
            <= upper_rank / len(values) + rank_error
        )


def test_active_sessions(spark, data):
    exact_by_window = {
        row["window_start_ms"]: row for row in data.rows("active_sessions")
    }
    estimates = active_sessions_approx(spark, data.path).collect()
    assert sorted(row.window_start_ms for row in estimates) == sorted(exact_by_window)
    for row in estimates:
        expected = exact_by_window[row.window_start_ms]
        assert row.n_entries == expected["n_entries"]
        assert (
            1
            <= row.approx_sessions
            == pytest.approx(expected["n_sessions"], rel=0.05, abs=2)
        )


def test_noisy_jobs(spark, data):
    estimates = {row[:2]: row for row in noisy_jobs_approx(spark, data.path).collect()}
    for job in data.rows("daily_job_messages"):
        exact_share = job["n_messages"] / job["day_messages"]
        if row := estimates.pop((job["day_start_ms"], job["job_id"]), None):
            assert row.day_messages == job["day_messages"]
            assert row.approx_messages / row.day_messages == pytest.approx(
                exact_share, abs=0.005
            )
            assert exact_share >= 0.005
        else:
            assert exact_share < 0.01
    assert not estimates


def test_arrival_delay_quantiles(spark, data):
    delays_by_table_day = defaultdict(list)
    for table in ("job_messages", "session_entries", "series_points"):
        for row in data.rows(table):
            if row["timestamp_ms"] is not None:
                day_start_ms = row["received_ms"] // DAY_MS * DAY_MS
                delays_by_table_day[table, day_start_ms].append(
                    row["received_ms"] - row["timestamp_ms"]
                )
    for row in arrival_delay_quantiles_approx(spark, data.path).collect():
        delays = delays_by_table_day.pop(row[:2])
        assert (row.n_rows, row.n_late) == (
            len(delays),
            sum(d > 6 * HOUR_MS for d in delays),
        )
        assert_quantiles(
            delays, {0.5: row.p50_ms, 0.95: row.p95_ms, 0.99: row.p99_ms}, 0.001
        )
    assert not delays_by_table_day
