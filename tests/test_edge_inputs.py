"""Tests that queries handle empty tables and extreme timestamps without failing."""

import pytest

from eventlens.catalog import all_queries
from eventlens.plans.joblogs.messages import REQUEST
from eventlens.plans.jobreports import queries as jobreports
from eventlens.plans.series import queries as series
from eventlens.plans.sessions import queries as sessions
from tests.support.tables import Tables, parametrize_queries

EMPTY_INPUT_ROW_COUNTS = {"sharded_sink": 3, "window_volume_forecast": 168}


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory):
    return Tables.create(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def wild_clocks(tmp_path_factory):
    timestamp_rows = [
        {"timestamp_ms": timestamp_ms, "received_ms": 0}
        for timestamp_ms in (-(2**63), 0, 10**17, 2**63 - 1)
    ]
    job = {"job_id": "j", "workflow_status": "FAILED", REQUEST: ""}
    session = {"session_id": "s", "status": "editing", "session_start": True}
    return Tables.create(
        tmp_path_factory.mktemp("wild"),
        job_messages=[
            job | row | {"job_status": str(i)} for i, row in enumerate(timestamp_rows)
        ],
        session_entries=[session | row for row in timestamp_rows],
        series_points=timestamp_rows,
    )


@parametrize_queries(*all_queries().values())
def test_empty_tables(spark, empty_tables, query):
    rows = query(spark, empty_tables.path).collect()
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(query.__name__, 0)


@parametrize_queries(
    jobreports.project_job_outcomes,
    jobreports.job_status_transitions,
    sessions.fullest_windowed_sessions,
    sessions.session_gap_visits,
    sessions.session_funnel,
    series.window_report,
    series.series_gaps,
    series.arrival_delay_quantiles_approx,
)
def test_timestamps_at_int64_limits(spark, wild_clocks, query):
    assert query(spark, wild_clocks.path).collect()
