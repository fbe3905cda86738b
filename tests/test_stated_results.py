"""Test that queries expressible in SQL exactly match their reference SQL results."""

from eventlens.plans.records import queries as records
from eventlens.plans.series import queries as series
from eventlens.plans.sessions import queries as sessions
from eventlens.plans.transfer import queries as transfer
from eventlens.streaming import queries as streams
from tests.support.tables import assert_matches_sql, parametrize_queries


@parametrize_queries(
    sessions.build_sessions,
    sessions.windowed_sessions,
    sessions.fullest_windowed_sessions,
    sessions.group_values,
    sessions.session_runs,
    sessions.session_gap_visits,
    sessions.session_start_audit,
    sessions.session_daily_outcomes,
    sessions.session_funnel,
)
def test_sessions(spark, tables, query):
    assert_matches_sql(spark, tables, query)


@parametrize_queries(
    series.with_event_time,
    series.sliding_windows,
    series.window_points,
    series.window_point_pages,
    series.window_report,
    series.window_counts,
    series.series_gaps,
    series.window_spikes,
    series.window_completeness,
)
def test_series(spark, tables, query):
    assert_matches_sql(spark, tables, query)


def test_sort_windows_matches_reference_order(spark, tables):
    windows_df = series.sort_windows(spark, tables.path)
    assert windows_df.toArrow().to_pylist() == tables.rows("window_points")


@parametrize_queries(
    transfer.transfer_manifest,
    transfer.transfer_request_report,
    transfer.transfer_files,
    transfer.transfer_resume,
    transfer.transfer_audit,
)
def test_transfers(spark, tables, query):
    assert_matches_sql(spark, tables, query)


def test_streaming_sessions_match_batch_results(spark, tables):
    assert_matches_sql(spark, tables, streams.build_sessions_stream, "build_sessions")
