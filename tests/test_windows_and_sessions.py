"""Example-based tests for sessionization and window reports."""

from datetime import timedelta

from eventlens.functions.times import (
    HOUR_MS,
    day_start,
    elapsed_millis,
    floor_div,
    format_iso_instant,
)
from eventlens.operators.windows import TWO_DAYS_HOURLY, TWO_HOURS_HOURLY, WindowGrid
from eventlens.plans.series.points import write_window_report
from eventlens.plans.sessions.building import sessions_per_window, whole_sessions
from eventlens.session import settings
from tests.support.avro_bytes import read_container
from tests.support.files import data_files, text_lines
from tests.support.odd_rows import MARCH_MS
from tests.support.tables import assert_rows, make_table_df, make_df

SESSION_ENTRY_SCHEMA = (
    "session_id string, status string, session_start boolean, timestamp_ms bigint"
)


def test_session_requires_start_flag_on_at_least_one_entry(spark):
    entries = [
        (session_id, status, ts in start_timestamps, ts)
        for session_id, start_timestamps in {
            "all": (0, 1, 2),
            "last": (2,),
            "none": (),
        }.items()
        for ts, status in enumerate(["opened", "editing", "done"])
    ]
    sessions_df = whole_sessions(make_df(spark, entries, SESSION_ENTRY_SCHEMA))
    assert_rows(sessions_df, [("all", 0, 2, "done"), ("last", 0, 2, "done")])


def test_session_is_truncated_to_each_window_containing_its_start(spark):
    timestamps = [MARCH_MS + hours * HOUR_MS for hours in (0, 36, 72)]
    entries_df = make_df(
        spark,
        [("s", f"step {i}", i == 0, ts) for i, ts in enumerate(timestamps)],
        SESSION_ENTRY_SCHEMA,
    )
    assert_rows(
        sessions_per_window(entries_df, TWO_DAYS_HOURLY).drop("window_start_ms"),
        [("s", timestamps[0], timestamps[0], "step 0")] * 36
        + [("s", timestamps[0], timestamps[1], "step 1")] * 12,
    )


def test_window_report_matches_stored_avro_records(spark, tmp_path):
    a, b, c = (MARCH_MS + hour * HOUR_MS for hour in (8, 9, 10))
    points_df = make_table_df(
        spark, "series_points", *({"timestamp_ms": ts} for ts in (c, a, b))
    )
    write_window_report(points_df, str(tmp_path), TWO_HOURS_HOURLY)

    files = [
        read_container(path.read_bytes()) for path in data_files(tmp_path / "windows")
    ]
    points_by_window_end = {
        r["max_timestamp_ms"] + 1: r["timestamps_ms"]
        for file in files
        for r in file.records
    }
    assert points_by_window_end == {
        b: [a],
        c: [a, b],
        c + HOUR_MS: [b, c],
        c + 2 * HOUR_MS: [c],
    }
    assert text_lines(tmp_path / "report")[1] == (
        "[2024-03-01T07:59:59.999Z, 2024-03-01T09:59:59.999Z): "
        "2024-03-01T08:00:00.000Z,2024-03-01T09:00:00.000Z"
    )


def test_multi_file_report_is_ordered_by_line_number(spark, tmp_path):
    points_df = spark.range(-50_000, 50_000, 199).toDF("timestamp_ms")
    grid = WindowGrid(timedelta(milliseconds=3), timedelta(milliseconds=2))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        lines = sorted(write_window_report(points_df, str(tmp_path), grid).collect())
    assert len(data_files(tmp_path / "report")) > 1
    assert [line.line_no for line in lines] == list(range(1, len(lines) + 1))
    assert [line.report_line for line in lines] == text_lines(tmp_path / "report")


def test_time_arithmetic_is_exact_up_to_64_bit_limits(spark):
    timestamps = [-(2**63), -HOUR_MS - 1, -HOUR_MS, -1, 0, 2**53 + 1, 2**63 - 1]
    timestamps_df = make_df(spark, zip(timestamps), "t bigint")
    assert_rows(
        timestamps_df.select(floor_div("t", HOUR_MS)),
        [(ts // HOUR_MS,) for ts in timestamps],
    )

    interval_df = make_df(spark, [(-1, 2**63 - 1)], "a bigint, b bigint")
    assert_rows(
        interval_df.select(
            day_start("a"),
            format_iso_instant("a"),
            format_iso_instant("b"),
            elapsed_millis("a", "b"),
        ),
        [(-24 * HOUR_MS, "1969-12-31T23:59:59.999Z", str(2**63 - 1), 2**63 - 1)],
    )
