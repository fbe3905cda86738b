"""Test report edge cases on small synthetic datasets with hand-computed expected results."""

import json

import pytest

from eventlens.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, WEEK_MS
from eventlens.plans.joblogs.messages import REQUEST
from eventlens.plans.jobreports import queries as jobreports
from eventlens.plans.series import queries as series
from eventlens.plans.sessions import queries as sessions
from eventlens.plans.transfer import queries as transfer
from tests.support.tables import Tables, assert_rows

HALF_HOUR_MS = 30 * MINUTE_MS


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **rows_by_table: query(
        spark, Tables.create(tmp_path, **rows_by_table).path
    )


def make_message(job_id, time, received_ms=None, **fields):
    arrival_ms = (time or 0) if received_ms is None else received_ms
    return {"job_id": job_id, "timestamp_ms": time, "received_ms": arrival_ms, **fields}


def make_creation_message(
    job_id, time, project_id="p", name="nightly", workers=None, **options
):
    environment = {"options": options, "worker_pools": [{"num_workers": workers}]}
    request = {"job": {"name": name, "workflow": {"environment": environment}}}
    return make_message(
        job_id, time, project_id=project_id, **{REQUEST: json.dumps(request)}
    )


def make_status_message(job_id, time, status, received_ms=None):
    return make_message(job_id, time, received_ms, workflow_status=status)


def job(job_id, start_ms, end_ms, status="SUCCEEDED", **creation_kwargs):
    return [
        make_creation_message(job_id, start_ms, **creation_kwargs),
        make_status_message(job_id, end_ms, status),
    ]


def entries(session_id, *timestamped_statuses):
    """Build session entries, setting the start flag on those with status "opened"."""
    common_fields = {"session_id": session_id, "received_ms": 0}
    return [
        common_fields
        | {"timestamp_ms": ts, "status": status, "session_start": status == "opened"}
        for ts, status in timestamped_statuses
    ]


def make_points(*timestamps, delay_ms=0):
    return [{"timestamp_ms": ts, "received_ms": ts + delay_ms} for ts in timestamps]


def test_lifecycle_audit(run):
    messages = [
        *job("fine", 5, 5) * 2,
        make_creation_message("fine", None, project_id=None),
        make_message("fine", 5, job_status="at the end"),
        make_message("orphan", None),
        make_creation_message("shared", 1),
        make_creation_message("shared", None, project_id=""),
        *job("early", 5, 4, "ACTIVE"),
        *job("tied", 1, 9, "a"),
        make_status_message("tied", 9, "a "),
        *job("undead", 1, 2, "FAILED"),
        make_message("undead", 3, job_status=""),
        *job("lower case", 1, 2, "failed"),
        make_status_message("lower case", 3, "ACTIVE"),
    ]
    flagged_ids = ["orphan", "shared", "early", "tied", "undead"]
    assert_rows(
        run(jobreports.job_lifecycle_audit, job_messages=messages),
        [
            (job_id, *(job_id == flagged_id for flagged_id in flagged_ids))
            for job_id in flagged_ids
        ],
    )


def test_stalled_jobs(run):
    messages = [
        make_message(None, None, DAY_MS + 10),
        make_status_message("just a day", 0, "ACTIVE", 10),
        *job("stalled", 1, 9, "ACTIVE"),
        *job("finished", 1, 2, "CANCELLED"),
        make_status_message("untimed end", None, "FAILED", 0),
    ]
    assert_rows(
        run(jobreports.stalled_jobs, job_messages=messages),
        [
            ("stalled", "p", "ACTIVE", 9, DAY_MS + 1),
            ("untimed end", None, None, 0, DAY_MS + 10),
        ],
    )


def test_concurrency_peaks(run):
    messages = [
        *job("a", 0, 10),
        *job("b", 10, 20),
        *job("c", 15, 30, "ACTIVE"),
        *job("d", 25, 26),
    ]
    messages += [*job("instant", 15, 15), *job("ownerless", -3, 1, project_id=None)]
    assert_rows(
        run(jobreports.job_concurrency_peaks, job_messages=messages),
        [("p", 4, 2, 15), (None, 1, 1, -3)],
    )


def test_failure_streaks(run):
    messages = [
        *job("a", 1, 9, "FAILED"),
        *job("b", 2, 9, "CANCELLED"),
        *job("c", 3, 9, "FAILED"),
    ]
    messages += [
        *job("d", 3, 8),
        *job("e", 4, 5, "FAILED"),
        *job("f", 5, 6, name="other"),
    ]
    messages += job("unnamed", 1, 2, "FAILED", name=None)
    assert_rows(
        run(jobreports.job_failure_streaks, job_messages=messages),
        [("a", "p", "nightly", 1, 2, "d", 8), ("e", "p", "nightly", 4, 1, None, None)],
    )


def test_slow_runs(run):
    messages = [
        row for ms in (0, 1, 9, 10, 20, 30, 31) for row in job(f"run {ms}", 0, ms)
    ]
    messages += [
        row for ms in (1, 2, 3, 99) for row in job(f"rare {ms}", 0, ms, name="rare")
    ]
    messages += job("failed", 0, 500, "FAILED")
    slow_runs_df = run(jobreports.slow_job_runs, job_messages=messages)
    assert_rows(slow_runs_df, [("run 31", "p", "nightly", 31, 10, 6)])


def test_daily_snapshot(run):
    messages = [
        make_status_message("a", 5, "ACTIVE", DAY_MS - 1),
        make_status_message("a", 4, "PENDING", DAY_MS),
        make_status_message("b", 1, "", DAY_MS),
        make_message(None, None, 3 * DAY_MS),
        make_status_message("a", 5, "BLOCKED", 4 * DAY_MS),
    ]
    statuses_by_day = {
        0: ["ACTIVE"],
        1: ["ACTIVE", ""],
        3: ["ACTIVE", ""],
        4: ["BLOCKED", ""],
    }
    assert_rows(
        run(jobreports.workflow_status_daily_snapshot, job_messages=messages),
        [
            (day * DAY_MS, status, 1)
            for day, statuses in statuses_by_day.items()
            for status in statuses
        ],
    )


def test_worker_hours(run):
    messages = [
        *job("overnight", -HALF_HOUR_MS, 2 * HOUR_MS, workers=4),
        *job("to midnight", 23 * HOUR_MS, DAY_MS, "CANCELLED", workers=3),
        make_status_message("to midnight", 9 * WEEK_MS + 1, "SUCCEEDED", 8 * WEEK_MS),
        *job("negative", 0, 1, "FAILED", workers=-1),
        *job("unsized", 0, 1, project_id=None),
        *job("instant", 5, 5, workers=9),
    ]
    assert_rows(
        run(jobreports.project_worker_hours, job_messages=messages),
        [
            ("p", -DAY_MS, 1, 0, 2.0, 0.0),
            ("p", 0, 3, 1, 11.0, 3.0),
            (None, 0, 1, 1, 0.0, 0.0),
        ],
    )


def test_input_freshness(run):
    messages = [
        *job("old", 0, 4, output="t"),
        *job("broken", 0, 7, "FAILED", output="t"),
    ]
    messages += [
        *job("running", 0, 8, "ACTIVE", output="t"),
        *job("too late", 0, 10, output="t"),
    ]
    messages += [
        make_creation_message("reader", 10, input="t"),
        make_creation_message("first", 4, input="t"),
    ]
    assert_rows(
        run(jobreports.job_input_freshness, job_messages=messages),
        [("reader", "t", "broken", "FAILED", 3), ("first", "t", None, None, None)],
    )


def test_recurring_job_changes(run):
    messages = [*job("a", 1, 2, workers=2), *job("b", 2, 3, workers=2)]
    messages += [*job("c", 3, 4, "FAILED", workers=8), make_creation_message("d", 4)]
    assert_rows(
        run(jobreports.recurring_job_changes, job_messages=messages).drop(
            "project_id", "job_name"
        ),
        [
            ("c", "n_workers", "2", "8", "SUCCEEDED", "FAILED"),
            ("d", "n_workers", "8", None, "FAILED", None),
        ],
    )


def test_session_funnel(run):
    funnel_window_ms = 2 * DAY_MS
    session_entries = [
        *entries(
            "whole",
            (0, "opened"),
            (0, "editing"),
            (1, "submitted"),
            (funnel_window_ms - 1, "done"),
        ),
        *entries(
            "slow",
            (0, "opened"),
            (1, "editing"),
            (2, "submitted"),
            (funnel_window_ms, "done"),
        ),
        *entries("tied", (0, "opened"), (1, "editing"), (1, "submitted"), (2, "done")),
        *entries("before", (-2, "editing"), (-1, "opened"), (0, "Editing")),
        *entries("unstarted", (0, "editing")),
    ]
    assert_rows(
        run(sessions.session_funnel, session_entries=session_entries),
        [(0, 3, 3, 2, 1), (-DAY_MS, 1, 0, 0, 0)],
    )


def test_session_runs(run):
    session_entries = (
        entries(
            "s", (0, "idle"), (1, "opened"), (4, "done"), (5, "idle"), (5, "opened")
        )
        * 2
    )
    assert_rows(
        run(sessions.session_runs, session_entries=session_entries),
        [("s", 1, 1, 4, "done", 2), ("s", 2, 5, 5, "opened", 2)],
    )


def test_gap_visits(run):
    session_entries = entries(
        "s", (0, "idle"), (0, "idle"), (HALF_HOUR_MS, "opened"), (HOUR_MS + 1, "done")
    )
    assert_rows(
        run(sessions.session_gap_visits, session_entries=session_entries),
        [
            ("s", 0, HALF_HOUR_MS, 2, True, "opened"),
            ("s", HOUR_MS + 1, HOUR_MS + 1, 1, False, "done"),
        ],
    )


def test_spikes(run):
    counts_by_hour = {-48: 24, 0: 2, 200: 24, 248: 3, 400: 24, 449: 3}
    timestamps = [
        hour * HOUR_MS + 1
        for hour, count in counts_by_hour.items()
        for _ in range(count)
    ]
    spikes_df = run(series.window_spikes, series_points=make_points(*timestamps))
    assert_rows(spikes_df, [(248 * HOUR_MS, 3, 0.5, 6.0)])


def test_gaps(run):
    points = make_points(-HALF_HOUR_MS - 1, 0, 0, HALF_HOUR_MS, WEEK_MS)
    assert_rows(
        run(series.series_gaps, series_points=points),
        [
            (-HALF_HOUR_MS - 1, 0, HALF_HOUR_MS + 1),
            (HALF_HOUR_MS, WEEK_MS, WEEK_MS - HALF_HOUR_MS),
        ],
    )


def test_window_completeness(run):
    delays = -HOUR_MS - 1, -HOUR_MS, 6 * HOUR_MS, 6 * HOUR_MS + 1
    points = [row for delay_ms in delays for row in make_points(0, delay_ms=delay_ms)]
    assert_rows(
        run(series.window_completeness, series_points=points),
        [(-HOUR_MS, 4, 2, 0.5, 5 * HOUR_MS + 1), (0, 4, 2, 0.5, 4 * HOUR_MS + 1)],
    )


def test_transfer_audit(run):
    sources = dict.fromkeys(
        "/a/same /a/cut /a/longer /a/new /a/twin /b/twin".split(), b"ab"
    )
    targets = {"same": b"ab", "cut": b"", "longer": b"abc", "lost": b"x", "stray": b"x"}
    audit_df = run(
        transfer.transfer_audit,
        transfer_requests=[
            {"request_id": 1, "input_uri": "ftp://s/?/*", "output_dir": "o/"}
        ],
        remote_files=[
            {"server": "s", "source_path": path, "file_bytes": content}
            for path, content in (sources | {"/a/lost": None}).items()
        ],
        target_files=[
            {"target_path": f"o/{name}", "file_bytes": b} for name, b in targets.items()
        ],
    )
    assert_rows(
        audit_df,
        [
            ("o/same", "same", 1, 2, 2),
            ("o/cut", "truncated", 1, 2, 0),
            ("o/longer", "different", 1, 2, 3),
            ("o/new", "missing", 1, 2, None),
            ("o/twin", "conflict", 2, None, None),
            ("o/lost", "unreadable", 1, None, 1),
            ("o/stray", "stray", 0, None, 1),
        ],
    )
