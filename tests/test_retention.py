"""Test retention and expiration of stored job log messages."""

from datetime import timedelta

import pytest

from eventlens.functions.times import DAY_MS
from eventlens.plans.joblogs.messages import REQUEST
from eventlens.plans.joblogs.retention import JobLog
from eventlens.plans.joblogs.summary import summarize_jobs
from eventlens.sources.tables import read_table
from tests.support.files import SimulatedCrash, snapshot, stopping_at_rename
from tests.support.tables import assert_rows, make_table_df

WEEK = timedelta(days=7)


def make_message(received_ms, time=None, job_id="j", **fields):
    return {
        "job_id": job_id,
        "received_ms": received_ms,
        "timestamp_ms": time,
        **fields,
    }


MESSAGE_WITH_BOTH_STATUSES = make_message(-5, 9, job_status="b", workflow_status="")
RETAINED_MESSAGES = [
    make_message(2, 1, project_id="p", **{REQUEST: "a"}),
    MESSAGE_WITH_BOTH_STATUSES,
    make_message(2 * DAY_MS + 7, 9, job_status="b"),
    *[make_message(9 * DAY_MS + 7, job_id=None)] * 2,
]
EXPIRING_MESSAGES = [
    make_message(2, 1, project_id="p", **{REQUEST: "b"}),
    make_message(1, None, **{REQUEST: ""}),
    MESSAGE_WITH_BOTH_STATUSES,
    make_message(-9, 9, job_status="a"),
    make_message(DAY_MS, 99, job_id=None, job_status="z"),
    make_message(2 * DAY_MS + 6, None, job_status="z"),
]


@pytest.fixture
def log(spark, tmp_path):
    job_log = JobLog(spark, str(tmp_path))
    job_log.append(
        make_table_df(spark, "job_messages", *EXPIRING_MESSAGES, *RETAINED_MESSAGES)
    )
    return job_log


def test_expire_retains_summary_inputs_and_recent_messages_and_skips_newer_partitions(
    spark, log, tmp_path
):
    latest_partition_snapshot = snapshot(tmp_path / "arrival_day=9")
    assert log.expire(WEEK) == len(EXPIRING_MESSAGES)
    assert_rows(log.read(), make_table_df(spark, "job_messages", *RETAINED_MESSAGES))
    assert snapshot(tmp_path / "arrival_day=9") == latest_partition_snapshot
    log_snapshot = snapshot(tmp_path)
    assert log.expire(WEEK) == 0 and snapshot(tmp_path) == log_snapshot


def test_expire_recovers_from_crash_at_any_rename_without_data_loss(
    spark, log, tmp_path
):
    with stopping_at_rename(0), pytest.raises(SimulatedCrash):
        log.expire(WEEK)
    assert_rows(
        log.read(),
        make_table_df(spark, "job_messages", *EXPIRING_MESSAGES, *RETAINED_MESSAGES),
    )
    # Each retry advances one step: past staging the new output, then through the four day partitions.
    for rename_index in [3, *[1] * 8]:
        with stopping_at_rename(rename_index), pytest.raises(SimulatedCrash):
            log.expire(WEEK)
        assert_rows(
            log.read(), make_table_df(spark, "job_messages", *RETAINED_MESSAGES)
        )
    assert log.expire(WEEK) == 0
    assert_rows(spark.read.parquet(str(tmp_path)).drop("arrival_day"), log.read())


def test_expire_preserves_job_summaries(spark, tables, tmp_path):
    messages_df = read_table(spark, tables.path, "job_messages")
    log = JobLog(spark, str(tmp_path))
    log.append(messages_df)
    assert log.expire(timedelta(0)) > messages_df.count() / 2
    assert_rows(summarize_jobs(log.read()), summarize_jobs(messages_df))
