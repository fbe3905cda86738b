"""Test incremental output of streaming jobs and their recovery after a stop or crash."""

from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from eventlens.functions.punctuality import DEFAULT_ARRIVAL_TOLERANCE
from eventlens.functions.times import DAY_MS, HOUR_MS, WEEK_MS
from eventlens.operators.windows import TWO_HOURS_HOURLY, WindowGrid, sliding_windows
from eventlens.plans.joblogs.messages import REQUEST, status_events
from eventlens.plans.joblogs.parsing import parse_lines
from eventlens.plans.records.conversion import with_json_text
from eventlens.plans.series.points import points_per_window
from eventlens.plans.sessions.building import sessions_per_window
from eventlens.schemas import JOB_LOG_MESSAGE, LEFT
from eventlens.session import SHUFFLE_PARTITIONS, settings
from eventlens.sources.tables import TABLE_SCHEMAS, read_table
from eventlens.streaming.avro_inbox import AvroMerger, FolderWatcher
from eventlens.streaming.base import LateDataError
from eventlens.streaming.completions import JobCompletions
from eventlens.streaming.joblogs import DistinctMessages, JobSummaries, LogSplitter
from eventlens.streaming.mirror import Mirror
from eventlens.streaming.replay import replay
from eventlens.streaming.sessions import CurrentSessions
from eventlens.streaming.silence import SilenceAlerts
from eventlens.streaming.windows import WindowedPoints, WindowedSessions
from tests.support.avro_bytes import encode_container
from tests.support.files import snapshot, stopping_before_commit, write_files
from tests.support.tables import assert_rows, make_table_df


class RestartingJob:
    """Test harness that restarts a job for each batch, forcing it to replay the previous batch."""

    def __init__(self, spark, base_dir, table, make_job):
        self._spark = spark
        self._folder = base_dir
        self._table = table
        self._make_job = make_job

    def send(self, *rows, last=False):
        input_dir = str(self._folder / "in")
        make_table_df(self._spark, self._table, *rows).coalesce(1).write.mode(
            "append"
        ).parquet(input_dir)
        delete_last_commits(self._folder / "job")
        stream_df = self._spark.readStream.schema(TABLE_SCHEMAS[self._table]).parquet(
            input_dir
        )
        with self._make_job(self._spark, str(self._folder / "job")).start(
            stream_df
        ) as self.job:
            self.job.finish() if last else self.job.catch_up()
        return self.job.read()


def delete_last_commits(job_dir: Path):
    """Delete each checkpoint's last batch commit to simulate a crash between write and commit."""
    for checkpoint_dir in job_dir.glob("checkpoints/*"):
        last_batch_id = max(
            int(path.name) for path in checkpoint_dir.glob("offsets/[0-9]*")
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (checkpoint_dir / "commits" / name).unlink(missing_ok=True)


def make_event(time_ms, delay_ms=0, **fields):
    return {"timestamp_ms": time_ms, "received_ms": time_ms + delay_ms, **fields}


def make_session_entry(time_ms, status, is_start=False, delay_ms=0):
    return make_event(
        time_ms, delay_ms, session_id="s", status=status, session_start=is_start
    )


def test_row_level_transforms_support_streaming(spark, tables, tmp_path):
    def transform(df):
        json_df = with_json_text(parse_lines(df, permissive=True), JOB_LOG_MESSAGE)
        return sliding_windows(
            status_events(json_df, "job_status", ["json_text"]), TWO_HOURS_HOURLY
        )

    lines_df = read_table(spark, tables.path, "job_log_lines")
    stream_df = spark.readStream.schema(lines_df.schema).parquet(
        f"{tables.path}/job_log_lines.*"
    )
    writer = transform(stream_df).writeStream.trigger(availableNow=True)
    writer.start(
        f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/state"
    ).awaitTermination()
    assert_rows(spark.read.parquet(f"{tmp_path}/out"), transform(lines_df))


def test_late_status_does_not_overwrite_newer_status(spark, tmp_path):
    runner = RestartingJob(spark, tmp_path, "job_messages", JobSummaries)
    summaries_df = runner.send(make_event(5, job_id="j", job_status="new"))
    assert_rows(summaries_df, [("j", None, None, False, (5, "new"), None)])
    late_event = make_event(
        1, WEEK_MS, job_id="j", job_status="old", project_id="p", **{REQUEST: ""}
    )
    assert_rows(runner.send(late_event), [("j", "p", None, True, (5, "new"), None)])


def test_session_becomes_visible_when_start_event_arrives(spark, tmp_path):
    runner = RestartingJob(spark, tmp_path, "session_entries", CurrentSessions)
    assert runner.send(make_session_entry(9, "done")).isEmpty()
    assert_rows(
        runner.send(make_session_entry(1, "opened", True, WEEK_MS)),
        [("s", 1, 9, "done")],
    )


def test_deduplicates_messages_regardless_of_lateness(spark, tmp_path):
    runner = RestartingJob(spark, tmp_path, "job_messages", DistinctMessages)
    runner.send(make_event(0, 7), make_event(0, 3), make_event(0, 5))
    messages_df = runner.send(make_event(0, 100 * WEEK_MS), make_event(0, 8, job_id=""))
    assert_rows(messages_df.select("job_id", "first_received_ms"), [(None, 3), ("", 8)])


def test_output_is_exactly_once_after_crash_between_sinks(spark, tmp_path):
    # The log lines are synthetic, and one is intentionally malformed.
    line = f'{{"job_id":"j","timestamp_ms":1,"job_status":"a","workflow_status":"b","{REQUEST}":0}}'
    runner = RestartingJob(spark, tmp_path, "job_log_lines", LogSplitter)
    with stopping_before_commit(0, "job_status"), pytest.raises(
        StreamingQueryException
    ):
        runner.send({"line_id": 1, "raw_line": line})
    assert_rows(
        runner.send({"line_id": 2, "raw_line": "{bad"}).select("line_id", "branch"),
        [(1, "creation"), (1, "job_status"), (1, "workflow_status"), (2, "quarantine")],
    )
    assert_rows(runner.job.quarantined(), [(2, "{bad")])


def test_creation_and_end_events_join_in_either_order_within_one_week(spark, tmp_path):
    def make_end_event(job_id, time_ms):
        return make_event(time_ms, job_id=job_id, workflow_status="FAILED")

    runner = RestartingJob(spark, tmp_path, "job_messages", JobCompletions)
    assert runner.send(
        make_end_event("a", 5), make_event(0, job_id="b", **{REQUEST: ""})
    ).isEmpty()
    late_creation = make_event(0, HOUR_MS, job_id="a", **{REQUEST: ""})
    completions_df = runner.send(
        late_creation,
        make_end_event("a", 5),
        make_end_event("b", WEEK_MS),
        make_end_event("b", WEEK_MS + 1),
    )
    assert_rows(completions_df.select("job_id", "run_ms"), [("a", 5), ("b", WEEK_MS)])


def test_silence_alert_fires_after_deadline_passes(spark, tmp_path):
    runner = RestartingJob(spark, tmp_path, "job_messages", SilenceAlerts)
    end_event = make_event(0, job_id="finished", workflow_status="FAILED")
    assert runner.send(
        make_event(0, job_id="quiet"),
        make_event(0, job_id="just"),
        end_event,
        make_event(HOUR_MS),
    ).isEmpty()
    first_alert = ("quiet", 0, HOUR_MS, 1)
    assert_rows(
        runner.send(
            make_event(HOUR_MS, job_id="just"), make_event(HOUR_MS + 1, job_id="quiet")
        ),
        [first_alert],
    )
    assert_rows(
        runner.send(make_event(2 * HOUR_MS, job_id="finished"), make_event(DAY_MS)),
        [
            first_alert,
            ("just", HOUR_MS, 2 * HOUR_MS, 1),
            ("quiet", HOUR_MS + 1, 2 * HOUR_MS + 1, 2),
        ],
    )


def test_state_store_tracks_alert_numbers_and_job_completion_across_restarts(
    spark, tmp_path
):
    def make_job_event(hour, **fields):
        return make_event(hour * HOUR_MS, job_id="j", **fields)

    runner = RestartingJob(spark, tmp_path, "job_messages", SilenceAlerts)
    runner.send(make_job_event(0), make_job_event(2), make_job_event(4))
    runner.send(
        make_job_event(6),
        make_job_event(8, workflow_status="SUCCEEDED"),
        make_job_event(10),
    )
    alerts_df = runner.send(make_job_event(12), make_event(DAY_MS))
    assert_rows(
        alerts_df,
        [("j", 2 * n * HOUR_MS, (2 * n + 1) * HOUR_MS, n + 1) for n in range(4)],
    )
    dir_names = {path.name for path in (tmp_path / "job").iterdir()}
    assert dir_names == {"alerts", "silences", "checkpoints"}


def test_windowed_sessions_are_emitted_once_after_window_closes(spark, tmp_path):
    def make_job(session, path):
        return WindowedSessions(session, path, TWO_HOURS_HOURLY)

    runner = RestartingJob(spark, tmp_path, "session_entries", make_job)
    assert runner.send(make_session_entry(-5, "opened", True)).isEmpty()
    on_time_entry = make_session_entry(5, "a", delay_ms=6 * HOUR_MS)
    late_entry = make_session_entry(6, "b", delay_ms=6 * HOUR_MS + 1)
    assert_rows(
        runner.send(
            on_time_entry, late_entry, make_session_entry(DAY_MS, "still open", True)
        ),
        [("s", -2 * HOUR_MS, -5, -5, "opened"), ("s", -HOUR_MS, -5, 5, "a")],
    )
    assert_rows(runner.job.set_aside().select("status"), [("b",)])


@pytest.mark.parametrize(
    ("duration", "period"), [(100, 45), (10, 77)], ids=["uneven", "gapped"]
)
def test_streaming_windows_match_batch_results_for_any_grid(
    spark, tables, tmp_path, duration, period
):
    grid = WindowGrid(timedelta(minutes=duration), timedelta(minutes=period))
    entries_df = read_table(spark, tables.path, "session_entries")
    on_time_df = entries_df.filter(DEFAULT_ARRIVAL_TOLERANCE.on_time())
    sessions_df = replay(
        entries_df, WindowedSessions(spark, f"{tmp_path}/sessions", grid), batches=2
    )
    assert_rows(sessions_df, sessions_per_window(on_time_df, grid))
    points_df = replay(
        entries_df, WindowedPoints(spark, f"{tmp_path}/points", grid), batches=2
    )
    assert_rows(
        points_df, points_per_window(on_time_df, grid).select(points_df.columns)
    )


def test_far_future_timestamp_does_not_close_windows(spark, tmp_path):
    def make_job(session, path):
        return WindowedPoints(session, path, TWO_HOURS_HOURLY)

    runner = RestartingJob(spark, tmp_path, "series_points", make_job)
    assert runner.send(make_event(2), make_event(WEEK_MS, -WEEK_MS)).isEmpty()
    windows_df = runner.send(make_event(1, HOUR_MS), make_event(2, HOUR_MS), last=True)
    assert_rows(windows_df, [([1, 2, 2], HOUR_MS - 1), ([1, 2, 2], 2 * HOUR_MS - 1)])
    assert_rows(runner.job.set_aside(), [(WEEK_MS, 0)])


def test_mirror_does_not_overwrite_newer_file_with_older_source(spark, tmp_path):
    def make_job(session, path):
        request = {"request_id": 1, "input_uri": "ftp://s/*/*", "output_dir": "out"}
        return Mirror(
            make_table_df(session, "transfer_requests", request),
            f"{tmp_path}/mirror",
            path,
        )

    def make_remote_file(path, modified_ms, content):
        return dict(
            server="s", source_path=path, modified_ms=modified_ms, file_bytes=content
        )

    runner = RestartingJob(spark, tmp_path, "remote_files", make_job)
    runner.send(
        make_remote_file("/1/a", 5, b"newer"),
        make_remote_file("/1/b", None, b"undated"),
    )
    mirrored_df = runner.send(
        make_remote_file("/2/a", 4, b"older"),
        make_remote_file("/2/b", -1, b""),
        make_remote_file("/3/a", 9, None),
    )
    assert_rows(
        mirrored_df.select("target_path", "source_path"),
        [("out/a", "/1/a"), ("out/b", "/2/b")],
    )
    assert snapshot(tmp_path / "mirror") == {"out/a": b"newer", "out/b": b""}
    assert_rows(runner.job.failures().select("source_path"), [("/3/a",)])


def test_mirror_retries_failed_write_in_next_batch(spark, tmp_path):
    def make_job(session, path):
        request = {"request_id": 1, "input_uri": "ftp://s/*", "output_dir": "out"}
        return Mirror(
            make_table_df(session, "transfer_requests", request),
            f"{tmp_path}/mirror",
            path,
        )

    conflicting_dir = tmp_path / "mirror/out/a"
    conflicting_dir.mkdir(parents=True)
    runner = RestartingJob(spark, tmp_path, "remote_files", make_job)
    assert runner.send(dict(server="s", source_path="/a", file_bytes=b"1")).isEmpty()
    assert runner.send(dict(server="s", source_path="/b", file_bytes=b"2")).count() == 1
    conflicting_dir.rmdir()
    assert runner.send(dict(server="s", source_path="/c", file_bytes=b"3")).count() == 3
    assert snapshot(tmp_path / "mirror") == {
        "out/a": b"1",
        "out/b": b"2",
        "out/c": b"3",
    }


@pytest.mark.parametrize("job", [WindowedPoints, WindowedSessions])
def test_on_time_row_in_out_of_order_file_raises_late_data_error(spark, tmp_path, job):
    runner = RestartingJob(
        spark, tmp_path, "session_entries", partial(job, grid=TWO_HOURS_HOURLY)
    )
    runner.send(make_session_entry(WEEK_MS, "opened", True))
    with pytest.raises(LateDataError):
        runner.send(make_session_entry(0, "a week behind", True))


def test_salt_count_depends_on_initial_state_partition_count(spark, tmp_path):
    with settings(spark, {SHUFFLE_PARTITIONS: "2500"}):
        assert JobCompletions(spark, f"{tmp_path}/large").salts() == 100
    assert JobCompletions(spark, f"{tmp_path}/large").salts() == 100
    assert JobCompletions(spark, f"{tmp_path}/small").salts() == 4


def test_avro_files_are_ingested_exactly_once(spark, tmp_path):
    def write_and_ingest(files):
        write_files(tmp_path / "in", files)
        delete_last_commits(tmp_path / "job")
        watcher = FolderWatcher(
            spark, f"{tmp_path}/in/*.avro", f"{tmp_path}/job/arrivals"
        )
        with AvroMerger(spark, f"{tmp_path}/job").start(watcher.arrivals()) as job:
            watcher.poll()
            job.catch_up()
        return job

    valid_avro = encode_container(LEFT, [{"left_value": 1}])
    write_and_ingest({"a.avro": valid_avro, "empty.avro": b""})
    job = write_and_ingest({"b.avro": valid_avro})
    assert_rows(job.read().select("left.*", "right.*"), [(1, -1)] * 2)
    assert_rows(job.rejected().select("reason"), [("empty file",)])


def test_watcher_compares_only_directories_with_changed_listings(
    spark, tmp_path, monkeypatch
):
    def spy_announce(self, files_df, changed_df, *bounds):
        compared_dirs.append(
            sorted(row.folder.rpartition("/")[2] for row in changed_df.collect())
        )
        original_announce(self, files_df, changed_df, *bounds)

    def write_and_poll(*names):
        write_files(tmp_path / "in", dict.fromkeys(names, b""))
        watcher.poll()

    compared_dirs = []
    original_announce = FolderWatcher._announce
    monkeypatch.setattr(FolderWatcher, "_announce", spy_announce)
    watcher = FolderWatcher(spark, f"{tmp_path}/in/*/*", f"{tmp_path}/arrivals")
    write_and_poll()
    write_and_poll("1/a", "1-b/a", "2/a")
    write_and_poll()
    (tmp_path / "in/2/a").unlink()
    write_and_poll("2/b")
    write_and_poll("1/b", "1-b/b", "2/a")
    assert compared_dirs == [["1", "1-b", "2"], ["2"], ["1", "1-b", "2"]]
    names = ["1/a", "1/b", "1-b/a", "1-b/b", "2/a", "2/b"]
    arrivals_df = spark.read.parquet(f"{tmp_path}/arrivals").select("file_path")
    assert_rows(arrivals_df, [(f"file:{tmp_path}/in/{name}",) for name in names])
