"""Queries that run each streaming job over a replay of a stored table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from eventlens.functions.columns import join_with_commas
from eventlens.functions.paths import relative_to
from eventlens.operators.windows import TWO_DAYS_HOURLY, TWO_HOURS_HOURLY
from eventlens.plans.joblogs.summary import flatten_summaries
from eventlens.sources.blobs import write_blobs_to_files
from eventlens.sources.scratch import scratch_path
from eventlens.sources.tables import read_table
from eventlens.streaming.avro_inbox import AvroMerger, FolderWatcher
from eventlens.streaming.completions import JobCompletions
from eventlens.streaming.joblogs import DistinctMessages, JobSummaries, LogSplitter
from eventlens.streaming.mirror import Mirror
from eventlens.streaming.replay import BATCHES, batch_number, replay
from eventlens.streaming.sessions import CurrentSessions
from eventlens.streaming.silence import SilenceAlerts
from eventlens.streaming.windows import WindowedPoints, WindowedSessions


def job_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job summaries upserted from the message stream."""
    job = JobSummaries(spark, scratch_path(spark, "job-summaries"))
    summaries = replay(read_table(spark, data_dir, "job_messages"), job)
    return flatten_summaries(summaries).drop("job_name")


def split_job_logs_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw log stream into creation events, status updates and quarantined lines."""
    job = LogSplitter(spark, scratch_path(spark, "split-logs"))
    return replay(read_table(spark, data_dir, "job_log_lines"), job)


def distinct_job_messages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated messages, each with its first arrival time."""
    job = DistinctMessages(spark, scratch_path(spark, "distinct-messages"))
    return replay(read_table(spark, data_dir, "job_messages"), job)


def job_completions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each job's creation events to its end events and compute the run time."""
    job = JobCompletions(spark, scratch_path(spark, "completions"))
    return replay(read_table(spark, data_dir, "job_messages"), job)


def job_silence_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each time an unfinished job sent no messages for an hour."""
    job = SilenceAlerts(spark, scratch_path(spark, "silence-alerts"))
    messages = read_table(spark, data_dir, "job_messages")
    return replay(messages.select("job_id", "workflow_status", "received_ms"), job)


def build_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions upserted from the stream of log entries."""
    job = CurrentSessions(spark, scratch_path(spark, "sessions"))
    return replay(read_table(spark, data_dir, "session_entries"), job)


def windowed_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sessions from on-time entries in 48-hour windows that slide every hour."""
    job = WindowedSessions(
        spark, scratch_path(spark, "windowed-sessions"), TWO_DAYS_HOURLY
    )
    return replay(read_table(spark, data_dir, "session_entries"), job)


def window_points_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group on-time points into 2-hour windows that slide every hour."""
    job = WindowedPoints(
        spark, scratch_path(spark, "windowed-points"), TWO_HOURS_HOURLY
    )
    return replay(read_table(spark, data_dir, "series_points"), job).select(
        "max_timestamp_ms",
        size("timestamps_ms").cast("long").alias("n_points"),
        join_with_commas("timestamps_ms").alias("timestamps_ms"),
    )


def avro_union_merge_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the table's Avro files into a watched directory and return the merged wide records."""
    files = read_table(spark, data_dir, "avro_files")
    input_dir = scratch_path(spark, "inbox")
    output_dir = scratch_path(spark, "merged")
    watcher = FolderWatcher(spark, f"{input_dir}/**/*.avro", f"{output_dir}/arrivals")
    batch_expr = batch_number(files, "modified_ms")
    with AvroMerger(spark, output_dir).start(watcher.arrivals()) as job:
        for batch_index in range(BATCHES):
            write_blobs_to_files(
                files.filter(batch_expr == batch_index), input_dir, "file_path"
            )
            watcher.poll()
            job.catch_up()
    relative_path = relative_to("file_path", input_dir).alias("file_path")
    return job.read().select(relative_path, "left.*", "right.*")


def transfer_files_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the remote files in modification order and return each target's final state."""
    requests = read_table(spark, data_dir, "transfer_requests")
    job = Mirror(
        requests, scratch_path(spark, "destination"), scratch_path(spark, "mirror")
    )
    return replay(
        read_table(spark, data_dir, "remote_files"), job, order_by="modified_ms"
    )
