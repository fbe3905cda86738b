"""Job log queries over the ``job_log_lines`` and ``job_messages`` tables."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    size,
    struct,
    transform,
    when,
)

from eventlens.functions.columns import join_with_commas
from eventlens.operators import keyed, pages
from eventlens.plans.joblogs.archive import (
    MessageArchive,
    archive_raw_lines,
    read_raw_lines,
)
from eventlens.plans.joblogs.messages import (
    is_creation,
    split_messages,
    status_events,
    tag_messages,
)
from eventlens.plans.joblogs.parsing import MESSAGE_COLUMNS, parse_lines
from eventlens.plans.joblogs.publishing import publish_as_json, summarize_log_files
from eventlens.plans.joblogs.quality import daily_log_quality
from eventlens.plans.joblogs.retention import JobLog
from eventlens.plans.joblogs.summary import (
    flatten_summaries,
    latest_statuses,
    merge_summaries,
    summarize_jobs,
)
from eventlens.plans.joblogs.summary_table import SummaryTable
from eventlens.sources.scratch import scratch_path, stage
from eventlens.sources.sinks import write_text
from eventlens.sources.tables import read_table, ensure_min_partitions

_BAGS = {
    "creations": "creation",
    "job_statuses": "job_status",
    "workflow_statuses": "workflow_status",
}


def parse_job_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every raw line into a typed message, flagging malformed lines."""
    parsed = parse_lines(
        ensure_min_partitions(read_table(spark, data_dir, "job_log_lines")),
        permissive=True,
    )
    has_request = is_creation().alias("has_request")
    return parsed.select("line_id", "malformed", *MESSAGE_COLUMNS, has_request)


def job_status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamped job status events of all jobs."""
    return status_events(read_table(spark, data_dir, "job_messages"), "job_status")


def workflow_status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamped workflow status events of all jobs."""
    return status_events(read_table(spark, data_dir, "job_messages"), "workflow_status")


def split_job_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return creations, job statuses and workflow statuses, tagged by ``branch``."""
    return tag_messages(read_table(spark, data_dir, "job_messages"))


def key_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key messages by job ID, dropping null keys."""
    messages = read_table(spark, data_dir, "job_messages")
    return keyed.key_by(messages, "job_id", drop_null_keys=True).select(
        "key", "value.*"
    )


def latest_job_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest job status for each job."""
    return latest_statuses(job_status_events(spark, data_dir))


def latest_workflow_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest workflow status for each job."""
    return latest_statuses(workflow_status_events(spark, data_dir))


def cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cogroup creations and statuses by job into pages of ``TIME:TEXT`` elements."""
    tagged = stage(tag_messages(read_table(spark, data_dir, "job_messages")), "tagged")
    element = struct("timestamp_ms", coalesce("project_id", "status").alias("text"))
    bag_columns = (
        when(col("branch") == branch, element).alias(bag)
        for bag, branch in _BAGS.items()
    )

    def format_bag(bag: str) -> Column:
        def format_element(value: Column) -> Column:
            return concat_ws(
                "", value["timestamp_ms"].cast("string"), lit(":"), value["text"]
            )

        return join_with_commas(transform(bag, format_element)).alias(bag)

    cogrouped = pages.cogroup_elements(
        tagged.select("job_id", *bag_columns), ["job_id"], time="timestamp_ms"
    )
    return cogrouped.select(
        "job_id",
        "page_no",
        *(size(bag).cast("long").alias(f"n_{bag}") for bag in _BAGS),
        *map(format_bag, _BAGS),
    )


def merge_job_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build job summaries by merging separate creation and status DataFrames."""
    branches = split_messages(read_table(spark, data_dir, "job_messages"))
    return flatten_summaries(merge_summaries(*branches))


def job_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per job with its project and latest job and workflow statuses."""
    return flatten_summaries(
        summarize_jobs(read_table(spark, data_dir, "job_messages"))
    )


def job_summary_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw lines to log files, summarize them and return the stored summaries."""
    logs_path = scratch_path(spark, "logs")
    output_path = scratch_path(spark, "summaries")
    write_text(
        ensure_min_partitions(
            read_table(spark, data_dir, "job_log_lines").select("raw_line")
        ),
        logs_path,
    )
    return flatten_summaries(
        summarize_log_files(spark, logs_path, output_path, permissive=True)
    )


def job_summary_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish job summaries in Avro's JSON encoding and return the serialized records."""
    summaries = summarize_jobs(read_table(spark, data_dir, "job_messages"))
    return publish_as_json(summaries, scratch_path(spark, "summary-json"))


def job_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each weekly batch of messages into the summary table and return its contents."""
    table = SummaryTable(spark, scratch_path(spark, "summary-table"))
    table.catch_up(read_table(spark, data_dir, "job_messages"))
    return flatten_summaries(table.read()).drop("job_name")


def text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw lines to a text archive partitioned by day and read them back."""
    archive_path = scratch_path(spark, "raw-archive")
    archive_raw_lines(read_table(spark, data_dir, "job_log_lines"), archive_path)
    return read_raw_lines(spark, archive_path)


def job_log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each weekly batch of lines into a message archive and return counts per event day."""
    archive = MessageArchive(spark, scratch_path(spark, "message-archive"))
    archive.catch_up(
        ensure_min_partitions(read_table(spark, data_dir, "job_log_lines"))
    )
    return archive.days()


def job_log_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log after applying 30-day retention, preserving state-defining messages."""
    log = JobLog(spark, scratch_path(spark, "job-log"))
    log.append(read_table(spark, data_dir, "job_messages"))
    log.expire(timedelta(days=30))
    return log.read()


def job_log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed, unusable, late and duplicate lines per arrival day."""
    return daily_log_quality(
        ensure_min_partitions(read_table(spark, data_dir, "job_log_lines"))
    )
