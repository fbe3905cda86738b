"""Command-line interface. Commands read ``--input`` and write ``--output``, or modify ``--log``."""

import argparse
import json
import logging
import re
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from eventlens.avro_schema import Schema, resolve
from eventlens.catalog import all_queries
from eventlens.models.job_prediction import score_jobs, train_models
from eventlens.operators.batches import filter_closed_batches
from eventlens.operators.windows import WindowGrid
from eventlens.plans.avrofiles.compaction import compact_files
from eventlens.plans.avrofiles.conversion import (
    export_as_json,
    merge_files,
    sum_equal_records,
)
from eventlens.plans.avrofiles.profile import profile_fields
from eventlens.plans.avrofiles.salvage import salvage_files
from eventlens.plans.joblogs.archive import MessageArchive
from eventlens.plans.joblogs.publishing import summarize_log_files
from eventlens.plans.joblogs.retention import JobLog
from eventlens.plans.joblogs.summary_table import SummaryTable
from eventlens.plans.series.points import write_window_report
from eventlens.plans.sessions.building import sessions_per_window
from eventlens.plans.transfer.copying import transfer_pattern
from eventlens.schemas import LEFT, LEFT_AND_RIGHT
from eventlens.session import build_session
from eventlens.sources.sinks import write_parquet
from eventlens.sources.tables import TABLE_SCHEMAS
from eventlens.streaming.avro_inbox import AvroMerger, FolderWatcher
from eventlens.streaming.base import StreamingJob
from eventlens.streaming.completions import JobCompletions
from eventlens.streaming.joblogs import DistinctMessages, JobSummaries, LogSplitter
from eventlens.streaming.sessions import CurrentSessions
from eventlens.streaming.silence import SilenceAlerts
from eventlens.streaming.windows import WindowedPoints, WindowedSessions, WindowJob

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], None]

_POLL_SECONDS = 60
_UNITS = {
    "ms": "milliseconds",
    "s": "seconds",
    "m": "minutes",
    "h": "hours",
    "d": "days",
}

# Maps each stream name to its job class and the table that defines its input schema.
_STREAMS = {
    "split-logs": (LogSplitter, "job_log_lines"),
    "distinct-messages": (DistinctMessages, "job_messages"),
    "job-summaries": (JobSummaries, "job_messages"),
    "completions": (JobCompletions, "job_messages"),
    "silence-alerts": (SilenceAlerts, "job_messages"),
    "sessions": (CurrentSessions, "session_entries"),
    "windowed-sessions": (WindowedSessions, "session_entries"),
    "windowed-points": (WindowedPoints, "series_points"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.run(SparkSession.getActiveSession() or build_session(), options)


def _summarize_logs(spark: SparkSession, options: Options) -> None:
    """Aggregate JSON Lines log files into one summary per job."""
    summarize_log_files(
        spark, options.input, options.output, permissive=options.permissive
    )


def _update_summaries(spark: SparkSession, options: Options) -> None:
    """Merge messages from newly completed weeks into a stored summary table."""
    messages = filter_closed_batches(
        _table(spark, options, "job_messages"), datetime.now(UTC)
    )
    SummaryTable(spark, options.output).catch_up(messages)


def _archive_logs(spark: SparkSession, options: Options) -> None:
    """Archive raw log lines from newly completed weeks as Avro, partitioned by event date."""
    lines = filter_closed_batches(
        _table(spark, options, "job_log_lines"), datetime.now(UTC)
    )
    MessageArchive(spark, options.output).catch_up(lines)


def _store_messages(spark: SparkSession, options: Options) -> None:
    """Append a table of messages to a stored log partitioned by arrival date."""
    JobLog(spark, options.output).append(_table(spark, options, "job_messages"))


def _expire_messages(spark: SparkSession, options: Options) -> None:
    """Delete expired messages from a stored log unless a summary depends on them."""
    JobLog(spark, options.log).expire(options.retention)


def _train_models(spark: SparkSession, options: Options) -> None:
    """Train job failure and duration models on a table of messages."""
    train_models(_table(spark, options, "job_messages"), options.output)


def _score_jobs(spark: SparkSession, options: Options) -> None:
    """Score the jobs created in a table of messages using saved models."""
    scores = score_jobs(_table(spark, options, "job_messages"), options.models)
    write_parquet(scores, f"{options.output}/scores")


def _window_sessions(spark: SparkSession, options: Options) -> None:
    """Build one session per id and sliding window from a table of log entries."""
    entries = _table(spark, options, "session_entries")
    write_parquet(
        sessions_per_window(entries, _build_window_grid(options)),
        f"{options.output}/sessions",
    )


def _window_report(spark: SparkSession, options: Options) -> None:
    """Group time-series points into sliding windows and write a report."""
    write_window_report(
        _table(spark, options, "series_points"),
        options.output,
        _build_window_grid(options),
    )


def _merge_avro(spark: SparkSession, options: Options) -> None:
    """Merge the files matching a pattern into wide records that nest each input type."""
    wide_schema = _schema(options, LEFT_AND_RIGHT)
    merge_files(spark, options.input, options.output, options.shards, wide_schema)


def _sum_avro(spark: SparkSession, options: Options) -> None:
    """Sum each group of equal records in the files matching a pattern."""
    sum_equal_records(spark, options.input, options.output, _schema(options, LEFT))


def _export_avro(spark: SparkSession, options: Options) -> None:
    """Export records from the files matching a pattern as indented JSON."""
    export_as_json(spark, options.input, options.output)


def _profile_avro(spark: SparkSession, options: Options) -> None:
    """Profile every field in the files matching a pattern."""
    profile_fields(spark, options.input, options.output)


def _compact_avro(spark: SparkSession, options: Options) -> None:
    """Compact the files matching a pattern into a few large files per schema."""
    compact_files(spark, options.input, options.output)


def _salvage_avro(spark: SparkSession, options: Options) -> None:
    """Recover intact blocks from any corrupt files matching a pattern."""
    report = salvage_files(spark, options.input, f"{options.output}/files")
    write_parquet(report, f"{options.output}/report")


def _transfer(spark: SparkSession, options: Options) -> None:
    """Copy the files matching an ftp:// or filesystem pattern into a directory."""
    results = transfer_pattern(
        spark, options.input, options.output, resuming=options.resume
    )
    if results.isEmpty():
        raise SystemExit(
            f"no file matches {options.input}; the files of a folder are FOLDER/*"
        )
    outcome = results["action" if options.resume else "status"]
    if n_not_copied := results.filter(outcome.isin("conflict", "failed")).count():
        raise SystemExit(
            f"{n_not_copied} files were not copied; see the results in {options.output}"
        )


def _query(spark: SparkSession, options: Options) -> None:
    """Run a built-in query on a directory of tables and write the result."""
    result = all_queries()[options.name](spark, options.input)
    write_parquet(result, f"{options.output}/{options.name}")


def _stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming job on the Parquet files that land in a directory."""
    job_class, table = _STREAMS[options.name]
    grid_args = (
        [_build_window_grid(options)] if issubclass(job_class, WindowJob) else []
    )
    reader = spark.readStream.option("maxFilesPerTrigger", options.files_per_batch)
    stream_df = reader.schema(TABLE_SCHEMAS[table]).parquet(options.input)
    _run_streaming_job(
        job_class(spark, options.output, *grid_args).start(stream_df), options.once
    )


def _watch_avro(spark: SparkSession, options: Options) -> None:
    """Merge the Avro files matching a pattern into wide records as they land."""
    watcher = FolderWatcher(spark, options.input, f"{options.output}/arrivals")
    job = AvroMerger(spark, options.output, _schema(options, LEFT_AND_RIGHT))
    _run_streaming_job(job.start(watcher.arrivals()), options.once, watcher.poll)


def _run_streaming_job(
    job: StreamingJob, once: bool, poll: Callable[[], None] = lambda: None
) -> None:
    with job:
        poll()
        while not once and job.wait(_POLL_SECONDS):
            poll()
        job.catch_up()


def _table(spark: SparkSession, options: Options, table: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(options.input)


def _schema(options: Options, default: Schema) -> Schema:
    """Resolve the last schema file, which may reference named types from the earlier ones."""
    schemas = [
        json.loads(path.read_text(encoding="utf-8")) for path in options.schema or []
    ]
    return resolve(schemas)[-1] if schemas else default


def _build_window_grid(options: Options) -> WindowGrid:
    return WindowGrid(options.duration, options.period)


def _parse_duration(text: str) -> timedelta:
    match = re.fullmatch(rf"([1-9][0-9]*)({'|'.join(_UNITS)})", text)
    if not match:
        raise argparse.ArgumentTypeError(
            f"{text} is not a positive span like 90m or 48h"
        )
    return timedelta(**{_UNITS[match[2]]: int(match[1])})


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="eventlens")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, path_flags: Sequence[str] = ("--input", "--output")
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for flag in path_flags:
            subparser.add_argument(flag, required=True)
        subparser.set_defaults(run=handler)
        return subparser

    def add_window_args(subparser: argparse.ArgumentParser, duration: str) -> None:
        for flag, default in (("--duration", duration), ("--period", "1h")):
            subparser.add_argument(
                flag, type=_parse_duration, default=default, help=f"default: {default}"
            )

    add_command("summarize-logs", _summarize_logs).add_argument(
        "--permissive",
        action="store_true",
        help="quarantine malformed lines instead of failing",
    )
    add_command("update-summaries", _update_summaries)
    add_command("archive-logs", _archive_logs)
    add_command("store-messages", _store_messages)
    expire = add_command("expire-messages", _expire_messages, path_flags=["--log"])
    expire.add_argument(
        "--retention", type=_parse_duration, default="30d", help="default: 30d"
    )
    add_command("train-models", _train_models)
    add_command("score-jobs", _score_jobs).add_argument(
        "--models", required=True, help="the output of train-models"
    )
    add_window_args(add_command("window-sessions", _window_sessions), "48h")
    add_window_args(add_command("window-report", _window_report), "2h")
    merge = add_command("merge-avro", _merge_avro)
    merge.add_argument(
        "--shards",
        type=int,
        default=0,
        help="the number of output files; 0 is automatic",
    )
    watch = add_command("watch-avro", _watch_avro)
    for subparser in (merge, watch, add_command("sum-avro", _sum_avro)):
        subparser.add_argument(
            "--schema",
            type=Path,
            action="append",
            metavar="FILE",
            help="the .avsc file of the record; files of the types that it names go first",
        )
    add_command("salvage-avro", _salvage_avro)
    add_command("export-avro", _export_avro)
    add_command("profile-avro", _profile_avro)
    add_command("compact-avro", _compact_avro)
    add_command("transfer", _transfer).add_argument(
        "--resume", action="store_true", help="copy only what is missing or wrong"
    )
    add_command("query", _query).add_argument("name", choices=sorted(all_queries()))

    stream = add_command("stream", _stream)
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "--files-per-batch", type=int, default=1000, help="default: 1000"
    )
    add_window_args(stream, "2h")
    for subparser in (stream, watch):
        subparser.add_argument(
            "--once", action="store_true", help="stop when the input is used up"
        )
    return parser
