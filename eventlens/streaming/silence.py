"""Inactivity alerts for unfinished jobs that have stopped sending messages."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, session_window, when

from eventlens.functions.times import HOUR_MS
from eventlens.operators.keyed import KEY_HASH, aggregate_by, union_all, with_key_hash
from eventlens.plans.joblogs.messages import has_job, is_final
from eventlens.sources.batch_tables import AppendTable
from eventlens.streaming.base import StreamingJob, foreach_batch_idempotent
from eventlens.streaming.clock import format_interval, with_watermark

_ALERT_SCHEMA = (
    "job_id string, silent_since_ms bigint, alert_ms bigint, alert_no bigint"
)
_SILENT_SINCE_COLUMN = "silent_since_ms"


class SilenceAlerts(StreamingJob):
    """Appends an alert once the arrival-time watermark passes a job's last message plus a timeout.

    A per-job session window closes at that point, without needing another message from the job.
    One query appends each closed window to the ``silences`` directory. A second streams from it
    and keeps each job's timeout count and finish time in the state store, so batch cost does not
    grow with the number of historical jobs. Only timeouts before the job finishes produce alerts.
    """

    waits_for_watermark = True

    # Merge session windows before the shuffle to reduce skew from hot keys.
    default_settings = StreamingJob.default_settings | {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }

    def __init__(
        self, spark: SparkSession, path: str, timeout_ms: int = HOUR_MS
    ) -> None:
        super().__init__(spark, path)
        self._patience_ms = timeout_ms
        self._alerts = AppendTable(spark, f"{path}/alerts", _ALERT_SCHEMA)

    def start(self, rows: DataFrame) -> Self:
        """Start monitoring a stream of messages that arrive in ``received_ms`` order."""
        timeouts = self._silences(rows)
        self._append_to("silences", timeouts)
        closed_windows = self.spark.readStream.schema(timeouts.schema).parquet(
            f"{self.path}/silences"
        )
        writer = foreach_batch_idempotent(
            _with_job_totals(closed_windows.filter(has_job())),
            self._alerts,
            self._alert,
        )
        return self._run("alerts", writer.outputMode("update"))

    def read(self) -> DataFrame:
        """Return the alerts, numbered from 1 per job. ``alert_ms`` is the missed deadline."""
        return self._alerts.read()

    def _silences(self, messages: DataFrame) -> DataFrame:
        # Pad the gap by 0.5 ms so a message exactly at the deadline is on time and the watermark
        # must be strictly past it. Messages without a job ID only advance the watermark.
        gap = f"{format_interval(self._patience_ms)} 500 microseconds"

        # The state store is sorted by key. Without the hash prefix, looking up a new ID would
        # have to scan past the tombstones of all older jobs.
        watermarked = with_watermark(
            with_key_hash(messages, ["job_id"]), "received_ms", "heard_at", 0
        )
        windows = watermarked.groupBy(
            session_window("heard_at", gap), KEY_HASH, "job_id"
        ).agg(
            F.max("received_ms").alias(_SILENT_SINCE_COLUMN),
            F.max(is_final("workflow_status")).alias("finished"),
        )
        return windows.select("job_id", _SILENT_SINCE_COLUMN, "finished")

    def _alert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append alerts, numbering them backwards from each job's running timeout count.

        A job times out at most once per ``timeout_ms``.
        """
        inactive_since = col(_SILENT_SINCE_COLUMN)
        latest_first = Window.partitionBy("job_id").orderBy(
            inactive_since.desc_nulls_first()
        )
        num_later = count(inactive_since).over(latest_first) - 1
        numbered = batch_df.select(
            "job_id",
            inactive_since,
            (inactive_since + self._patience_ms).alias("alert_ms"),
            (F.max("n_silences").over(latest_first) - num_later).alias("alert_no"),
            (F.max("finished_ms").over(latest_first) <= inactive_since)
            .eqNullSafe(True)
            .alias("finished"),
        )
        alerts = numbered.filter(inactive_since.isNotNull() & ~col("finished")).drop(
            "finished"
        )
        self._alerts.append(alerts, batch_id)


def _with_job_totals(timeouts: DataFrame) -> DataFrame:
    """Union each batch's timeouts with one row of running totals per affected job."""
    finished_ms = F.min(when(col("finished"), col(_SILENT_SINCE_COLUMN))).alias(
        "finished_ms"
    )
    totals = aggregate_by(
        timeouts, ["job_id"], count("*").alias("n_silences"), finished_ms
    )
    return union_all([timeouts, totals])
