"""Sliding windows over a stream, each emitted once after it has closed."""

from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from eventlens.avro_schema import spark_type
from eventlens.functions.punctuality import DEFAULT_ARRIVAL_TOLERANCE, ArrivalTolerance
from eventlens.operators.keyed import KEY_HASH, union_all, with_key_hash
from eventlens.operators.measures import to_merge_measures, of_rows
from eventlens.operators.windows import (
    TIME_COLUMN,
    WindowGrid,
    aggregate_windows,
    sliding_windows,
)
from eventlens.plans.series.points import (
    expand_timestamps,
    collect_sorted_slices,
    slice_number,
    collect_sorted_runs,
)
from eventlens.plans.sessions.building import session_measures, select_started_sessions
from eventlens.schemas import WINDOW_POINTS
from eventlens.sources.batch_tables import AppendTable, KeyedTable
from eventlens.sources.scratch import cached
from eventlens.sources.sinks import AVRO, avro_options, avro_reader
from eventlens.sources.storage import Storage
from eventlens.sources.tables import from_rows
from eventlens.streaming.base import StreamingJob, foreach_batch_idempotent
from eventlens.streaming.clock import (
    event_time_to_millis,
    event_time_window,
    emit_expired_deadlines,
    with_watermark,
)

_END_OF_TIME_MS = 2 * 10**14
_END_MARKER_SCHEMA = f"{TIME_COLUMN} bigint"
_PANE_SCHEMA = (
    "session_id string, start_time_ms bigint, latest struct<timestamp_ms:bigint,status:string>, "
    "has_start boolean"
)
_PANE_KEY = ["session_id", "start_time_ms"]
_SESSION_SCHEMA = (
    "session_id string, window_start_ms bigint, start_time_ms bigint, end_time_ms bigint, "
    "status string"
)


class WindowJob(StreamingJob):
    """Aggregates on-time rows by window and routes all other rows to a side output.

    Rows are pre-aggregated into *panes*, the tumbling windows that make up the sliding windows,
    so state size does not grow with window overlap.
    """

    waits_for_watermark = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        grid: WindowGrid,
        tolerance: ArrivalTolerance = DEFAULT_ARRIVAL_TOLERANCE,
    ) -> None:
        super().__init__(spark, path)
        self.grid, self._punctuality = grid, tolerance
        self._end_marks = f"{path}/end_marks"

    def set_aside(self) -> DataFrame:
        """Return the side output of rows that were not on time."""
        return self.spark.read.parquet(f"{self.path}/set_aside")

    def finish(self) -> None:
        """Close all open windows. Any on-time row that arrives afterwards fails the job.

        An end marker on a second input advances the watermark past every window except its own.
        """
        self.catch_up()
        end_marker = from_rows(
            self.spark, [{TIME_COLUMN: _END_OF_TIME_MS}], _END_MARKER_SCHEMA
        )
        end_marker.write.mode("append").parquet(self._end_marks)
        self.catch_up()

    def _admit(self, rows: DataFrame) -> DataFrame:
        """Start the side output query and return the accepted rows with a watermark."""
        on_time = self._punctuality.on_time()
        self._append_to("set_aside", rows.filter(~on_time))

        Storage(self.spark).make_folder(self._end_marks)
        end_markers = self.spark.readStream.schema(_END_MARKER_SCHEMA).parquet(
            self._end_marks
        )
        accepted = union_all(
            [rows.filter(on_time & self.grid.covers(TIME_COLUMN)), end_markers]
        )
        return with_watermark(
            accepted, TIME_COLUMN, "event_at", self._punctuality.watermark_delay_ms
        )

    def _pane(self) -> Column:
        return event_time_window("event_at", self.grid.pane_ms, self.grid.pane_ms)


class WindowedSessions(WindowJob):
    """Appends the sessions of each closed window.

    The stream emits each session's closed panes, which are persisted, and the end time of each
    closed window. Those windows' sessions are then aggregated from the stored panes. Keeping a
    state row per session per open window would be many times more expensive.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        grid: WindowGrid,
        tolerance: ArrivalTolerance = DEFAULT_ARRIVAL_TOLERANCE,
    ) -> None:
        super().__init__(spark, path, grid, tolerance)
        self._panes = KeyedTable(
            spark, f"{path}/panes", _PANE_SCHEMA, _PANE_KEY, buckets=1, history=1
        )
        self._sessions = AppendTable(spark, f"{path}/sessions", _SESSION_SCHEMA)

    def start(self, rows: DataFrame) -> Self:
        """Start building sessions from a stream of log entries."""
        entries = with_key_hash(self._admit(rows), ["session_id"])
        by_pane = entries.groupBy(KEY_HASH, "session_id", self._pane())
        panes = by_pane.agg(*of_rows(session_measures())).drop(KEY_HASH, "window")
        window_ends = emit_expired_deadlines(
            sliding_windows(entries, self.grid), "event_at", "window_end_ms"
        )
        combined = union_all([panes, window_ends])
        return self._run(
            "sessions", foreach_batch_idempotent(combined, self._sessions, self._store)
        )

    def read(self) -> DataFrame:
        """Return one row per session ID and closed window that contains a start flag."""
        return self._sessions.read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        window_start = col("window_end_ms") - self.grid.duration_ms
        with cached(batch_df):
            num_rows, first_start_ms, last_start_ms = batch_df.agg(
                count("*"), F.min(window_start), F.max(window_start)
            ).first()
            if num_rows:
                panes = batch_df.filter(window_start.isNull()).drop("window_end_ms")
                self._panes.upsert(
                    panes, batch_id, expired=col("start_time_ms") < lit(first_start_ms)
                )
        if first_start_ms is not None:
            self._sessions.append(
                self._sessions_of_windows(first_start_ms, last_start_ms), batch_id
            )

    def _sessions_of_windows(
        self, first_start_ms: int, last_start_ms: int
    ) -> DataFrame:
        max_timestamp_ms = last_start_ms + self.grid.duration_ms - 1
        panes = self._panes.read().filter(
            col("start_time_ms").between(first_start_ms, max_timestamp_ms)
        )
        windows = aggregate_windows(
            panes,
            ["session_id"],
            self.grid,
            "start_time_ms",
            **to_merge_measures(session_measures()),
        )
        closed_windows = windows.filter(
            col("window_start_ms").between(first_start_ms, last_start_ms)
        )
        return select_started_sessions(closed_windows, "session_id", "window_start_ms")


class WindowedPoints(WindowJob):
    """Appends the points of each closed window as an Avro record."""

    def start(self, rows: DataFrame) -> Self:
        """Start grouping a stream of points into windows.

        An open pane keeps one count per distinct timestamp in state. When it closes, its slices are
        sorted independently and stay run-length encoded until their windows close.
        """
        # Spark windows cannot have gaps. Widening them is safe: no accepted point falls in a gap.
        duration_ms = self.grid.duration_ms
        period_ms = self.grid.period_ms
        sliding_window = event_time_window(
            "window", max(duration_ms, period_ms), period_ms
        )
        max_timestamp_ms = event_time_to_millis("window.start") + duration_ms - 1
        records = (
            self._admit(rows)
            .groupBy(self._pane(), TIME_COLUMN)
            .agg(count("*").alias("n_points"))
            .groupBy("window", slice_number(self.grid))
            .agg(collect_sorted_runs())
            .groupBy(sliding_window)
            .agg(expand_timestamps(collect_sorted_slices()).alias("timestamps_ms"))
            .select("timestamps_ms", max_timestamp_ms.alias("max_timestamp_ms"))
        )
        return self._append_to("windows", records, AVRO, **avro_options(WINDOW_POINTS))

    def read(self) -> DataFrame:
        """Return one row per non-empty closed window."""
        reader = avro_reader(self.spark).schema(spark_type(WINDOW_POINTS))
        return reader.load(f"{self.path}/windows")
