"""Emit run times as jobs end, using a stream-stream join of creation and end events."""

import math
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, pmod, sequence

from eventlens.functions.punctuality import DEFAULT_ARRIVAL_TOLERANCE, ArrivalTolerance
from eventlens.functions.times import DAY_MS, WEEK_MS
from eventlens.operators.keyed import drop_local_duplicates
from eventlens.plans.joblogs.messages import is_creation, is_final
from eventlens.session import get_shuffle_partitions
from eventlens.sources.storage import Storage
from eventlens.streaming.base import NO_DATA_BATCHES_KEY, StreamingJob
from eventlens.streaming.clock import format_interval, with_watermark

_SCHEMA = (
    "job_id string, project_id string, created_ms bigint, outcome string, ended_ms bigint, "
    "run_ms bigint"
)


class JobCompletions(StreamingJob):
    """Appends each distinct pair of a job's creation and end events, in any arrival order.

    Only on-time messages are joined, and the end must be within ``max_run_ms`` after the creation;
    older state is evicted. The join key is salted to reduce skew: end events are spread across
    ``salts()`` values, and the much rarer creation events are replicated to every salt.
    """

    # Use one join state store instead of four. Matches do not wait for the watermark to advance.
    default_settings = StreamingJob.default_settings | {
        "spark.sql.streaming.join.stateFormatVersion": "3",
        NO_DATA_BATCHES_KEY: "false",
    }

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tolerance: ArrivalTolerance = DEFAULT_ARRIVAL_TOLERANCE,
        max_run_ms: int = WEEK_MS,
    ) -> None:
        super().__init__(spark, path)
        self._punctuality = tolerance
        self._longest_run_ms = max_run_ms

    def start(self, rows: DataFrame) -> Self:
        """Start joining the creation and end events in a message stream."""
        messages = rows.filter(self._punctuality.on_time() & (col("job_id") != ""))
        timestamp = col("timestamp_ms")
        num_salts = self.salts()
        creation_events = self._distinct(
            messages.filter(is_creation()).select(
                "job_id", "project_id", timestamp.alias("created_ms")
            ),
            "created",
        ).withColumn("salt", explode(sequence(lit(0), lit(num_salts - 1))))
        end_events = self._distinct(
            messages.filter(is_final("workflow_status")).select(
                "job_id",
                col("workflow_status").alias("outcome"),
                timestamp.alias("ended_ms"),
            ),
            "ended",
        ).withColumn("salt", pmod(F.hash("ended_ms"), lit(num_salts)))

        # The event-time range condition only drives state eviction. It includes a one-day margin
        # because adding days to a timestamp depends on the session time zone.
        join_interval = expr(
            f"INTERVAL {format_interval(self._longest_run_ms + DAY_MS)}"
        )
        completions = (
            creation_events.join(end_events, ["job_id", "salt"])
            .filter(
                col("ended_at").between(
                    col("created_at"), col("created_at") + join_interval
                )
            )
            .select("job_id", "project_id", "created_ms", "outcome", "ended_ms")
            .withColumn("run_ms", col("ended_ms") - col("created_ms"))
            .filter(col("run_ms") <= self._longest_run_ms)
        )
        return self._append_to("completions", completions)

    def read(self) -> DataFrame:
        """Return the matched creation and end events with their ``run_ms``."""
        return self.spark.read.schema(_SCHEMA).parquet(f"{self.path}/completions")

    def salts(self) -> int:
        """Return the salt count, derived from the state partition count and fixed on first start.

        More salts reduce a hot key's load per task but replicate each creation event more often.
        The combined cost is lowest near the square root of the partition count.
        """
        storage = Storage(self.spark)
        salts_dir = f"{self.path}/salts"
        if not storage.names(salts_dir):
            storage.make_folder(
                f"{salts_dir}/{math.ceil(2 * get_shuffle_partitions(self.spark) ** 0.5)}"
            )
        return int(storage.names(salts_dir)[0])

    def _distinct(self, df: DataFrame, col_prefix: str) -> DataFrame:
        delay_ms = self._punctuality.watermark_delay_ms
        watermarked = with_watermark(
            drop_local_duplicates(df), f"{col_prefix}_ms", f"{col_prefix}_at", delay_ms
        )
        return watermarked.dropDuplicates()
