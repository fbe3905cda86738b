"""Split a table into numbered batches by arrival time."""

from collections.abc import Collection, Iterator
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from eventlens.functions.times import SECOND_MS, WEEK_MS, floor_div
from eventlens.sources.scratch import stage_partitioned

BATCH_ID_COLUMN = "batch_id"


def filter_closed_batches(
    df: DataFrame, now: datetime, span_ms: int = WEEK_MS, time_col: str = "received_ms"
) -> DataFrame:
    """Keep only closed batches. An open batch marked as done would miss its remaining rows."""
    now_ms = int(now.timestamp()) * SECOND_MS
    return df.filter(col(time_col) < now_ms - now_ms % span_ms)


def filter_pending_rows(
    df: DataFrame,
    done: Collection[int],
    span_ms: int = WEEK_MS,
    time_col: str = "received_ms",
) -> DataFrame:
    """Add ``batch_id`` as ``floor(time_col / span_ms)`` and exclude the batches in ``done``.

    Completed batches are excluded with time-range predicates, which are pushed down to the scan.
    """
    done = set(done)
    range_starts = sorted(batch_id for batch_id in done if batch_id - 1 not in done)
    range_ends = sorted(batch_id for batch_id in done if batch_id + 1 not in done)
    for start, end in zip(range_starts, range_ends, strict=True):
        df = df.filter(
            (col(time_col) < start * span_ms) | (col(time_col) >= (end + 1) * span_ms)
        )
    return df.withColumn(BATCH_ID_COLUMN, floor_div(time_col, span_ms))


def iter_batches(df: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Yield each ``batch_id`` with its rows in ascending order, materializing the input once."""
    schema = df.drop(BATCH_ID_COLUMN).schema
    for batch_id, path in stage_partitioned(df, BATCH_ID_COLUMN).items():
        yield batch_id, df.sparkSession.read.schema(schema).parquet(path)
