"""Handle data skew by isolating hot keys, which have too many rows for a single task."""

import logging
import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when, xxhash64

from eventlens.session import get_shuffle_partitions

Plan = Callable[[DataFrame], DataFrame]

HOT_KEY_ROWS_SETTING = "spark.eventlens.hotKeyRows"
TASK_ROWS_SETTING = "spark.eventlens.taskRows"

_HOT_KEY_ROWS = 50_000
_TASK_ROWS = 500_000
_MAX_LISTED_KEYS = 1000

_logger = logging.getLogger(__name__)


def isolate_hot_keys(
    df: DataFrame, keys: Sequence[str], usual: Plan, hot: Plan
) -> DataFrame:
    """Apply a cheap plan to regular keys and a skew-safe plan to hot keys, and union the results.

    A first pass counts the rows per key, so ``usual`` never receives a key with more rows than
    ``spark.eventlens.hotKeyRows``. Its input comes from ``repartition_by_key``, so it can group
    and sort within keys without another shuffle. ``hot`` must be correct for keys of any size,
    because it receives all rows if there are too many hot keys to list.
    """
    threshold = int(df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(_HOT_KEY_ROWS)))
    key_hash = xxhash64(*keys)
    key_counts = df.groupBy(key_hash.alias("key_hash")).count()
    # Sum the counts of all regular keys under a null hash, which sorts first.
    hot_hash = when(col("count") > threshold, col("key_hash")).alias("hot_hash")
    totals = key_counts.groupBy(hot_hash).sum("count").orderBy("hot_hash")
    counts_by_hash = dict(totals.take(_MAX_LISTED_KEYS + 2))
    n_regular_rows = counts_by_hash.pop(None, 0)
    hot_hashes = list(counts_by_hash)
    _logger.info(
        "%d values of %s have over %d rows", len(hot_hashes), ", ".join(keys), threshold
    )
    if len(hot_hashes) > _MAX_LISTED_KEYS:
        return hot(df)
    if not hot_hashes:
        return usual(repartition_by_key(df, keys, n_regular_rows))
    is_hot = key_hash.isin(hot_hashes)
    regular_df = repartition_by_key(df.filter(~is_hot), keys, n_regular_rows)
    return usual(regular_df).unionByName(hot(df.filter(is_hot)))


def repartition_by_key(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by keys that are not hot, scaling the partition count with ``n_rows``.

    Tasks receive at most ``spark.eventlens.taskRows`` rows on average. Spark never adds partitions
    on its own, and it coalesces them by compressed size, which for repetitive data greatly
    underestimates the memory needed by each sort in a task.
    """
    spark = df.sparkSession
    n_partitions = math.ceil(
        n_rows / int(spark.conf.get(TASK_ROWS_SETTING, str(_TASK_ROWS)))
    )
    if n_partitions <= 1:
        return df.repartition(*keys)
    return df.repartition(max(n_partitions, get_shuffle_partitions(spark)), *keys)
