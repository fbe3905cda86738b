"""Key, aggregate and join rows by a key, which may be an entire record."""

from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, xxhash64

from eventlens.functions.columns import ColumnOrName, as_column
from eventlens.sources.scratch import stage

KEY_HASH = "_key_hash"


def key_by(
    df: DataFrame, key: ColumnOrName, *, drop_null_keys: bool = False
) -> DataFrame:
    """Convert each row to a ``key`` (a field, record or constant) and a ``value`` struct."""
    keyed_df = df.select(as_column(key).alias("key"), struct("*").alias("value"))
    return keyed_df.filter(col("key").isNotNull()) if drop_null_keys else keyed_df


def with_key_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``KEY_HASH`` for use as the leading sort column wherever Spark sorts by the keys.

    Spark's sort is fast only when the first eight bytes differ, and IDs tend to share a prefix.
    """
    return df.withColumn(KEY_HASH, xxhash64(*keys) if keys else lit(0))


def aggregate_by(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Run ``groupBy(keys).agg(aggregates)``, tuned for sort-based string or struct aggregates."""
    return (
        with_key_hash(df, keys).groupBy(KEY_HASH, *keys).agg(*aggregates).drop(KEY_HASH)
    )


def latest_by_key(
    df: DataFrame, keys: Sequence[str], time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return the latest values for each key, breaking ties by the greatest values."""
    timestamped_df = df.filter(col(time_col).isNotNull())
    latest_df = aggregate_by(
        timestamped_df, keys, F.max(struct(time_col, *value_cols)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*")


def sum_by_record(df: DataFrame, sum_cols: Mapping[str, str]) -> DataFrame:
    """Return one row per distinct record, with its count as ``copies`` and the requested sums.

    ``sum_cols`` maps output names to the columns to sum. Nulls compare as equal. Sums are 64-bit,
    so summing 32-bit columns does not overflow.
    """
    counts = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    return counts.withColumns(
        {name: col(column) * col("copies") for name, column in sum_cols.items()}
    )


def drop_local_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate flat rows within each Arrow batch, without a shuffle or state.

    Streaming ``dropDuplicates`` does no map-side deduplication, so without this a burst of
    duplicates would all be shuffled to one task.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def join_aggregates(
    df: DataFrame, aggregated_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join aggregates with one row per key back to a DataFrame that may have hot keys.

    The aggregates are staged first, so Spark can broadcast them if their measured size allows.
    Otherwise it can split skewed partitions, which it never does directly above an aggregation.
    """
    return df.join(stage(aggregated_df, "per-key"), list(keys), how)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    # A balanced union tree avoids quadratic plan analysis time when there are many inputs.
    left = union_all(dfs[: len(dfs) // 2])
    right = union_all(dfs[len(dfs) // 2 :])
    return left.unionByName(right, allowMissingColumns=True)
