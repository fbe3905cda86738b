"""Exact deduplication with an extendible hash index, using only DataFrame operations.

The leading bits of a text's hash select a directory slot, which points to a bucket (Fagin,
Nievergelt, Pippenger and Strong, "Extendible hashing", TODS 1979). The directory doubles until no
bucket exceeds its capacity. Each owner task then processes a range of buckets, resolves hash
collisions by chaining, and writes its entries to shared storage. The hash is only used for
partitioning: texts are compared byte for byte.

Splitting a bucket cannot separate duplicates of the same text. Buckets skewed by duplicates get
overflow pages assigned to other tasks, and only the first entry of each chain link on those pages
is compared again in a second pass.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    row_number,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from eventlens.llm.documents import select_retained_rows, text_or_empty
from eventlens.session import get_shuffle_partitions
from eventlens.sources.scratch import scratch_path, stage

# Cap the directory at 2**22 slots (three numbers each) so it stays small enough to broadcast.
MAX_DEPTH = 22

_KEY_BITS = 62
_ENTRY_BYTES = 64
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


@dataclass(frozen=True)
class Directory:
    """An extendible hash directory with global depth ``depth``.

    ``slots`` has one row per ``slot``, with its ``bucket`` and the bucket's number of ``pages``.
    A bucket is identified by its first slot. Buckets are distributed across ``owners`` tasks.
    """

    slots: DataFrame
    depth: int
    owners: int


def normalized_text() -> Column:
    """Collapse each run of ASCII whitespace to a single space, treating null text as empty."""
    return regexp_replace(text_or_empty(), _WHITESPACE_PATTERN, " ")


def find_exact_duplicates(
    docs: DataFrame,
    index_path: str | None = None,
    bucket_bytes: int = 32 * 2**20,
    hash_bits: int = _KEY_BITS,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Rows are grouped by ``normalized_text``. Exactly one row per group is kept, the one with the
    smallest id, even if that row is itself duplicated. Null and empty texts share a group, and a
    null id is kept only if its group has no other ids. Texts are compared in full regardless of
    length, other columns are ignored, and empty input returns no rows.

    The index is written to ``index_path``, which must not exist yet, or to scratch space by
    default. Lowering ``hash_bits`` lengthens the collision chains but never changes the result.
    """
    spark = docs.sparkSession
    entries = docs.select("doc_id", normalized_text().alias("text"))
    entries = entries.withColumn("key", _hash_key(hash_bits))
    index = _build_chained_index(entries, build_directory(entries, bucket_bytes))
    path = index_path or scratch_path(spark, "hash-index")
    index.write.parquet(path)
    return _merge_groups_across_pages(spark.read.schema(index.schema).parquet(path))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, with all columns unchanged."""
    keep_flags = find_exact_duplicates(docs).select(
        struct("doc_id", "text_sha256"), "kept"
    )
    join_key = struct("doc_id", sha2(normalized_text(), 256).alias("text_sha256"))
    return select_retained_rows(docs, join_key, keep_flags)


def build_directory(entries: DataFrame, bucket_bytes: int) -> Directory:
    """Build a directory, doubling it until each bucket's distinct texts fit or cannot be split.

    ``entries`` must have ``text`` and hash ``key`` columns. Buckets are sized below
    ``bucket_bytes`` if there would otherwise be too few to use the session's full parallelism.
    """
    spark = entries.sparkSession
    cell_sizes = stage(_compute_cell_sizes(entries), "cells")
    totals = cell_sizes.select(F.sum("distinct_bytes"), F.sum("all_bytes")).first()
    distinct_bytes, total_bytes = (value or 1 for value in totals)
    n_partitions = max(
        get_shuffle_partitions(spark), math.ceil(total_bytes / (2 * bucket_bytes))
    )
    capacity = max(
        math.ceil(total_bytes / (2 * n_partitions)), 2 * distinct_bytes >> MAX_DEPTH
    )

    depth = max(1, distinct_bytes // capacity).bit_length() - 1
    slots = spark.range(2**depth).select(
        col("id").alias("slot"), lit(depth).alias("depth")
    )
    while depth < MAX_DEPTH:
        oversized_slots = _compute_slot_sizes(cell_sizes, depth).filter(
            (col("distinct_bytes") > capacity) & (col("n_cells") > 1)
        )
        if oversized_slots.isEmpty():
            break
        slots = stage(_double_directory(slots, oversized_slots), "directory")
        depth = depth + 1

    unused_bits = lit(depth) - col("depth")
    bucket = col("slot") - col("slot") % F.pow(2, unused_bits).cast("long")
    bucket_size = F.sum("all_bytes").over(Window.partitionBy("bucket"))
    slots = slots.join(
        _compute_slot_sizes(cell_sizes, depth), "slot", "left"
    ).withColumn("bucket", bucket)
    n_pages = greatest(ceil(bucket_size / (2 * capacity)), lit(1))
    return Directory(
        slots.select("slot", "bucket", n_pages.alias("pages")), depth, n_partitions
    )


def _hash_key(hash_bits: int) -> Column:
    hash_prefix = shiftrightunsigned(xxhash64("text"), 64 - hash_bits)
    return shiftleft(hash_prefix, _KEY_BITS - hash_bits)


def _compute_cell_sizes(entries: DataFrame) -> DataFrame:
    """Compute total and deduplicated bytes for each cell (a directory slot at ``MAX_DEPTH``)."""
    size = octet_length("text").cast("long") + _ENTRY_BYTES
    key_sizes = entries.groupBy("key").agg(
        F.max(size).alias("one"), F.sum(size).alias("all")
    )
    return key_sizes.groupBy(
        shiftright("key", _KEY_BITS - MAX_DEPTH).alias("cell")
    ).agg(F.sum("one").alias("distinct_bytes"), F.sum("all").alias("all_bytes"))


def _compute_slot_sizes(cell_sizes: DataFrame, depth: int) -> DataFrame:
    return cell_sizes.groupBy(shiftright("cell", MAX_DEPTH - depth).alias("slot")).agg(
        F.sum("distinct_bytes").alias("distinct_bytes"),
        F.sum("all_bytes").alias("all_bytes"),
        count("*").alias("n_cells"),
    )


def _double_directory(slots: DataFrame, oversized_slots: DataFrame) -> DataFrame:
    """Split each slot in two. Both halves point to the same bucket unless it is over capacity."""
    flagged = slots.join(
        oversized_slots.select("slot", lit(1).alias("split")), "slot", "left"
    )
    return flagged.select(
        explode(array(2 * col("slot"), 2 * col("slot") + 1)).alias("slot"),
        (col("depth") + coalesce("split", lit(0))).alias("depth"),
    )


def _build_chained_index(entries: DataFrame, directory: Directory) -> DataFrame:
    """Build the index. ``link`` is a text's position in the chain for its key and owner."""
    slot = shiftright("key", _KEY_BITS - directory.depth)
    base_partition = shiftright(col("bucket") * directory.owners, directory.depth)
    page = pmod(xxhash64("doc_id", spark_partition_id()), col("pages"))
    bucketed = entries.withColumn("slot", slot).join(
        broadcast(directory.slots), "slot", "left"
    )
    partitioned = bucketed.select(
        *entries.columns,
        ((base_partition + page) % directory.owners).cast("int").alias("owner"),
        (col("pages") > 1).alias("overflowed"),
    ).repartitionById(directory.owners, "owner")

    chain_window = Window.partitionBy("key", "owner").orderBy("text")
    group_window = Window.partitionBy("key", "owner", "link")
    chained = partitioned.withColumn("link", dense_rank().over(chain_window))
    return _mark_representatives(chained, group_window, lit(1)).withColumns(
        {
            "text_sha256": sha2("text", 256),
            "text": when(col("overflowed") & col("kept"), col("text")),
        }
    )


def _mark_representatives(
    entries: DataFrame, group_window: WindowSpec, weight: Column
) -> DataFrame:
    """Flag each group's first entry, and add its id and the group's total weight to every row."""
    ordered_window = group_window.orderBy(asc_nulls_last("doc_id"))
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return entries.withColumns(
        {
            "keep_id": F.min("doc_id").over(full_window),
            "group_size": F.sum(weight).over(full_window),
            "kept": row_number().over(ordered_window) == 1,
        }
    )


def _merge_groups_across_pages(index: DataFrame) -> DataFrame:
    """Merge duplicate groups that span pages by comparing one entry per text from each owner."""
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    join_keys = ["key", "owner", "link"]
    overflow = index.filter("overflowed")
    representatives = _mark_representatives(
        overflow.filter("kept"), Window.partitionBy("key", "text"), col("group_size")
    )
    merged = overflow.drop("keep_id", "group_size").join(
        representatives.select(
            *join_keys, "keep_id", "group_size", col("kept").alias("elected")
        ),
        join_keys,
    )
    merged = merged.withColumn("kept", col("kept") & col("elected"))
    return (
        index.filter(~col("overflowed")).select(columns).union(merged.select(columns))
    )
