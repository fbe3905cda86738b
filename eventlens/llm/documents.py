"""Document schema conventions shared by all operators, as native DataFrame expressions.

A document has a ``doc_id`` and a ``text``. Ids may be null or duplicated; null ids sort last.
Operators select only the columns they need, which avoids column name collisions.
"""

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    to_json,
    xxhash64,
)

from eventlens.llm.selection import split_by_bloom_filter
from eventlens.sources.scratch import stage

WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def valid_text(name: str = "text") -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 replaced by U+FFFD so Python can decode it."""
    return make_valid_utf8(text_or_empty(name))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the ``text`` sanitized by ``valid_text``."""
    return docs.select(col("doc_id").cast("long"), valid_text().alias("text"))


def row_key() -> Column:
    """Build a composite key of id and text hash to distinguish rows that share an id.

    The key is a struct, so joins on it also match null ids.
    """
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name that avoids collisions with the caller's columns."""
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def select_retained_rows(
    docs: DataFrame, key: Column, keep_flags: DataFrame
) -> DataFrame:
    """Return one full row of ``docs`` per retained ``key``, a struct containing ``doc_id``.

    ``keep_flags`` holds each row's key and whether to keep it. Only rows whose id has a dropped row
    are shuffled. Duplicate keys are resolved by the lowest hash of the row's text and JSON-encoded
    other columns, regardless of input order. Spark prunes duplicates before the shuffle, so a hot
    key does not overload a single task.
    """
    key_col = temp_column_name("key")
    rank_col = temp_column_name("rank")
    keyed_docs = docs.withColumn(key_col, key)
    keep_flags = stage(keep_flags.toDF(key_col, "kept"), "verdicts")
    drop_candidates, unaffected_docs = split_by_bloom_filter(
        keyed_docs, keep_flags.filter("NOT kept"), f"{key_col}.doc_id"
    )
    non_text_cols = [col(f"`{column}`") for column in docs.columns if column != "text"]
    tie_breaker = xxhash64(text_or_empty(), to_json(struct(*non_text_cols)))
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(tie_breaker))
    deduplicated = drop_candidates.withColumn(rank_col, row_number).filter(
        col(rank_col) == 1
    )
    retained_docs = deduplicated.join(
        keep_flags.filter("kept").select(key_col), key_col, "left_semi"
    )
    return unaffected_docs.drop(key_col).union(retained_docs.drop(key_col, rank_col))
