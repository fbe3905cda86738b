"""Line-level deduplication across documents, for boilerplate such as notices and signatures.

Only line hashes and positions are aggregated and joined. The full texts are shuffled once, to join
them with the positions of the lines to drop.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from eventlens.functions.columns import let, once
from eventlens.llm.documents import WHITE_SPACE, row_key, text_or_empty
from eventlens.session import get_shuffle_partitions
from eventlens.sources.scratch import stage

_SALTS_PER_TASK = 4


def drop_shared_lines(
    docs: DataFrame, min_documents: int = 2, min_length: int = 10
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, original ``n_lines`` and ``n_dropped``.

    Texts are split on line feeds. A line's dedup key is the line with ASCII whitespace trimmed and
    A-Z lowercased. If a key has at least ``min_length`` code points and appears in at least
    ``min_documents`` documents, only the document with the smallest id keeps it, including any
    repeats within that document.

    Null or empty text counts as one empty line. Rows with the same id, including null, count as
    one document, but each produces its own output row. Texts and lines may be any length, other
    columns are ignored, and empty input returns no rows.
    """
    keyed_docs = docs.select(row_key().alias("row"), text_or_empty().alias("text"))
    lines = stage(_hash_lines(keyed_docs, min_length), "lines")
    n_salts = _SALTS_PER_TASK * get_shuffle_partitions(docs.sparkSession)
    lines = lines.withColumn("salt", pmod(xxhash64("row.doc_id"), lit(n_salts)))
    drop_positions = (
        lines.join(_find_shared_hashes(lines, min_documents), ["hash", "salt"])
        .filter(~col("row.doc_id").eqNullSafe(col("keeper")))
        .groupBy("row")
        .agg(collect_set("position").alias("lost"))
    )
    all_lines = split("text", "\n")
    remaining_text = let(
        all_lines, lambda parts: _join_remaining_lines(parts, col("lost"))
    )
    return keyed_docs.join(stage(drop_positions, "lost-lines"), "row", "left").select(
        "row.doc_id",
        when(col("lost").isNull(), col("text")).otherwise(remaining_text).alias("text"),
        size(all_lines).cast("long").alias("n_lines"),
        coalesce(array_size("lost"), lit(0)).cast("long").alias("n_dropped"),
    )


def _hash_lines(keyed_docs: DataFrame, min_length: int) -> DataFrame:
    """Return the ``position`` and 128-bit ``hash`` of each line whose key meets ``min_length``."""
    lines = keyed_docs.select(
        "row", posexplode(split("text", "\n")).alias("position", "line")
    )
    trimmed = lines.withColumn("line", once(btrim("line", lit(WHITE_SPACE))))
    digest = unhex(sha2(translate("line", ascii_uppercase, ascii_lowercase), 256))
    return trimmed.filter(length("line") >= min_length).select(
        "row", "position", substring(digest, 1, 16).alias("hash")
    )


def _find_shared_hashes(lines: DataFrame, min_documents: int) -> DataFrame:
    """Return each shared hash with its smallest document id (``keeper``), one row per salt used.

    The salt is derived from the document id, so per-salt distinct counts can be summed. This
    spreads the aggregation and later join across all tasks, even for a line in every document.
    """
    doc_hashes = lines.select("hash", "salt", "row.doc_id").distinct()
    per_salt = doc_hashes.groupBy("hash", "salt").agg(
        count("*").alias("n_documents"), F.min("doc_id").alias("first_id")
    )
    hash_window = Window.partitionBy("hash")
    totals = per_salt.select(
        "hash",
        "salt",
        F.sum("n_documents").over(hash_window).alias("n_documents"),
        F.min("first_id").over(hash_window).alias("keeper"),
    )
    return totals.filter(col("n_documents") >= min_documents).drop("n_documents")


def _join_remaining_lines(lines: Column, drop_positions: Column) -> Column:
    keep_positions = array_except(sequence(lit(0), size(lines) - 1), drop_positions)
    return array_join(transform(keep_positions, lambda position: lines[position]), "\n")
