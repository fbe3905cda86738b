"""Group spelling variants by mapping each rare word to a much more frequent one an edit away.

The vocabulary stays distributed, and candidate pairs are found by blocking. Consider two words at
edit distance 1, the shorter with ``length`` characters, whose first mismatch is in ``[low, high)``.
They share their first ``low`` and last ``length - high`` characters, so this prefix and suffix form
a blocking key. Each block initially covers half of the positions, and oversized blocks are split
again. Tasks scan each block as a sorted list and emit one row per word rather than per pair.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    inline,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    shiftright,
    sort_array,
    struct,
    substring,
    translate,
    when,
)

from eventlens.llm.batches import (
    Columns,
    sizes_to_offsets,
    byte_sizes,
    map_batches,
    offsets_to_segment_ids,
    segment_sums,
    slices_by_size,
)
from eventlens.llm.documents import valid_text
from eventlens.llm.sorted_scan import SortedWordLists
from eventlens.operators.keyed import aggregate_by, join_aggregates, union_all
from eventlens.sources.scratch import RollingStage, stage

LATIN_LETTERS = "[A-Za-zÀ-ÿ]"

_BLOCK_KEYS = ["length", "low", "high", "frame"]
_CHUNK_BYTES = 2**19
_NEIGHBOURS_SCHEMA = "word string, n_near bigint, form string, form_n bigint"


def extract_words(
    docs_df: DataFrame, min_length: int = 6, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` ``letters``.

    Only A-Z are lowercased. Texts are never truncated, null or empty texts yield no words, and
    duplicate rows are not deduplicated. Other columns are ignored.
    """
    tokens = regexp_extract_all(valid_text(), lit(f"{letters}{{{min_length},}}"), 0)
    lowercased = translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return docs_df.select("doc_id", explode(tokens).alias("word")).withColumn(
        "word", lowercased
    )


def count_words(
    words_df: DataFrame, min_length: int = 6, min_count: int = 5
) -> DataFrame:
    """Return each distinct ``word`` meeting ``min_length`` and ``min_count``, with its count ``n``."""
    counts_df = words_df.filter(length("word") >= min_length).groupBy("word").count()
    return counts_df.filter(col("count") >= min_count).withColumnRenamed("count", "n")


def group_variants(
    vocabulary_df: DataFrame, ratio: int = 5, block_size: int = 2048
) -> DataFrame:
    """Map each word from ``count_words`` to its canonical spelling.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. Two words are neighbours
    if they differ by one inserted, deleted or substituted code point. A word's ``form`` is its most
    frequent neighbour, with ties broken by code-point order, provided that neighbour is at least
    ``ratio`` times as frequent; otherwise ``form`` and ``form_n`` are null. ``root`` is found by
    following ``form`` transitively. ``block_size`` affects performance but not the result.

    Counts of duplicate words are summed. Rows with a null word or without a positive ``n`` are
    ignored, as are other columns. Words may have any length. Empty input yields no rows.
    """
    if ratio <= 1:
        raise ValueError("ratio must exceed 1, or forms could lead in a circle")
    valid_df = vocabulary_df.filter(col("word").isNotNull() & (col("n") > 0))
    counts_df = valid_df.groupBy(valid_text("word").alias("word")).agg(
        F.sum("n").alias("n")
    )
    words_df = stage(counts_df, "vocabulary")

    best = F.min(struct(-col("form_n"), "form", "form_n")).alias("best")
    scanned_df = map_batches(
        union_all(_build_blocks(words_df, block_size)), _scan_blocks, _NEIGHBOURS_SCHEMA
    )
    neighbours_df = aggregate_by(
        scanned_df, ["word"], F.sum("n_near").alias("n_near"), best
    )
    form = when(col("best.form_n") >= ratio * col("n"), col("best"))
    forms_df = words_df.join(neighbours_df, "word", "left").select(
        "word",
        form["form"].alias("form"),
        "n",
        coalesce("n_near", lit(0)).alias("n_near"),
        form["form_n"].alias("form_n"),
    )
    forms_df = stage(forms_df, "forms")
    return forms_df.join(_resolve_roots(forms_df), "word", "left").select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _build_blocks(words_df: DataFrame, block_size: int) -> Iterator[DataFrame]:
    """Yield DataFrames with one row per block: ``n_places`` and ``members`` sorted by ``middle``.

    A block covering one position is not split; its size is bounded by the alphabet size squared.
    """
    n_positions = (col("high") - col("low")).alias("n_places")
    is_oversized = (count("*") > block_size) & (n_positions > 1)
    has_pairs = (count("*") > 1) & F.max("is_query")
    sorted_members = sort_array(collect_list(struct("middle", "word", "n", "is_query")))

    members_df = words_df.withColumn(
        "length", explode(array(length("word"), length("word") - 1))
    )
    members_df = members_df.withColumns({"low": lit(0), "high": col("length") + 1})
    while True:
        members_df = _split_blocks(members_df)
        flags_df = members_df.groupBy(_BLOCK_KEYS).agg(
            when(has_pairs, is_oversized).alias("crowded")
        )
        flagged_df = stage(
            join_aggregates(members_df, flags_df.dropna(), _BLOCK_KEYS), "members"
        )
        ready_df = flagged_df.filter(~col("crowded"))
        members_df = flagged_df.filter("crowded")
        yield ready_df.groupBy(_BLOCK_KEYS).agg(sorted_members.alias("members")).select(
            n_positions, "members"
        )
        if members_df.isEmpty():
            return


def _split_blocks(members_df: DataFrame) -> DataFrame:
    """Assign each member to both halves of its block.

    ``frame`` is the block's shared prefix and suffix, and ``middle`` is the rest of the word.
    """
    low = col("low")
    high = col("high")
    word_length = length("word")
    mid = shiftright(low + high, 1)
    suffix_length = greatest(col("length") - high, lit(0))
    halves = array(struct(low, mid.alias("high")), struct(mid.alias("low"), high))
    block_columns = {
        "frame": concat(left("word", low), right("word", suffix_length)),
        "middle": substring("word", low + 1, word_length - low - suffix_length),
        "is_query": word_length == col("length"),
    }
    exploded_df = members_df.select("word", "n", "length", inline(halves))
    return exploded_df.filter(low < high).withColumns(block_columns)


def _scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        blocks = batch["members"]
        sizes = byte_sizes(blocks.flatten().field("word"))
        for chunk in slices_by_size(
            segment_sums(sizes, sizes_to_offsets(blocks.value_lengths())), _CHUNK_BYTES
        ):
            yield _find_neighbours(blocks[chunk], batch["n_places"][chunk].to_numpy())


def _find_neighbours(blocks: pa.ListArray, n_positions: np.ndarray) -> Columns:
    """Return the neighbour count and most frequent neighbour of each member that has neighbours.

    A pair counts only if its first mismatch falls within the block's position range.
    """
    members = pa.RecordBatch.from_struct_array(blocks.flatten())
    is_query = members["is_query"].to_numpy(zero_copy_only=False)
    lists = SortedWordLists.of(
        members["middle"], sizes_to_offsets(blocks.value_lengths())
    )
    queries, matches, _ = lists.one_edit_from(np.flatnonzero(is_query))
    in_range = (
        lists.common_prefixes(queries, matches)
        < n_positions[offsets_to_segment_ids(lists.list_bounds)][queries]
    )
    # Longer words are not queries in this block, so add the reverse pair for them.
    is_longer = in_range & ~is_query[matches]
    word_ids = np.concatenate([queries[in_range], matches[is_longer]])
    neighbour_ids = np.concatenate([matches[in_range], queries[is_longer]])

    order = pc.sort_indices(
        members, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    best_rank = np.full(len(members), len(members))
    np.minimum.at(best_rank, word_ids, np.argsort(order)[neighbour_ids])
    word_ids, n_neighbours = np.unique(word_ids, return_counts=True)
    forms = members.take(order[best_rank[word_ids]])
    return {
        "word": members["word"].take(word_ids),
        "n_near": n_neighbours,
        "form": forms["word"],
        "form_n": forms["n"],
    }


def _resolve_roots(forms_df: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``word`` that has a form, using pointer doubling."""
    stage_links = RollingStage("roots")
    links_df = forms_df.select("word", col("form").alias("root")).dropna()
    while True:
        joined_df = links_df.join(links_df.toDF("root", "further"), "root", "left")
        changed = col("further").isNotNull().alias("moved")
        updated_df = stage_links(
            joined_df.select("word", coalesce("further", "root").alias("root"), changed)
        )
        links_df = updated_df.drop("moved")
        if updated_df.filter("moved").isEmpty():
            return links_df
