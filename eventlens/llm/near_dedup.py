"""Near-duplicate detection using a Chosen Path similarity join on word shingle sets.

1. Identical shingle sets are deduplicated, and each set is inserted into the ``PathSearch`` trees.
2. In the first-level nodes, each set selects at most two candidate matches. Verifying only these
   pairs is enough to connect a near-duplicate cluster of any size with linear work.
3. The trees then branch wherever unconnected sets still share a node, and sets in each leaf are
   compared exhaustively: first by signature, then on the full sets for the remaining candidates.

Every edge is verified on the full sets, and tasks emit only the spanning edges of each group.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    dense_rank,
    explode,
    isnull,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    when,
    xxhash64,
)

from eventlens.llm.batches import (
    Columns,
    matrix_to_binary,
    segments_to_binary,
    byte_sizes,
    flatten_bytes,
    map_batches,
    apply_arrow_udf,
    mix64,
    segment_sums,
    slices_by_size,
    iter_group_batches,
)
from eventlens.llm.chosen_paths import PathSearch
from eventlens.llm.documents import select_retained_rows, row_key, valid_text
from eventlens.llm.selection import bloom_filter_rows
from eventlens.llm.shingle_sets import (
    N_TOKENS,
    TOKEN_TYPE,
    ShingleSets,
    count_signature_matches,
    find_component_roots,
)
from eventlens.operators.graph import connected_components
from eventlens.operators.keyed import join_aggregates
from eventlens.session import get_shuffle_partitions
from eventlens.sources.scratch import stage

_CANDIDATES_PER_SET = 2
_MAX_BYTES_PER_SHINGLE = 16
_SKETCH_SCHEMA = "n_shingles bigint, fingerprint binary, signature binary"

Pairs = tuple[np.ndarray, np.ndarray]


def find_near_duplicates(
    docs: DataFrame, width: int = 5, search: PathSearch = PathSearch(80)
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Two rows are connected if their sets of ``width``-word shingles have a Jaccard similarity of at
    least ``search.percent``. A component is identified by its smallest id, and exactly one row with
    that id is kept, even if the row is duplicated. A null id is kept only if its component has no
    other ids. A text that is null or has no words never matches. Long texts are not truncated, and
    their cost scales with the number of distinct shingles. Empty input returns no rows.
    """
    flagged = _flag_duplicates(docs, width, search)
    return flagged.select("row.doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, search: PathSearch = PathSearch(80)
) -> DataFrame:
    """Return one copy of each row kept by ``find_near_duplicates``, with all columns unchanged."""
    return select_retained_rows(
        docs, row_key(), _flag_duplicates(docs, width, search).select("row", "kept")
    )


def _flag_duplicates(docs: DataFrame, width: int, search: PathSearch) -> DataFrame:
    texts = docs.select(row_key().alias("row"), valid_text().alias("text"))
    sketches = stage(_compute_sketches(texts, width), "sketches")
    sets = stage(_distinct_sets(sketches), "sets")
    labels = _label_components(sets, texts, width, search)

    labelled_sets = stage(sets.drop("signature").join(labels, "set_id"), "linked")
    canonical_keys = labelled_sets.groupBy("label").agg(F.min("first").alias("winner"))
    canonical_keys = join_aggregates(labelled_sets, canonical_keys, ["label"]).select(
        "fingerprint", "winner"
    )
    canonical_keys = sets.join(canonical_keys, "fingerprint", "left").select(
        "fingerprint", coalesce("winner", "first").alias("winner")
    )
    canonical_key = coalesce("winner", _dedup_sort_key())
    return join_aggregates(sketches, canonical_keys, ["fingerprint"], "left").select(
        "row",
        "n_shingles",
        canonical_key["row"]["doc_id"].alias("component_id"),
        (canonical_key["number"] == col("number")).alias("kept"),
    )


def _compute_sketches(texts: DataFrame, width: int) -> DataFrame:
    def sketch_batch(chunk: pa.Array) -> Columns:
        sets = ShingleSets.of(chunk, width)
        return {
            "n_shingles": sets.sizes,
            "fingerprint": sets.fingerprints(),
            "signature": matrix_to_binary(sets.signatures()),
        }

    sketches = texts.select(
        "row",
        apply_arrow_udf(col("text"), sketch_batch, _SKETCH_SCHEMA).alias("sketch"),
    )
    return sketches.select(
        "row", "sketch.*", monotonically_increasing_id().alias("number")
    )


def _dedup_sort_key() -> Column:
    """Build the sort key whose minimum is kept. ``number`` breaks ties between identical rows."""
    return struct(isnull("row.doc_id").alias("unnamed"), "row", "number")


def _distinct_sets(rows: DataFrame) -> DataFrame:
    """Return each distinct non-empty set with its ``first`` row, whose number is the ``set_id``."""
    min_row = F.min(
        struct(_dedup_sort_key().alias("first"), "n_shingles", "signature")
    ).alias("least")
    sets = rows.filter(col("n_shingles") > 0).groupBy("fingerprint").agg(min_row)
    return sets.select(
        "fingerprint", "least.*", col("least.first.number").alias("set_id")
    )


def _label_components(
    sets: DataFrame, texts: DataFrame, width: int, search: PathSearch
) -> DataFrame:
    """Assign a component ``label`` to each ``set_id`` that shares a tree node with another set."""
    members = search.first_level(sets)
    first_rows = sets.select("set_id", "n_shingles", "first.row")
    candidates = stage(first_rows.join(members, "set_id", "semi"), "wanted")
    texts = (
        bloom_filter_rows(texts, candidates, "row").join(candidates, "row").drop("row")
    )
    texts = stage(_compact_sets(texts.dropDuplicates(["set_id"]), width), "texts")

    def merge_components(labels: DataFrame, groups: DataFrame) -> DataFrame:
        edges = _confirmed_links(groups.join(texts, "set_id"), width, search.percent)
        components = connected_components(edges).withColumnRenamed("node", "label")
        joined = join_aggregates(labels, components, ["label"], "left")
        relabelled = joined.select(
            "set_id", coalesce("component", "label").alias("label")
        )
        return stage(relabelled, "labels")

    labels = texts.select("set_id", col("set_id").alias("label"))
    labels = merge_components(
        labels, _nearest_candidate_pairs(search.blocks(members), search)
    )
    return merge_components(
        labels, _candidate_groups(search.tiles(members.join(labels, "set_id")), search)
    )


def _compact_sets(texts: DataFrame, width: int) -> DataFrame:
    """Represent each set by its ``text``, or by its ``hashes`` if the text is much larger.

    The text is usually the smaller of the two. Falling back to hashes ensures that the limit on a
    group's shingle count also bounds its size in bytes.
    """

    def hash_shingles(chunk: pa.Array) -> Columns:
        sets = ShingleSets.of(chunk, width)
        return {"hashes": segments_to_binary(sets.hashes, sets.bounds)}

    is_oversized = octet_length("text") > _MAX_BYTES_PER_SHINGLE * col("n_shingles")
    text_to_hash, text_to_keep = (
        when(c, col("text")).otherwise("") for c in (is_oversized, ~is_oversized)
    )
    hashes = when(
        is_oversized,
        apply_arrow_udf(text_to_hash, hash_shingles, "hashes binary")["hashes"],
    )
    return texts.select("set_id", text_to_keep.alias("text"), hashes.alias("hashes"))


def _nearest_candidate_pairs(blocks: DataFrame, search: PathSearch) -> DataFrame:
    """Pair each set with a sample of its per-block nearest neighbours, one group per pair."""

    def find_nearest(set_ids: np.ndarray, signatures: np.ndarray) -> Pairs:
        match_counts = count_signature_matches(signatures, np.arange(len(set_ids)))
        np.fill_diagonal(match_counts, 0)
        has_candidate = 100 * match_counts.max(axis=1) >= search.percent * N_TOKENS
        return (
            set_ids[has_candidate],
            set_ids[match_counts.argmax(axis=1)[has_candidate]],
        )

    candidates = _compare_signatures(blocks, find_nearest, "set_id", "partner")
    window = Window.partitionBy("set_id").orderBy(xxhash64("set_id", "partner"))
    sampled = candidates.withColumn("lot", dense_rank().over(window)).filter(
        col("lot") <= _CANDIDATES_PER_SET
    )
    pairs = sampled.select(
        sort_array(array("set_id", "partner")).alias("pair")
    ).distinct()
    groups = pairs.select(
        xxhash64("pair").alias("group"), explode("pair").alias("set_id")
    )
    return groups.withColumn("label", col("set_id"))


def _candidate_groups(tiles: DataFrame, search: PathSearch) -> DataFrame:
    """Group each tile's sets by signature matches across labels, keyed by a hash of the members."""
    min_matches = search.least_agreement

    def group_matches(
        set_ids: np.ndarray, labels: np.ndarray, signatures: np.ndarray
    ) -> tuple:
        unique_labels, counts = np.unique(labels, return_counts=True)
        minority_indices = np.flatnonzero(labels != unique_labels[counts.argmax()])
        adjacency = np.zeros((len(labels),) * 2, bool)
        adjacency[minority_indices] = (
            count_signature_matches(signatures, minority_indices) >= min_matches
        )
        adjacency = (adjacency | adjacency.T) & (labels[:, None] != labels)
        matched = np.flatnonzero(adjacency.any(axis=1))
        roots = find_component_roots(adjacency[np.ix_(matched, matched)])
        group_ids = np.zeros(len(matched), np.uint64)
        np.add.at(group_ids, roots, mix64(set_ids[matched].astype(np.uint64) + 1))
        return group_ids[roots].view(np.int64), set_ids[matched], labels[matched]

    return _compare_signatures(
        tiles, group_matches, "group", "set_id", "label"
    ).distinct()


def _compare_signatures(
    rows: DataFrame, compare: Callable[..., tuple], *output_cols: str
) -> DataFrame:
    """Apply ``compare`` to the fields of each row's ``members``; it must return integer columns."""

    def compare_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for member_lists in (batch["members"] for batch in batches if len(batch)):
            members = pa.RecordBatch.from_struct_array(member_lists.flatten())
            signatures = (
                flatten_bytes(members["signature"])[0]
                .view(TOKEN_TYPE)
                .reshape(-1, N_TOKENS)
            )
            fields = [column.to_numpy() for column in members.columns[:-1]] + [
                signatures
            ]
            results = [
                compare(*(field[start:end] for field in fields))
                for start, end in pairwise(member_lists.offsets.to_pylist())
            ]
            yield dict(
                zip(
                    output_cols,
                    map(np.concatenate, zip(*results, strict=True)),
                    strict=True,
                )
            )

    return map_batches(
        rows.select("members"),
        compare_partition,
        ", ".join(f"`{n}` bigint" for n in output_cols),
    )


def _confirmed_links(members: DataFrame, width: int, percent: int) -> DataFrame:
    """Compare the full sets in each ``group`` and return spanning edges between matching labels."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for rows, offsets in iter_group_batches(batches, "group"):
            sizes = byte_sizes(rows["text"]) + byte_sizes(rows["hashes"])
            for group_slice in slices_by_size(segment_sums(sizes, offsets)):
                row_start, row_end = (
                    offsets[group_slice.start],
                    offsets[group_slice.stop],
                )
                sets = _expand_sets(rows[row_start:row_end], width)
                roots = [
                    start
                    + find_component_roots(sets.between(start, end).links(percent))
                    for start, end in pairwise(
                        offsets[group_slice.start : group_slice.stop + 1] - row_start
                    )
                ]
                labels = rows["label"][row_start:row_end].to_numpy()
                root_labels = labels[np.concatenate(roots)]
                yield {
                    "source": labels[labels != root_labels],
                    "target": root_labels[labels != root_labels],
                }

    # Group sizes vary by 100x. Range partitioning balances rows per task; hash partitioning would skew.
    partitioned = members.repartitionByRange(
        get_shuffle_partitions(members.sparkSession), "group"
    )
    groups = partitioned.sortWithinPartitions("group")
    return map_batches(groups, verify_partition, "source bigint, target bigint")


def _expand_sets(rows: pa.RecordBatch, width: int) -> ShingleSets:
    """Rebuild the shingle sets from a batch of ``_compact_sets`` output."""
    text_sets = ShingleSets.of(rows["text"], width)
    text_hashes = segments_to_binary(text_sets.hashes, text_sets.bounds)
    hashes, offsets = flatten_bytes(
        pc.coalesce(rows["hashes"].cast(text_hashes.type), text_hashes)
    )
    return ShingleSets(hashes.view(np.uint64), offsets // text_sets.hashes.itemsize)
