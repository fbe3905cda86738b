import random
import re
import string
from itertools import combinations, groupby, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, length, lit, octet_length

from eventlens.llm import near_dedup
from eventlens.llm.batches import iter_group_batches
from eventlens.llm.chosen_paths import PathSearch
from eventlens.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from eventlens.llm.queries import near_duplicate_groups
from eventlens.llm.shingle_sets import ShingleSets
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_prose
from tests.support.tables import assert_rows

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(LOWER_CASE))
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
    } - {()}


def brute_force_near_dedup(rows, width, threshold_pct):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    shingle_sets, roots = [shingles(text, width) for _, text in rows], list(
        range(len(rows))
    )
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    return [
        (rows[i][0], len(shingle_sets[i]), rows[roots[i]][0], roots[i] == i)
        for i in range(len(rows))
    ]


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("aAbé \n\x0b\xa0", max_size=14), min_size=1, max_size=6),
    st.integers(1, 5),
)
def test_shingle_sets_and_links_match_python_reference(texts, width):
    actual = ShingleSets.of(pa.array(texts), width)
    expected = [shingles(text, width) for text in texts]
    assert actual.sizes.tolist() == list(map(len, expected))
    links = actual.links(50)
    fingerprints = actual.fingerprints()
    for a, b in combinations(range(len(texts)), 2):
        assert links[a, b] == (
            2 * len(expected[a] & expected[b]) >= len(expected[a] | expected[b])
        )
        assert (fingerprints[a] == fingerprints[b]) == (expected[a] == expected[b])


def test_near_duplicate_groups_match_brute_force(spark, corpus, corpus_texts):
    assert_rows(
        near_duplicate_groups(spark, corpus),
        brute_force_near_dedup(corpus_texts, 3, 85),
    )


def test_links_pairs_at_jaccard_threshold_but_not_below(spark):
    rows, expected = [], []
    for doc_id in range(0, 1200, 2):
        words = [f"w{doc_id}x{n}" for n in range(102)]
        should_link = doc_id % 4 == 0
        rows += [
            (doc_id, " ".join(words)),
            (doc_id + 1, " ".join(words[: 87 if should_link else 86])),
        ]
        expected += [
            (doc_id, doc_id),
            (doc_id + 1, doc_id if should_link else doc_id + 1),
        ]
    result_df = find_near_duplicates(make_documents_df(spark, rows), 3, PathSearch(85))
    assert_rows(result_df.select("doc_id", "component_id"), expected)


def test_small_blocks_preserve_links_in_large_clusters_chains_and_shared_passages(
    spark,
):
    cluster_text = generate_prose(1, 200)
    passage = generate_prose(2, 120)
    chain = [generate_prose(3, 200)]
    for seed in range(30):
        chain.append(apply_random_edits(chain[-1], 4, seed))
    texts = [
        *chain,
        *(apply_random_edits(cluster_text, seed % 9, seed) for seed in range(200)),
    ]
    overlapping_texts = [
        f"{passage} {generate_prose(seed, 50)}" for seed in range(100, 220)
    ]
    texts += overlapping_texts + [
        apply_random_edits(text, 4, seed)
        for seed, text in enumerate(overlapping_texts[:60])
    ]
    rows = list(enumerate(random.Random(0).sample(texts, len(texts))))
    result_df = find_near_duplicates(
        make_documents_df(spark, rows), 3, PathSearch(85, block_size=12)
    )
    assert_rows(result_df, brute_force_near_dedup(rows, 3, 85))


def test_large_component_is_compared_only_with_other_components_in_node(spark):
    members_df = spark.range(2000).select(
        lit(7).cast("long").alias("node"),
        col("id").alias("set_id"),
        least("id", lit(3)).alias("label"),
        lit(1).alias("weight"),
        lit(bytes(256)).alias("signature"),
    )
    tile_sizes = [
        len(tile.members)
        for tile in PathSearch(85, block_size=50).tiles(members_df).collect()
    ]
    assert max(tile_sizes) < 100 and sum(tile_sizes) == 1997 + 3 * len(tile_sizes)


def test_higher_recall_uses_more_trees_and_lower_agreement_threshold():
    low_recall = PathSearch(85, recall=0.9)
    high_recall = PathSearch(85, recall=0.9999)
    assert (
        low_recall.n_trees < high_recall.n_trees
        and low_recall.least_agreement > high_recall.least_agreement
    )
    assert PathSearch(100).n_trees == 1
    with pytest.raises(ValueError, match="percent"):
        PathSearch(20)


def test_drop_near_duplicates_keeps_one_unchanged_row_per_group(spark):
    original = generate_prose(5, 300)
    docs_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            (2, original),
            (1, apply_random_edits(original, 3, 0).upper()),
        ],
    )
    expected = {*EDGE_CASE_ROWS, (1, apply_random_edits(original, 3, 0).upper())} - {
        (None, "A row that is there twice.")
    }
    assert_rows(drop_near_duplicates(docs_df), make_documents_df(spark, expected))


def test_long_repetitive_texts_are_compared_by_distinct_shingles(spark, monkeypatch):
    original_confirm = near_dedup._confirmed_links
    max_payload_sizes = []

    def confirm_spy(members_df, *args):
        payload_size = octet_length("text") + coalesce(length("hashes"), lit(0))
        max_payload_sizes.append(members_df.agg(F.max(payload_size)).first()[0] or 0)
        return original_confirm(members_df, *args)

    monkeypatch.setattr(near_dedup, "_confirmed_links", confirm_spy)
    passage = f"{generate_prose(0, 500)} "
    rows = [
        (n, passage * (30 if n % 3 else 1) + generate_prose(n, 2 * n))
        for n in range(1, 40)
    ]
    assert_rows(
        find_near_duplicates(make_documents_df(spark, rows), 3, PathSearch(85)),
        brute_force_near_dedup(rows, 3, 85),
    )
    assert 0 < max(max_payload_sizes) < 2 * len(passage)


@given(st.lists(st.integers(0, 6)).map(sorted), st.integers(1, 5))
def test_groups_are_reassembled_across_batches(keys, batch_size):
    rows = pa.record_batch({"key": pa.array(keys, pa.int64())})
    batches = (
        rows[start : start + batch_size]
        for start in range(0, len(keys) + 1, batch_size)
    )
    actual = [
        batch["key"][start:end].to_pylist()
        for batch, bounds in iter_group_batches(batches, "key")
        for start, end in pairwise(bounds)
    ]
    assert actual == [list(group) for _, group in groupby(keys)]
