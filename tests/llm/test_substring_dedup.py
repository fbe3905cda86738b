"""Test substring deduplication against brute-force window counts. All texts are synthetic."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlens.llm import substring_dedup
from eventlens.llm.queries import repeated_passage_removal
from eventlens.llm.substring_dedup import remove_duplicate_substrings
from eventlens.llm.suffix_sort import find_duplicate_groups, find_suffix_runs
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_prose
from tests.support.tables import assert_rows

short_byte_lists = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9, b"a" * 17]), max_size=30
)


def brute_force_substring_dedup(rows, min_bytes):
    """Yield the document ID, byte length, removed spans and retained bytes for each row."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + min_bytes]
        for text in texts
        for i in range(len(text) - min_bytes + 1)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - min_bytes + 1):
            if window_counts[text[i : i + min_bytes]] > 1:
                removal_mask[i : i + min_bytes] = b"\1" * min_bytes
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield doc_id, len(text), spans, bytes(
            b for b, removed in zip(text, removal_mask, strict=True) if not removed
        )


@given(short_byte_lists.map(b"".join), st.integers(1, 20))
@settings(deadline=None, max_examples=300)
def test_suffix_sort_returns_exactly_the_duplicate_windows_in_order(text, depth):
    starts = np.arange(max(len(text) - depth + 1, 0))
    offsets, group_starts = find_duplicate_groups(
        np.frombuffer(text, np.uint8), starts, starts * 0, depth
    )
    counts = Counter(text[i : i + depth] for i in starts)
    assert [text[i : i + depth] for i in offsets] == sorted(
        w for w in counts.elements() if counts[w] > 1
    )
    assert [text[i : i + depth] for i in offsets[group_starts]] == sorted(
        w for w in counts if counts[w] > 1
    )


@given(short_byte_lists.map(b"".join), st.integers(1, 12), st.integers(0, 12))
@settings(deadline=None, max_examples=300)
def test_identical_windows_share_one_anchor_across_multiple_runs(
    text, width, extra_depth
):
    depth, anchors_by_window = width + extra_depth, {}
    text += bytes(depth)
    runs = find_suffix_runs(
        np.frombuffer(text, np.uint8), np.array([0, len(text)]), depth, width
    )
    assert runs.sizes.sum() == len(text) - depth + 1 and runs.sizes.max() <= depth
    for start, size, anchor in zip(*runs, strict=True):
        for i in range(start, start + size):
            anchors_by_window.setdefault(text[i : i + depth], []).append(anchor)
    for first, *others in anchors_by_window.values():
        assert not others or (
            set(others) == {first} and (runs.anchors == first).sum() > 1
        )


def test_removes_expected_duplicate_spans(spark):
    rows = [
        (1, "abcdXabcd"),
        (2, "Yabc"),
        (3, "dZ"),
        (4, "1aaaaa2"),
        (5, "wxyé"),
        (6, "wxyè"),
    ]
    assert_rows(
        remove_duplicate_substrings(make_documents_df(spark, rows), min_bytes=4),
        [
            (1, 9, [(0, 4), (5, 9)], b"X", "X"),
            (2, 4, [], b"Yabc", "Yabc"),
            (3, 2, [], b"dZ", "dZ"),
            (4, 7, [(1, 6)], b"12", "12"),
            (5, 5, [(0, 4)], b"\xa9", "�"),
            (6, 5, [(0, 4)], b"\xa8", "�"),
        ],
    )


def test_query_matches_brute_force_on_sample_and_edge_case_rows(
    spark, corpus, corpus_texts
):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force_substring_dedup(
            corpus_texts, 200
        )
    ]
    assert_rows(repeated_passage_removal(spark, corpus), expected)


@pytest.mark.parametrize(("size", "crowd"), [(1, 1), (21, 2)])
def test_skewed_anchors_do_not_affect_results(spark, size, crowd):
    rng = random.Random(size)
    lines = [generate_prose(seed, rng.randint(1, 9)) for seed in range(12)] + [
        "ab" * 30,
        "-" * 70,
    ]
    rows = [
        (n, f"{generate_prose(n + 99, 3)} ".join(rng.choices(lines, k=4)))
        for n in range(60)
    ]
    rows += [row for row in EDGE_CASE_ROWS if row[0] != 907]
    result_df = remove_duplicate_substrings(
        make_documents_df(spark, rows), size, crowd
    ).drop("text")
    assert_rows(result_df, brute_force_substring_dedup(rows, size))


def test_detects_duplicates_across_chunk_boundaries(spark):
    long_text = generate_prose(2, 25_000)
    rows = [
        (1, long_text),
        (2, long_text[2**16 - 150 : 2**16 + 50]),
        (3, long_text[2**17 - 1 : 2**17 + 198]),
    ]
    assert_rows(
        remove_duplicate_substrings(make_documents_df(spark, rows)).drop("text"),
        brute_force_substring_dedup(rows, 200),
    )


def test_removes_many_duplicate_passages_from_multi_megabyte_texts(spark):
    rng, n_passages = random.Random(3), 40_000
    shared_passages = [rng.randbytes(100).hex() for _ in range(n_passages)]
    unique_passages = {
        tag: [f"{tag}{rng.randbytes(50).hex()}{tag}" for _ in shared_passages]
        for tag in "XY"
    }
    rows = [
        (ord(tag), "".join(map(str.__add__, shared_passages, unique_passages[tag])))
        for tag in unique_passages
    ]
    result_df = remove_duplicate_substrings(make_documents_df(spark, rows)).select(
        "doc_id", F.size("removed"), "text"
    )
    assert_rows(
        result_df,
        [
            (ord(tag), n_passages, "".join(unique_passages[tag]))
            for tag in unique_passages
        ],
    )


def test_rows_per_anchor_are_bounded_for_duplicate_texts_and_shared_lines(
    spark, monkeypatch
):
    original_sort = substring_dedup._sorted_in_tasks
    max_group_sizes = []

    def sort_spy(runs_df, depth):
        max_group_sizes.append(
            runs_df.groupBy("anchor").count().agg(F.max("count")).first()[0] or 0
        )
        return original_sort(runs_df, depth)

    monkeypatch.setattr(substring_dedup, "_sorted_in_tasks", sort_spy)
    rows = [(n, generate_prose(0, 80)) for n in range(300)]
    rows += [
        (
            n,
            f"{generate_prose(n, 30)} {generate_prose(1, 35)} {generate_prose(n + 300, 30)}",
        )
        for n in range(300, 600)
    ]
    result_df = remove_duplicate_substrings(
        make_documents_df(spark, rows), crowd=16
    ).drop("text")
    assert_rows(result_df, brute_force_substring_dedup(rows, 200))
    assert max(max_group_sizes) <= 16


def test_empty_input_returns_no_rows(spark, empty_corpus):
    assert repeated_passage_removal(spark, empty_corpus).isEmpty()
