"""Test spelling variant grouping against an all-pairs reference. All words are synthetic."""

import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from eventlens.llm import spelling
from eventlens.llm.batches import sizes_to_offsets
from eventlens.llm.sorted_scan import SortedWordLists
from eventlens.llm.spelling import count_words, group_variants, extract_words
from eventlens.operators.keyed import union_all
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.support.tables import assert_rows, make_df


def is_one_edit_apart(a, b):
    prefix_length = len(os.path.commonprefix([a, b]))
    a, b = a[prefix_length:], b[prefix_length:]
    return a != b and (a[1:] == b[1:] or a[1:] == b or a == b[1:])


def brute_force_corrections(counts, min_ratio=5):
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    best_matches = {
        word: min(neighbours[word], key=lambda w: (-counts[w], w))
        for word in counts
        if neighbours[word]
    }
    corrections = {
        word: match
        for word, match in best_matches.items()
        if counts[match] >= min_ratio * counts[word]
    }
    for word, n in counts.items():
        root, correction = word, corrections.get(word)
        while root in corrections:
            root = corrections[root]
        yield word, correction, root, n, len(neighbours[word]), counts.get(correction)


def vocabulary(spark, rows):
    conflicting_columns = dict.fromkeys(
        "form root length low high frame middle".split(), lit("mine")
    )
    return (
        make_df(spark, rows, "word string, n bigint")
        .repartition(3)
        .withColumns(conflicting_columns)
    )


@given(
    st.lists(st.sets(st.text("a\0é🙂", max_size=5), min_size=1).map(sorted), min_size=1)
)
@settings(deadline=None, max_examples=200)
def test_scan_finds_exactly_the_one_edit_pairs_within_each_list(word_lists):
    words = [
        (list_index, word)
        for list_index, word_list in enumerate(word_lists)
        for word in word_list
    ]
    sorted_lists = SortedWordLists.of(
        pa.array([w for _, w in words]), sizes_to_offsets(list(map(len, word_lists)))
    )
    query_indices, match_indices, _ = sorted_lists.one_edit_from(np.arange(len(words)))
    pairs = itertools.product(enumerate(words), repeat=2)
    expected = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a[0] == b[0] and is_one_edit_apart(a[1], b[1])
    ]
    assert sorted(zip(query_indices, match_indices, strict=True)) == expected


def test_scan_reuses_rows_and_skips_ranges():
    words = list(map("".join, itertools.product("abcd", repeat=7)))
    matches = SortedWordLists.of(pa.array(words), np.array([0, 4**7])).one_edit_from(
        np.array([5000])
    )
    assert len(matches.words) == 7 * 3
    assert matches.n_rows < len(words) / 20


def test_group_variants_returns_expected_corrections(spark):
    counts = [
        ("colour", 25),
        ("color", 125),
        ("colur", 5),
        ("coluur", 1),
        ("dolor", 125),
    ]
    counts += [
        ("bolor", 25),
        ("molor", 26),
        ("oclor", 1),
        ("oclor", 1),
        (None, 9),
        ("xolor", None),
    ]
    assert_rows(
        group_variants(vocabulary(spark, counts)),
        [
            ("color", None, "color", 125, 5, None),
            ("dolor", None, "dolor", 125, 3, None),
            ("bolor", "color", "color", 25, 3, 125),
            ("molor", None, "molor", 26, 3, None),
            ("colour", "color", "color", 25, 3, 125),
            ("colur", "color", "color", 5, 3, 125),
            ("coluur", "colour", "color", 1, 2, 25),
            ("oclor", None, "oclor", 2, 0, None),
        ],
    )


@pytest.mark.parametrize("block_size", [3, 2048])
def test_block_size_does_not_affect_results(spark, block_size):
    rng = random.Random(0)
    words = {"".join(rng.choices("aabé🙂", k=rng.randint(0, 7))) for _ in range(1200)}
    counts = {word: rng.choice([1, 1, 2, 5, 5, 25, 130, 700]) for word in sorted(words)}
    counts |= {"z" * (500 + n): 5**n for n in range(12)}
    result_df = group_variants(vocabulary(spark, counts.items()), block_size=block_size)
    assert_rows(result_df, brute_force_corrections(counts))


def test_block_size_is_bounded_for_words_with_long_common_prefix(spark):
    words = [
        ("international" + "".join(suffix), 5)
        for suffix in itertools.product("abcd", repeat=5)
    ]
    blocks_df = union_all(
        spelling._build_blocks(make_df(spark, words, "word string, n bigint"), 64)
    )
    assert blocks_df.agg(F.max(size("members"))).first()[0] <= 64


def test_counts_words_in_full_texts_and_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (1, "ÉCOLIER écolier Écolier's 2×÷×÷×÷3 straße œuvrier")]
    tokens = (
        token for _, text in rows for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    )
    counts = Counter(
        token.encode().lower().decode() for token in tokens if len(token) >= 6
    )
    assert counts["Écolier"] == 2 and counts["uvrier"] == 1
    words_df = extract_words(
        make_documents_df(spark, rows).withColumn("word", lit("mine"))
    )
    assert_rows(count_words(words_df, min_count=1), counts.items())
    assert_rows(
        count_words(words_df), [(word, n) for word, n in counts.items() if n >= 5]
    )


def test_empty_input_returns_no_rows(spark):
    assert group_variants(
        count_words(extract_words(make_documents_df(spark, [])))
    ).isEmpty()
