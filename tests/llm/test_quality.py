import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventlens.llm.isolation_forest import IsolationForest
from eventlens.llm.quality import (
    QualityModel,
    compute_labelled_statistics,
    compute_rule_statistics,
)
from eventlens.llm.queries import quality_verdicts
from eventlens.llm.rule_statistics import count_rules
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_prose,
    sample_rows,
)
from tests.support.tables import assert_rows, make_df

WORD = r"[^\x20\x09-\x0D]+"
COUNTS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
LABELS = "doc_id bigint, quality int"


def plain_counts(text):
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "b ", "a\n", *"é#🙂\n\r\x0c\xa0"])).map("".join)
    )
)
def test_rule_counts_match_python_reference(texts):
    counts = count_rules(pa.array(["skipped", *texts])[1:])
    counts_per_text = zip(*(counts[name] for name in COUNTS), strict=True)
    assert list(counts_per_text) == list(map(plain_counts, texts))


def test_computes_counts_and_base_rule_result_for_every_document(
    spark, corpus, corpus_texts
):
    doc_counts = ((doc_id, plain_counts(text)) for doc_id, text in corpus_texts)
    expected = [(doc_id, *c, c[0] < 50 or 2 * c[4] > c[0]) for doc_id, c in doc_counts]
    result_df = quality_verdicts(spark, corpus)
    assert_rows(result_df.select("doc_id", *COUNTS, "base_failed"), expected)
    assert result_df.filter("(base_failed AND kept) OR kept IS NULL").isEmpty()


def test_applies_only_base_rules_without_usable_labels(spark):
    words = [f"w{i}" for i in range(50)]
    word_lists = [words[:49], words, words[:45] + words[:15], words[:44] + words[:15]]
    stats_df = compute_rule_statistics(
        make_documents_df(spark, enumerate(map(" ".join, word_lists)))
    )
    model = QualityModel.fit(
        stats_df, make_df(spark, [(1, 0), (1, 1), (2, None)], LABELS)
    )
    predictions_df = model.judge(stats_df).select("doc_id", "kept")
    assert_rows(predictions_df, [(0, False), (1, True), (2, True), (3, False)])


def test_isolation_forest_scores_outliers_higher():
    inliers = np.random.default_rng(0).normal(size=(2000, 3))
    forest = IsolationForest.grow(inliers, n_trees=100, sample_size=256, seed=0)
    centre_score, tail_score, outlier_score = forest.scores(
        np.array([[0, 0, 0], [3, 0, 0], [30, 30, 0]])
    )
    assert (
        centre_score
        < 0.45
        < tail_score
        < np.quantile(forest.scores(inliers), 0.999)
        < outlier_score
        <= 1
    )


def test_anomaly_scores_match_python_tree_traversal():
    rows = np.random.default_rng(0).standard_cauchy(size=(300, 3)).round()
    forest = IsolationForest.grow(rows, n_trees=9, sample_size=20, seed=0)

    def path_length(row, tree, node=0):
        value = row[forest.feature[tree, node]]
        if not forest.low[tree, node] <= value <= forest.high[tree, node]:
            return forest.remaining[tree, node]
        return 1 + path_length(
            row, tree, 2 * node + (1 if value < forest.split[tree, node] else 2)
        )

    expected_path_length = 2 * sum(1 / n for n in range(1, 20)) - 2 * 19 / 20
    mean_path_lengths = [
        sum(path_length(row, tree) for tree in range(9)) / 9 for row in rows
    ]
    assert forest.scores(rows) == pytest.approx(
        [2 ** (-n / expected_path_length) for n in mean_path_lengths]
    )


def test_labelled_statistics_skip_most_unlabelled_documents(spark):
    docs_df = make_documents_df(spark, [(doc_id, "text") for doc_id in range(2000)])
    labels_df = make_df(
        spark, [(doc_id, 1) for doc_id in range(100)], "doc_id int, quality int"
    )
    processed_ids = {
        row.doc_id for row in compute_labelled_statistics(docs_df, labels_df).collect()
    }
    assert processed_ids >= set(range(100)) and len(processed_ids) < 200


def test_classifies_held_out_documents_accurately(spark, samples):
    labels = sample_rows(samples, "labels", "doc_id", "quality", scale="sf0.1")
    stats_df = compute_rule_statistics(
        spark.read.parquet(str(samples / "sf0.1/documents.parquet"))
    )
    model = QualityModel.fit(stats_df, make_df(spark, labels[::2], LABELS))
    predictions = dict(
        model.judge(stats_df)
        .filter("NOT base_failed")
        .select("doc_id", "kept")
        .collect()
    )
    pass_rates = [
        np.mean(
            [predictions[i] for i, q in labels[1::2] if q == k and i in predictions]
        )
        for k in (0, 1)
    ]
    assert pass_rates[0] < 0.02 and pass_rates[1] > 0.98


def test_filter_drops_low_quality_documents_and_preserves_others(spark):
    clean_rows = [(i, generate_prose(i, 200)) for i in range(200)]
    noisy_rows = [
        (i, " ".join(f"{word}$$$" for word in generate_prose(i, 200).split()))
        for i in range(200, 230)
    ]
    docs_df = make_documents_df(spark, clean_rows + noisy_rows + EDGE_CASE_ROWS)
    labels_df = make_df(spark, [(i, int(i < 200)) for i in range(0, 230, 2)], LABELS)
    accepted_df = QualityModel.fit(
        compute_rule_statistics(docs_df), labels_df
    ).keep_accepted(docs_df)
    assert_rows(
        accepted_df.filter("doc_id != 907"), make_documents_df(spark, clean_rows)
    )
