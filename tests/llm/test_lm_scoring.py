import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from eventlens.llm.lm_scoring import MaskedModel
from eventlens.llm.queries import pseudo_likelihood_scores
from eventlens.llm.vocabulary import N_CELLS, N_INPUTS
from eventlens.llm.window_network import WindowNetwork
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, sample_rows
from tests.support.tables import assert_rows


@pytest.fixture(scope="module")
def sample(samples):
    return sample_rows(samples, "documents", "doc_id", "text", scale="sf0.01")


@pytest.fixture(scope="module")
def model(spark, sample):
    return MaskedModel.fit(make_documents_df(spark, sample[100:]))


@pytest.fixture(scope="module")
def small_model(spark, sample):
    return MaskedModel.fit(make_documents_df(spark, sample[100:]), vocabulary_size=3000)


def reference_forward_pass(model, context, cell):
    """Compute the probability of a cell from the network weights in pure Python."""
    embeddings, hidden_weights, biases, outputs = (
        layer.tolist() for layer in model.network._layers
    )
    inputs = [value for token in context for value in embeddings[token]]
    neurons = zip(hidden_weights, biases, strict=True)
    hidden = [
        math.tanh(math.sumprod(weights, inputs) + bias) for weights, (bias,) in neurons
    ]
    exp_logits = [math.exp(math.sumprod(weights, [*hidden, 1])) for weights in outputs]
    counts = model.vocabulary.cell_counts.tolist()
    class_id, group_id = divmod(cell, len(counts[0]))
    group_scores = [
        n * x for n, x in zip(counts[class_id], exp_logits[len(counts) :], strict=True)
    ]
    return (
        exp_logits[class_id]
        / sum(exp_logits[: len(counts)])
        * group_scores[group_id]
        / sum(group_scores)
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = WindowNetwork.untrained(5, rng.integers(1, 9, (4, 3)), seed=0)
    network = replace(network, weights=rng.normal(0, 0.3, len(network.weights)))
    contexts = rng.integers(6, size=(30, 4))
    cells = rng.integers(12, size=30)

    def loss(weights):
        return (
            -replace(network, weights=weights).log_probabilities(contexts, cells).mean()
        )

    deltas = 1e-6 * np.eye(len(network.weights))
    expected = [
        (loss(network.weights + d) - loss(network.weights - d)) / 2e-6 for d in deltas
    ]
    assert network.gradient(contexts, cells) == pytest.approx(expected, abs=1e-7)


def test_context_is_bidirectional_and_excludes_target_token_and_other_documents():
    network = WindowNetwork.untrained(9, np.ones((2, 1)), seed=0)
    contexts = network.contexts(np.array([1, 2, 3, 4]), np.array([0, 3, 3, 4]))
    assert contexts.tolist() == [[9, 9, 2, 3], [9, 1, 3, 9], [1, 2, 9, 9], [9, 9, 9, 9]]


def test_word_probabilities_within_each_cell_sum_to_at_most_one(model, sample):
    entries = model.vocabulary.look_up(
        pa.array(sorted({w for _, t in sample for w in t.split()}))
    )
    totals = np.bincount(entries.cells, np.exp(entries.log_shares), N_CELLS)
    assert totals[0] == pytest.approx(1) and totals.max() <= 1 + 1e-9


def test_training_improves_held_out_log_likelihood(model, sample):
    held_out = pa.array([text for _, text in sample[:100]])
    untrained = WindowNetwork.untrained(N_INPUTS, model.vocabulary.cell_counts, seed=0)
    baseline, _ = replace(model, network=untrained).log_probabilities(held_out)
    assert model.log_probabilities(held_out)[0].mean() > baseline.mean() + 0.3


def test_shuffling_words_or_characters_increases_perplexity(spark, model, sample):
    rng, rows = random.Random(0), []
    texts = [
        t for _, t in sample[:100] if t.count(". ") > 15 and len(set(t.split())) > 99
    ]
    for text in texts:
        shuffled = " ".join(rng.sample(text.split(), len(text.split())))
        rows += [text, shuffled, "".join(rng.sample(text, len(text)))]
    scores = (
        model.score(make_documents_df(spark, enumerate(rows)))
        .orderBy("doc_id")
        .collect()
    )
    perplexities = np.reshape([row.pseudo_perplexity for row in scores], (-1, 3))
    assert len(texts) > 30 and (np.diff(perplexities) > 0).all()


def test_shuffling_rare_words_with_same_shape_lowers_score(spark):
    # A synthetic language of 3000 words that share a suffix and always appear in the same order.
    rng = random.Random(0)
    cycle = [f"w{number}x" for number in range(1000, 4000)]
    texts = [" ".join((cycle * 2)[start : start + 3000]) for start in range(0, 3000, 2)]
    cycle_model = MaskedModel.fit(make_documents_df(spark, enumerate(texts)))
    passages = [cycle[start : start + 90] for start in range(2100, 3000, 90)]
    rows = [
        " ".join(order)
        for words in passages
        for order in (words, rng.sample(words, 90))
    ]
    scores = (
        cycle_model.score(make_documents_df(spark, enumerate(rows)))
        .orderBy("doc_id")
        .collect()
    )
    in_order, shuffled = np.reshape(
        [row.pseudo_log_likelihood for row in scores], (-1, 2)
    ).T
    assert (in_order > shuffled + 45).all()


def test_score_is_sum_of_masked_word_log_probabilities(spark, model):
    words = "The thou of. Xyzzy and 日本 the end.".split()
    padding = [N_INPUTS] * 2
    entries = model.vocabulary.look_up(pa.array(words))
    padded = [*padding, *entries.inputs, *padding]
    expected = entries.log_shares.sum()
    for i in range(len(words)):
        context = padded[i : i + 2] + padded[i + 3 : i + 5]
        expected += math.log(reference_forward_pass(model, context, entries.cells[i]))
    scores_df = model.score(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (1, "\n".join(words))])
    ).filter("doc_id = 1")
    assert scores_df.first() == pytest.approx(
        (1, 8, expected, math.exp(-expected / 8)), rel=1e-5
    )


def test_scores_are_independent_of_broadcast_vocabulary_size(
    spark, model, small_model, sample
):
    assert len(model.vocabulary.counts) > 2 * len(small_model.vocabulary.counts)
    docs_df = make_documents_df(
        spark,
        [*sample[:200], *sample[150:160], (None, sample[150][1]), *EDGE_CASE_ROWS],
    )
    expected, actual = (
        scorer.score(docs_df)
        .orderBy("doc_id", "n_tokens", "pseudo_log_likelihood")
        .collect()
        for scorer in (model, replace(small_model, network=model.network))
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in expected], rel=1e-6
    )


def test_word_outside_broadcast_vocabulary_is_scored_by_frequency(small_model, sample):
    counts = Counter(
        word.decode() for _, text in sample[100:] for word in text.encode().split()
    )
    candidates = [word for word in counts if word.islower() and word.endswith("e")]
    cells = small_model.vocabulary.look_up(pa.array(candidates)).cells
    candidates = [
        word for word, cell in zip(candidates, cells, strict=True) if cell == cells[-1]
    ]
    words = [max(word for word in candidates if counts[word] == n) for n in (2, 3)]
    (log_prob_count_2, log_prob_count_3), _ = small_model.log_probabilities(
        pa.array(words)
    )
    assert log_prob_count_3 - log_prob_count_2 == pytest.approx(
        math.log(3 / 2), abs=1e-5
    )


def test_scores_every_word_in_edge_case_rows(spark, corpus, corpus_texts):
    scores_df = pseudo_likelihood_scores(spark, corpus)
    word_counts = [
        (doc_id, len(text.encode().split())) for doc_id, text in corpus_texts
    ]
    assert_rows(
        scores_df.selectExpr(
            "doc_id", "n_tokens", "sign(pseudo_log_likelihood)", "pseudo_perplexity > 1"
        ),
        [
            (doc_id, n, -1.0, True) if n else (doc_id, 0, 0.0, None)
            for doc_id, n in word_counts
        ],
    )
