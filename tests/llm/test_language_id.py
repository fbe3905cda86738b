import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, crc32, lit, nullif, pmod, when, xxhash64

from eventlens.llm import kneser_ney
from eventlens.llm.kneser_ney import ORDER, CharacterModel, ngram_windows
from eventlens.llm.language_id import LanguageIdentifier, cross_entropies
from eventlens.llm.queries import document_languages
from eventlens.llm.stored_models import StoredModels
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_prose,
    sample_rows,
)
from tests.support.tables import assert_rows

SYLLABLES = {
    "aa": "th er an on in st ou ble ing ed",
    "bb": "sch ung ä ei keit zu ge ver in st",
}
TRAINING = [
    (i, generate_prose(i, 80, SYLLABLES[lang]), lang)
    for i in range(60)
    for lang in SYLLABLES
]
TRAINING += [(*row, None) for row in EDGE_CASE_ROWS] + [
    (1, None, "aa"),
    (2, "123", "cc"),
]


def train_character_model(text):
    ((ngrams, _),) = ngram_windows(pa.array([text]))
    return CharacterModel.from_counts(*np.unique(ngrams, return_counts=True))


def reference_ngrams(text):
    words = re.findall(r"[^\W\d_]+", text.lower())
    padded = " " * (ORDER - 1) + "".join(word + " " for word in words)
    return [padded[i : i + ORDER] for i in range(len(padded) - ORDER + 1)]


def reference_probability(counts, ngram):
    if not ngram:
        return 2**-16
    lower_order_prob = reference_probability(
        Counter(seen[1:] for seen in counts), ngram[1:]
    )
    successor_counts = [n for seen, n in counts.items() if seen[:-1] == ngram[:-1]]
    if not successor_counts:
        return lower_order_prob
    count_of_counts = Counter(counts.values())
    discount = (count_of_counts[1] + 1) / (
        count_of_counts[1] + 2 * count_of_counts[2] + 2
    )
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


@pytest.fixture(scope="module")
def identifier(spark):
    return LanguageIdentifier.fit(make_documents_df(spark, TRAINING, "lang string"))


def test_cross_entropies_match_kneser_ney_reference(monkeypatch):
    train_text = generate_prose(0, 150)
    texts = [generate_prose(1, 12), "", "¿Ñandú, 42 THOU?", "x"]
    model = train_character_model(train_text)
    counts = Counter(reference_ngrams(train_text))
    monkeypatch.setattr(kneser_ney, "CHUNK_SIZE", 7)
    entropies, _ = cross_entropies({"aa": model}, pa.array(texts))
    for text, (entropy,) in zip(texts, entropies, strict=True):
        bits = [
            -math.log2(reference_probability(counts, ngram))
            for ngram in reference_ngrams(text)
        ]
        assert entropy == pytest.approx(sum(bits) / max(len(bits), 1))


@pytest.mark.parametrize("context", [" th", "ing", "zzt", "qqq"])
def test_conditional_probabilities_sum_to_one(context):
    prefix = int.from_bytes(context.encode("utf-16-be")) << 16
    ngrams = np.arange(2**16, dtype=np.uint64) + np.uint64(prefix)
    assert train_character_model(generate_prose(0, 500)).probabilities(
        ngrams
    ).sum() == pytest.approx(1)


@pytest.mark.parametrize("max_ngrams", [100, 10_000])
def test_broadcast_and_joined_models_match_reference_entropies(spark, max_ngrams):
    train_rows = [
        (1, generate_prose(0, 150, syllables), lang)
        for lang, syllables in SYLLABLES.items()
    ]
    texts = [
        generate_prose(1, 12),
        generate_prose(2, 9, SYLLABLES["bb"]),
        "¿Ñandú, 42 THOU?",
        "x",
    ]

    def cross_entropy(text, train_text):
        counts = Counter(reference_ngrams(train_text))
        ngrams = reference_ngrams(text)
        return -sum(
            math.log2(reference_probability(counts, ngram)) for ngram in ngrams
        ) / len(ngrams)

    model = LanguageIdentifier.fit(
        make_documents_df(spark, train_rows, "lang string"), 0.001, max_ngrams
    )
    assert isinstance(model.models, StoredModels) == (max_ngrams == 100)
    assert_rows(
        model.identify(make_documents_df(spark, enumerate(texts))).select(
            "cross_entropy", "lang_pred"
        ),
        [
            min(
                (cross_entropy(text, train_text), lang)
                for _, train_text, lang in train_rows
            )
            for text in texts
        ],
    )


def test_joined_models_match_broadcast_calibration_and_rejection(spark, identifier):
    joined_model = LanguageIdentifier.fit(
        make_documents_df(spark, TRAINING, "lang string"), max_ngrams=200
    )
    rows = [
        (n, generate_prose(500 + n, 40, syllables))
        for n, syllables in enumerate([*SYLLABLES.values(), "ka mi ko"])
    ]
    docs_df = make_documents_df(spark, rows + EDGE_CASE_ROWS)
    assert joined_model.calibration == identifier.calibration
    assert_rows(joined_model.identify(docs_df), identifier.identify(docs_df))
    assert_rows(joined_model.keep_accepted(docs_df), identifier.keep_accepted(docs_df))


def test_held_out_documents_are_identified_with_calibrated_scores(spark, samples):
    labels = dict(sample_rows(samples, "documents", "doc_id", "lang", scale="sf0.01"))
    rows = document_languages(spark, str(samples / "sf0.01")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out]
    accuracy = np.mean([row.lang_pred == labels[row.doc_id] for row in held_out_rows])
    assert len(rows) == len(labels) and accuracy > 0.98
    assert np.mean([row.score for row in held_out_rows]) == pytest.approx(
        accuracy, abs=0.02
    )
    assert np.mean([row.rejected for row in held_out_rows]) < 0.01


def test_held_out_labels_do_not_leak_into_predictions(spark, corpus, tmp_path):
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs_df = spark.read.parquet(f"{corpus}/documents.parquet")
    relabelled_df = docs_df.withColumn(
        "lang", when(is_held_out, "xx").otherwise(col("lang"))
    )
    relabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows(
        document_languages(spark, str(tmp_path)), document_languages(spark, corpus)
    )


def test_unknown_language_gets_known_label_but_is_rejected(spark, identifier):
    rows = [
        (1, generate_prose(500, 60, SYLLABLES["aa"])),
        (2, generate_prose(501, 60, SYLLABLES["bb"]).upper()),
    ]
    rows += [
        (3, generate_prose(502, 60, "ka mi ko ya pu wo xi")),
        (4, "日本語のテキストです"),
    ]
    predictions = (
        identifier.identify(make_documents_df(spark, rows)).orderBy("doc_id").collect()
    )
    assert [row.lang_pred for row in predictions[:2]] == ["aa", "bb"]
    assert [row.rejected for row in predictions] == [False, False, True, True]
    assert all(
        row.lang_pred in SYLLABLES and 0.5 <= row.score <= 1 for row in predictions
    )
    assert_rows(
        identifier.keep_accepted(make_documents_df(spark, rows)),
        make_documents_df(spark, rows[:2]),
    )


@pytest.mark.parametrize("withheld", ["de", "en", "es", "fr"])
def test_rejects_unlabelled_language_and_accepts_others(spark, samples, withheld):
    docs_df = spark.read.parquet(
        str(samples / "sf0.1" / "documents.parquet")
    ).repartition(4)
    model = LanguageIdentifier.fit(
        docs_df.withColumn("lang", nullif("lang", lit(withheld)))
    )
    predictions_df = model.identify(docs_df).join(
        docs_df.select("doc_id", "lang"), "doc_id"
    )
    rates_df = predictions_df.groupBy(col("lang") == withheld).agg(
        avg(col("rejected").cast("int"))
    )
    rejection_rates = dict(rates_df.collect())
    assert rejection_rates[True] > 0.95 and rejection_rates[False] < 0.002


def test_single_calibration_text_does_not_cause_rejections(spark):
    docs_df = make_documents_df(
        spark, [(i, generate_prose(i, 80), "aa") for i in range(40)], "lang string"
    )
    is_calibration = pmod(xxhash64("text"), lit(10)) == 0
    calibration_id = docs_df.filter(is_calibration).agg(F.min("doc_id")).first()[0]
    model = LanguageIdentifier.fit(
        docs_df.filter(~is_calibration | (col("doc_id") == calibration_id))
    )
    assert list(model.calibration.usual_bits) == ["aa"]
    assert not model.predict(
        pa.array([generate_prose(i, 80) for i in range(100, 140)])
    )["rejected"].any()


def test_texts_without_letters_are_undetermined(spark, identifier):
    predictions_df = identifier.identify(make_documents_df(spark, EDGE_CASE_ROWS))
    assert predictions_df.count() == len(EDGE_CASE_ROWS)
    assert_rows(
        predictions_df.filter("lang_pred = 'und'"),
        [(doc_id, "und", 0.0, None, True) for doc_id in (900, 901, 902, 903, None)],
    )


def test_model_fit_without_labels_rejects_only_texts_without_letters(spark):
    docs_df = make_documents_df(
        spark, [(1, "words", None), (2, "42", None)], "lang string"
    )
    predictions_df = LanguageIdentifier.fit(docs_df).identify(docs_df)
    assert_rows(
        predictions_df, [(1, "und", 0.0, None, False), (2, "und", 0.0, None, True)]
    )


def test_language_ties_are_broken_alphabetically(spark):
    docs_df = make_documents_df(
        spark, [(1, "same text", "zz"), (2, "same text", "aa")], "lang string"
    )
    predictions_df = (
        LanguageIdentifier.fit(docs_df).identify(docs_df).select("lang_pred", "score")
    )
    assert_rows(predictions_df, [("aa", 0.5)] * 2)
