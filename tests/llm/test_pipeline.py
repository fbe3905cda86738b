from collections import Counter

import pytest

import corpus_pipeline
from eventlens.llm import queries
from eventlens.sources.scratch import stage
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, sample_rows


def test_each_stage_drops_its_injected_document_and_keeps_clean_documents(
    spark, samples
):
    rows = sample_rows(samples, "documents", "doc_id", "text", "lang", scale="sf0.01")
    labels = dict(sample_rows(samples, "labels", "doc_id", "quality", scale="sf0.01"))
    clean_texts = {
        i: text for i, text, _ in rows if labels.get(i) == 1 and len(text.split()) > 200
    }
    text = next(iter(clean_texts.values()))
    bad_text_by_stage = {
        "language_id": "Это придуманный текст на другом языке. " * 20,
        "quality_rules": " ".join(f"{word}$$$" for word in text.split()),
        "exact_dedup": text.replace(" ", "  "),
        "near_dedup": f"{text} And the end.",
    }
    rows += [
        (5000 + n, text, None) for n, text in enumerate(bad_text_by_stage.values())
    ]
    rows += [(None, text, None) for _, text in EDGE_CASE_ROWS] + rows[:20]
    docs_df = make_documents_df(spark, rows, "lang string")
    data_dir = str(samples / "sf0.01")
    schema = docs_df.dtypes

    for stage_index, (stage_name, apply_stage) in enumerate(
        corpus_pipeline.STAGES[:-1]
    ):
        docs_df = stage(apply_stage(spark, docs_df, data_dir), stage_name)
        doc_ids = [row.doc_id for row in docs_df.select("doc_id").collect()]
        assert (
            stage_name == list(bad_text_by_stage)[stage_index]
            and docs_df.dtypes == schema
        )
        assert {i - 5000 for i in doc_ids if i and i >= 5000} == set(
            range(stage_index + 1, 4)
        )
        assert len(clean_texts.keys() & doc_ids) > (
            0.97 if stage_index < 2 else 0.8
        ) * len(clean_texts)
    pieces = (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
        .filter("piece = 0")
        .collect()
    )
    assert len(pieces) == len(doc_ids) == len(set(doc_ids)) and {
        row.doc_id for row in pieces
    } == set(doc_ids)


def test_pipeline_packs_filtered_deduplicated_documents_without_gaps(
    spark, corpus, corpus_texts
):
    pieces = corpus_pipeline.run(spark, corpus).collect()
    texts = dict(corpus_texts)
    retained_docs = [texts[row.doc_id].split() for row in pieces if not row.piece]
    assert 0.5 * len(texts) < len(retained_docs) == len(set(map(tuple, retained_docs)))
    assert min(map(len, retained_docs)) >= 50
    sequence_lengths = Counter()
    for row in sorted(pieces, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        max(sequence_lengths.values()) <= 2048
        and len(sequence_lengths) <= sequence_lengths.total() // 2048 + 2
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.document_languages,
        queries.exact_duplicate_groups,
        queries.near_duplicate_groups,
        queries.pseudo_likelihood_scores,
        queries.quality_verdicts,
        queries.packed_sequences,
        queries.byte_bpe_round_trip,
        queries.shared_line_removal,
        queries.token_file_round_trip,
        queries.page_main_texts,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
