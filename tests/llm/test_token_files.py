import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventlens.llm.queries import BYTE_TOKENIZER, token_file_round_trip
from eventlens.llm.rans import PRECISION, FrequencyTable
from eventlens.llm.token_files import read_token_files, write_token_files
from eventlens.llm.tokenizer import ID_TYPE, BatchTokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_prose
from tests.support.tables import to_multiset


@pytest.fixture(scope="module")
def tokenizer():
    return BatchTokenizer.load(BYTE_TOKENIZER)


def encode_with_end_token(tokenizer, text, end_token_id):
    token_ids = tokenizer.library.encode(text or "", add_special_tokens=False).ids
    return np.array([*token_ids, end_token_id], ID_TYPE)


def assert_in_id_order_without_gaps(rows):
    rows = sorted(rows, key=lambda row: row.start)
    assert [row.start for row in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[
        :-1
    ].tolist()
    sort_keys = [(row.doc_id is None, row.doc_id or 0) for row in rows]
    assert sort_keys == sorted(sort_keys)


@settings(max_examples=60, deadline=None)
@given(
    st.integers(0, 3000), st.integers(1, 70_000), st.floats(1.01, 9), st.integers(0, 99)
)
def test_rans_round_trip_preserves_symbols(length, alphabet_size, skew, seed):
    symbols = np.random.default_rng(seed).zipf(skew, length) % alphabet_size
    table = FrequencyTable.from_counts(np.bincount(symbols, minlength=alphabet_size))
    assert table.frequencies.sum() == 2**PRECISION
    assert table.decode(*table.encode(symbols), length).tolist() == symbols.tolist()


def test_encoded_size_is_close_to_entropy():
    symbols = np.random.default_rng(0).zipf(1.3, 400_000) % 5000
    counts = np.bincount(symbols)
    states, words = FrequencyTable.from_counts(counts).encode(symbols)
    entropy = -np.log2(counts[symbols] / len(symbols)).sum()
    assert entropy < 8 * (states.nbytes + words.nbytes) < 1.03 * entropy


def test_encode_rejects_zero_frequency_symbol():
    with pytest.raises(ValueError, match="missing"):
        FrequencyTable.from_counts(np.array([5, 0, 1])).encode(np.array([0, 1]))


def test_token_files_round_trip_all_documents_in_order(
    spark, corpus, corpus_texts, tokenizer
):
    rows = token_file_round_trip(spark, corpus).collect()
    expected = (
        (doc_id, encode_with_end_token(tokenizer, text, 0))
        for doc_id, text in corpus_texts
    )
    assert to_multiset(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in rows
    ) == to_multiset(
        (doc_id, len(token_ids), zlib.crc32(token_ids))
        for doc_id, token_ids in expected
    )
    assert_in_id_order_without_gaps(rows)


def test_preserves_token_ids_across_small_blocks_and_multiple_files(
    spark, tokenizer, tmp_path
):
    rows = [*EDGE_CASE_ROWS, *((i, generate_prose(i, 50)) for i in range(300))]
    output_dir = str(tmp_path / "ids")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_token_files(
            make_documents_df(spark, rows),
            output_dir,
            tokenizer,
            70_000,
            block_text_bytes=2000,
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = [
        row.file for row in spark.read.parquet(f"{output_dir}/checkpoints").collect()
    ]
    assert len(files) > 40 and len(set(files)) > 2
    actual = read_token_files(spark, output_dir).collect()
    assert to_multiset((row.doc_id, bytes(row.ids)) for row in actual) == to_multiset(
        (doc_id, encode_with_end_token(tokenizer, text, 70_000).tobytes())
        for doc_id, text in rows
    )
    assert_in_id_order_without_gaps(actual)


def test_detects_corruption_and_rejects_overwrite(spark, tokenizer, tmp_path):
    docs_df = make_documents_df(spark, [(1, generate_prose(1, 300))])
    output_dir = tmp_path / "ids"
    write_token_files(docs_df, str(output_dir), tokenizer, 0)
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(output_dir), tokenizer, 0)

    # Flip one bit to simulate corruption.
    (block_file,) = output_dir.glob("blocks/*.rans")
    content = bytearray(block_file.read_bytes())
    content[len(content) // 2] ^= 1
    block_file.write_bytes(content)
    with pytest.raises(Exception, match="does not match its checksum"):
        read_token_files(spark, str(output_dir)).collect()
