import base64
import json
import os
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from eventlens.llm import tokenizer as tokenizer_module
from eventlens.llm.byte_bpe import ByteTable, decode_ids, encode_texts
from eventlens.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, byte_bpe_round_trip
from eventlens.llm.tokenizer import ID_TYPE, BatchTokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_prose
from tests.support.tables import assert_rows, make_df

# Pre-tokenization regex that splits text before the byte-level BPE merges are applied.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t.,'-|aZéß7Σİ\u0301\u0338\u00a0\u0085\u2003日🙂<=",
    "'ll",
    "  ",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=25
).map("".join)


@pytest.fixture(scope="module")
def byte_level():
    return BatchTokenizer.load(BYTE_TOKENIZER, specials_as_text=True)


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def tokenizer(request):
    return BatchTokenizer.load(request.param)


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(TEXTS, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(tokenizer, texts):
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    expected = tokenizer.library.encode_batch(texts, add_special_tokens=False)
    assert [seq.tolist() for seq in np.split(ids, offsets[1:])[:-1]] == [
        e.ids for e in expected
    ]


def test_word_cache_eviction_does_not_change_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizer_module, "_MEMORY_BYTES", 1000)
    for text in (generate_prose(seed, 200) for seed in range(4)):
        expected = tokenizer.library.encode(text, add_special_tokens=False).ids
        assert tokenizer.encode(pa.array([text]))[0].tolist() == expected


def test_token_ids_match_tiktoken_and_round_trip(spark, corpus, corpus_texts):
    lines = (
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoder = tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def expected_row(doc_id, text):
        ids = np.array(encoder.encode_ordinary(text), ID_TYPE)
        return (
            doc_id,
            len(ids),
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    assert_rows(
        byte_bpe_round_trip(spark, corpus), [expected_row(*row) for row in corpus_texts]
    )


def test_offsets_match_tokenizer_library(spark, byte_level):
    def expected_row(doc_id, text):
        encoding = byte_level.library.encode(text or "", add_special_tokens=False)
        packed = (
            np.array(part, ID_TYPE).tobytes()
            for part in (encoding.ids, encoding.offsets)
        )
        return doc_id, len(encoding), *packed

    encoded_df = encode_texts(make_documents_df(spark, EDGE_CASE_ROWS), byte_level)
    assert_rows(encoded_df, [expected_row(*row) for row in EDGE_CASE_ROWS])


def test_decoding_preserves_bytes_of_partial_utf8_character(spark, byte_level):
    ids, _ = byte_level.encode(pa.array(["a🙂"]))
    rows = [
        (1, ids[:-1].tobytes()),
        (2, ids[-1:].tobytes()),
        (3, ids.tobytes()),
        (4, None),
    ]
    decoded_df = decode_ids(
        make_df(spark, rows, "doc_id bigint, ids binary"), byte_level
    )
    head, tail, full, empty = decoded_df.orderBy("doc_id").collect()
    assert (head.text, tail.text, full.text, empty.text) == (
        "a\ufffd",
        "\ufffd\ufffd",
        "a🙂",
        "",
    )
    assert head.decoded + tail.decoded == "a🙂".encode()


def test_load_rejects_unsupported_pre_tokenizer(byte_level, tmp_path):
    config = json.loads(byte_level.library.to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="does not split"):
        BatchTokenizer.load("other.json", str(tmp_path))


def test_byte_table_rejects_uncased_tokenizer():
    with pytest.raises(ValueError, match="cannot be reversed"):
        ByteTable.of(BatchTokenizer.load(WORD_TOKENIZER))
