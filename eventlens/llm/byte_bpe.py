"""Byte-level BPE: encode text to token ids with character offsets, and decode ids back to text.

A byte-level vocabulary represents each byte as one printable character. Inverting that mapping
gives the bytes of every token, from which both the decoded text and the offsets are derived.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventlens.llm.batches import (
    Columns,
    segments_to_binary,
    sizes_to_offsets,
    byte_sizes,
    flatten_bytes,
    map_batches,
    split_batches,
)
from eventlens.llm.documents import select_id_and_text
from eventlens.llm.tokenizer import ID_TYPE, BatchTokenizer

# Bytes that a byte-level vocabulary maps to themselves. The rest map to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def bytes_to_unicode() -> dict[int, str]:
    """Map each byte to the character that represents it in the vocabulary."""
    non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    remapped = {byte: chr(0x100 + i) for i, byte in enumerate(non_printable)}
    return {byte: chr(byte) for byte in _PRINTABLE_BYTES} | remapped


@dataclass(frozen=True)
class ByteTable:
    """Lookup table from token id to token bytes."""

    tokens: pa.Array

    @classmethod
    def of(cls, tokenizer: BatchTokenizer) -> Self:
        """Build the table from a tokenizer's vocabulary. The tokenizer must be lossless."""
        if tokenizer.library.normalizer is not None:
            raise ValueError("a tokenizer that normalizes its texts cannot be reversed")
        char_to_byte = {
            character: byte for byte, character in bytes_to_unicode().items()
        }
        tokens = [
            bytes(map(char_to_byte.__getitem__, token))
            for token in tokenizer.spellings()
        ]
        return cls(pa.array(tokens, pa.large_binary()))

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each packed id sequence to bytes. Out-of-vocabulary ids raise an error."""
        id_bytes, row_offsets = flatten_bytes(packed_ids)
        if (row_offsets % ID_TYPE.itemsize).any():
            raise ValueError("ids must be whole 32-bit integers")
        data, token_offsets = flatten_bytes(self.tokens.take(id_bytes.view(ID_TYPE)))
        return segments_to_binary(data, token_offsets[row_offsets // ID_TYPE.itemsize])

    def offsets(
        self, texts: pa.Array, ids: np.ndarray, row_offsets: np.ndarray
    ) -> np.ndarray:
        """Return each token's start and exclusive end offset in its text, in code points.

        If a character is split across tokens, each of their spans includes that character.
        """
        data, text_offsets = flatten_bytes(texts)
        cumulative_chars = sizes_to_offsets((data & 0xC0) != 0x80)
        token_offsets = sizes_to_offsets(byte_sizes(self.tokens)[ids])
        starts = cumulative_chars[token_offsets[:-1] + 1] - 1
        ends = cumulative_chars[token_offsets[1:]]
        text_starts = np.repeat(
            cumulative_chars[text_offsets[:-1]], np.diff(row_offsets)
        )
        return np.column_stack([starts - text_starts, ends - text_starts]).astype(
            ID_TYPE
        )


def encode_texts(
    docs_df: DataFrame, tokenizer: BatchTokenizer, *, decoded: bool = False
) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``n_tokens``, ``ids`` and ``offsets`` (two per id).

    ``ids`` and ``offsets`` are packed little-endian uint32 values; see ``ByteTable.offsets`` for
    the offset semantics. Null or empty text has no tokens. Each row is encoded in full and
    independently, regardless of its id, with no shuffle. An empty input produces no rows.

    If ``decoded`` is true, the same pass adds a ``decoded`` column of the bytes recovered from
    the ids, so callers can verify a lossless round trip.
    """
    broadcast = docs_df.sparkSession.sparkContext.broadcast(
        (tokenizer, ByteTable.of(tokenizer))
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder, table = broadcast.value
        for batch in split_batches(batches):
            ids, row_offsets = encoder.encode(batch["text"])
            packed_ids = segments_to_binary(ids, row_offsets)
            char_offsets = table.offsets(batch["text"], ids, row_offsets)
            yield {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(row_offsets),
                "ids": packed_ids,
                "offsets": segments_to_binary(char_offsets.ravel(), 2 * row_offsets),
                "decoded": table.decode(packed_ids) if decoded else None,
            }

    schema = "doc_id bigint, n_tokens bigint, ids binary, offsets binary"
    schema += ", decoded binary" if decoded else ""
    return map_batches(select_id_and_text(docs_df), encode_batches, schema)


def decode_ids(tokens_df: DataFrame, tokenizer: BatchTokenizer) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id``, the ``decoded`` bytes and their ``text``.

    Token bytes are concatenated before UTF-8 decoding, so characters split across tokens are
    restored. If the ids start or end mid-character, ``text`` contains U+FFFD while ``decoded``
    keeps the exact bytes, which can be concatenated with those of adjacent ids. Null ids decode
    to empty values.
    """
    broadcast_table = tokens_df.sparkSession.sparkContext.broadcast(
        ByteTable.of(tokenizer)
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches, "ids"):
            decoded = broadcast_table.value.decode(batch["ids"].fill_null(b""))
            texts = [value.decode("utf-8", "replace") for value in decoded.to_pylist()]
            yield {"doc_id": batch["doc_id"], "decoded": decoded, "text": texts}

    schema = "doc_id bigint, decoded binary, text string"
    return map_batches(tokens_df.select("doc_id", "ids"), decode_batches, schema)
