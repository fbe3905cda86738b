"""Apply a pretrained BPE tokenizer to Arrow string arrays.

Token ids are packed into binary values as little-endian unsigned 32-bit integers, so Spark can
shuffle, slice and hash them without processing individual ids.
"""

import os
from functools import cached_property
from itertools import batched, chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from eventlens.llm.batches import (
    segments_to_binary,
    sizes_to_offsets,
    byte_sizes,
    factorize,
    flatten_bytes,
)

ID_TYPE = np.dtype("<u4")

# Bytes of text per ``encode`` call. Larger chunks benefit more from word deduplication.
TEXT_CHUNK = 2**22

_MEMORY_BYTES = 24 * 2**20
_WORDS_PER_CALL = 256
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PROBE_TEXT = "It's a well-known.name(x), Élan.\nThen  12 more \n\nend"


class BatchTokenizer:
    """Tokenizer wrapper that encodes each distinct word once and caches results across batches.

    Byte-level tokenizers never merge across word boundaries, so this produces the same ids as
    encoding whole texts and is several times faster. A word includes its leading whitespace.
    With ``specials_as_text``, special token strings are encoded as ordinary text.
    """

    def __init__(self, definition: str, specials_as_text: bool = False) -> None:
        self._definition = definition
        self._specials_as_text = specials_as_text
        self._memory = _WordCache()

    @classmethod
    def load(
        cls, name: str, directory: str | None = None, specials_as_text: bool = False
    ) -> Self:
        """Load a ``tokenizers`` file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], name)
        tokenizer = cls(path.read_text(encoding="utf-8"), specials_as_text)
        if (
            tokenizer.encode(pa.array([_PROBE_TEXT]))[0].tolist()
            != tokenizer._encode_any([_PROBE_TEXT])[0]
        ):
            raise ValueError(f"{name} does not split texts into words in the usual way")
        return tokenizer

    def __reduce__(self) -> tuple:
        """Pickle only the constructor arguments, so cached state is not sent to executors."""
        return type(self), (self._definition, self._specials_as_text)

    @cached_property
    def library(self) -> Tokenizer:
        """The underlying ``tokenizers.Tokenizer`` instance."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = self._specials_as_text
        return tokenizer

    def spellings(self) -> list[str]:
        """Return the token string for each id in the vocabulary."""
        return [
            self.library.id_to_token(i) or ""
            for i in range(self.library.get_vocab_size())
        ]

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets. If given, ``end_id`` terminates each text."""
        data, text_offsets = flatten_bytes(texts)
        word_offsets = _word_bounds(data, text_offsets)
        codes, words = factorize(segments_to_binary(data, word_offsets))
        id_bytes, id_byte_offsets = flatten_bytes(
            self._recall(words.cast(pa.large_string())).take(codes)
        )
        offsets = (
            id_byte_offsets[np.searchsorted(word_offsets, text_offsets)]
            // ID_TYPE.itemsize
        )
        ids = id_bytes.view(ID_TYPE)
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words, encoding and caching any cache misses."""
        cache_indices = self._memory.find(words)
        misses = np.flatnonzero(cache_indices < 0)
        is_alpha = pc.match_substring_regex(words.take(misses), f"^ ?[{_LETTERS}]+$")
        is_alpha = is_alpha.to_numpy(zero_copy_only=False)
        for mask, encode in (
            (is_alpha, self._encode_plain),
            (~is_alpha, self._encode_any),
        ):
            new_words = words.take(misses[mask])
            ids, lengths = encode(new_words.to_numpy(zero_copy_only=False).tolist())
            packed_ids = segments_to_binary(
                np.array(ids, ID_TYPE), sizes_to_offsets(lengths)
            )
            cache_indices[misses[mask]] = self._memory.add(new_words, packed_ids)
        return self._memory.use(cache_indices)

    def _encode_any(self, words: list[str]) -> tuple[list[int], list[int]]:
        """Run the full tokenizer pipeline and return flat token ids and per-word token counts."""
        ids_per_word = [
            encoding.ids
            for batch in batched(words, _WORDS_PER_CALL)
            for encoding in self.library.encode_batch_fast(
                list(batch), add_special_tokens=False
            )
        ]
        return list(chain.from_iterable(ids_per_word)), list(map(len, ids_per_word))

    def _encode_plain(self, words: list[str]) -> tuple[list[int], list[int]]:
        """Pass alphabetic words directly to the BPE model; the pre-tokenizer never splits them."""
        ids = []
        lengths = []
        tokenize = self.library.model.tokenize
        alphabet = self._alphabet
        for word in words:
            tokens = tokenize(word.translate(alphabet))
            ids += [token.id for token in tokens]
            lengths.append(len(tokens))
        return ids, lengths

    @cached_property
    def _alphabet(self) -> list[str]:
        """The normalized, pre-tokenized form of each of the first 256 code points."""
        normalizer = self.library.normalizer
        pre_tokenizer = self.library.pre_tokenizer
        characters = map(
            normalizer.normalize_str if normalizer else str, map(chr, range(256))
        )
        return [
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(c))
            for c in characters
        ]


class _WordCache:
    """LFU cache of token ids by word. Counts uses per batch; evicts to half capacity when full."""

    def __init__(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())
        self._uses = np.zeros(0, np.int32)

    def find(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, or -1 on a miss. ``words`` must be distinct."""
        positions = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[positions.drop_null().to_numpy()] = pc.indices_nonzero(
            positions.is_valid()
        )
        return cache_indices

    def add(self, words: pa.Array, ids: pa.Array) -> np.ndarray:
        """Add new words and return their cache indices."""
        start_index = len(self._words)
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays([self._ids, ids])
        self._uses = np.pad(self._uses, (0, len(words)))
        return np.arange(start_index, len(self._words))

    def use(self, entries: np.ndarray) -> pa.Array:
        """Return the entries' token ids and record the use. Eviction may invalidate all indices."""
        ids = self._ids.take(entries)
        sizes = byte_sizes(self._words) + byte_sizes(self._ids)
        self._uses[entries] += 1
        if sizes.sum() > _MEMORY_BYTES:
            by_frequency = np.argsort(-self._uses, kind="stable")
            retained = by_frequency[
                np.cumsum(sizes[by_frequency]) <= _MEMORY_BYTES // 2
            ]
            self._words, self._ids = self._words.take(retained), self._ids.take(
                retained
            )
            self._uses = self._uses[retained]
        return ids


def _word_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and unambiguous word boundaries in UTF-8 data.

    Splits occur before a space or line feed that follows printable ASCII or a two-byte character
    from U+00C0 on, between such a line feed and an ASCII letter, and between a letter and
    punctuation. A missed word boundary affects only performance.
    """
    is_printable = (data > 0x20) & (data < 0x7F)
    is_printable[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_line_feed = data == ord("\n")
    is_punctuation = (data > 0x20) & (data < ord("0"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_printable[:-1] & ((data[1:] == 0x20) | is_line_feed[1:])
    is_boundary[2:-1] |= is_printable[:-2] & is_line_feed[1:-1] & is_letter[2:]
    is_boundary[1:-1] |= is_letter[:-1] & is_punctuation[1:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
