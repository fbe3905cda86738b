"""A character-level language model with interpolated Kneser-Ney smoothing.

Letters are lowercased, and each run of other characters is collapsed to one space. Characters are
encoded in 16 bits, so an n-gram packs into a 64-bit integer with its last character in the lowest
bits. Smoothing follows Chen and Goodman, "An empirical study of smoothing techniques for language
modeling" (1998).
"""

import sys
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import shiftrightunsigned

from eventlens.llm.batches import (
    CHUNK_SIZE,
    sizes_to_offsets,
    flatten_bytes,
    mix64,
    segment_sums,
)
from eventlens.llm.hash_array import HashArray

_BITS_PER_CHAR = 16

ORDER = 4
# Base distribution that the unigram level backs off to.
UNIFORM_PROBABILITY = 2.0**-_BITS_PER_CHAR

_SPACE = ord(" ")
# Letters that do not fit in 16 bits map into the surrogate range, which valid text never uses.
_FIRST_SURROGATE, _SURROGATES = 0xD800, 0x800


class Level(NamedTuple):
    """The ``ngrams`` of a single order, with their ``counts`` and context ``totals``."""

    ngrams: np.ndarray
    counts: np.ndarray
    totals: np.ndarray
    discount: np.ndarray | float


@dataclass(frozen=True)
class CharacterModel:
    """Discounted ``mass`` per n-gram and ``backoff`` weight per context, lowest order first."""

    mass: list[HashArray]
    backoff: list[HashArray]

    @classmethod
    def from_counts(cls, ngrams: np.ndarray, counts: np.ndarray) -> Self:
        """Fit a model to the counts of distinct n-grams. Lower orders use continuation counts."""
        levels = []
        for order in range(ORDER, 0, -1):
            _, context_ids = np.unique(ngrams >> _BITS_PER_CHAR, return_inverse=True)
            discount = estimate_discount(
                np.count_nonzero(counts == 1), np.count_nonzero(counts == 2)
            )
            levels.insert(
                0,
                Level(
                    ngrams,
                    counts,
                    np.bincount(context_ids, counts)[context_ids],
                    discount,
                ),
            )
            ngrams, counts = np.unique(_last(ngrams, order - 1), return_counts=True)
        return cls.from_levels(levels)

    @classmethod
    def from_levels(cls, levels: Iterable[Level]) -> Self:
        """Build a model from ``levels``, given from lowest to highest n-gram order."""
        mass, backoff = [], []
        for ngrams, counts, totals, discount in levels:
            contexts, first_indices, context_ids, _ = np.unique_all(
                ngrams >> _BITS_PER_CHAR
            )
            discount_sums = np.bincount(
                context_ids, np.broadcast_to(discount, len(ngrams))
            )
            mass.append(HashArray.of(mix64(ngrams), (counts - discount) / totals))
            backoff.append(
                HashArray.of(mix64(contexts), discount_sums / totals[first_indices])
            )
        return cls(mass, backoff)

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last character given its context."""
        result = np.full(len(ngrams), UNIFORM_PROBABILITY)
        for order, (mass, backoff) in enumerate(
            zip(self.mass, self.backoff, strict=True), 1
        ):
            suffixes = _last(ngrams, order)
            result = (
                mass.get(mix64(suffixes), 0.0)
                + backoff.get(mix64(suffixes >> _BITS_PER_CHAR), 1.0) * result
            )
        return result


def estimate_discount(once: int | Column, twice: int | Column) -> float | Column:
    """Return the leave-one-out discount estimate, smoothed to lie strictly between 0 and 1."""
    return (once + 1) / (once + 2 * twice + 2)


def ngram_context(ngram: Column) -> Column:
    """Return the n-gram without its last character."""
    return shiftrightunsigned(ngram, _BITS_PER_CHAR)


def ngram_suffix(ngram: Column, n_chars: int) -> Column:
    """Return the last ``n_chars`` characters of a longer n-gram."""
    return ngram.bitwiseAND(2 ** (_BITS_PER_CHAR * n_chars) - 1)


def ngram_windows(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of the n-grams ending at each character, with each text's offsets in the chunk.

    Texts are left-padded with spaces and end with one space. Long texts span multiple chunks.
    """
    characters, offsets = _encode_characters(texts)
    padded = np.concatenate([np.full(ORDER - 1, _SPACE, np.uint16), characters])
    for start in range(0, len(characters), CHUNK_SIZE):
        ngrams = characters[start : start + CHUNK_SIZE].astype(np.uint64)
        for lag in range(1, ORDER):
            lagged = padded[start + ORDER - 1 - lag :][: len(ngrams)].astype(np.uint64)
            pad_indices = (offsets[:-1, None] - start + np.arange(lag)).ravel()
            lagged[pad_indices[(pad_indices >= 0) & (pad_indices < len(ngrams))]] = (
                _SPACE
            )
            ngrams |= lagged << (_BITS_PER_CHAR * lag)
        yield ngrams, np.clip(offsets - start, 0, len(ngrams))


def _encode_characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    code_points = np.frombuffer(
        str(flatten_bytes(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(texts).to_numpy()
    folded = np.insert(
        _char_folding_table()[code_points], sizes_to_offsets(lengths)[1:], _SPACE
    )
    keep_mask = folded != _SPACE
    keep_mask[1:] |= folded[:-1] != _SPACE
    return folded[keep_mask], sizes_to_offsets(
        segment_sums(keep_mask, sizes_to_offsets(lengths + 1))
    )


@cache
def _char_folding_table() -> np.ndarray:
    """Build the lookup table from code points to normalized 16-bit character codes."""
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint16)
    for character in map(chr, range(len(table))):
        if unicodedata.category(character)[0] in "LM":
            lower = ord(character.lower()[0])
            code = (
                lower
                if lower < 2**_BITS_PER_CHAR
                else _FIRST_SURROGATE + lower % _SURROGATES
            )
            table[ord(character)] = code
    return table


def _last(ngrams: np.ndarray, n_chars: int) -> np.ndarray:
    return ngrams & np.uint64(2 ** (_BITS_PER_CHAR * n_chars) - 1)
