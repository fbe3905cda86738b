"""Word shingle sets, MinHash signatures, and pairwise similarity within a bounded group."""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from eventlens.llm.batches import (
    sizes_to_offsets,
    factorize,
    mix64,
    offsets_to_segment_ids,
)
from eventlens.llm.words import Words, hash_words

N_TOKENS = 128
TOKEN_TYPE = np.dtype("<u2")

_MULTIPLIERS = mix64(np.arange(1, N_TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | 1
_WORD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_CELLS_PER_CHUNK = 2**22


@dataclass(frozen=True)
class ShingleSets:
    """Each text's distinct shingles as sorted 64-bit ``hashes``, with offsets in ``bounds``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Self:
        """Build shingles of ``width`` words, lowercasing A-Z. Fewer words form a single shingle."""
        words = Words.of(pc.ascii_lower(texts))
        n_words = np.diff(words.bounds)
        padding = np.where(n_words > 0, np.maximum(width - n_words, 0), 0)
        word_hashes = hash_words(words.distinct)[words.codes]
        word_hashes = np.insert(word_hashes, words.bounds[1:].repeat(padding), 0)
        offsets = sizes_to_offsets(np.maximum(n_words + padding - width + 1, 0))
        starts = (
            np.arange(offsets[-1])
            + (sizes_to_offsets(n_words + padding) - offsets)[
                offsets_to_segment_ids(offsets)
            ]
        )
        hashes = np.zeros(len(starts), np.uint64)
        for i in range(width):
            hashes = hashes * _WORD_MULTIPLIER + word_hashes[starts + i]

        hashes = mix64(hashes)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        return cls(hashes[is_first[:-1]], sizes_to_offsets(is_first)[offsets])

    @property
    def sizes(self) -> np.ndarray:
        """The size of each set."""
        return np.diff(self.bounds)

    def between(self, start: int, stop: int) -> Self:
        """Return the sets in the index range ``[start, stop)``."""
        offsets = self.bounds[start : stop + 1]
        return type(self)(self.hashes[offsets[0] : offsets[-1]], offsets - offsets[0])

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit hash of each set."""
        return [
            xxh3_128_digest(self.hashes[a:b]) for a, b in pairwise(self.bounds.tolist())
        ]

    def signatures(self) -> np.ndarray:
        """Return each set's MinHash signature, with one token per permutation."""
        min_hashes = np.zeros((N_TOKENS, len(self.sizes)), np.uint64)
        non_empty = np.flatnonzero(self.sizes)
        hashes32 = self.hashes.astype(np.uint32)
        for row, multiplier in zip(min_hashes, _MULTIPLIERS, strict=True):
            row[non_empty] = np.minimum.reduceat(
                hashes32 * multiplier, self.bounds[non_empty]
            )
        return mix64(min_hashes.T).astype(TOKEN_TYPE, order="C")

    def links(self, min_percent: int) -> np.ndarray:
        """Return the adjacency matrix of sets with Jaccard similarity at least ``min_percent``."""
        sizes, (codes, _) = self.sizes, factorize(self.hashes)
        is_shared = np.bincount(codes) > 1
        rows = offsets_to_segment_ids(self.bounds)[is_shared[codes]]
        columns = sizes_to_offsets(is_shared)[codes[is_shared[codes]]]
        overlap = np.zeros((len(sizes),) * 2, np.int64)
        chunk_size = _MAX_CELLS_PER_CHUNK // len(sizes)
        for start in range(0, is_shared.sum(), chunk_size):
            in_chunk = (start <= columns) & (columns < start + chunk_size)
            incidence = np.zeros(
                (len(sizes), min(chunk_size, is_shared.sum() - start)), np.float32
            )
            incidence[rows[in_chunk], columns[in_chunk] - start] = 1
            overlap += (incidence @ incidence.T).astype(np.int64)
        return 100 * overlap >= min_percent * (sizes[:, None] + sizes - overlap)


def count_signature_matches(signatures: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Count matching tokens between each signature at ``indices`` and every signature."""
    chunks = np.array_split(
        indices, len(indices) * signatures.size // _MAX_CELLS_PER_CHUNK + 1
    )
    match_masks = (
        (signatures[chunk, None] == signatures).view(np.uint64) for chunk in chunks
    )
    return np.concatenate([np.bitwise_count(mask).sum(axis=2) for mask in match_masks])


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Map each vertex of a symmetric boolean matrix to its connected component's lowest vertex."""
    roots = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
