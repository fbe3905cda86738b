"""Split Arrow string arrays into words on ASCII whitespace."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from eventlens.llm.batches import (
    sizes_to_offsets,
    byte_sizes,
    factorize,
    offsets_to_segment_ids,
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: ``codes`` index ``distinct``; ``bounds`` holds per-text offsets."""

    codes: np.ndarray
    distinct: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split ``texts`` into words. The array must not contain nulls."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_nonempty = byte_sizes(tokens) > 0
        offsets = sizes_to_offsets(is_nonempty)[token_lists.offsets.to_numpy()]
        return cls(
            *factorize(tokens if is_nonempty.all() else tokens.filter(is_nonempty)),
            offsets
        )

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the source text for each word."""
        return offsets_to_segment_ids(self.bounds)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each word's bytes."""
    values = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values))
