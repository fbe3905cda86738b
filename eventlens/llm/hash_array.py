"""A compact, read-only map for broadcasting, with vectorized key lookups."""

from dataclasses import dataclass
from typing import Self

import numpy as np


@dataclass(frozen=True)
class HashArray:
    """Sorted 64-bit ``hashes`` and their corresponding ``values``."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, values: np.ndarray) -> Self:
        """Build a map from distinct hashes and their values, sorted by hash."""
        sort_order = np.argsort(hashes)
        return cls(hashes[sort_order], values[sort_order])

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Look up each hash by binary search, returning ``default`` for missing hashes."""
        if not len(self.hashes):
            return np.full(len(hashes), default)
        # Search in ascending order for better CPU cache locality.
        sort_order = np.argsort(hashes)
        indices = np.empty(len(hashes), np.intp)
        indices[sort_order] = np.searchsorted(self.hashes[:-1], hashes[sort_order])
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)
