"""Vector approximation (VA-file): bound distances to centroids using a few bits per dimension.

Each dimension is quantized into cells, and a vector is approximated by its cell indices. A lookup
table per dimension holds lower and upper bounds on each cell's contribution to each distance
(Weber, Schek and Blott, "A quantitative analysis and performance study for similarity-search
methods in high-dimensional spaces", VLDB 1998). Integer arithmetic avoids rounding in the bounds.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from eventlens.llm.batches import matrix_to_binary, flatten_bytes


@dataclass(frozen=True)
class CellGrid:
    """Quantization grid. ``marks`` holds each dimension's ascending, inclusive cell boundaries."""

    marks: np.ndarray

    @classmethod
    def of(cls, boundaries: list[list[int]]) -> Self:
        """Build a grid, using Python integers if squared distances could overflow 64 bits."""
        exact_boundaries = np.array(boundaries, object)
        fits_int64 = 8 * (abs(exact_boundaries).max(axis=1) ** 2).sum() < 2**63
        return cls(
            exact_boundaries.astype(np.int64) if fits_int64 else exact_boundaries
        )

    @property
    def bits(self) -> int:
        """The number of bits per dimension in an approximation."""
        return (self.marks.shape[1] - 2).bit_length()

    def pack(self, vectors: np.ndarray) -> pa.Array:
        """Losslessly encode each int64 vector as a compact, order-preserving binary value."""
        return matrix_to_binary((vectors - self._lows).astype(self._component))

    def unpack(self, packed: pa.Array) -> np.ndarray:
        """Decode the output of ``pack`` into a dtype wide enough for the distances."""
        deltas = (
            flatten_bytes(packed)[0].view(self._component).reshape(-1, len(self.marks))
        )
        return (deltas.astype(np.int64) + self._lows).astype(
            self.marks.dtype, copy=False
        )

    def approximate(self, vectors: np.ndarray) -> pa.Array:
        """Quantize each vector and pack its cell indices as consecutive bit planes."""
        cells = np.array(
            list(map(np.searchsorted, self.marks[:, 1:-1], vectors.T)), np.uint8
        )
        planes = [cells.T >> bit & 1 for bit in range(self.bits)]
        return matrix_to_binary(np.packbits(np.hstack(planes), axis=1))

    def cells(self, approximations: pa.Array) -> np.ndarray:
        """Decode the output of ``approximate`` into cell indices of shape (dimensions, vectors)."""
        n_bits = self.bits * len(self.marks)
        packed = flatten_bytes(approximations)[0].reshape(-1, -(-n_bits // 8))
        planes = np.hsplit(np.unpackbits(packed, axis=1, count=n_bits), self.bits)
        return sum(
            plane * np.uint8(2**bit) for bit, plane in enumerate(planes)
        ).T.copy()

    @property
    def _lows(self) -> np.ndarray:
        return self.marks[:, 0].astype(np.int64)

    @property
    def _component(self) -> np.dtype:
        max_range = int((self.marks[:, -1] - self.marks[:, 0]).max())
        return np.min_scalar_type(max_range).newbyteorder(">")


@dataclass(frozen=True)
class DistanceTables:
    """Bounds (``limits``) on the contribution of each dimension and cell to each centroid distance.

    Squared distances are relative to the squared distance to the mean of the centroids. This
    preserves their order and cancels the quadratic term, making the bounds several times tighter.
    """

    centroids: np.ndarray
    limits: np.ndarray

    @classmethod
    def of(cls, grid: CellGrid, points: list[list[int]]) -> Self:
        """Build the tables. Relative distance is linear, so its extrema lie on cell boundaries."""
        centroids = np.array(points, grid.marks.dtype)
        boundaries = grid.marks[:, :, None]
        mean = centroids.sum(axis=0) // len(centroids)
        distances = (boundaries - centroids.T[:, None]) ** 2 - (
            boundaries - mean[:, None, None]
        ) ** 2
        if abs(distances).max(axis=(1, 2)).sum() < 2**31:
            distances = distances.astype(np.int32)
        return cls(
            centroids,
            np.sort(np.stack([distances[:, :-1], distances[:, 1:]], 2), axis=2),
        )

    def candidates(self, cells: np.ndarray) -> np.ndarray:
        """For each vector, flag centroids whose lower bound is at most the smallest upper bound."""
        bounds = np.zeros((cells.shape[1], *self.limits.shape[2:]), self.limits.dtype)
        for table, cell_indices in zip(self.limits, cells, strict=True):
            bounds += table.take(cell_indices, axis=0)
        return bounds[:, 0] <= bounds[:, 1].min(axis=1, keepdims=True)

    def nearest(self, cells: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Return the index of each vector's nearest centroid, breaking ties by lowest index.

        Exact distances are computed only where the bounds leave multiple candidates.
        """
        candidates = self.candidates(cells)
        row_indices, centroid_ids = np.nonzero(
            candidates & (candidates.sum(axis=1, keepdims=True) > 1)
        )
        exact_distances = self.distances(vectors[row_indices], centroid_ids)
        distances = (~candidates).astype(exact_distances.dtype) * (
            exact_distances.max(initial=0) + 1
        )
        distances[row_indices, centroid_ids] = exact_distances
        return distances.argmin(axis=1)

    def distances(self, vectors: np.ndarray, centroid_ids: np.ndarray) -> np.ndarray:
        """Return the squared distance from each vector to its centroid in ``centroid_ids``."""
        return ((vectors - self.centroids[centroid_ids]) ** 2).sum(axis=1)
