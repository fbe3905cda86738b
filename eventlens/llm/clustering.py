"""Exact k-means on fixed-point vectors, using quantized approximations to prune the search.

Each round first scans only the approximations and skips vectors whose distance bounds prove that
their cluster is unchanged. The remaining vectors are fetched in full to resolve overlapping bounds
and update the per-cluster sums. A round shuffles only the deltas of those sums and keeps no
per-vector state, so a failed task can simply be retried.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    lit,
    percentile_approx,
    posexplode,
    sha2,
    size,
    transform,
)

from eventlens.llm.batches import Columns, map_batches, apply_arrow_udf, split_batches
from eventlens.llm.va_file import CellGrid, DistanceTables
from eventlens.sources.scratch import stage
from eventlens.sources.tables import from_rows, empty_dataframe

_LONG_LIMIT = 2**63
_QUANTILE_ACCURACY = 5000
_RANKS_PER_BATCH = 128
# Upper bound on a chunk's approximation size in bytes times the number of centroids.
_CHUNK_WORK = 2**21
_WIDE_DECIMAL = "decimal(38,0)"
_INDEX_SCHEMA = "vec_id bigint, cells binary, vector binary"
_RANKS_SCHEMA = "dimension int, low bigint, high bigint, ranked array<bigint>"
_ASSIGNMENT_SCHEMA = "vec_id bigint, cluster int, distance bigint"


def to_fixed_point(
    embeddings: DataFrame, dimensions: int, scale: int = 1024
) -> DataFrame:
    """Convert each ``embedding`` to a ``vector`` of ``floor(scale * x)``, keeping its ``vec_id``.

    An embedding is dropped if it is null, has the wrong length, or has a component that is null,
    is not finite, or overflows 64 bits once scaled. Duplicate rows are preserved; other columns
    are ignored.
    """
    components = col("embedding").cast("array<double>")
    # A null component makes this null, dropping a row that the range checks below would miss.
    has_no_nan = ~array_contains(components, math.nan)
    scaled_min = array_min(components) * scale
    scaled_max = array_max(components) * scale
    in_range = (scaled_min >= -float(_LONG_LIMIT)) & (scaled_max < float(_LONG_LIMIT))
    valid_embeddings = embeddings.filter(
        (size("embedding") == dimensions) & has_no_nan & in_range
    )
    vector = transform(components, lambda x: floor(x * scale)).alias("vector")
    return valid_embeddings.select(col("vec_id").cast("long"), vector)


@dataclass(frozen=True)
class VectorIndex:
    """A staged table of ``vec_id``, ``cells`` and packed ``vector``. An empty index has no grid."""

    rows: DataFrame
    grid: CellGrid | None

    @classmethod
    def build(cls, vectors: DataFrame, bits: int = 6) -> Self:
        """Quantize ``to_fixed_point`` vectors on a grid with narrower cells in dense regions.

        Increasing ``bits`` reduces the number of full vectors fetched without affecting results.
        """
        if not 1 <= bits <= 8:
            raise ValueError("bits must be from 1 to 8")
        if not (boundaries := _compute_cell_boundaries(vectors, 2**bits)):
            return cls(empty_dataframe(vectors.sparkSession, _INDEX_SCHEMA), None)
        grid = CellGrid.of(boundaries)

        def quantize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in filter(len, batches):
                matrix = _to_matrix(batch["vector"])
                cells = grid.approximate(matrix)
                yield {
                    "vec_id": batch["vec_id"],
                    "cells": cells,
                    "vector": grid.pack(matrix),
                }

        indexed = map_batches(
            vectors.select("vec_id", "vector"), quantize_batches, _INDEX_SCHEMA
        )
        return cls(stage(indexed, "approximations"), grid)


@dataclass(frozen=True)
class Clustering:
    """The k-means ``centroids`` of an index and the number of full vectors fetched per round."""

    index: VectorIndex
    centroids: list[list[int]]
    n_fetched: list[int]

    @classmethod
    def fit(cls, index: VectorIndex, k: int, rounds: int = 10, seed: int = 0) -> Self:
        """Run up to ``rounds`` iterations of k-means, stopping early on convergence.

        The initial centroids are the first ``k`` vectors ordered by SHA-256 of ``SEED:VEC_ID``.
        Duplicate ids are ordered by vector, and null ids sort last. Fewer than ``k`` vectors yield
        fewer centroids. Each round assigns every vector to its nearest centroid, breaking ties by
        lowest index, and updates each non-empty cluster's centroid to its mean, rounded down.
        """
        if k < 1 or rounds < 0:
            raise ValueError("k must be positive, and rounds must not be negative")
        sample_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
        sampled_rows = (
            index.rows.orderBy(sample_key.asc_nulls_last(), "vector").limit(k).collect()
        )
        centroids = [
            index.grid.unpack(pa.array([row.vector]))[0].tolist()
            for row in sampled_rows
        ]
        prev_centroids, n_fetched = None, []
        totals = np.array(
            [[0, *(0 for _ in centroid)] for centroid in centroids], object
        )
        while centroids and centroids != prev_centroids and len(n_fetched) < rounds:
            deltas = _compute_cluster_deltas(index, prev_centroids, centroids).collect()
            for row in deltas:
                totals[row.cluster, row.place] += int(row.change)
            n_fetched.append(sum(row.n_fetched for row in deltas if not row.place))
            prev_centroids, centroids = centroids, list(
                map(_update_centroid, totals, centroids)
            )
        return cls(index, centroids, n_fetched)

    def assign(self) -> DataFrame:
        """Return each vector's ``vec_id``, ``cluster`` and squared ``distance`` to the centroid.

        Distances that overflow 64 bits are null. Rows are not deduplicated by id, and an empty
        index returns no rows. The result is staged to scratch storage.
        """
        spark = self.index.rows.sparkSession
        grid = self.index.grid
        if not self.centroids:
            return empty_dataframe(spark, _ASSIGNMENT_SCHEMA)
        tables_bc = spark.sparkContext.broadcast(
            DistanceTables.of(grid, self.centroids)
        )
        max_bytes = _chunk_bytes(self.centroids)

        def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in split_batches(batches, "cells", max_bytes):
                vectors = grid.unpack(batch["vector"])
                cluster = tables_bc.value.nearest(grid.cells(batch["cells"]), vectors)
                distance = tables_bc.value.distances(vectors, cluster)
                distance = pa.array(distance, pa.int64(), mask=distance >= _LONG_LIMIT)
                yield {
                    "vec_id": batch["vec_id"],
                    "cluster": cluster,
                    "distance": distance,
                }

        return stage(
            map_batches(self.index.rows, assign_batches, _ASSIGNMENT_SCHEMA), "assigned"
        )

    def describe(self, assignments: DataFrame) -> DataFrame:
        """Return the ``centroid``, ``n_vectors`` and ``inertia`` of each ``cluster``.

        Inertia is the sum of squared distances, or null if that overflows 64 bits.
        """
        rows = [
            {"cluster": i, "centroid": centroid}
            for i, centroid in enumerate(self.centroids)
        ]
        centroids = from_rows(
            assignments.sparkSession, rows, "cluster int, centroid array<bigint>"
        )
        distance = coalesce(
            col("distance").cast(_WIDE_DECIMAL),
            lit(str(_LONG_LIMIT)).cast(_WIDE_DECIMAL),
        )
        cluster_stats = assignments.groupBy("cluster").agg(
            count("*").alias("n_vectors"), F.sum(distance).alias("inertia")
        )
        summary = centroids.join(cluster_stats, "cluster", "left").fillna(0)
        return summary.withColumn("inertia", col("inertia").try_cast("long"))


def _compute_cell_boundaries(vectors: DataFrame, n_cells: int) -> list[list[int]]:
    """Return the cell boundaries of each dimension: its minimum, inner quantiles and maximum.

    Expected cell width is minimized when boundary density is proportional to the square root of
    the value density; the quantile levels achieve this for a normal distribution. Tasks sort each
    batch and emit the values at evenly spaced ranks, from which Spark estimates the quantiles.
    """

    def sample_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in filter(len, batches):
            sorted_values = np.sort(_to_matrix(batch["vector"]).T)
            step = math.ceil(len(batch) / _RANKS_PER_BATCH)
            # Vary the starting rank so that batches do not all skip the same ranks.
            offset = sorted_values.sum() % step
            yield {
                "dimension": np.arange(len(sorted_values)),
                "low": sorted_values[:, 0],
                "high": sorted_values[:, -1],
                "ranked": sorted_values[:, offset::step].tolist(),
            }

    value_dist = NormalDist()
    boundary_dist = NormalDist(sigma=math.sqrt(2))
    quantile_levels = [
        value_dist.cdf(boundary_dist.inv_cdf(cell / n_cells))
        for cell in range(1, n_cells)
    ]
    inner_quantiles = percentile_approx("value", quantile_levels, _QUANTILE_ACCURACY)
    samples = map_batches(vectors.select("vector"), sample_ranks, _RANKS_SCHEMA)
    values = samples.withColumn("value", explode("ranked"))
    ranges = (
        values.groupBy("dimension")
        .agg(F.min("low"), inner_quantiles, F.max("high"))
        .collect()
    )
    return [
        sorted([low, *boundaries, high]) for _, low, boundaries, high in sorted(ranges)
    ]


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _compute_cluster_deltas(
    index: VectorIndex,
    prev_centroids: list[list[int]] | None,
    centroids: list[list[int]],
) -> DataFrame:
    """Return the ``change`` in each cluster's count (at ``place`` 0) and per-dimension sums."""
    grid = index.grid
    k = len(centroids)
    max_bytes = _chunk_bytes(centroids)
    centroids_by_sign = {1: centroids, -1: prev_centroids}
    tables_by_sign = {
        sign: DistanceTables.of(grid, points)
        for sign, points in centroids_by_sign.items()
        if points
    }
    tables_bc = index.rows.sparkSession.sparkContext.broadcast(tables_by_sign)

    def flag_reassignment_candidates(approximations: pa.Array) -> Columns:
        cells = grid.cells(approximations)
        candidates, prev_candidates = (
            tables.candidates(cells) for tables in tables_bc.value.values()
        )
        return {"may_move": (candidates | prev_candidates).sum(axis=1) > 1}

    def accumulate_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        deltas = np.zeros((k, len(grid.marks) + 1), object)
        n_fetched = np.zeros(k, np.int64)
        for batch in split_batches(batches, "cells", max_bytes):
            cells, vectors = grid.cells(batch["cells"]), grid.unpack(batch["vector"])
            clusters = {
                sign: tables.nearest(cells, vectors)
                for sign, tables in tables_bc.value.items()
            }
            batch_deltas = np.zeros(deltas.shape, vectors.dtype)
            for sign, cluster in clusters.items():
                np.add.at(
                    batch_deltas, cluster, sign * np.insert(vectors, 0, 1, axis=1)
                )
            deltas += batch_deltas.astype(object)
            n_fetched += np.bincount(clusters[1], minlength=k)
        yield {
            "cluster": np.arange(k),
            "changes": deltas.tolist(),
            "n_fetched": n_fetched,
        }

    rows = index.rows.select("cells", "vector")
    if prev_centroids:
        rows = rows.filter(
            apply_arrow_udf(
                col("cells"),
                flag_reassignment_candidates,
                "may_move boolean",
                max_bytes,
            )["may_move"]
        )
    partition_deltas = map_batches(
        rows,
        accumulate_deltas,
        f"cluster int, changes array<{_WIDE_DECIMAL}>, n_fetched bigint",
    )
    exploded_deltas = partition_deltas.select(
        "*", posexplode("changes").alias("place", "change")
    )
    sums = (F.sum(name).alias(name) for name in ("change", "n_fetched"))
    return exploded_deltas.groupBy("cluster", "place").agg(*sums)


def _update_centroid(totals: np.ndarray, centroid: list[int]) -> list[int]:
    return (totals[1:] // totals[0]).tolist() if totals[0] else centroid


def _chunk_bytes(centroids: list[list[int]]) -> int:
    return max(_CHUNK_WORK // len(centroids), 1)
