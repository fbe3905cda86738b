"""Test clustering against a reference k-means that uses exact Python integer arithmetic."""

import hashlib
import math
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from eventlens.llm.clustering import Clustering, VectorIndex, to_fixed_point
from eventlens.llm.queries import embedding_clusters
from eventlens.llm.va_file import CellGrid, DistanceTables
from tests.llm.corpus import sample_rows
from tests.support.tables import assert_rows, make_df

INVALID_VECTORS = [None, [], [1.0] * 63, [1.0] * 65] + [
    [0.0] * 63 + [invalid] for invalid in (None, math.nan, math.inf, -math.inf)
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def nearest(vector, centroids):
    """Return the nearest centroid's squared distance and index, breaking ties by lowest index."""
    diffs = (
        [x - y for x, y in zip(vector, centroid, strict=True)] for centroid in centroids
    )
    return min((math.sumprod(diff, diff), index) for index, diff in enumerate(diffs))


def brute_force_kmeans(rows, k=8, rounds=10, seed=3):
    """Run k-means and return the centroids and each vector's id, cluster and squared distance."""
    vectors = [
        (vec_id, [math.floor(1024 * x) for x in values]) for vec_id, values in rows
    ]
    shuffled = sorted(
        (vec_id is None, sha256(f"{seed}:{vec_id}"), v) for vec_id, v in vectors
    )
    centroids = [vector for *_, vector in shuffled[:k]]
    for _ in range(rounds):
        clusters = [[] for _ in centroids]
        for _, vector in vectors:
            clusters[nearest(vector, centroids)[1]].append(vector)
        means = (
            [sum(col) // len(vecs) for col in zip(*vecs, strict=True)]
            for vecs in clusters
        )
        centroids = [
            mean or centroid for mean, centroid in zip(means, centroids, strict=True)
        ]
    return centroids, [
        (vec_id, *nearest(vector, centroids)[::-1]) for vec_id, vector in vectors
    ]


def make_embeddings_df(spark, rows):
    clashing = dict.fromkeys(
        "vector cells cluster distance value inertia".split(), lit("mine")
    )
    df = make_df(spark, rows, "vec_id bigint, embedding array<float>")
    return df.repartition(3).withColumns(clashing)


def assert_query(spark, corpus_dir, rows, invalid_vectors=()):
    def null_on_overflow(value):
        return value if value < 2**63 else None

    embeddings_df = make_embeddings_df(
        spark, [*rows, *enumerate(invalid_vectors, 9000)]
    )
    embeddings_df.write.parquet(f"{corpus_dir}/embeddings.parquet")
    centroids, assignments = brute_force_kmeans(rows)
    inertias = [
        sum(row[2] for row in assignments if row[1] == n) for n in range(len(centroids))
    ]
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    assert_rows(
        embedding_clusters(spark, str(corpus_dir)),
        [
            (i, n, *map(null_on_overflow, (d, inertias[n], sum(inertias))), digests[n])
            for i, n, d in assignments
        ],
    )


@given(st.integers(0, 2**32), st.integers(1, 8), st.sampled_from([2, 1000, 2**62]))
@settings(deadline=None)
def test_distance_bounds_never_prune_nearest_centroid(seed, bits, limit):
    vectors = np.random.default_rng(seed).integers(-limit, limit, (40, 5)).tolist()
    ranks = np.linspace(0, len(vectors) - 1, 2**bits + 1).astype(int)
    grid = CellGrid.of(np.sort(vectors, axis=0)[ranks].T.tolist())
    matrix = np.array(vectors, grid.marks.dtype)
    tables = DistanceTables.of(grid, vectors[:6])
    cells = grid.cells(grid.approximate(matrix))
    assert tables.nearest(cells, matrix).tolist() == [
        nearest(v, vectors[:6])[1] for v in vectors
    ]


@given(st.integers(0, 2**32), st.sampled_from([1, 2, 4, 8]))
@settings(deadline=None)
def test_packed_vectors_are_compact_and_preserve_values_and_sort_order(seed, n_bytes):
    limit = 2 ** (8 * n_bytes - 1)
    vectors = np.random.default_rng(seed).integers(-limit, limit, (20, 3))
    vectors[:2, 0] = -limit, limit - 1
    grid = CellGrid.of(np.sort(vectors, axis=0)[[0, 9, -1]].T.tolist())
    packed = grid.pack(vectors)
    assert {len(vector) for vector in packed.to_pylist()} == {3 * n_bytes}
    assert grid.unpack(packed.sort()).tolist() == sorted(vectors.tolist())


def test_extreme_outlier_does_not_widen_other_grid_cells(spark):
    rng = random.Random(2)
    rows = [(n, [rng.gauss(0, 1)]) for n in range(20_000)] + [(-1, [2.0**18])]
    (boundaries,) = VectorIndex.build(
        to_fixed_point(make_embeddings_df(spark, rows), dimensions=1)
    ).grid.marks
    assert boundaries[-1] == 2**28
    assert np.diff(boundaries)[8:-8].max() < 1024 / 4


def test_query_matches_brute_force_on_sample_and_edge_cases(spark, samples, tmp_path):
    rows = sample_rows(samples, "embeddings", "vec_id", "embedding")
    rows += [(None, rows[0][1]), rows[1], (rows[2][0], [-0.5] * 64), (-1, [0.0] * 64)]
    assert_query(spark, tmp_path, rows, INVALID_VECTORS)


def test_handles_few_vectors_ties_and_empty_clusters(spark, tmp_path):
    values = [1.0, 1.0, -1.0, 0.0, 1.0]
    assert_query(spark, tmp_path, [(n, [x] * 64) for n, x in enumerate(values)])


def test_large_vectors_are_assigned_exactly_and_int64_overflow_is_null(spark, tmp_path):
    rng = random.Random(0)
    scales = [1.0] * 10 + [2.0**40] * 12
    rows = [
        (n, [scale * rng.randint(-9, 9) for _ in range(64)])
        for n, scale in enumerate(scales)
    ]
    assert_query(spark, tmp_path, rows, [[2.0**60] * 64])


def test_returns_no_rows_without_valid_vectors(spark, tmp_path):
    assert_query(spark, tmp_path / "empty", [])
    assert_query(spark, tmp_path / "unusable", [], INVALID_VECTORS)


def test_finer_quantization_fetches_fewer_vectors_for_same_result(spark):
    rng = random.Random(1)
    rows = [(n, [rng.randint(-999, 999) / 1024 for _ in range(3)]) for n in range(900)]
    centroids, assignments = brute_force_kmeans(rows, k=4, rounds=3, seed=0)
    vectors_df = to_fixed_point(make_embeddings_df(spark, rows), dimensions=3)
    coarse, fine = (
        Clustering.fit(VectorIndex.build(vectors_df, bits), 4, 3) for bits in (1, 6)
    )
    assert coarse.centroids == fine.centroids == centroids
    assert_rows(coarse.assign(), assignments)
    assert fine.n_fetched[0] == len(rows)
    assert fine.n_fetched[-1] < len(rows) / 4 < coarse.n_fetched[-1]
