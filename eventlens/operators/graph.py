"""Graph reachability over a DataFrame of edges from ``source`` to ``target``.

Both algorithms take roughly O(log n) iterations on long chains. Every iteration is staged to a
scratch table, so a lost executor costs at most one iteration. The joins also read plain tables,
which lets Spark split the skewed partitions caused by high-degree nodes.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from eventlens.operators.keyed import aggregate_by, union_all
from eventlens.sources.scratch import RollingStage, stage, stage_and_count

_ENDPOINT_COLUMNS = ("source", "target")
_EDGES_PER_TASK = 1_000_000

_logger = logging.getLogger(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by a representative node.

    Edges are treated as undirected. Until no edges remain, each iteration merges every node into
    the member of its neighbourhood with the smallest hash. This shrinks the graph by a constant
    factor in expectation (Bögeholz, Brand and Todor, "In-database connected component
    analysis", ICDE 2020).
    """
    stage_edges, mappings = RollingStage("edges"), []
    edges = stage_edges(_normalize_edges(edges))
    while n_edges := edges.count():
        # Use fewer tasks and output files as the graph shrinks.
        n_partitions = (
            edges.sparkSession.sparkContext.defaultParallelism
            + n_edges // _EDGES_PER_TASK
        )
        mapping = stage(
            _merge_targets(edges, seed=len(mappings)).coalesce(n_partitions), "merges"
        )
        mappings.append(mapping)
        for endpoint in _ENDPOINT_COLUMNS:
            joined_df = edges.join(
                mapping.withColumnRenamed("node", endpoint), endpoint
            )
            edges = joined_df.drop(endpoint).withColumnRenamed("component", endpoint)
        edges = stage_edges(_normalize_edges(edges).coalesce(n_partitions))
        _logger.info(
            "step %d has contracted a graph of %d edges", len(mappings), n_edges
        )

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        final_labels = labels.select(
            col("node").alias("component"), col("component").alias("final")
        )
        labels = mapping.join(final_labels, "component", "left").select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    sorted_endpoints = least(*_ENDPOINT_COLUMNS).alias("source"), greatest(
        *_ENDPOINT_COLUMNS
    ).alias("target")
    return (
        edges.filter(col("source") != col("target"))
        .select(*sorted_endpoints)
        .distinct()
    )


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    ranked = (
        struct(xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("node"))
        for endpoint in _ENDPOINT_COLUMNS
    )
    candidates = edges.select(
        explode(array(*_ENDPOINT_COLUMNS)).alias("node"), least(*ranked).alias("offer")
    )
    return aggregate_by(candidates, ["node"], F.min("offer")["node"].alias("component"))


def nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the nearest ``origin`` and its distance in ``hops`` for each reachable ``node``.

    Ties go to the smallest origin. Labels propagate along the edges until convergence, so the
    result is exact. To speed up long chains, shortcut edges double in length for as long as they
    improve a label (pointer jumping).
    """
    non_loop_edges = edges.filter(col("source") != col("target")).select(
        *_ENDPOINT_COLUMNS
    )
    edges, n_edges = stage_and_count(non_loop_edges.distinct(), "edges")
    shortcuts = _Shortcuts(edges)

    # A label's stride is the length of the edge or shortcut that just improved it, or 0 if none did.
    initial_labels = origins.select(
        "node",
        lit(0).cast("long").alias("hops"),
        col("node").alias("origin"),
        lit(1).cast("long").alias("stride"),
    )
    stage_labels = RollingStage("labels")
    labels, stride = stage_labels(initial_labels), 2
    best_label = F.min(struct("hops", "origin", "stride")).alias("best")
    while True:
        candidates = [
            labels.withColumn("stride", lit(0)),
            _propagate_labels(labels.filter(col("stride") > 0), edges, 1),
            _propagate_labels(labels, shortcuts.of_length(stride), stride),
        ]
        updated_labels = aggregate_by(
            union_all(candidates), ["node"], best_label
        ).select("node", "best.*")
        labels = stage_labels(updated_labels)
        (max_stride,) = labels.select(F.max("stride")).first()
        if not max_stride:
            return labels.drop("stride")
        stride = 2 * stride if 1 < max_stride < n_edges else 2


def _propagate_labels(labels: DataFrame, edges: DataFrame, length: int) -> DataFrame:
    """Return candidate labels for the edges' targets, recording the edge length as ``stride``."""
    return edges.join(labels.withColumnRenamed("node", "source"), "source").select(
        col("target").alias("node"),
        (col("hops") + length).alias("hops"),
        "origin",
        lit(length).alias("stride"),
    )


class _Shortcuts:
    """Shortcut edges of 2, 4, 8, ... hops, kept small by storing at most one per node and length."""

    def __init__(self, edges: DataFrame) -> None:
        self._by_length = {
            1: aggregate_by(edges, ["target"], F.min("source").alias("source"))
        }

    def of_length(self, length: int) -> DataFrame:
        if length not in self._by_length:
            half_paths = self.of_length(length // 2)
            half_paths = stage(half_paths, "parents") if length == 2 else half_paths
            left, right = (
                half_paths.withColumnRenamed(endpoint, "middle")
                for endpoint in ("target", "source")
            )
            self._by_length[length] = stage(
                left.join(right, "middle").drop("middle"), "walks"
            )
        return self._by_length[length]
