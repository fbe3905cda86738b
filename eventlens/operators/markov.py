"""Absorption probabilities of a Markov chain defined by transition counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    stack,
    struct,
    when,
    xxhash64,
)

from eventlens.operators.keyed import join_aggregates
from eventlens.sources.scratch import RollingStage

_TRANSITION_KEYS = ["state", "next_state", "ending"]


def absorption_probabilities(transitions: DataFrame) -> DataFrame:
    """Compute the ``probability`` of absorption in each ``ending`` reachable from each ``state``.

    Each transition leads from ``state`` to either a transient ``next_state`` or an absorbing
    ``ending`` (the other is null), with probability proportional to its ``weight``. Every state
    must be able to reach an absorbing state.

    Each iteration eliminates a set of non-adjacent states by redirecting their incoming edges to
    their successors, until all edges lead to absorbing states. The result is exact for walks of
    any length. Low-degree states are eliminated first and in parallel, while a clique takes one
    iteration per state.
    """
    stage_edges = RollingStage("links")
    stage_outgoing = RollingStage("exits")
    edges = stage_edges(
        _remove_self_loops(
            transitions.select(*_TRANSITION_KEYS, col("weight").cast("double"))
        )
    )
    while not (
        transient_edges := edges.filter(col("next_state").isNotNull())
    ).isEmpty():
        selected_states = _sum_weights_by_state(edges).join(
            _select_states_to_eliminate(transient_edges), "state"
        )
        outgoing_edges = stage_outgoing(
            _normalize_weights(edges.join(selected_states, "state"))
        )
        edges = stage_edges(
            _remove_self_loops(_eliminate_states(edges, outgoing_edges))
        )
    probabilities = _normalize_weights(
        join_aggregates(edges, _sum_weights_by_state(edges), ["state"])
    )
    return probabilities.select("state", "ending", col("weight").alias("probability"))


def _sum_weights_by_state(edges: DataFrame) -> DataFrame:
    return edges.groupBy("state").agg(F.sum("weight").alias("total"))


def _normalize_weights(edges: DataFrame) -> DataFrame:
    return edges.select(
        *_TRANSITION_KEYS, (col("weight") / col("total")).alias("weight")
    )


def _remove_self_loops(edges: DataFrame) -> DataFrame:
    """Drop self-loops, which delay absorption without changing its probabilities."""
    return edges.filter(~col("state").eqNullSafe(col("next_state")))


def _select_states_to_eliminate(edges: DataFrame) -> DataFrame:
    """Among states with incoming edges, select those with the lowest degree in their neighbourhood."""
    adjacency = edges.select(
        stack(
            lit(2), "state", "next_state", lit(False), "next_state", "state", lit(True)
        )
    ).toDF("state", "neighbour", "is_entered")
    rank = struct(count("*").alias("links"), xxhash64("state").alias("lot"), "state")
    ranks = (
        adjacency.groupBy("state")
        .agg(when(F.max("is_entered"), rank).alias("rank"))
        .dropna()
    )
    neighbourhoods = adjacency.select(
        "state", explode(array("state", "neighbour")).alias("viewer")
    )
    min_ranks = (
        neighbourhoods.join(ranks, "state")
        .groupBy("viewer")
        .agg(F.min("rank").alias("rank"))
    )
    return min_ranks.filter(col("viewer") == col("rank.state")).select("rank.state")


def _eliminate_states(edges: DataFrame, outgoing_edges: DataFrame) -> DataFrame:
    """Replace each edge into a ``state`` of ``outgoing_edges`` with edges to its successors."""
    successors = outgoing_edges.select(
        col("state").alias("next_state"),
        struct("next_state", "ending", "weight").alias("onward"),
    )
    unchanged = struct("next_state", "ending", lit(1.0).alias("weight"))
    return (
        edges.join(successors, "next_state", "left")
        .select("state", "weight", coalesce("onward", unchanged).alias("onward"))
        .groupBy("state", "onward.next_state", "onward.ending")
        .agg(F.sum(col("weight") * col("onward.weight")).alias("weight"))
    )
