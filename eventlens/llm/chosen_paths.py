"""Random trees for a chosen-path similarity join, as DataFrames of ``node`` and ``set_id``.

Each node uses its hash to select a few MinHash signature positions and partitions its sets by the
tokens at those positions, so similar sets tend to share a node (Christiani, Pagh and Sivertsen,
"Scalable and robust set similarity join", ICDE 2018).

Only connected components are needed. Each set therefore carries the ``label`` of its current
component, and a node's remaining work is its number of pairs with different labels.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from eventlens.llm.shingle_sets import N_TOKENS, TOKEN_TYPE
from eventlens.operators.keyed import join_aggregates, union_all
from eventlens.sources.scratch import stage

_BRANCHES = 3
_MAX_TOKENS_PER_STEP = 8
_SHINGLES_PER_WEIGHT = 1000
# Split a node only if its children retain at most this fraction of its candidate pairs.
_WORTHWHILE_SHARE = 0.9
_MEMBER_COLUMNS = ["node", "set_id", "label", "weight", "signature"]


@dataclass(frozen=True)
class PathSearch:
    """Finds each pair that is at least ``percent`` similar with probability ``recall``.

    The false negative budget is split evenly between the trees and the signature comparison. A
    block holds about ``block_size`` sets, or fewer if they are large.
    """

    percent: int
    recall: float = 0.9999
    block_size: int = 512

    def __post_init__(self) -> None:
        if not (50 <= self.percent <= 100 and 0 < self.recall < 1):
            raise ValueError(
                "percent must be from 50 to 100, and recall between 0 and 1"
            )

    @property
    def step_tokens(self) -> int:
        """The most tokens per step that a pair at the threshold matches with probability >= 0.5."""
        counts = range(1, _MAX_TOKENS_PER_STEP + 1)
        return max(n for n in counts if (self.percent / 100) ** n >= 0.5)

    @property
    def n_trees(self) -> int:
        """The number of trees needed to reach the target recall at any tree depth."""
        p_collision = (self.percent / 100) ** self.step_tokens
        p_subtree_miss = 0.0
        for _ in range(100):
            p_subtree_miss = (1 - p_collision * (1 - p_subtree_miss)) ** _BRANCHES
        p_tree_miss = 1 - p_collision * (1 - p_subtree_miss)
        return (
            math.ceil(math.log((1 - self.recall) / 2, p_tree_miss))
            if p_tree_miss
            else 1
        )

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching signature tokens required to compare two sets."""
        p, n = self.percent / 100, N_TOKENS
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(probability <= (1 - self.recall) / 2 for probability in cdf)

    def first_level(self, sets_df: DataFrame) -> DataFrame:
        """Assign sets (``set_id``, ``n_shingles``, ``signature``) to first-level nodes.

        Singleton nodes are dropped, and small nodes are deduplicated across trees.
        """
        weight = least(
            ceil(col("n_shingles") / _SHINGLES_PER_WEIGHT), lit(self.block_size)
        )
        sets_df = sets_df.select("set_id", "signature", weight.alias("weight"))
        assigned_df = self._branch(
            sets_df.withColumn("node", lit(0).cast("long")), self.n_trees
        )
        nodes_df = assigned_df.groupBy("node").agg(
            count("*").alias("n_sets"),
            F.sum("weight").alias("node_weight"),
            bit_xor(xxhash64("set_id")).alias("content"),
        )
        is_small = col("node_weight") <= self.block_size
        nodes_df = (
            nodes_df.filter(col("n_sets") > 1)
            .groupBy(
                when(is_small, col("content")).otherwise(col("node")), "node_weight"
            )
            .agg(F.min("node").alias("node"))
            .select("node", "node_weight")
        )
        members_df = join_aggregates(
            assigned_df.select("node", "set_id"), nodes_df, ["node"]
        )
        return stage(members_df.join(sets_df, "set_id"), "members")

    def blocks(self, first_level_df: DataFrame) -> DataFrame:
        """Hash-partition each node into blocks, returning one ``members`` array per block."""
        block = pmod(
            xxhash64("node", "set_id"), ceil(col("node_weight") / self.block_size)
        )
        member = struct("set_id", "signature")
        return first_level_df.groupBy("node", block).agg(
            collect_list(member).alias("members")
        )

    def tiles(self, labelled_df: DataFrame) -> DataFrame:
        """Return one ``members`` array per block pair, covering all cross-label pairs in each leaf.

        Blocks of a leaf's main label are never paired with each other, so a large component of
        duplicates mixed with a few other sets takes only linear work.
        """
        n_main = ceil(col("main_weight") / self.block_size)
        n_other = ceil(col("other_weight") / self.block_size)
        is_main = col("label") == col("main_label")
        member_hash = xxhash64("node", "set_id")
        block = when(is_main, n_other + pmod(member_hash, n_main)).otherwise(
            pmod(member_hash, n_other)
        )
        last_partner = when(is_main, n_other).otherwise(n_other + n_main) - 1
        assigned_df = self._leaves(labelled_df).select(
            "node",
            block.alias("block"),
            explode(sequence(lit(0), last_partner)).alias("partner"),
            struct("set_id", "label", "signature").alias("member"),
        )
        return (
            assigned_df.filter(col("block") != col("partner"))
            .groupBy("node", least("block", "partner"), greatest("block", "partner"))
            .agg(collect_list("member").alias("members"))
        )

    def _leaves(self, members_df: DataFrame) -> DataFrame:
        """Split nodes level by level until they are small or splitting prunes too few pairs."""
        members_df = members_df.select(
            *_MEMBER_COLUMNS, lit(0).alias("parent"), lit(0).alias("parent_pairs")
        )
        nodes_df = _unresolved_nodes(members_df)
        leaf_dfs = []
        is_large = col("other_weight") > self.block_size
        while True:
            level_df = stage(
                join_aggregates(members_df.select(_MEMBER_COLUMNS), nodes_df, ["node"]),
                "level",
            )
            large_df = level_df.filter(is_large)
            if large_df.isEmpty():
                return union_all([*leaf_dfs, level_df])
            parents_df = large_df.withColumns(
                {"parent": col("node"), "parent_pairs": col("pairs")}
            )
            members_df = self._branch(parents_df, _BRANCHES)
            nodes_df = stage(_unresolved_nodes(members_df), "nodes")
            pair_ratio = F.sum(col("pairs") / col("parent_pairs"))
            ratios_df = nodes_df.groupBy("parent").agg(pair_ratio.alias("share"))
            dense_df = stage(
                ratios_df.filter(col("share") > _WORTHWHILE_SHARE).select("parent"),
                "dense",
            )
            leaf_dfs += [
                level_df.filter(~is_large),
                large_df.join(dense_df.toDF("node"), "node", "left_semi"),
            ]
            nodes_df = nodes_df.join(dense_df, "parent", "left_anti")

    def _branch(self, members_df: DataFrame, n_branches: int) -> DataFrame:
        """Assign each member to one child of its ``node`` per branch."""
        path_columns = ("node", "branch")
        token_width = TOKEN_TYPE.itemsize
        positions = (
            pmod(xxhash64(*path_columns, lit(i)), N_TOKENS)
            for i in range(self.step_tokens)
        )
        tokens = (
            substring("signature", (p * token_width + 1).cast("int"), token_width)
            for p in positions
        )
        exploded_df = members_df.withColumn(
            "branch", explode(sequence(lit(1), lit(n_branches)))
        )
        return exploded_df.withColumn("node", xxhash64(*path_columns, *tokens)).drop(
            "branch"
        )


def _unresolved_nodes(members_df: DataFrame) -> DataFrame:
    """Return multi-label nodes with their cross-label ``pairs`` count and highest-weight label."""
    node_keys = ["node", "parent", "parent_pairs"]
    label_stats_df = members_df.groupBy(*node_keys, "label").agg(
        count("*").cast("double").alias("n"), F.sum("weight").alias("weight")
    )
    heaviest = F.max(struct("weight", "label"))
    nodes_df = label_stats_df.groupBy(*node_keys).agg(
        count("*").alias("n_labels"),
        ((F.sum("n") ** 2 - F.sum(col("n") ** 2)) / 2).alias("pairs"),
        heaviest["label"].alias("main_label"),
        heaviest["weight"].alias("main_weight"),
        (F.sum("weight") - heaviest["weight"]).alias("other_weight"),
    )
    return nodes_df.filter(col("n_labels") > 1)
