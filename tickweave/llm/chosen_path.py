"""Chosen Path trees for grouping similar sets into small candidate nodes.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018). Each node samples
``1 / similarity`` MinHash positions on average and has one child per distinct member value at each position.
Two sets with that similarity therefore share one child on average, while less similar sets quickly diverge.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    explode,
    floor,
    get,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tickweave.folders import Workspace
from tickweave.llm.shingles import NUM_MINHASHES
from tickweave.operators.lookup import ROW_COUNT, join_summary

# Computing node sizes requires a shuffle, so it is only done every few levels.
_LEVELS_PER_COUNT = 3
_MAX_DEPTH = 12


@dataclass(frozen=True)
class ChosenPathForest:
    """A forest of independent trees, sized to reach ``recall`` at any depth for pairs at the ``similarity`` threshold."""

    similarity: float
    recall: float
    leaf_size: int

    def __post_init__(self):
        if not (
            0 < self.similarity <= 1
            and 0 < self.recall < 1 - (1 - self.similarity) ** NUM_MINHASHES
        ):
            raise ValueError(
                f"No forest reaches a recall of {self.recall} at a similarity of {self.similarity}."
            )

    @property
    def trees(self) -> int:
        return next(
            num_trees
            for num_trees in count(1)
            if self.miss_chance(num_trees) <= 1 - self.recall
        )

    def miss_chance(self, num_trees: int, depth: int = _MAX_DEPTH) -> float:
        """Return the probability that a pair at the ``similarity`` threshold shares no node at ``depth`` in any tree."""
        num_hashes = NUM_MINHASHES
        similarity = self.similarity
        match_counts = np.arange(num_hashes + 1)
        match_pmf = [
            math.comb(num_hashes, k)
            * similarity**k
            * (1 - similarity) ** (num_hashes - k)
            for k in range(num_hashes + 1)
        ]
        num_branches, extra_branch_prob = divmod(1 / similarity, 1)
        miss_prob = np.zeros(num_hashes + 1)
        for _ in range(depth):
            branch_miss_prob = 1 - match_counts / num_hashes * (1 - miss_prob)
            miss_prob = branch_miss_prob**num_branches * (
                1 - extra_branch_prob + extra_branch_prob * branch_miss_prob
            )
        return float(np.dot(match_pmf, miss_prob**num_trees))

    def top_nodes(self, sets: DataFrame) -> DataFrame:
        """Route ``sets`` (set_id, weight, tokens) through the first levels of every tree. Most end up in singleton nodes.

        Returns (node, set_id, weight) for non-singleton nodes, with the node's total weight as ``load``, its minimum
        set ID as ``pivot`` and a hash of its ``members``.
        """
        roots = explode(sequence(lit(1).cast("long"), lit(self.trees))).alias("node")
        return self._descend(sets.select("set_id", "weight", "tokens", roots))

    def final_nodes(
        self, nodes: DataFrame, sets: DataFrame, workspace: Workspace
    ) -> DataFrame:
        """Keep splitting a subset of ``top_nodes`` and return the resulting non-singleton leaf nodes.

        A node becomes a leaf once its load is at most ``leaf_size``. Splitting also stops at the maximum depth, or when
        nodes shrink so little that branching increases the number of candidate pairs.
        """
        is_shrinking = col("load") < col("parent_load") * self.similarity ** (
            _LEVELS_PER_COUNT / 2
        )
        should_split = (col("load") > self.leaf_size) & is_shrinking
        leaves = []
        for _ in range(_LEVELS_PER_COUNT, _MAX_DEPTH, _LEVELS_PER_COUNT):
            if nodes.isEmpty():
                break
            paths = nodes.drop("pivot", "members").withColumnRenamed(
                "load", "parent_load"
            )
            descendants = workspace.save(
                self._descend(paths.join(sets.select("set_id", "tokens"), "set_id"))
            )
            leaves.append(descendants.filter(~should_split).drop("parent_load"))
            nodes = descendants.filter(should_split).drop("parent_load")
        return reduce(DataFrame.unionByName, leaves, nodes)

    def _descend(self, paths: DataFrame) -> DataFrame:
        for _ in range(_LEVELS_PER_COUNT):
            paths = self._branch(paths)
        return _filter_shared_nodes(paths.drop("tokens"))

    def _branch(self, paths: DataFrame) -> DataFrame:
        """Extend each path by one level. A node's hash determines how many MinHash positions it samples, and which."""
        uniform_draw = pmod(col("node"), lit(2**30)) / 2**30
        branch_ids = sequence(
            lit(1), floor(uniform_draw + 1 / self.similarity).cast("int")
        )
        branches = paths.withColumn("node", xxhash64("node")).withColumn(
            "choice", explode(branch_ids)
        )
        minhash = get(
            "tokens", pmod(xxhash64("node", "choice"), lit(NUM_MINHASHES)).cast("int")
        )
        return branches.withColumn("node", xxhash64("node", "choice", minhash)).drop(
            "choice"
        )


def _filter_shared_nodes(paths: DataFrame) -> DataFrame:
    """Keep the paths in non-singleton nodes, adding each node's load, pivot and membership hash."""
    node_stats = paths.groupBy("node").agg(
        F.count("*").alias(ROW_COUNT),
        F.sum("weight").alias("load"),
        F.min("set_id").alias("pivot"),
        bit_xor(xxhash64("set_id")).alias("members"),
    )
    return join_summary(
        paths, node_stats.filter(col(ROW_COUNT) > 1), ["node"], "set_id"
    ).drop(ROW_COUNT)
