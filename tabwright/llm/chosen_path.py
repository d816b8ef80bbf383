"""Candidate generation for set similarity joins using Chosen Path trees (Christiani, Pagh and Sivertsen, 2018).

Each bucket in a tree samples a few MinHash signature positions by hashing its own path, then partitions its sets by
the tokens at those positions. Similar sets tend to land in the same child, and a small enough bucket becomes a leaf.
Larger buckets are split several times independently, so a similar pair's collision probability does not vanish with depth.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, sort_array, struct

from tabwright.llm.calibration import (
    binomial_pmf,
    validate_threshold_and_recall,
    binomial_lower_bound,
)
from tabwright.llm.shingles import SIGNATURE_SIZE, TOKEN_DTYPE
from tabwright.operators.joins import LookupTable
from tabwright.sources.scratch import stage

MAX_TOKENS_PER_BRANCH = 8


@dataclass(frozen=True)
class Forest:
    """Tree parameters, plus the minimum number of matching signature tokens required for an exact comparison."""

    trees: int
    tokens_per_branch: int
    branches: int
    min_agreement: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float) -> Forest:
        """Return the smallest forest that achieves ``recall`` for pairs exactly at the threshold, at any depth."""
        validate_threshold_and_recall(threshold, recall)
        n_tokens = min(
            range(1, MAX_TOKENS_PER_BRANCH + 1), key=lambda k: abs(threshold**k - 0.5)
        )
        min_agreement = binomial_lower_bound(
            SIGNATURE_SIZE, threshold, (1 - recall) / 20
        )
        if not min_agreement:
            raise ValueError(
                f"Signatures of {SIGNATURE_SIZE} tokens cannot reach this recall at this threshold"
            )
        # The trees are conditionally independent given the number of matching tokens in the two signatures.
        agreement_pmf = binomial_pmf(SIGNATURE_SIZE, threshold)[min_agreement:]
        collision_prob = (
            np.arange(min_agreement, SIGNATURE_SIZE + 1) / SIGNATURE_SIZE
        ) ** n_tokens
        n_branches = math.ceil(max(2 / threshold**n_tokens, 1.05 / collision_prob[0]))
        survival_prob = np.ones_like(collision_prob)
        for _ in range(200):
            survival_prob = 1 - (1 - collision_prob * survival_prob) ** n_branches
        n_trees = next(
            n
            for n in count(1)
            if agreement_pmf @ (1 - (1 - collision_prob * survival_prob) ** n) >= recall
        )
        return cls(n_trees, n_tokens, n_branches, min_agreement)

    def leaves(self, sets_df: DataFrame, max_leaf_load: int) -> DataFrame:
        """Return ``bucket``, ``node``, ``load`` and ``crowded`` for each member of every leaf with multiple members.

        ``sets_df`` has ``node``, ``load`` and ``signature`` columns. A bucket above ``max_leaf_load`` becomes a leaf,
        flagged ``crowded``, if it retains so much of its parent that splitting again would add more pairs than it
        prunes. Buckets that are split again are at most half the size of their parent, so the depth is logarithmic.
        """
        roots = expr("array(struct(0L AS path, double('inf') AS size))")
        frontier_df = sets_df.select(
            "node", "load", "signature", roots.alias("parents")
        )
        fanout = self.trees
        leaf_dfs = []
        should_split = expr(
            f"size > {max_leaf_load} AND size * {max(2.0, math.sqrt(self.branches))}D < parent_size"
        )
        while True:
            members_df = self._branch(frontier_df, fanout)
            sizes_df = members_df.groupBy("bucket").agg(
                F.sum("load").alias("size"), F.count("*").alias("n")
            )
            size_lookup = LookupTable(
                sizes_df.filter("n > 1").drop("n"), ["bucket"], members_df, by_hash=True
            )
            level_df = stage(size_lookup.join(members_df, row_key="node"))
            leaf_dfs.append(level_df.filter(~should_split))
            if not level_df.filter(should_split).count():
                break
            parents = collect_list(
                expr("struct(bucket AS path, double(size) AS size)")
            ).alias("parents")
            parents_df = (
                level_df.filter(should_split)
                .groupBy("node")
                .agg(parents)
                .hint("shuffle_hash")
            )
            frontier_df = stage(frontier_df.drop("parents").join(parents_df, "node"))
            fanout = self.branches
        leaves_df = reduce(DataFrame.union, leaf_dfs).selectExpr(
            "bucket", "node", "load", f"size > {max_leaf_load} AS crowded"
        )
        return stage(
            _deduplicate_leaves(leaves_df.filter("NOT crowded")).unionByName(
                leaves_df.filter("crowded")
            )
        )

    def _branch(self, frontier_df: DataFrame, fanout: int) -> DataFrame:
        parents_df = frontier_df.selectExpr(
            "node", "load", "signature", "inline(parents)"
        )
        paths_df = parents_df.selectExpr(
            "*", f"explode(sequence(1, {fanout})) AS branch"
        )
        token_size = TOKEN_DTYPE.itemsize
        tokens_sql = ", ".join(
            f"substring(signature, {token_size} * int(pmod(xxhash64(path, branch, {index}), {SIGNATURE_SIZE})) + 1, {token_size})"
            for index in range(self.tokens_per_branch)
        )
        return paths_df.selectExpr(
            f"xxhash64(path, branch, {tokens_sql}) AS bucket",
            "node",
            "load",
            "size AS parent_size",
        )


def _deduplicate_leaves(small_leaves_df: DataFrame) -> DataFrame:
    """Deduplicate leaves with identical members. An isolated pair produces the same leaf in most trees."""
    members = sort_array(collect_list(struct("node", "load", "crowded"))).alias(
        "members"
    )
    distinct_df = (
        small_leaves_df.groupBy("bucket")
        .agg(members)
        .groupBy("members")
        .agg(F.min("bucket").alias("bucket"))
    )
    return distinct_df.selectExpr("bucket", "inline(members)")
