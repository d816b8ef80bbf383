"""Connected components of an edge list, by alternating star operations (Kiveris et al., 2014)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from tabwright.llm.tasks import Columns, map_groups
from tabwright.operators.joins import lookup_join
from tabwright.sources.scratch import stage


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the root node, minimum id and row count of its connected component.

    ``nodes`` is unique on ``node``. Each node represents ``copies`` rows, whose minimum id is ``first_id``.
    The new columns are ``root``, ``component_id`` and ``component_size``.
    """
    rooted_nodes = stage(nodes.join(connected_components(edges), "node", "left"))
    child_stats = rooted_nodes.filter("parent IS NOT NULL").groupBy(
        col("parent").alias("node")
    )
    child_stats = child_stats.agg(
        F.min("first_id").alias("other_id"), F.sum("copies").alias("other_copies")
    )
    components = child_stats.join(rooted_nodes, "node").selectExpr(
        "node AS root",
        "least(first_id, other_id) AS component_id",
        "copies + other_copies AS component_size",
    )
    rooted_nodes = rooted_nodes.withColumn("root", coalesce("parent", "node")).drop(
        "parent"
    )
    labelled = lookup_join(rooted_nodes, components, ["root"], "left", row_key="node")
    singleton_defaults = {"component_id": "first_id", "component_size": "copies"}
    return labelled.withColumns(
        {name: coalesce(name, default) for name, default in singleton_defaults.items()}
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce ``node``-``parent`` edges to one edge from each node to its root, the minimum node of its component.

    Roots have no output row. Each iteration is staged to shared storage, and the number of iterations is logarithmic
    in the longest path. No task ever needs all the edges of a component or of a high-degree node.
    """
    # Partitioning by both endpoints spreads out each node's edges. Afterwards a node has at most one parent per chunk.
    forest = _contract_edges(
        edges.select("node", "parent").filter("node != parent"), ["node", "parent"]
    )
    while not _is_star_forest(forest):
        min_parents = (
            forest.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        ancestors = lookup_join(forest, min_parents, ["parent"], "left", row_key="node")
        forest = _contract_edges(
            ancestors.selectExpr("node", "coalesce(grandparent, parent) AS parent"),
            ["node"],
        )
    return forest


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum reachable node for each node in ``range(n_nodes)``, given an in-memory edge list."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((next_roots := roots[roots]) != roots).any():
            roots = next_roots
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def _contract_edges(edges: DataFrame, partition_keys: list[str]) -> DataFrame:
    """Shuffle the edges, then replace each component within a chunk by a star centred on its minimum node."""

    def build_stars(chunk: pa.RecordBatch, _: np.ndarray) -> Columns:
        nodes, endpoints = np.unique(
            [chunk["node"].to_numpy(), chunk["parent"].to_numpy()], return_inverse=True
        )
        parents = nodes[
            local_connected_components(len(nodes), *endpoints.reshape(2, -1))
        ]
        return nodes[nodes != parents], parents[nodes != parents]

    return stage(
        map_groups(edges, partition_keys, build_stars, "node bigint, parent bigint")
    )


def _is_star_forest(forest: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = forest.selectExpr("stack(2, node, 1, parent, 0) AS (node, is_child)")
    degrees = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("n")
    )
    return degrees.filter("is_child = 1 AND n > 1").count() == 0
