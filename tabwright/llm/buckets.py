"""Skew handling for pairwise comparisons within candidate buckets, keeping task size bounded for any bucket size.

An oversized bucket is hash-partitioned into blocks, and each pair of blocks forms a tile for one task, so no pair is
missed. Most oversized buckets are a single near-duplicate cluster, so members are first compared with a central member,
their anchor. Members with the same anchor need not share a tile, so a tight cluster is processed in linear time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from tabwright.operators.joins import lookup_join
from tabwright.sources.scratch import materialize


def propose_anchors(oversized_df: DataFrame) -> DataFrame:
    """Propose an ``anchor`` for each ``node``: the member of its buckets that appears in the most oversized buckets."""
    centrality = struct(
        count("*").over(Window.partitionBy("node")).alias("crowds"), "node"
    )
    centres_df = (
        oversized_df.withColumn("centre", centrality)
        .groupBy("bucket")
        .agg(F.max("centre").alias("centre"))
    )
    candidates_df = lookup_join(
        oversized_df, materialize(centres_df), ["bucket"], row_key="node"
    )
    return candidates_df.groupBy("node").agg(F.max("centre")["node"].alias("anchor"))


def split_into_tiles(
    members_df: DataFrame, oversized_df: DataFrame, block_load: int
) -> DataFrame:
    """Replicate each row of ``members_df`` for every ``tile`` it belongs to in its ``bucket``, and assign a ``side``.

    Two rows in a tile should be compared if their sides sum to zero and their anchors differ. Each pair of bucket
    members with different anchors qualifies in exactly one tile. Unanchored nodes have a unique placeholder anchor.

    ``oversized_df`` lists the members of oversized buckets with their ``anchor`` and ``load``. Every other bucket is a
    single tile.
    """
    anchor_stats_df = oversized_df.groupBy("bucket", "anchor").agg(
        F.sum("load").alias("load"), count("*").alias("n")
    )
    bucket_stats_df = anchor_stats_df.groupBy("bucket").agg(
        F.sum("load").alias("load"),
        F.sum("n").alias("n"),
        F.max(struct("load", "n", "anchor")).alias("core"),
    )
    layout_df = bucket_stats_df.selectExpr(
        "bucket",
        "core.anchor AS core",
        f"least(core.n, ceil(core.load / {block_load})) AS core_blocks",
        f"least(n - core.n, ceil((load - core.load) / {block_load})) AS open_blocks",
    )
    joined_df = lookup_join(
        members_df, materialize(layout_df), ["bucket"], "left", row_key="node"
    )
    joined_df = joined_df.fillna({"core_blocks": 0, "open_blocks": 1}).filter(
        "open_blocks > 0"
    )
    replicated_df = joined_df.selectExpr(
        "*",
        """if(anchor <=> core, open_blocks + pmod(xxhash64(node), core_blocks), pmod(xxhash64(node), open_blocks))
           AS block""",
        "explode(sequence(0L, open_blocks + if(anchor <=> core, 0, core_blocks) - 1)) AS partner",
    )
    tile_expr = "least(block, partner) * (open_blocks + core_blocks) + greatest(block, partner) AS tile"
    return replicated_df.selectExpr(
        *members_df.columns, tile_expr, "int(sign(block - partner)) AS side"
    )


def with_anchors(df: DataFrame, anchors_df: DataFrame) -> DataFrame:
    """Add each node's verified ``anchor``, falling back to a unique negative placeholder."""
    return df.join(anchors_df, "node", "left").withColumn(
        "anchor", expr("coalesce(anchor, -1 - node)")
    )
