"""Near-duplicate detection for embeddings by collision counting on sorted one-dimensional projections.

Identical vectors are first deduplicated into one node. Only a node's projected positions, one byte each, are
replicated to its cells, so the size of that shuffle is independent of the vector dimension. Nodes that reach the
collision threshold are joined back to their vectors, and each candidate pair is verified by exact cosine similarity
in the first cell it shares. Tasks emit one row per node, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    size,
    struct,
)

from tabwright.llm.buckets import split_into_tiles, propose_anchors, with_anchors
from tabwright.llm.components import label_components, local_connected_components
from tabwright.llm.projections import N_PROJECTIONS, Projections
from tabwright.llm.ragged import Ragged
from tabwright.llm.tasks import CHUNK_BYTES, Columns, map_chunks, map_groups
from tabwright.operators.joins import lookup_join
from tabwright.sources.scratch import create_local_dataframe, materialize, stage

VALID_VECTOR_SQL = """exists(vector, x -> x != 0) AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"""


def find_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    *,
    recall: float = 0.999,
    cell_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vec_id`` and ``embedding``.

    Two rows match if their cosine similarity, in double precision, is at least ``threshold``. There are no false
    positives. A pair exactly at the threshold is found with probability ``recall``, and more similar pairs almost
    certainly. ``component_id`` is the minimum id in the connected component, and rows with that id are marked ``kept``.

    A vector that is null, empty or zero, or has a null or non-finite element, matches nothing, and vectors of
    different dimensions never match. Rows with a duplicate or null id are compared by their own vectors;
    ``component_id`` is null only if the component has no non-null id.
    """
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = (
        col("embedding")
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("vector")
    )
    rows = embeddings.select(col("vec_id").cast("bigint").alias("vec_id"), vector)
    grouped = (
        rows.filter(VALID_VECTOR_SQL)
        .groupBy("vector")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
    )
    nodes = stage(grouped.withColumn("node", monotonically_increasing_id()))
    search = _SimilaritySearch(
        threshold,
        Projections.for_recall(threshold, recall, nodes.count() / cell_size, seed),
    )
    edges = stage(search.links(nodes.select("node", "copies", "vector"), 2 * cell_size))

    degrees = edges.groupBy("node").agg(F.sum("partners").alias("partners"))
    labels = label_components(nodes.join(degrees, "node", "left"), edges)
    labels = labels.selectExpr(
        "vector", "copies - 1 + coalesce(partners, 0) AS n_links", "component_id"
    )
    result = lookup_join(rows, labels, ["vector"], "left", row_key="vec_id")
    result = result.selectExpr(
        "vec_id",
        "nvl(n_links, 0) AS n_links",
        "nvl(component_id, vec_id) AS component_id",
    )
    return result.withColumn("kept", expr("vec_id <=> component_id"))


@dataclass(frozen=True)
class _SimilaritySearch:
    threshold: float
    projections: Projections

    def links(self, nodes: DataFrame, block_size: int) -> DataFrame:
        """Return edges from ``node`` to a ``parent`` in its component, with a partial match count in ``partners``."""
        cells = stage(
            map_chunks(
                nodes,
                self._place,
                "node bigint, buckets array<bigint>, positions binary",
            )
        )
        bucketed = cells.selectExpr("node", "explode(buckets) AS bucket", "1 AS load")
        hot_keys = materialize(
            bucketed.groupBy("bucket")
            .count()
            .filter(col("count") > block_size)
            .select("bucket")
        )
        hot_members = lookup_join(
            bucketed, hot_keys, ["bucket"], "semi", row_key="node"
        )
        if hot_keys.isEmpty():
            anchored = create_local_dataframe(
                nodes.sparkSession, [], "node bigint, anchor bigint, copies bigint"
            )
        else:
            anchored = self._confirmed_anchors(propose_anchors(hot_members), nodes)
        anchors = anchored.drop("copies")

        members = with_anchors(cells, anchors).withColumn("bucket", explode("buckets"))
        candidates = self._passing(
            split_into_tiles(
                members.drop("buckets"), with_anchors(hot_members, anchors), block_size
            )
        )
        tiles = (
            candidates.hint("shuffle_hash")
            .join(nodes, "node")
            .withColumn("dimensions", size("vector"))
        )
        schema = "node bigint, parent bigint, partners bigint"
        tile_edges = map_groups(
            tiles,
            ["bucket", "tile", "dimensions"],
            self._compare_tiles,
            schema,
            order=["node"],
        )
        anchor_sizes = materialize(
            anchored.groupBy("anchor").agg(F.sum("copies").alias("family"))
        )
        anchor_edges = lookup_join(anchored, anchor_sizes, ["anchor"], row_key="node")
        return tile_edges.union(
            anchor_edges.selectExpr("node", "anchor", "family - copies")
        )

    def _passing(self, tiles: DataFrame) -> DataFrame:
        """Keep the nodes that belong to a candidate pair, deduplicated by ``node`` and ``unit``.

        A unit that repeats in a later cell can be dropped, because all of its pairs already share an earlier cell.
        """
        members = map_groups(
            tiles,
            ["bucket", "tile"],
            self._screen,
            f"{tiles.schema.toDDL()}, unit bigint",
            ["node"],
        )
        placement = struct("bucket", "tile", "side", "anchor", "positions")
        return (
            members.repartition("node")
            .groupBy("node", "unit")
            .agg(F.min(placement).alias("seat"))
            .select("node", "seat.*")
        )

    def _confirmed_anchors(self, proposals: DataFrame, nodes: DataFrame) -> DataFrame:
        """Keep the nodes within half the threshold angle of their anchor, so any two that share an anchor match."""
        min_cosine = math.cos(math.acos(self.threshold) / 2) + 1e-9

        def filter_near_anchor(chunk: pa.RecordBatch) -> Columns:
            vectors = Ragged.from_arrow(chunk["vector"])
            centres = Ragged.from_arrow(chunk["centre"])
            is_near = np.zeros(len(chunk), bool)
            for rows in _group_by_dimension(
                vectors, vectors.lengths == centres.lengths
            ):
                is_near[rows] = (
                    _cosine_similarities(
                        _to_scaled_matrix(vectors.take(rows)),
                        _to_scaled_matrix(centres.take(rows)),
                    )
                    >= min_cosine
                )
            return chunk.select(["node", "anchor", "copies"]).filter(is_near).columns

        centres = nodes.selectExpr("node AS anchor", "vector AS centre")
        pairs = lookup_join(stage(proposals), centres, ["anchor"], row_key="node").join(
            nodes, "node"
        )
        return stage(
            map_chunks(
                pairs, filter_near_anchor, "node bigint, anchor bigint, copies bigint"
            )
        )

    def _place(self, chunk: pa.RecordBatch) -> Columns:
        vectors = Ragged.from_arrow(chunk["vector"])
        cells = np.zeros((len(chunk), self.projections.n_cuttings), np.int64)
        positions = np.zeros((len(chunk), N_PROJECTIONS), np.uint8)
        for rows in _group_by_dimension(vectors, np.ones(len(chunk), bool)):
            matrix = _to_scaled_matrix(vectors.take(rows))
            cells[rows], positions[rows] = self.projections.cells(
                matrix
            ), self.projections.positions(matrix)
        buckets = Ragged(cells.ravel(), np.arange(len(chunk) + 1) * cells.shape[1])
        return chunk["node"], buckets.to_arrow(), [row.tobytes() for row in positions]

    def _screen(self, chunk: pa.RecordBatch, offsets: np.ndarray) -> Columns:
        """Group each tile's candidate pairs into connected components, with a hash of the members as ``unit``."""
        is_candidate = np.zeros(len(chunk), bool)
        unit_hashes = np.zeros(len(chunk), np.uint64)
        node_ids = chunk["node"].to_numpy()
        for start, stop in pairwise(offsets.tolist()):
            left, right = self._passing_pairs(chunk.slice(start, stop - start))
            is_candidate[start + left] = is_candidate[start + right] = True
            members = start + np.flatnonzero(is_candidate[start:stop])
            roots = (
                start
                + local_connected_components(stop - start, left, right)[members - start]
            )
            np.add.at(
                unit_hashes,
                roots,
                np.fromiter(
                    map(xxhash.xxh3_64_intdigest, node_ids[members, None]), np.uint64
                ),
            )
            unit_hashes[members] = unit_hashes[roots]
        return *chunk.filter(is_candidate).columns, unit_hashes[is_candidate].view(
            np.int64
        )

    def _passing_pairs(self, tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the left and right row indices of the pairs assigned to a tile that collide on enough projections."""
        positions = Ragged.of_bytes(tile["positions"]).values.reshape(-1, N_PROJECTIONS)
        side = tile["side"].to_numpy()
        anchor = tile["anchor"].to_numpy()
        queries = np.flatnonzero(side <= 0)
        targets = np.flatnonzero(side >= 0)
        mask = (
            self.projections.collisions(positions[queries], positions[targets])
            >= self.projections.min_collisions
        )
        mask &= anchor[queries, None] != anchor[targets]
        rows, columns = np.nonzero(mask if side.any() else np.triu(mask, 1))
        return queries[rows], targets[columns]

    def _compare_tiles(self, chunk: pa.RecordBatch, offsets: np.ndarray) -> Columns:
        node_ids = chunk["node"].to_numpy()
        copies = chunk["copies"].to_numpy()
        parents = np.arange(len(chunk))
        match_counts = np.zeros(len(chunk), np.int64)
        for start, stop in pairwise(offsets.tolist()):
            edges = np.hstack(
                [
                    np.zeros((2, 0), int),
                    *self._verified_pairs(chunk.slice(start, stop - start)),
                ]
            )
            parents[start:stop] = start + local_connected_components(
                stop - start, *edges
            )
            np.add.at(
                match_counts, start + edges.ravel(), copies[start + edges[::-1].ravel()]
            )
        has_match = match_counts > 0
        return (
            node_ids[has_match],
            node_ids[parents[has_match]],
            match_counts[has_match],
        )

    def _verified_pairs(self, tile: pa.RecordBatch) -> Iterator[np.ndarray]:
        vectors = _to_scaled_matrix(Ragged.from_arrow(tile["vector"]))
        left_rows, right_rows = self._passing_pairs(tile)
        earlier_cells = self.projections.cells(vectors)[
            :, : tile["bucket"][0].as_py() >> self.projections.cell_bits
        ]
        batch_size = max(
            1, CHUNK_BYTES // (vectors[0].nbytes + earlier_cells[0].nbytes)
        )
        for start in range(0, len(left_rows), batch_size):
            left = left_rows[start : start + batch_size]
            right = right_rows[start : start + batch_size]
            is_first_shared_cell = (earlier_cells[left] != earlier_cells[right]).all(
                axis=1
            )
            left = left[is_first_shared_cell]
            right = right[is_first_shared_cell]
            yield np.array([left, right])[
                :, _cosine_similarities(vectors[left], vectors[right]) >= self.threshold
            ]


def _group_by_dimension(vectors: Ragged, mask: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the row indices selected by ``mask``, one array per vector dimension."""
    return (
        np.flatnonzero(mask & (vectors.lengths == length))
        for length in np.unique(vectors.lengths[mask])
    )


def _to_scaled_matrix(vectors: Ragged) -> np.ndarray:
    """Stack equal-length vectors as doubles, scaling each by a power of two so that squaring cannot overflow."""
    matrix = vectors.values.reshape(len(vectors), -1).astype(float)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.vecdot(left, right) / np.sqrt(
        np.vecdot(left, left) * np.vecdot(right, right)
    )
