"""Near-duplicate detection using a Chosen Path similarity join over word shingle sets.

1. Documents with identical shingle sets are collapsed into one node with a MinHash signature.
2. Independent Chosen Path trees bucket similar nodes into the same leaves.
3. Signatures are compared pairwise within each leaf. A pair is evaluated only in the first leaf it shares.
4. Only the remaining candidates are joined back to their texts and verified on their full shingle sets.
5. Tasks emit a spanning forest of their edges instead of all pairs, and connected components are built from those.

Node lists grow with the corpus, so joins that use them to fetch signatures or texts are always shuffled hash joins:
nothing is broadcast, and the large side is not sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
)

from tabwright.llm.buckets import split_into_tiles, propose_anchors, with_anchors
from tabwright.llm.chosen_path import Forest
from tabwright.llm.columns import document_id, document_text, text_hash
from tabwright.llm.components import label_components, local_connected_components
from tabwright.llm.ragged import Ragged
from tabwright.llm.shingles import (
    SIGNATURE_SIZE,
    TOKEN_DTYPE,
    compute_minhash_signatures,
    count_pairwise_intersections,
    build_shingle_sets,
)
from tabwright.llm.survivors import keep_one_per_group
from tabwright.llm.tasks import Columns, map_chunks, map_groups
from tabwright.operators.joins import LookupTable, lookup_join
from tabwright.sources.scratch import create_local_dataframe, stage

# A set's load is 1, plus 1 per this many shingles, so that a leaf's load also bounds its size in bytes.
SHINGLES_PER_LOAD_UNIT = 2048
PAIR_BATCH_SIZE = 8192

SIGNATURE_SCHEMA = "doc_id bigint, text_hash bigint, n_shingles bigint, digest binary, signature binary"


def find_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    *,
    shingle_words: int = 5,
    recall: float = 0.999,
    leaf_load: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_shingles``, ``group``, ``component_id``, ``component_size`` and ``kept``.

    The output has one row per input row. Two rows match if the Jaccard similarity of their full shingle sets is at
    least ``threshold``. Pairs below the threshold never match, pairs exactly at it are found with probability
    ``recall``, and more similar pairs are almost always found. ``component_id`` is the lowest id in the connected
    component, and rows with that id are marked ``kept``.

    Texts that are null or contain no words match nothing and have a null ``group``. Rows with duplicate or null ids
    are compared by their own texts; ``component_id`` is null only if every id in the component is null.
    """
    similarity_join = _SimilarityJoin(
        Fraction(str(threshold)),
        Forest.for_recall(threshold, recall),
        shingle_words,
        leaf_load,
        seed,
    )
    texts = documents.select(document_id(), text_hash(), document_text())
    signatures = stage(map_chunks(texts, similarity_join.sign, SIGNATURE_SCHEMA))
    shingle_sets = stage(_deduplicate_shingle_sets(signatures))
    labels = label_components(
        shingle_sets.select("node", "digest", "first_id", "copies"),
        similarity_join.links(shingle_sets, texts, signatures),
    )
    labels = labels.selectExpr(
        "digest", "root AS group", "component_id", "component_size"
    )
    labelled = lookup_join(
        signatures.drop("signature"), labels, ["digest"], "left", row_key="doc_id"
    ).drop("digest")
    singleton_defaults = {"component_id": col("doc_id"), "component_size": lit(1)}
    labelled = labelled.withColumns(
        {name: coalesce(name, default) for name, default in singleton_defaults.items()}
    )
    return labelled.withColumn("kept", expr("doc_id <=> component_id"))


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, *, shingle_words: int = 5
) -> DataFrame:
    """Keep exactly one row per connected component, the one with the lowest id, preserving all columns."""
    components = find_near_duplicates(documents, threshold, shingle_words=shingle_words)
    return keep_one_per_group(documents, components.filter("component_size > 1"))


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Assign a node id and a representative row to each distinct non-empty shingle set."""
    representative = F.min(
        struct("doc_id", "text_hash", "n_shingles", "signature")
    ).alias("example")
    grouped = signatures.filter("n_shingles > 0").groupBy("digest")
    shingle_sets = grouped.agg(
        representative, F.min("doc_id").alias("first_id"), count("*").alias("copies")
    )
    shingle_sets = shingle_sets.select(
        "digest",
        "first_id",
        "copies",
        "example.*",
        monotonically_increasing_id().alias("node"),
    )
    return shingle_sets.withColumn(
        "load", expr(f"1 + n_shingles DIV {SHINGLES_PER_LOAD_UNIT}")
    )


def _fetch_node_texts(
    nodes: DataFrame, texts: DataFrame, signatures: DataFrame
) -> DataFrame:
    """Fetch the text of each node's representative row, returning it once even if the row is duplicated."""
    join_keys = ["doc_id", "text_hash"]
    nodes, texts, signatures = (
        df.fillna({"doc_id": 0})
        for df in (nodes.select(*join_keys, "node"), texts, signatures)
    )
    return (
        LookupTable(nodes, join_keys, signatures, by_hash=True)
        .join(texts)
        .dropDuplicates(join_keys)
        .select("node", "text")
    )


@dataclass(frozen=True)
class _SimilarityJoin:
    threshold: Fraction
    forest: Forest
    shingle_words: int
    leaf_load: int
    seed: int

    def sign(self, chunk: pa.RecordBatch) -> Columns:
        """Compute the size, digest and MinHash signature of each text's shingle set."""
        shingle_sets = build_shingle_sets(chunk["text"], self.shingle_words)
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
        signatures = [
            tokens.tobytes()
            for tokens in compute_minhash_signatures(shingle_sets, self.seed)
        ]
        return (
            chunk["doc_id"],
            chunk["text_hash"],
            shingle_sets.lengths,
            digests,
            signatures,
        )

    def links(
        self, shingle_sets: DataFrame, texts: DataFrame, signatures: DataFrame
    ) -> DataFrame:
        """Return enough (``node``, ``parent``) edges to connect all similar sets."""
        leaves = self.forest.leaves(shingle_sets, self.leaf_load)
        node_buckets = leaves.groupBy("node").agg(
            collect_list("bucket").alias("buckets")
        )
        candidates = stage(shingle_sets.join(node_buckets.hint("shuffle_hash"), "node"))
        texts = stage(_fetch_node_texts(candidates, texts, signatures))

        oversized_leaves = leaves.filter("crowded")
        anchors = self._confirmed_anchors(oversized_leaves, texts)
        members = with_anchors(
            candidates.select("node", "n_shingles", "signature", "buckets"), anchors
        )
        members = members.withColumn("bucket", explode("buckets"))
        tiles = split_into_tiles(
            members, with_anchors(oversized_leaves, anchors), self.leaf_load
        )
        candidate_groups = map_groups(
            tiles, ["bucket", "tile"], self._screen, "unit bigint, node bigint"
        )
        verified_edges = self._confirm(
            candidate_groups.hint("shuffle_hash").join(texts, "node")
        ).select("node", "parent")
        return verified_edges.union(anchors)

    def _confirmed_anchors(
        self, oversized_leaves: DataFrame, texts: DataFrame
    ) -> DataFrame:
        if oversized_leaves.isEmpty():
            return create_local_dataframe(
                oversized_leaves.sparkSession, [], "node bigint, anchor bigint"
            )
        candidate_anchors = stage(propose_anchors(oversized_leaves))
        pairs = candidate_anchors.filter("node != anchor").selectExpr(
            "node AS unit", "explode(array(node, anchor)) AS node"
        )
        verified_edges = self._confirm(
            lookup_join(pairs, texts, ["node"], row_key="unit")
        )
        verified_edges = verified_edges.selectExpr(
            "unit AS node", "if(node = unit, parent, node) AS anchor"
        )
        return stage(verified_edges.union(candidate_anchors.filter("node = anchor")))

    def _confirm(self, candidate_groups: DataFrame) -> DataFrame:
        """Compare full shingle sets within each ``unit`` and link each node to the lowest node reachable in it."""
        schema = "unit bigint, node bigint, parent bigint"
        return map_groups(
            candidate_groups, ["unit"], self._compare_sets, schema, order=["node"]
        )

    def _screen(self, chunk: pa.RecordBatch, offsets: np.ndarray) -> Columns:
        """Within each tile, assign a common ``unit`` id to nodes connected by pairs with similar signatures."""
        node, side, anchor, size = (
            chunk[name].to_numpy() for name in ("node", "side", "anchor", "n_shingles")
        )
        signatures = (
            Ragged.of_bytes(chunk["signature"])
            .values.view(TOKEN_DTYPE)
            .reshape(-1, SIGNATURE_SIZE)
        )
        buckets = Ragged.from_arrow(chunk["buckets"])
        earlier_buckets = buckets.where(
            buckets.values < buckets.spread(chunk["bucket"].to_numpy())
        )
        pairs = []
        for start, stop in pairwise(offsets.tolist()):
            tile = slice(start, stop)
            eligible = (side[tile, None] + side[tile] == 0) & (
                anchor[tile, None] < anchor[tile]
            )
            eligible &= self._reach(
                np.minimum(size[tile, None], size[tile]),
                np.maximum(size[tile, None], size[tile]),
            )
            if eligible.any():
                new_pairs = start + np.array(
                    np.nonzero(
                        eligible
                        & (
                            count_pairwise_intersections(
                                earlier_buckets.slice(start, stop)
                            )
                            == 0
                        )
                    )
                )
                pairs.extend(self._agreeing(new_pairs, signatures))
        edges = np.hstack([np.zeros((2, 0), int), *pairs])
        matched_rows = np.unique(edges)
        roots = local_connected_components(len(chunk), *edges)[matched_rows]
        unit_keys = np.column_stack(
            [chunk["bucket"].to_numpy(), chunk["tile"].to_numpy(), node]
        )[roots]
        unit_ids = np.fromiter(
            map(xxhash.xxh3_64_intdigest, unit_keys), np.uint64, len(unit_keys)
        )
        return unit_ids.view(np.int64), node[matched_rows]

    def _agreeing(
        self, pairs: np.ndarray, signatures: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of pairs, one pair per column, whose signatures match in enough positions."""
        for start in range(0, pairs.shape[1], PAIR_BATCH_SIZE):
            left, right = batch = pairs[:, start : start + PAIR_BATCH_SIZE]
            yield batch[
                :,
                (signatures[left] == signatures[right]).sum(axis=1)
                >= self.forest.min_agreement,
            ]

    def _compare_sets(self, chunk: pa.RecordBatch, offsets: np.ndarray) -> Columns:
        shingle_sets = build_shingle_sets(chunk["text"], self.shingle_words)
        pairs = []
        for start, stop in pairwise(offsets.tolist()):
            unit_sets = shingle_sets.slice(start, stop)
            intersections = count_pairwise_intersections(unit_sets)
            is_similar = self._reach(
                intersections,
                unit_sets.lengths[:, None] + unit_sets.lengths - intersections,
            )
            pairs.append(start + np.array(np.nonzero(np.triu(is_similar, 1))))
        node = chunk["node"].to_numpy()
        parents = local_connected_components(len(chunk), *np.hstack(pairs))
        has_parent = parents != np.arange(len(chunk))
        return (
            chunk["unit"].to_numpy()[has_parent],
            node[has_parent],
            node[parents[has_parent]],
        )

    def _reach(self, numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        """Check whether a ratio meets the threshold, using integer arithmetic to avoid rounding errors."""
        threshold = self.threshold.limit_denominator(10**6)
        return numerator * threshold.denominator >= denominator * threshold.numerator
