"""Pack documents into training sequences using best-fit decreasing bin packing with variable capacities.

Pieces are processed from longest to shortest. Each goes into the open sequence, of any capacity, that it leaves with
the least free space. If it fits in none, a new sequence is opened with the lowest cost per token among the capacities
that can hold the piece. Finally, each sequence is resized to the cheapest capacity that holds its contents.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lit,
    sort_array,
    struct,
)

from tabwright.llm.columns import document_id
from tabwright.llm.tasks import Columns, map_groups
from tabwright.operators.joins import lookup_join
from tabwright.operators.ordering import number_duplicates
from tabwright.sources.scratch import stage

PIECE_SCHEMA = "doc_id bigint, text_hash bigint, piece_start bigint, n_tokens int"


class Packing(NamedTuple):
    """For each piece, its sequence index, its offset within that sequence, and the sequence's capacity."""

    sequence: np.ndarray
    offset: np.ndarray
    capacity: np.ndarray


def compute_training_costs(
    capacities: Iterable[int], overhead: float = 64, attention_span: float = 49_152
) -> dict[int, float]:
    """Price sequence lengths in tokens: a fixed overhead, the tokens, and attention, which grows with the square.

    Attention costs as much as everything else at ``attention_span`` tokens, about twelve times a model's width.
    """
    return {
        capacity: overhead + capacity * (1 + capacity / attention_span)
        for capacity in capacities
    }


def pack_sequences(
    lengths: DataFrame, costs: Mapping[int, float], *, pool_size: int = 10_000
) -> DataFrame:
    """Pack documents, given as ``doc_id`` and ``n_tokens``, into sequences whose lengths are the keys of ``costs``.

    The result has one row per piece: ``doc_id``, ``piece_start`` within the document, ``n_tokens``, ``sequence_id``,
    ``offset`` within the sequence and the sequence's ``capacity``. Only documents longer than the maximum capacity are
    split, into pieces of that length plus a remainder. Every token is placed exactly once. Sequence ids are not
    consecutive.

    Pieces are hashed into pools of about ``pool_size``, which are packed independently, so the result does not depend
    on input partitioning. Ties in length are broken by id. Rows with a null or duplicate id are packed normally; the
    ``text_hash`` from ``count_tokens`` is passed through, or is null if absent. A null or non-positive length produces
    a row with zero tokens and no sequence.
    """
    if not costs or min(costs) < 1:
        raise ValueError(
            "At least one sequence length is needed, and all must be positive"
        )
    costs, max_capacity = dict(costs), max(costs)
    documents = stage(
        lengths.select(
            *_join_key_columns(lengths),
            expr("greatest(bigint(n_tokens), 0L) AS length"),
        )
    )
    n_pieces = documents.selectExpr(
        f"coalesce(sum(ceil(length / {max_capacity})), 0)"
    ).first()[0]
    n_pools = max(1, math.ceil(n_pieces / pool_size))
    piece_starts = explode(expr(f"sequence(0L, length - 1, {max_capacity}L)"))
    pieces = number_duplicates(documents.filter("length > 0"), "copy").withColumn(
        "piece_start", piece_starts
    )
    pooled_pieces = pieces.selectExpr(
        "doc_id",
        "text_hash",
        "piece_start",
        f"int(least(length - piece_start, {max_capacity})) AS n_tokens",
        f"pmod(xxhash64(doc_id, text_hash, length, copy, piece_start), {n_pools}) AS pool",
    )

    def pack_pools(chunk: pa.RecordBatch, offsets: np.ndarray) -> Columns:
        chunk = chunk.sort_by(
            [
                (name, "ascending")
                for name in ("pool", "doc_id", "text_hash", "piece_start")
            ]
        )
        sizes = chunk["n_tokens"].to_numpy()
        sequence, offset, capacity = np.hstack(
            [pack_best_fit(pool, costs) for pool in np.split(sizes, offsets[1:-1])]
        )
        return (
            *chunk.columns[:-1],
            chunk["pool"].to_numpy() << 32 | sequence,
            offset,
            capacity,
        )

    placements = map_groups(
        pooled_pieces,
        ["pool"],
        pack_pools,
        f"{PIECE_SCHEMA}, sequence_id bigint, offset int, capacity int",
    )
    empty_documents = documents.filter("length = 0").selectExpr(
        "doc_id", "text_hash", "0L AS piece_start", "0 AS n_tokens"
    )
    return placements.unionByName(empty_documents, allowMissingColumns=True)


def build_sequences(placements: DataFrame, tokens: DataFrame, pad_id: int) -> DataFrame:
    """Return each ``sequence_id`` with its padded token ``ids`` and the start ``offsets`` of its pieces.

    ``tokens`` holds the ``ids`` of the packed rows. Rows with a duplicate or null ``doc_id`` are distinguished by
    ``text_hash``, and the join for a heavily duplicated row is spread across tasks. The offsets let a trainer mask
    attention across document boundaries.
    """
    join_key = struct("doc_id", "text_hash", "piece_start").alias("piece")
    keyed_placements = stage(
        placements.filter("n_tokens > 0").select(
            join_key, "n_tokens", "sequence_id", "capacity", "offset"
        )
    )
    # If any document was split, the longest piece gives the split length; otherwise no document exceeds it.
    split_length = keyed_placements.agg(F.max("n_tokens")).first()[0] or 1
    piece_starts = expr(
        f"explode(sequence(0L, size(ids) - 1L, {split_length}L)) AS piece_start"
    )
    token_slices = tokens.filter("size(ids) > 0").select(
        *_join_key_columns(tokens), "ids", piece_starts
    )
    token_slices = token_slices.select(
        join_key, expr(f"slice(ids, int(piece_start) + 1, {split_length}) AS ids")
    ).dropDuplicates(["piece"])
    pieces = lookup_join(
        keyed_placements, token_slices, ["piece"], row_key="sequence_id"
    )
    piece = struct("offset", "ids")
    sequences = pieces.groupBy("sequence_id", "capacity").agg(
        sort_array(collect_list(piece)).alias("pieces")
    )
    flattened = sequences.selectExpr(
        "sequence_id",
        "capacity",
        "flatten(pieces.ids) AS ids",
        "pieces.offset AS offsets",
    )
    padded_ids_expr = (
        f"concat(ids, array_repeat({int(pad_id)}, capacity - size(ids))) AS ids"
    )
    return flattened.selectExpr("sequence_id", padded_ids_expr, "offsets")


def pack_best_fit(sizes: np.ndarray, costs: Mapping[int, float]) -> Packing:
    """Pack one pool of pieces using best-fit decreasing. No piece may exceed the maximum capacity."""
    capacities = sorted(costs)
    initial_capacities = [
        min(capacities[i:], key=lambda capacity: costs[capacity] / capacity)
        for i in range(len(capacities))
    ]
    final_capacities = [
        min(capacities[i:], key=costs.get) for i in range(len(capacities))
    ]
    sequence, offset = np.zeros((2, len(sizes)), np.int64)
    used_tokens: list[int] = []
    open_sequences: list[tuple[int, int]] = []
    for piece in np.argsort(-sizes, stable=True).tolist():
        size = int(sizes[piece])
        best_fit = bisect_left(open_sequences, (size, 0))
        if best_fit < len(open_sequences):
            free_space, sequence_index = open_sequences.pop(best_fit)
        else:
            free_space = initial_capacities[bisect_left(capacities, size)]
            sequence_index = len(used_tokens)
            used_tokens.append(0)
        sequence[piece], offset[piece] = sequence_index, used_tokens[sequence_index]
        used_tokens[sequence_index] += size
        if free_space > size:
            insort(open_sequences, (free_space - size, sequence_index))
    return Packing(
        sequence,
        offset,
        np.array(final_capacities)[np.searchsorted(capacities, used_tokens)][sequence],
    )


def _join_key_columns(df: DataFrame) -> list[Column]:
    text_hash = col("text_hash") if "text_hash" in df.columns else lit(None)
    return [
        document_id(),
        text_hash.cast("string").try_cast("bigint").alias("text_hash"),
    ]
