"""Partition a corpus into shards, minimising the size of the largest shard without splitting any group.

Rows are sorted by group and given cumulative size offsets, so each shard is a contiguous offset range. Binary search
finds the smallest capacity at which a greedy pass fits all rows into the given number of shards.

The search needs the group boundaries, but there are too many to collect to the driver. It first solves a relaxation
that allows a cut at any offset, then queries Spark for the actual boundaries near those cuts, and repeats. The
relaxation gives a lower bound, so the first solution whose cuts all fall on group boundaries is optimal.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    crc32,
    expr,
    greatest,
    length,
    lit,
    sha2,
    spark_partition_id,
    struct,
    unhex,
)

from tabwright.llm.columns import document_id, text_hash
from tabwright.llm.ragged import lengths_to_offsets, concat_ranges
from tabwright.llm.running_totals import with_partition_offsets
from tabwright.llm.tasks import Columns, map_chunks, map_partitions
from tabwright.operators.joins import join_group_statistics, lookup_join
from tabwright.sources.scratch import stage

# Approximate number of buckets collected around each cut in one refinement pass.
RESOLUTION = 1024


def assign_shards(
    documents: DataFrame,
    n_shards: int,
    *,
    group: Column | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``size``, ``text_crc32``, ``shard`` and dense in-shard ``slot``.

    By default, rows are grouped and ordered by the SHA-256 of their text, which also randomises the corpus order, and
    a row's size is its UTF-8 byte length plus one for a separator. Null text is treated as empty. A null ``group`` is
    a regular group, and a ``size`` that is null or less than one counts as one.

    A group that exceeds the capacity gets its own shard and the rest are balanced without it. If there are too few
    groups, the last shards stay empty. Rows within a group are ordered by id, and each duplicate row gets its own slot.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    text_bytes = coalesce(col("text").cast("string"), lit("")).cast("binary")
    sizes_df = documents.select(
        (unhex(sha2(text_bytes, 256)) if group is None else group).alias("group"),
        document_id(),
        greatest(length(text_bytes) + 1 if size is None else size, lit(1))
        .cast("bigint")
        .alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        text_hash(),
    )
    offsets_df = _with_global_offsets(stage(sizes_df))
    boundaries = stage(
        offsets_df.groupBy("group")
        .agg(F.max(expr("start + size")).alias("position"))
        .drop("group")
    )
    cuts = np.array(find_minimax_boundaries(boundaries, n_shards), np.int64)

    @arrow_udf("int")
    def find_shard(starts: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, starts.to_numpy(), "right"), pa.int32())

    sharded = offsets_df.withColumn("shard", find_shard("start"))
    sharded = join_group_statistics(
        sharded,
        sharded.groupBy("shard").agg(F.min("rank").alias("first_rank")),
        ["shard"],
    )
    return sharded.selectExpr(
        "doc_id",
        "text_hash",
        "size",
        "text_crc32",
        "shard",
        "rank - first_rank AS slot",
    )


def write_shards(documents: DataFrame, assignment: DataFrame, output_dir: str) -> None:
    """Write ``slot``, ``doc_id`` and ``text`` as Parquet, with one new directory per shard, sorted by slot.

    Rows with a duplicate or null id keep their own text. Heavily duplicated rows are spread across tasks to avoid skew.
    """
    texts = documents.select(
        struct(document_id(), text_hash()).alias("row"), "text"
    ).dropDuplicates(["row"])
    slots = assignment.select(
        struct("doc_id", "text_hash").alias("row"), "shard", "slot"
    )
    joined_df = lookup_join(slots, texts, ["row"], row_key="slot").select(
        "shard", "slot", "row.doc_id", "text"
    )
    sorted_df = joined_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def find_minimax_boundaries(boundaries: DataFrame, n_shards: int) -> list[int]:
    """Return the end offset of each shard, given each group's end offset as a distinct, positive ``position``."""
    total_size, n_groups = boundaries.agg(F.max("position"), count("*")).first()
    if not n_groups:
        return []
    spans = _Spans(np.array([0]), np.array([total_size]), np.array([n_groups + 1]))
    while True:
        cuts = spans.best_cuts(n_shards)
        span_indices = np.searchsorted(spans.firsts, cuts, "right") - 1
        if np.all(
            (spans.firsts[span_indices] == cuts) | (spans.lasts[span_indices] == cuts)
        ):
            return cuts
        spans = spans.refined(span_indices, boundaries)


@dataclass(frozen=True)
class _Spans:
    """Offset ranges that start and end on a group boundary and contain ``counts`` boundaries. The gaps contain none."""

    firsts: np.ndarray
    lasts: np.ndarray
    counts: np.ndarray

    def best_cuts(self, n_shards: int) -> list[int]:
        """Return the greedy cuts at the minimum feasible capacity, allowing cuts anywhere within a span."""
        firsts = self.firsts.tolist()
        lasts = self.lasts.tolist()
        total_size = lasts[-1]

        def greedy_cuts(capacity: int) -> list[int]:
            cuts, position = [], 0
            while position < total_size and len(cuts) < n_shards:
                span_idx = bisect_right(firsts, position + capacity) - 1
                furthest = min(position + capacity, lasts[span_idx])
                position = furthest if furthest > position else firsts[span_idx + 1]
                cuts.append(position)
            return cuts

        return greedy_cuts(
            bisect_left(
                range(total_size),
                True,
                lo=1,
                key=lambda c: greedy_cuts(c)[-1] == total_size,
            )
        )

    def refined(self, span_indices: np.ndarray, boundaries: DataFrame) -> _Spans:
        """Subdivide the given spans and their small neighbours with a single aggregation over the boundaries."""
        cum_counts = lengths_to_offsets(self.counts)
        lows = np.searchsorted(cum_counts, cum_counts[span_indices] - RESOLUTION // 2)
        highs = (
            np.searchsorted(
                cum_counts, cum_counts[span_indices + 1] + RESOLUTION // 2, "right"
            )
            - 1
        )
        to_split = np.zeros(len(self.counts), bool)
        to_split[concat_ranges(lows, highs - lows)] = True
        to_split &= self.counts > 1
        firsts = self.firsts[to_split]
        lasts = self.lasts[to_split]
        bucket_widths = np.where(
            self.counts[to_split] <= RESOLUTION, 1, (lasts - firsts) // RESOLUTION + 1
        )

        def assign_buckets(chunk: pa.RecordBatch) -> Columns:
            positions = chunk["position"].to_numpy()
            span_idx = np.searchsorted(firsts, positions, "right") - 1
            in_span = (span_idx >= 0) & (positions <= lasts[span_idx])
            positions = positions[in_span]
            span_idx = span_idx[in_span]
            return (
                positions - (positions - firsts[span_idx]) % bucket_widths[span_idx],
                positions,
            )

        boundaries_with_zero = boundaries.union(
            boundaries.sparkSession.range(1, numPartitions=1)
        )
        buckets = map_chunks(
            boundaries_with_zero, assign_buckets, "piece bigint, position bigint"
        ).groupBy("piece")
        new_spans = (
            buckets.agg(F.min("position"), F.max("position"), count("*"))
            .drop("piece")
            .toArrow()
        )
        unchanged = (
            self.firsts[~to_split],
            self.lasts[~to_split],
            self.counts[~to_split],
        )
        merged = np.array(
            [
                np.concatenate([old, new.to_numpy()])
                for old, new in zip(unchanged, new_spans.columns)
            ]
        )
        return _Spans(*merged[:, merged[0].argsort()])


def _with_global_offsets(df: DataFrame) -> DataFrame:
    """Add each row's global ``rank`` and ``start`` offset, ordered by group and id. Large groups span several tasks."""

    def add_local_offsets(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rank = start = 0
        for chunk in chunks:
            starts = start + lengths_to_offsets(chunk["size"].to_numpy())
            yield *chunk.columns, rank + np.arange(len(chunk)), starts[:-1]
            rank, start = rank + len(chunk), starts[-1]

    sorted_df = df.repartitionByRange("group", "doc_id").sortWithinPartitions(
        *df.columns
    )
    sorted_df = sorted_df.withColumn("part", spark_partition_id())
    staged_df = stage(
        map_partitions(
            sorted_df,
            add_local_offsets,
            f"{sorted_df.schema.toDDL()}, rank bigint, start bigint",
        )
    )
    return with_partition_offsets(
        staged_df, "part", {"rank": count("*"), "start": F.sum("size")}
    )
