"""Exact deduplication with an extendible hash index on shared storage, using only DataFrame operations.

A text's key is a hash of its content. The directory maps the leading bits of a key to a bucket, and doubles while any
bucket exceeds its capacity. Each task handles the buckets of one key range: it compares texts that share a key byte
for byte, resolves hash collisions by chaining, and writes its partition of the index.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    get,
    least,
    length,
    lit,
    regexp_replace,
    sha2,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from tabwright.llm.columns import document_id, text_hash
from tabwright.llm.survivors import keep_one_per_group
from tabwright.operators.joins import lookup_join
from tabwright.sizing import get_shuffle_partitions
from tabwright.sources.files import join_path
from tabwright.sources.scratch import new_scratch_folder, stage

KEY_BITS = 63
# The directory is broadcast, so its depth is capped. At this depth, buckets grow beyond their capacity instead.
MAX_DEPTH = 20
BUCKETS_PER_PARTITION = 8

Normalizer = Callable[[Column], Column]


def without_whitespace(text: Column) -> Column:
    """Remove spaces, tabs and the four ASCII line break characters."""
    return regexp_replace(text, r"[\x20\x09-\x0D]+", "")


@dataclass(frozen=True)
class Directory:
    """An extendible hash directory with ``2**depth`` rows of ``slot`` and ``local_depth``.

    Slots with the same leading ``local_depth`` bits share a bucket.
    """

    slots: DataFrame
    depth: int
    key_bits: int

    @classmethod
    def grow(cls, keys: DataFrame, capacity: int, key_bits: int) -> Directory:
        """Double the directory until no bucket exceeds ``capacity`` distinct keys, or the depth limit is reached."""
        max_depth = min(key_bits, MAX_DEPTH)
        # At any smaller depth, even the average bucket would exceed the capacity.
        depth = min(max_depth, max(0, (keys.count() // capacity).bit_length() - 1))
        slots = keys.sparkSession.range(2**depth).select(
            col("id").alias("slot"), lit(depth).alias("local_depth")
        )
        directory = cls(slots, depth, key_bits)
        while directory.depth < max_depth:
            overflowing = stage(
                directory.locate(keys)
                .groupBy("bucket")
                .count()
                .filter(col("count") > capacity)
            )
            if overflowing.isEmpty():
                break
            directory = directory._doubled(overflowing)
        return directory

    def buckets(self) -> DataFrame:
        """Add each slot's ``bucket``, identified by the minimum key of its range."""
        min_key_sql = f"shiftleft(shiftright(slot, {self.depth} - local_depth), {self.key_bits} - local_depth)"
        return self.slots.withColumn("bucket", expr(min_key_sql))

    def locate(self, df: DataFrame) -> DataFrame:
        """Add the ``bucket`` of each row's ``key``."""
        with_slot = df.withColumn("slot", shiftright("key", self.key_bits - self.depth))
        return with_slot.join(broadcast(self.buckets()), "slot").drop(
            "slot", "local_depth"
        )

    def _doubled(self, overflowing: DataFrame) -> Directory:
        flagged_slots = self.buckets().join(broadcast(overflowing), "bucket", "left")
        local_depth_sql = "local_depth + int(count IS NOT NULL) AS local_depth"
        slots = flagged_slots.selectExpr(
            "explode(array(2 * slot, 2 * slot + 1)) AS slot", local_depth_sql
        )
        return Directory(slots, self.depth + 1, self.key_bits)


@dataclass(frozen=True)
class HashIndex:
    """A hash index stored in a folder as ``directory`` and ``buckets`` tables, with its key derivation settings."""

    spark: SparkSession
    folder: str
    normalize: Normalizer = without_whitespace
    key_bits: int = KEY_BITS

    def fingerprints(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``text_hash``, ``length``, ``key`` and the SHA-256 ``digest`` of each row's content."""
        return (
            self._keyed(documents)
            .withColumn("digest", _content_digest())
            .drop("content")
        )

    def build(
        self,
        documents: DataFrame,
        fingerprints: DataFrame,
        bucket_capacity: int | None = None,
    ) -> None:
        """Write the index. The default capacity gives each partition several buckets, regardless of corpus size."""
        n_partitions = get_shuffle_partitions(self.spark)
        key_counts = stage(fingerprints.groupBy("key").count())
        target_size = max(
            64, fingerprints.count() // (BUCKETS_PER_PARTITION * n_partitions)
        )
        directory = Directory.grow(
            key_counts.select("key"), bucket_capacity or target_size, self.key_bits
        )
        directory.buckets().write.parquet(join_path(self.folder, "directory"))

        entries = self._entries(
            documents,
            hot_keys=key_counts.filter(col("count") > target_size).select("key"),
        )
        partition_id = least(
            floor(col("bucket") / 2.0**self.key_bits * n_partitions),
            lit(n_partitions - 1),
        ).cast("int")
        partitioned = (
            directory.locate(entries)
            .withColumn("owner", partition_id)
            .repartitionById(n_partitions, "owner")
        )
        distinct_texts = _merge_duplicates(partitioned, "bucket", "owner")
        chain_entry = struct(
            _content_digest().alias("digest"),
            "keeper.doc_id",
            (-col("keeper.brevity")).alias("length"),
            "rows",
        )
        chain_entries = distinct_texts.select(
            "key", "bucket", "owner", chain_entry.alias("link")
        )
        chains = chain_entries.groupBy("key", "bucket", "owner").agg(
            sort_array(collect_list("link")).alias("chain")
        )
        chains.drop("owner").sortWithinPartitions("key").write.parquet(
            join_path(self.folder, "buckets")
        )

    def probe(self, fingerprints: DataFrame) -> DataFrame:
        """Add ``keep_id``, ``group_size`` and ``kept``. ``group_size`` is null for texts that are not in the index."""
        chains = self.spark.read.parquet(join_path(self.folder, "buckets")).select(
            "key", "chain"
        )
        joined = lookup_join(fingerprints, chains, ["key"], "left", row_key="doc_id")
        match = get(
            F.filter("chain", lambda entry: entry["digest"] == col("digest")), 0
        )
        is_kept = match["doc_id"].eqNullSafe(col("doc_id")) & match[
            "length"
        ].eqNullSafe(col("length"))
        return joined.withColumns(
            {"keep_id": match["doc_id"], "group_size": match["rows"], "kept": is_kept}
        ).drop("chain")

    def _keyed(self, documents: DataFrame) -> DataFrame:
        text = coalesce(col("text").cast("string"), lit(""))
        content = self.normalize(text).cast("binary").alias("content")
        normalized = documents.select(
            document_id(), text_hash(), length(text).alias("length"), content
        )
        return normalized.withColumn(
            "key", shiftrightunsigned(xxhash64("content"), 64 - self.key_bits)
        )

    def _entries(self, documents: DataFrame, hot_keys: DataFrame) -> DataFrame:
        """Return one entry per row, pre-aggregating duplicates under hot keys map-side to avoid partition skew.

        Each hot key has more rows than the target bucket size, so there are only a few per partition to broadcast.
        """
        priority = expr(
            "struct(-length AS brevity, doc_id IS NULL AS nameless, doc_id)"
        ).alias("keeper")
        entries = self._keyed(documents).select(
            "key", "content", priority, lit(1).cast("bigint").alias("rows")
        )
        if hot_keys.isEmpty():
            return entries
        hot_entries, cold_entries = (
            entries.join(broadcast(hot_keys), "key", how) for how in ("semi", "anti")
        )
        return cold_entries.unionByName(_merge_duplicates(hot_entries))


def find_exact_duplicates(
    documents: DataFrame,
    *,
    normalize: Normalizer = without_whitespace,
    index_folder: str | None = None,
    bucket_capacity: int | None = None,
    key_bits: int = KEY_BITS,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``digest``, ``keep_id``, ``group_size`` and ``kept`` for every row.

    Texts are duplicates if their normalized bytes are equal; a null text is treated as empty. Each group keeps the
    text with the most characters before normalization, breaking ties by lowest id, nulls last. All rows with the same
    id and length as that row are marked as kept. The index is persisted to ``index_folder``, which must be a new
    folder, so that other corpora can be probed against it.
    """
    spark = documents.sparkSession
    index = HashIndex(
        spark,
        index_folder or new_scratch_folder(spark, "hash-index").path,
        normalize,
        key_bits,
    )
    fingerprints = stage(index.fingerprints(documents))
    index.build(documents, fingerprints, bucket_capacity)
    return index.probe(fingerprints).drop("key", "length")


def drop_exact_duplicates(
    documents: DataFrame, *, normalize: Normalizer = without_whitespace
) -> DataFrame:
    """Keep exactly one row per distinct text, with all its columns, even when entire rows are duplicated."""
    duplicates = find_exact_duplicates(documents, normalize=normalize).filter(
        "group_size > 1"
    )
    return keep_one_per_group(
        documents, duplicates.withColumnRenamed("digest", "group")
    )


def _content_digest() -> Column:
    return unhex(sha2("content", 256))


def _merge_duplicates(entries: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge entries with byte-identical content."""
    return entries.groupBy("key", *extra_keys, "content").agg(
        F.min("keeper").alias("keeper"), F.sum("rows").alias("rows")
    )
