"""Many-to-one joins that stay balanced when the join key is heavily skewed."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tabwright.functions.sql_text import quoted
from tabwright.sizing import (
    coalesce_to_cluster_size,
    has_single_merge_group,
    get_shuffle_partitions,
    estimate_table_size,
    merge_group_id,
)
from tabwright.sources.scratch import MAX_LOCAL_BYTES, materialize

# Files up to this size are broadcast even if automatic broadcast joins are disabled for the session.
CODE_LIST_BYTES = 16 * 1024

# Maximum number of hot keys to salt. Any other key accounts for under 1% of the rows and is left to
# Spark's adaptive skew join handling.
MAX_SALTED_KEYS = 100
MAX_TRACKED_KEYS = 2000
# Maximum size of a salt bucket, as a fraction of the average partition size.
SALT_BUCKET_FRACTION = 0.25

_SALT_COLUMN = "_salt"


class LookupTable:
    """A lookup table with one or a few rows per key, prepared for joins with fact tables like ``example``.

    A table known to be small is broadcast, so the fact table is not shuffled. Otherwise, hot keys are detected
    in one pass over ``example``. Fact rows with a hot key are salted across several partitions, and only the
    lookup rows for those keys are replicated.

    Use ``by_hash`` for a narrow table that grows with the fact table. It selects a shuffle hash join, so the
    lookup table is never broadcast and the fact table is not sorted.
    """

    def __init__(
        self,
        table: DataFrame,
        on: Sequence[str],
        example: DataFrame,
        *,
        by_hash: bool = False,
    ) -> None:
        self._rows, needs_shuffle = (
            (table.hint("shuffle_hash"), True)
            if by_hash
            else _broadcast_if_small(table)
        )
        self._keys = list(on)
        self._n_pieces: Column | None = None
        if needs_shuffle and (salt_counts := compute_salt_counts(example, on)):
            self._n_pieces = _salt_count_column(example, on, salt_counts)
            self._rows = table.withColumn(
                _SALT_COLUMN, explode(sequence(lit(0), self._n_pieces - 1))
            )
            self._keys.append(_SALT_COLUMN)

    def join(
        self,
        fact_df: DataFrame,
        how: str = "inner",
        *,
        match_nulls: bool = False,
        row_key: str | None = None,
    ) -> DataFrame:
        """Give the columns of the facts, then the table's other columns. ``how`` is inner, left or semi.

        ``match_nulls`` treats null as a key like any other. ``row_key`` names a unique column of the facts
        to spread them by.
        """
        if self._n_pieces is not None:
            # Unlike a random number, both options give a row the same salt when its task is retried.
            salt_source = xxhash64(quoted(row_key)) if row_key else spark_partition_id()
            fact_df = fact_df.withColumn(
                _SALT_COLUMN, pmod(salt_source, self._n_pieces).cast("int")
            )
        return _join_on_keys(fact_df, self._rows, self._keys, how, match_nulls).drop(
            _SALT_COLUMN
        )


class CachedLookupTable:
    """A lookup table with one or a few rows per key, reused across joins with successive batches of fact rows.

    A table too large to broadcast is repartitioned, sorted and cached once. Hot keys are then detected per batch
    and handled with a broadcast join on just their lookup rows, so their fact rows are not shuffled.
    """

    def __init__(self, table: DataFrame, on: Sequence[str]) -> None:
        self._rows, self._shuffled = _broadcast_if_small(table)
        self._on = on
        if self._shuffled:
            partitioned_df = table.repartition(
                get_shuffle_partitions(table.sparkSession), *map(quoted, on)
            )
            self._rows = partitioned_df.sortWithinPartitions(*map(quoted, on)).persist()
            # Spark only knows a cached table's partitioning once the cache is materialized.
            self._rows.count()

    def join(self, fact_df: DataFrame, how: str = "inner") -> DataFrame:
        """Give the columns of the facts, then the table's other columns. ``how`` is inner, left or semi."""
        if not (
            self._shuffled and (salt_counts := compute_salt_counts(fact_df, self._on))
        ):
            return _join_on_keys(fact_df, self._rows, self._on, how, match_nulls=False)
        is_hot_key = _salt_count_column(fact_df, self._on, salt_counts) > 1
        hot_df = _join_on_keys(
            fact_df.filter(is_hot_key),
            broadcast(self._rows.filter(is_hot_key)),
            self._on,
            how,
            match_nulls=False,
        )
        return _join_on_keys(
            fact_df.filter(~is_hot_key), self._rows, self._on, how, match_nulls=False
        ).union(hot_df)

    def release(self) -> None:
        """Unpersist the cached table."""
        if self._shuffled:
            self._rows.unpersist()


def lookup_join(
    fact_df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
    row_key: str | None = None,
) -> DataFrame:
    """Run a one-off join of a fact table to a lookup table. See :class:`LookupTable`."""
    return LookupTable(table, on, example=fact_df).join(
        fact_df, how, match_nulls=match_nulls, row_key=row_key
    )


def join_group_statistics(
    df: DataFrame, stats_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add per-group statistics to each row with a null-safe left join. Unmatched groups get nulls.

    Without ``by``, the single row of statistics is added as literal columns and no join is needed.
    """
    if by:
        return lookup_join(df, materialize(stats_df), by, "left", match_nulls=True)
    row = stats_df.first()
    return df.withColumns(
        {f.name: lit(row[f.name]).cast(f.dataType) for f in stats_df.schema}
    )


def compute_salt_counts(df: DataFrame, on: Sequence[str]) -> dict[int, int]:
    """Map the hash of each hot key to the number of salt buckets needed to avoid partition skew."""
    n_rows, frequent_keys = _estimate_frequent_keys(
        coalesce_to_cluster_size(df.select(xxhash64(*map(quoted, on)).alias("key")))
    )
    rows_per_bucket = max(
        1.0, SALT_BUCKET_FRACTION * n_rows / get_shuffle_partitions(df.sparkSession)
    )
    return {
        key: math.ceil(count / rows_per_bucket)
        for key, count in frequent_keys
        if count > rows_per_bucket
    }


def _estimate_frequent_keys(
    keys_df: DataFrame,
) -> tuple[int, Sequence[tuple[int, int]]]:
    """Return the row count and estimated counts of the top keys. With many tasks, sketches are merged in groups."""
    if has_single_merge_group(keys_df.sparkSession):
        return tuple(
            keys_df.selectExpr(
                "count(*)", f"approx_top_k(key, {MAX_SALTED_KEYS}, {MAX_TRACKED_KEYS})"
            ).first()
        )
    # Hashes are never null, so the null key serves as a sentinel for the total row count.
    top_k_sql = f"array_append(approx_top_k(key, {MAX_TRACKED_KEYS}, {MAX_TRACKED_KEYS}), (NULL AS item, count(*) AS count))"
    partial_counts_df = (
        keys_df.withColumn("team", merge_group_id())
        .groupBy("team")
        .agg(expr(top_k_sql).alias("tallies"))
    )
    totals_df = (
        partial_counts_df.select(inline("tallies"))
        .groupBy("item")
        .agg(F.sum("count").alias("count"))
    )
    counts = dict(totals_df.orderBy(desc("count"), "item").take(MAX_SALTED_KEYS + 1))
    return counts.pop(None, 0), list(counts.items())


def _broadcast_if_small(table: DataFrame) -> tuple[DataFrame, bool]:
    """Return the table, with a broadcast hint if it is small enough, and whether a join would still shuffle it."""
    size = estimate_table_size(table)
    should_broadcast = size.estimated_bytes <= (
        MAX_LOCAL_BYTES if size.in_memory else CODE_LIST_BYTES
    )
    return broadcast(table) if should_broadcast else table, not (
        should_broadcast or size.broadcast_by_spark
    )


def _salt_count_column(
    fact_df: DataFrame, on: Sequence[str], pieces: Mapping[int, int]
) -> Column:
    # Equal numbers of different types hash differently, so cast both sides to the fact table's key types.
    dtypes = dict(fact_df.dtypes)
    key_sql = ", ".join(f"try_cast({quoted(name)} AS {dtypes[name]})" for name in on)
    map_entries = ", ".join(
        f"{key_hash}L, {count}" for key_hash, count in pieces.items()
    )
    return expr(f"coalesce(try_element_at(map({map_entries}), xxhash64({key_sql})), 1)")


def _join_on_keys(
    fact_df: DataFrame, table: DataFrame, on: Sequence[str], how: str, match_nulls: bool
) -> DataFrame:
    if how not in ("inner", "left", "semi"):
        raise ValueError(f"A lookup is an inner, left or semi join, not {how!r}")
    aliases = {name: f"_lookup_key_{index}" for index, name in enumerate(on)}
    # Plain equality is faster to probe than null-safe equality, so use it for non-nullable keys.
    operators = {
        name: "<=>" if match_nulls and fact_df.schema[name].nullable else "="
        for name in on
    }
    condition = " AND ".join(
        f"{quoted(name)} {operators[name]} {alias}" for name, alias in aliases.items()
    )
    return fact_df.join(table.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )
