"""Order-dependent operators that avoid shuffling a whole table or group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from tabwright.functions.sql_text import quoted_col, quoted
from tabwright.operators.joins import join_group_statistics
from tabwright.sizing import get_shuffle_partitions
from tabwright.sources.scratch import create_local_dataframe, stage

# Maximum number of duplicates of a row to number in a single chunk.
COPIES_PER_CHUNK = 10_000


def get_latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    time_col: str,
    tiebreak_col: str,
    summed: Sequence[str] = (),
) -> DataFrame:
    """Return the latest row per key by ``time_col``, breaking ties by the highest ``tiebreak_col``.

    A null time sorts after all non-null times. Columns in ``summed`` are instead summed over all rows for
    the key. This uses an aggregation rather than a window, so each task shuffles only one row per key, and
    partial results can be merged by applying the function again.
    """
    struct_columns = [
        time_col,
        tiebreak_col,
        *(n for n in df.columns if n not in (*key, *summed, time_col, tiebreak_col)),
    ]
    latest = expr(
        f"max(struct({quoted(time_col)} IS NULL AS _undated, {', '.join(map(quoted, struct_columns))}))"
    )
    totals = [F.sum(quoted(name)).alias(name) for name in summed]
    aggregated_df = df.groupBy(*map(quoted, key)).agg(latest.alias("_latest"), *totals)
    return aggregated_df.selectExpr(
        *(
            f"_latest.{quoted(n)}" if n in struct_columns else quoted(n)
            for n in df.columns
        )
    )


def add_row_numbers(
    df: DataFrame, order: Sequence[Column], name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add 1-based row numbers in the given order, globally or within each group.

    Rows are range-partitioned, sorted and numbered within each partition. Only the partition sizes are
    combined, to compute each partition's offset.
    """
    group_cols = [quoted_col(group) for group in by]
    sorted_df = df.repartitionByRange(*group_cols, *order).sortWithinPartitions(
        *group_cols, *order
    )
    # Range boundaries are sampled, so both uses below must read the same staged copy.
    staged_df = stage(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    sizes = staged_df.groupBy(*group_cols, "_slice").agg(
        count("*").alias("_size"), F.max("_serial").alias("_last")
    )
    joined_df = join_group_statistics(
        staged_df, _compute_partition_offsets(sizes, group_cols), [*by, "_slice"]
    )
    return joined_df.withColumn(name, expr("_serial + _shift")).drop(
        "_slice", "_serial", "_shift"
    )


def _compute_partition_offsets(
    sizes: DataFrame, group_cols: Sequence[Column]
) -> DataFrame:
    """Compute the offset that maps each partition's last row ID to its cumulative row count."""
    if group_cols:
        cumulative_counts = F.sum("_size").over(
            Window.partitionBy(*group_cols).orderBy("_slice")
        )
        return sizes.select(
            *group_cols, "_slice", (cumulative_counts - col("_last")).alias("_shift")
        )
    partitions = sorted(sizes.collect())
    cumulative_counts = accumulate(size for _, size, _ in partitions)
    offsets = [
        (partition_id, total - last_id)
        for (partition_id, _, last_id), total in zip(partitions, cumulative_counts)
    ]
    return create_local_dataframe(
        sizes.sparkSession, offsets, "_slice int, _shift bigint"
    )


def number_duplicates(df: DataFrame, name: str) -> DataFrame:
    """Number each row's duplicates from 1, making every row unique in a table without a primary key.

    Duplicates are counted and then exploded back into rows. Very frequent rows are split across many tasks.
    """
    columns = [quoted(column) for column in df.columns]
    counts_df = df.groupBy(*columns).agg(count("*").alias("_copies"))
    single_chunk_df = counts_df.filter(f"_copies <= {COPIES_PER_CHUNK}").selectExpr(
        "*", "1L AS _first"
    )
    multi_chunk_df = (
        counts_df.filter(f"_copies > {COPIES_PER_CHUNK}")
        .selectExpr(
            "*", f"explode(sequence(1L, _copies, {COPIES_PER_CHUNK}L)) AS _first"
        )
        .repartition(get_shuffle_partitions(df.sparkSession), *columns, "_first")
    )
    sequence_sql = (
        f"explode(sequence(_first, least(_first + {COPIES_PER_CHUNK - 1}, _copies)))"
    )
    return single_chunk_df.union(multi_chunk_df).selectExpr(
        *columns, f"{sequence_sql} AS {quoted(name)}"
    )
