"""Cluster and table size estimates that operators use to tune their plans. Nothing here triggers a Spark job."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

# Maximum number of tasks per merge group, which limits how many sketches a single task merges.
TASKS_PER_TEAM = 128


class TableSizeEstimate(NamedTuple):
    """The optimizer's size estimate for a table, available before execution."""

    estimated_bytes: int
    in_memory: bool
    broadcast_by_spark: bool


def estimate_table_size(df: DataFrame) -> TableSizeEstimate:
    """Return the size shown by ``explain("cost")``, and whether the table is local or can be auto-broadcast."""
    plan = df._jdf.queryExecution().optimizedPlan()
    size_bytes = int(str(plan.stats().sizeInBytes()))
    return TableSizeEstimate(
        size_bytes,
        plan.nodeName() == "LocalRelation",
        size_bytes <= plan.conf().autoBroadcastJoinThreshold(),
    )


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the total size of a DataFrame's input sources. An unknown size is treated as very large."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def coalesce_to_cluster_size(df: DataFrame) -> DataFrame:
    """Coalesce input partitions, without a shuffle, so their count scales with cluster size rather than data size.

    A sketch aggregate sends one sketch per input task to a single merge task. Coalescing keeps that merge
    small regardless of how many files are read.
    """
    return df.coalesce(_get_max_tasks(df.sparkSession))


def merge_group_id() -> Column:
    """Return the merge group of a row's partition. Sketches are merged within each group, then across groups."""
    return expr(f"spark_partition_id() DIV {TASKS_PER_TEAM}")


def has_single_merge_group(spark: SparkSession) -> bool:
    """Return whether all tasks left by :func:`coalesce_to_cluster_size` belong to the same merge group."""
    return _get_max_tasks(spark) <= TASKS_PER_TEAM


def _get_max_tasks(spark: SparkSession) -> int:
    return max(4 * spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))
