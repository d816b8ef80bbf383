"""Distributed Mann-Whitney U test that avoids both a cross join and single-partition ranking.

Rows are first counted per distinct value, and the distinct values are range-partitioned. One cumulative sum
computes the contribution to U within each partition, and another adds each partition's contribution against
the preceding ones. All factors share the same ranking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, spark_partition_id

from tabwright.functions.distributions import normal_two_sided
from tabwright.functions.sql_text import quoted, sql_array, sql_string
from tabwright.operators.significance.samples import (
    ALPHA,
    as_two_samples,
    with_decision,
    with_every_factor,
)
from tabwright.sizing import get_shuffle_partitions

# Aggregates for one factor over one range partition. For each value, ``first`` and ``second`` are the row counts
# of the two samples, and ``through`` is the second sample's cumulative count up to and including that value.
_PARTITION_TOTALS = """struct(
    {factor} AS factor,
    sum({first}) AS n1,
    sum({second}) AS n2,
    sum({first} * ({through} - {second} / 2)) AS u,
    sum(({first} + {second} - 1D) * ({first} + {second}) * ({first} + {second} + 1)) AS ties,
    count_if({first} + {second} > 0) AS n_distinct)"""

_U_VARIANCE = (
    "double(n1) * n2 / 12 * (n1 + n2 + 1 - ties / (double(n1 + n2) * (n1 + n2 - 1)))"
)
_Z_SCORE = f"try_divide(abs(u - double(n1) * n2 / 2) - 0.5, sqrt({_U_VARIANCE}))"


def mann_whitney_u(
    df: DataFrame,
    value: str,
    factors: Sequence[str],
    by: Sequence[str] = (),
    alpha: float = ALPHA,
) -> DataFrame:
    """Run a Mann-Whitney U test comparing rows where a factor is true or 1 with rows where it is false or 0.

    ``u`` is the number of pairs in which the first sample's value is larger, with ties counting as half. The
    result also has ``n1``, ``n2``, ``reject_null`` and the two-sided ``p_value``, which uses the normal
    approximation with tie and continuity corrections.
    """
    group_cols = [quoted(name) for name in by]
    value_counts = _count_by_value(
        as_two_samples(df, value, factors, by), factors, group_cols
    )
    partition_totals = with_every_factor(
        _aggregate_range_partitions(value_counts, factors, group_cols), factors, by
    )
    result = (
        _merge_partition_totals(partition_totals, [*group_cols, "factor"])
        .withColumn(
            "z", expr(f"if(n1 > 0 AND n2 > 0 AND n_distinct > 1, {_Z_SCORE}, NULL)")
        )
        .select(
            *group_cols,
            "factor",
            "n1",
            "n2",
            "u",
            normal_two_sided("z").alias("p_value"),
        )
    )
    return with_decision(result, alpha)


def _count_by_value(
    samples: DataFrame, factors: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    count_exprs = []
    for i, name in enumerate(map(quoted, factors)):
        count_exprs.append(expr(f"count(_value) FILTER (WHERE {name}) AS first_{i}"))
        count_exprs.append(
            expr(f"count(_value) FILTER (WHERE NOT {name}) AS second_{i}")
        )
    return samples.groupBy(*group_cols, "_value").agg(*count_exprs)


def _aggregate_range_partitions(
    value_counts: DataFrame, factors: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    window = (
        Window.partitionBy(*group_cols, "_slice")
        .orderBy("_value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals_sql = sql_array(
        _PARTITION_TOTALS.format(
            factor=sql_string(name),
            first=f"first_{i}",
            second=f"second_{i}",
            through=f"upto_{i}",
        )
        for i, name in enumerate(factors)
    )
    return (
        value_counts.repartitionByRange(*group_cols, "_value")
        .withColumn("_slice", spark_partition_id())
        # Without this, the window would hash-partition the ranges and assign several to the same task.
        .repartitionById(get_shuffle_partitions(value_counts.sparkSession), "_slice")
        .withColumns(
            {
                f"upto_{i}": F.sum(f"second_{i}").over(window)
                for i in range(len(factors))
            }
        )
        .groupBy(*group_cols, "_slice")
        .agg(expr(totals_sql).alias("totals"))
        .select(*group_cols, "_slice", inline("totals"))
    )


def _merge_partition_totals(
    partition_totals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Sum the partition totals. First-sample rows also outrank all second-sample rows in preceding partitions."""
    n2_below = F.sum("n2").over(Window.partitionBy(*keys).orderBy("_slice")) - col("n2")
    adjusted = partition_totals.withColumn(
        "u", col("u") + col("n1").cast("double") * n2_below
    )
    sum_exprs = [
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("n1", "n2", "u", "ties", "n_distinct")
    ]
    return adjusted.groupBy(*keys).agg(*sum_exprs)
