"""Single-pass approximate statistics with error bounds, for profiling tables too large for exact computation.

Table-wide sketches are merged in two stages, first within each merge group of tasks and then across merge groups per
column, so no single task receives a sketch from every other task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tabwright.functions.sql_text import quoted, sql_array
from tabwright.operators.quantiles import QUARTILES
from tabwright.operators.reshape import feature_name
from tabwright.sizing import coalesce_to_cluster_size, merge_group_id

# 2**14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

_MERGE_GROUP_COLUMN = "_team"


def approx_quartiles(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    rank_error: float = 0.001,
) -> DataFrame:
    """Return the exact ``n``, ``min`` and ``max``, and approximate quartiles within ``rank_error`` of the true rank."""
    if not by:
        return _two_stage_quartiles(df, columns, rank_error)
    agg_template = _quantile_aggregates_sql(
        sql_array(map(str, QUARTILES.values())), rank_error
    )
    stats = _aggregate_by_column(
        _convert_columns(df, columns, "double({0})", by), columns, agg_template, by
    )
    quartiles = [col("quantiles")[i].alias(name) for i, name in enumerate(QUARTILES)]
    return stats.select(*map(quoted, by), "feature", "n", "min", *quartiles, "max")


def approx_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact ``n`` and ``has_null``, and an approximate ``n_distinct`` that counts null as one value."""
    agg_template = f"""count({{0}}) AS n, count({{0}}) < count(*) AND {_MERGE_GROUP_COLUMN} >= 0 AS has_null,
                  hll_sketch_agg({{0}}, {DISTINCT_SKETCH_BITS}) AS sketch"""
    merge_exprs = (
        "sum(n) AS n",
        "any(has_null) AS has_null",
        "hll_union_agg(sketch) AS sketch",
    )
    grouped = _aggregate_by_merge_group(
        df, columns, "nvl2({0}, xxhash64({0}), NULL)", agg_template
    ).groupBy("feature")
    return grouped.agg(*map(expr, merge_exprs)).selectExpr(
        "feature",
        "n",
        "has_null",
        "least(hll_sketch_estimate(sketch), n) + int(has_null) AS n_distinct",
    )


def approx_most_frequent(
    df: DataFrame, columns: Sequence[str], error: float = 0.001
) -> DataFrame:
    """Return each numeric column's approximate mode: a value whose count is within ``error * n`` of the highest.

    ``frequency`` estimates that value's count with the same error bound.
    """
    # Sketch counts have an error of at most 3.5 * n / max_items, and two such errors can accumulate.
    max_items = math.ceil(8 / error)
    agg_template = f"""count({{0}}) AS n, min({{0}}) AS lowest,
                  approx_top_k_accumulate({{0}}, {max_items}) FILTER (WHERE {{0}} IS NOT NULL) AS sketch"""
    merge_exprs = (
        "sum(n) AS n",
        "min(lowest) AS lowest",
        f"approx_top_k_combine(sketch, {max_items}) AS sketch",
    )
    merged = (
        _aggregate_by_merge_group(df, columns, "double({0})", agg_template)
        .groupBy("feature")
        .agg(*map(expr, merge_exprs))
    )
    # The sketch returns no item when no count exceeds its error margin; any value then satisfies the bound.
    return merged.withColumn(
        "top", expr("get(approx_top_k_estimate(sketch, 1), 0)")
    ).selectExpr(
        "feature",
        "n",
        "coalesce(top.item, lowest) AS value",
        "if(n > 0, coalesce(top.count, 1), NULL) AS frequency",
    )


def _two_stage_quartiles(
    df: DataFrame, columns: Sequence[str], rank_error: float
) -> DataFrame:
    """Combine evenly spaced quantiles from each merge group, splitting the error between spacing and sketches."""
    n_points = math.ceil(1 / rank_error)
    probs_sql = f"CAST(split('{','.join(str((i + 0.5) / n_points) for i in range(n_points))}', ',') AS array<double>)"
    partials = _aggregate_by_merge_group(
        df, columns, "double({0})", _quantile_aggregates_sql(probs_sql, rank_error / 2)
    )
    cdf_sql = "try_divide(sum(n) OVER (PARTITION BY feature ORDER BY value), sum(n) OVER (PARTITION BY feature))"
    exploded = partials.selectExpr(
        "*", "posexplode_outer(quantiles) AS (place, value)"
    ).drop("quantiles")
    quartiles = [
        f"min(value) FILTER (WHERE reached >= {prob}) AS {name}"
        for name, prob in QUARTILES.items()
    ]
    merge_exprs = (
        "sum(if(place > 0, 0, n)) AS n",
        "min(min) AS min",
        *quartiles,
        "max(max) AS max",
    )
    return (
        exploded.withColumn("reached", expr(cdf_sql))
        .groupBy("feature")
        .agg(*map(expr, merge_exprs))
    )


def _quantile_aggregates_sql(probs_sql: str, rank_error: float) -> str:
    # Double the nominal accuracy to allow for the error introduced by merging sketches.
    return f"""count({{0}}) AS n, min({{0}}) AS min, max({{0}}) AS max,
               percentile_approx({{0}}, {probs_sql}, {math.ceil(2 / rank_error)}) AS quantiles"""


def _convert_columns(
    df: DataFrame, columns: Sequence[str], conversion: str, by: Sequence[str] = ()
) -> DataFrame:
    """Convert each column ``{0}`` in a separate projection, since sketch aggregates evaluate inputs without codegen."""
    converted_exprs = (
        f"{conversion.format(name)} AS {name}" for name in map(quoted, columns)
    )
    return coalesce_to_cluster_size(df.selectExpr(*map(quoted, by), *converted_exprs))


def _aggregate_by_merge_group(
    df: DataFrame, columns: Sequence[str], conversion: str, agg_template: str
) -> DataFrame:
    """Aggregate per column and merge group. Group -1 is an all-null sentinel row, so empty input still has output."""
    converted = _convert_columns(df, columns, conversion).withColumn(
        _MERGE_GROUP_COLUMN, merge_group_id()
    )
    sentinel = df.sparkSession.range(-1, 0, numPartitions=1).toDF(_MERGE_GROUP_COLUMN)
    return _aggregate_by_column(
        converted.unionByName(sentinel, allowMissingColumns=True),
        columns,
        agg_template,
        [_MERGE_GROUP_COLUMN],
    )


def _aggregate_by_column(
    df: DataFrame, columns: Sequence[str], agg_template: str, by: Sequence[str]
) -> DataFrame:
    """Apply ``agg_template`` to each column ``{0}`` in one aggregation, returning one row per group and column."""
    group_cols = [quoted(name) for name in by]
    structs = sql_array(
        f"struct({agg_template.format(quoted(name))})" for name in columns
    )
    aggregated = df.groupBy(*group_cols).agg(expr(structs).alias("_figures"))
    long_df = aggregated.selectExpr(
        *group_cols, "posexplode(_figures) AS (feature_no, _own)"
    )
    return long_df.select(*group_cols, feature_name(columns), "_own.*")
