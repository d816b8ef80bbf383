"""Null imputation with a constant or with statistics computed from the data.

Fitting and filling are separate steps, so values fitted on the training set can be applied to any other dataset.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any, Literal, get_args

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    coalesce,
    count,
    expr,
    grouping_id,
    lit,
    when,
)

from tabwright.functions.sql_text import quoted_col, quoted
from tabwright.operators.columns import require_columns
from tabwright.operators.joins import join_group_statistics
from tabwright.operators.quantiles import MEDIAN, summarize
from tabwright.operators.reshape import merge_by_key

Strategy = Literal["mean", "median", "most_frequent"]


def fill_constant(df: DataFrame, columns: Sequence[str], value: Any) -> DataFrame:
    """Fill nulls with a constant cast to each column's type, e.g. 0 becomes ``'0'`` in a string column."""
    require_columns(df, columns)
    constant, schema = lit(value), df.schema
    return df.withColumns(
        {
            name: coalesce(quoted_col(name), constant.cast(schema[name].dataType))
            for name in columns
        }
    )


def impute(
    df: DataFrame, strategies: Mapping[str, Strategy], by: Sequence[str] = ()
) -> DataFrame:
    """Impute each column using its strategy, with fill values fitted on ``df`` overall or per ``by`` group."""
    return fill_nulls(df, fit_fill_values(df, strategies, by), by)


def fit_fill_values(
    df: DataFrame, strategies: Mapping[str, Strategy], by: Sequence[str] = ()
) -> DataFrame:
    """Compute one fill value per column, returning a single row or one row per group.

    The median is exact. The most frequent value keeps its type, and ties resolve to the smallest value. A column
    with no non-null values gets a null fill value.
    """
    supported = get_args(Strategy)
    if not strategies or not set(strategies.values()) <= set(supported):
        raise ValueError(
            f"Give at least one column, each with one of the strategies {list(supported)}"
        )
    require_columns(df, strategies)
    mean_cols, median_cols, mode_cols = (
        [name for name, chosen in strategies.items() if chosen == s] for s in supported
    )
    stats_dfs = (
        [_compute_means_and_modes(df, mean_cols, mode_cols, by)]
        if mean_cols or mode_cols
        else []
    )
    if median_cols:
        stats_dfs.append(_compute_medians(df, median_cols, by))
    return merge_by_key(stats_dfs, by)


def fill_nulls(
    df: DataFrame, fill_values: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Fill nulls using the output of :func:`fit_fill_values`. Non-null values are unchanged and no rows are dropped."""
    aliases = {
        name: f"_fill_{index}"
        for index, name in enumerate(fill_values.columns)
        if name not in by
    }
    joined = join_group_statistics(df, fill_values.withColumnsRenamed(aliases), by)
    fill_exprs = {
        name: coalesce(quoted(name), alias) for name, alias in aliases.items()
    }
    return joined.withColumns(fill_exprs).drop(*aliases.values())


def _compute_medians(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    median_exprs = [
        when(F.col("feature") == name, F.col("median")).alias(name) for name in columns
    ]
    return summarize(df, columns, by, MEDIAN).select(*map(quoted, by), *median_exprs)


def _compute_means_and_modes(
    df: DataFrame, mean_cols: Sequence[str], mode_cols: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute means and modes in one pass. Counting is distributed, as ``mode`` would hold all counts in one task."""
    group_cols = [quoted_col(name) for name in by]
    value_cols = [quoted_col(name) for name in mode_cols]
    mean_exprs = [avg(quoted(name)).alias(name) for name in mean_cols]
    if not mode_cols:
        return df.groupBy(*group_cols).agg(*mean_exprs)
    counts = df.groupingSets(
        [[*group_cols, col] for col in value_cols] + [group_cols] * bool(mean_cols),
        *group_cols,
        *value_cols,
    )
    is_group_total = (bit_count(grouping_id()) == len(mode_cols)).alias("_whole_group")
    counts = counts.agg(count("*").alias("_n"), is_group_total, *mean_exprs)
    mean_sql = "max({0}) FILTER (WHERE _whole_group) AS {0}"
    mode_sql = "min_by({0}, struct(-_n, {0})) FILTER (WHERE {0} IS NOT NULL) AS {0}"
    agg_exprs = [
        *(mean_sql.format(quoted(name)) for name in mean_cols),
        *(mode_sql.format(quoted(name)) for name in mode_cols),
    ]
    return counts.groupBy(*group_cols).agg(*map(expr, agg_exprs))
