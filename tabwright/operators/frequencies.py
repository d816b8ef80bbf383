"""Exact value counts for categorical columns. Strings are compared exactly and never truncated."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, broadcast, col, count, desc, expr, lit

from tabwright.operators.ordering import add_row_numbers
from tabwright.operators.quantiles import summarize
from tabwright.operators.reshape import (
    feature_name,
    build_feature_index,
    melt,
    union_all,
)
from tabwright.sources.scratch import stage


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each non-null value in each column. Returns ``feature``, ``value`` (as a string) and ``n``."""
    return _count_values(df, columns).select(feature_name(columns), "value", "n")


def ranked_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return value counts with a per-column rank, ``place``, ordered by descending count and then by code point."""
    return add_row_numbers(
        value_counts(df, columns), [desc("n"), asc("value")], "place", by=["feature"]
    )


def describe_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count, distinct count and most frequent value, breaking ties by the lowest value."""
    stats = _count_values_with_placeholders(df, columns).groupBy("feature_no")
    stats = stats.agg(
        expr("coalesce(sum(n), 0) AS n"),
        expr("count(value) AS n_distinct"),
        expr("min(struct(-n, value)) FILTER (WHERE n > 0) AS top"),
        expr("max(n) AS top_count"),
    )
    top_value = col("top.value").alias("top_value")
    return stats.select(
        feature_name(columns), "n", "n_distinct", top_value, "top_count"
    )


def frequency_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Summarize the distribution of category counts in each column, to help identify rare categories."""
    category_counts = stage(
        _count_values_with_placeholders(df, columns).select("feature_no", "n")
    )
    return summarize(category_counts, ["n"], by=["feature_no"]).select(
        feature_name(columns),
        col("n").alias("n_categories"),
        "mean",
        "std",
        "min",
        "q1",
        "median",
        "q3",
        "max",
    )


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """List each column's distinct values, including null, with the column's distinct count as ``n_distinct``."""
    values = melt(df, columns, as_type=None).distinct()
    column_counts = values.groupBy("feature_no").agg(count("*").alias("n_distinct"))
    # Safe to broadcast: there is only one row per requested column.
    joined = values.join(broadcast(column_counts), "feature_no")
    return joined.select(feature_name(columns), "value", "n_distinct")


def distinct_counts(df: DataFrame) -> DataFrame:
    """Return every column's exact distinct count as ``feature`` and ``n_distinct``. Null counts as a value."""
    # Melt each data type separately, because casting to a common type could make distinct large integers equal.
    columns_by_type = defaultdict(list)
    for name, data_type in df.dtypes:
        columns_by_type[data_type].append(name)
    dfs = [
        build_feature_index(df.sparkSession, df.columns).select(
            feature_name(df.columns)
        )
    ]
    for columns in columns_by_type.values():
        values = melt(df, columns, as_type=None).distinct()
        dfs.append(values.select(feature_name(columns), lit(True).alias("occurs")))
    return union_all(dfs).groupBy("feature").agg(count("occurs").alias("n_distinct"))


def _count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    values = melt(df, columns, as_type="string").filter("value IS NOT NULL")
    return values.groupBy("feature_no", "value").agg(count("*").alias("n"))


def _count_values_with_placeholders(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return union_all(
        [_count_values(df, columns), build_feature_index(df.sparkSession, columns)]
    )
