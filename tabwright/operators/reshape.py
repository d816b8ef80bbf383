"""Reshaping helpers for long-format data, which lets one query plan handle any number of columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tabwright.functions.sql_text import quoted, sql_array, sql_string


def melt(
    df: DataFrame,
    columns: Sequence[str],
    id_cols: Sequence[str] = (),
    as_type: str | None = "double",
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``id_cols``, ``feature_no`` and ``value``, keeping nulls.

    Columns are identified by their index in the list, because integers are cheaper to group and join on
    than names. If ``as_type`` is ``None``, values are coerced to the columns' least common type.
    """
    values = [
        f"CAST({quoted(name)} AS {as_type})" if as_type else quoted(name)
        for name in columns
    ]
    array_sql = (
        sql_array(values)
        if values
        else f"CAST(array() AS array<{as_type or 'string'}>)"
    )
    return df.selectExpr(
        *map(quoted, id_cols), f"posexplode({array_sql}) AS (feature_no, value)"
    )


def lookup_by_feature(labels: Sequence[str]) -> Column:
    """Return the element of ``labels`` at each row's ``feature_no`` index."""
    return expr(
        f"CAST({sql_array(map(sql_string, labels))} AS array<string>)[feature_no]"
    )


def feature_name(columns: Sequence[str]) -> Column:
    """Map ``feature_no`` back to its column name, aliased as ``feature``."""
    return lookup_by_feature(columns).alias("feature")


def build_feature_index(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    """Return one row per ``feature_no``. Union it into an aggregation's input to retain features with no rows."""
    return spark.range(len(columns), numPartitions=1).selectExpr(
        "int(id) AS feature_no"
    )


def stack_factors(
    df: DataFrame, factors: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Unpivot grouping columns into rows of ``id_cols``, ``factor`` (column name) and ``level`` (column value).

    Levels keep their data type if all factors share it, and are cast to string otherwise.
    """
    dtypes = dict(df.dtypes)
    as_type = (
        dtypes[factors[0]] if len({dtypes[name] for name in factors}) == 1 else "string"
    )
    levels = sql_array(f"CAST({quoted(name)} AS {as_type})" for name in factors)
    stacked = df.selectExpr(
        *map(quoted, id_cols), f"posexplode({levels}) AS (feature_no, level)"
    )
    return stacked.select(
        *map(quoted, id_cols), lookup_by_feature(factors).alias("factor"), "level"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_by_key(dfs: Iterable[DataFrame], key: Sequence[str]) -> DataFrame:
    """Merge metric DataFrames on ``key`` in a single shuffle, like a null-safe full outer join.

    If several rows with the same key populate the same column, the maximum value is kept.
    """
    unioned = union_all(dfs)
    metric_cols = [quoted(name) for name in unioned.columns if name not in key]
    return unioned.groupBy(*map(quoted, key)).agg(
        *(expr(f"max({name}) AS {name}") for name in metric_cols)
    )
