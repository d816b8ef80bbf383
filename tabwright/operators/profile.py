"""Data profiling: column types, null counts and summary statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, map_from_arrays, when

from tabwright.functions.scalars import null_count
from tabwright.functions.sql_text import quoted, sql_array, sql_double
from tabwright.operators.columns import select_columns, numeric_columns
from tabwright.operators.frequencies import distinct_counts
from tabwright.operators.quantiles import summarize
from tabwright.operators.reshape import feature_name, lookup_by_feature
from tabwright.operators.sketches import approx_distinct_counts

STATISTICS = ("mean", "std", "min", "q1", "median", "q3", "max")


def table_shape(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_rows`` and ``n_columns`` for the table, or per group excluding the grouping columns."""
    counts_df = df.groupBy(*map(quoted, by)).agg(count("*").alias("n_rows"))
    return counts_df.withColumn("n_columns", lit(len(df.columns) - len(by)))


def null_profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type, non-null count, null count and null fraction, computed in one pass."""
    non_null_counts_sql = sql_array(f"count({quoted(name)})" for name in df.columns)
    counts_df = df.selectExpr("count(*) AS n_rows", f"{non_null_counts_sql} AS filled")
    return counts_df.selectExpr(
        "n_rows", "posexplode(filled) AS (feature_no, n_rows_filled)"
    ).select(
        feature_name(df.columns),
        lookup_by_feature([data_type for _, data_type in df.dtypes]).alias("data_type"),
        "n_rows_filled",
        expr("n_rows - n_rows_filled AS n_rows_null"),
        expr("try_divide(n_rows - n_rows_filled, n_rows) AS pct_rows_null"),
    )


def null_profile_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each row's key with the count and fraction of its columns that are null."""
    null_counts_df = df.select(
        *map(quoted, key), null_count(df.columns).alias("n_cols_null")
    )
    return null_counts_df.withColumn(
        "pct_cols_null", col("n_cols_null") / len(df.columns)
    )


def columns_with_nulls(df: DataFrame) -> DataFrame:
    """Return the null fraction of each column that contains nulls."""
    return (
        null_profile_columns(df)
        .filter("n_rows_null > 0")
        .select("feature", "pct_rows_null")
    )


def sparse_column_share(df: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """For each threshold, count the columns whose null fraction is strictly above it."""
    counts_sql = sql_array(
        f"struct({threshold} AS threshold, int(count_if(pct_rows_null > {threshold})) AS n_sparse)"
        for threshold in map(sql_double, thresholds)
    )
    return (
        null_profile_columns(df)
        .selectExpr(f"{counts_sql} AS tallies")
        .selectExpr("inline(tallies)", f"{len(df.columns)} AS n_columns")
        .withColumn("share", expr("n_sparse / n_columns"))
    )


def mask_non_numeric(df: DataFrame) -> DataFrame:
    """Replace non-null values in non-numeric columns with 0, so numeric aggregations can count their nulls too."""
    numeric_cols = numeric_columns(df)
    return df.withColumns(
        {
            n: expr(f"nvl2({quoted(n)}, 0, NULL)")
            for n in df.columns
            if n not in numeric_cols
        }
    )


def describe_table(df: DataFrame) -> DataFrame:
    """Return each column's data type, ``n_rows`` and non-null count ``n``, plus ``STATISTICS`` if it is numeric."""
    dtype_map = map_from_arrays(
        lit(df.columns), lit([data_type for _, data_type in df.dtypes])
    )
    is_numeric = col("feature").isin(numeric_columns(df))
    return summarize(mask_non_numeric(df), df.columns).select(
        "feature",
        dtype_map[col("feature")].alias("data_type"),
        "n_rows",
        "n",
        *(when(is_numeric, col(name)).alias(name) for name in STATISTICS),
    )


def infer_column_roles(
    df: DataFrame, code_markers: Sequence[str] = (), max_levels: int = 10
) -> DataFrame:
    """Classify each column as discrete or continuous, and flag the quantitative ones.

    A quantitative column is numeric, has more than ``max_levels`` distinct values (including null), and has
    none of the ``code_markers`` in its name.
    """
    feature = col("feature")
    return distinct_counts(df).select(
        "feature",
        when(feature.isin(numeric_columns(df)), "continuous")
        .otherwise("discrete")
        .alias("role"),
        "n_distinct",
        (
            feature.isin(_non_code_numeric_columns(df, code_markers))
            & (col("n_distinct") > max_levels)
        ).alias("quantitative"),
    )


def get_quantitative_columns(
    df: DataFrame, code_markers: Sequence[str] = (), max_levels: int = 10
) -> list[str]:
    """Return the columns that :func:`infer_column_roles` flags as quantitative, without shuffling their values.

    A sketch cannot overestimate a low cardinality several times over, so only columns with a low estimate
    need an exact distinct count.
    """
    candidates = _non_code_numeric_columns(df, code_markers)
    estimates = approx_distinct_counts(df, candidates).collect() if candidates else []
    low_cardinality_cols = [
        row.feature for row in estimates if row.n_distinct <= 4 * max_levels
    ]
    exact_counts = (
        dict(distinct_counts(select_columns(df, low_cardinality_cols)).collect())
        if low_cardinality_cols
        else {}
    )
    return [
        name
        for name in candidates
        if name not in exact_counts or exact_counts[name] > max_levels
    ]


def _non_code_numeric_columns(df: DataFrame, code_markers: Sequence[str]) -> list[str]:
    return [
        name
        for name in numeric_columns(df)
        if not any(marker in name for marker in code_markers)
    ]
