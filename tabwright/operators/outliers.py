"""Outlier detection with Tukey's fences: values more than ``k`` interquartile ranges below Q1 or above Q3.

The two modes handle edge cases differently. *Trimming* keeps only values strictly between the fences, so
it also drops nulls and values equal to a fence. *Flagging* marks only values strictly outside the fences.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, fields

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tabwright.functions.scalars import any_of
from tabwright.functions.sql_text import quoted, sql_double, sql_nan_to_null
from tabwright.operators.joins import join_group_statistics
from tabwright.operators.quantiles import QUARTILES, summarize
from tabwright.operators.sketches import approx_quartiles

IQR_MULTIPLIER = 1.5
# Maximum number of distinct value combinations to collect when trimming several columns in one pass.
MAX_COMBINATIONS = 100_000


@dataclass(frozen=True)
class Fences:
    """The quartiles and Tukey fences of one column. All are ``None`` if the column has no values."""

    feature: str
    n: int
    q1: float | None
    median: float | None
    q3: float | None
    lower_bound: float | None
    upper_bound: float | None

    def inside(self) -> Column:
        """Return a predicate for values strictly between the fences."""
        return self._compare(">", self.lower_bound) & self._compare(
            "<", self.upper_bound
        )

    def below(self) -> Column:
        """Return a predicate for values strictly below the lower fence."""
        return self._compare("<", self.lower_bound)

    def above(self) -> Column:
        """Return a predicate for values strictly above the upper fence."""
        return self._compare(">", self.upper_bound)

    def constants(self, *names: str) -> list[Column]:
        """Return the feature name and the named statistics as literal columns."""
        literals = [
            expr(f"{sql_double(getattr(self, name))} AS {name}") for name in names
        ]
        return [lit(self.feature).alias("feature"), *literals]

    def _compare(self, operator: str, bound: float | None) -> Column:
        return expr(f"{quoted(self.feature)} {operator} {sql_double(bound)}")


def with_fences(quartiles_df: DataFrame, k: float = IQR_MULTIPLIER) -> DataFrame:
    """Add ``lower_bound`` and ``upper_bound`` to a DataFrame with ``q1`` and ``q3`` columns."""
    margin_sql = f"{sql_double(k)} * (q3 - q1)"
    return quartiles_df.selectExpr(
        "*", f"q1 - {margin_sql} AS lower_bound", f"q3 + {margin_sql} AS upper_bound"
    )


def fit_fences(
    df: DataFrame, columns: Sequence[str], k: float = IQR_MULTIPLIER
) -> list[Fences]:
    """Compute each column's fences from its exact quartiles."""
    return fences_from_summary(summarize(df, columns), columns, k)


def fences_from_summary(
    summary: DataFrame, columns: Sequence[str], k: float = IQR_MULTIPLIER
) -> list[Fences]:
    """Compute the fences from an ungrouped ``summarize`` result."""
    rows = (
        with_fences(summary, k)
        .select(*(field.name for field in fields(Fences)))
        .collect()
    )
    fences_by_feature = {row.feature: Fences(*row) for row in rows}
    return [fences_by_feature[name] for name in columns]


def is_outlier(fences: Sequence[Fences]) -> Column:
    """Return a predicate for rows with any value strictly outside its fences. Never evaluates to null."""
    return coalesce(
        any_of(fence.below() | fence.above() for fence in fences), lit(False)
    )


def remove_outliers(df: DataFrame, fences: Sequence[Fences]) -> DataFrame:
    """Drop rows flagged as outliers. The fences may have been fitted on a different dataset."""
    return df.filter(~is_outlier(fences))


def trim_sequentially(
    df: DataFrame,
    columns: Sequence[str],
    k: float = IQR_MULTIPLIER,
    few_valued: Collection[str] = (),
) -> tuple[DataFrame, list[Fences]]:
    """Trim one column at a time, fitting its fences on the remaining rows. Return the trimmed rows and fences.

    Once only low-cardinality (``few_valued``) columns remain, a single grouped count yields all their fences.
    """
    fitted: list[Fences] = []
    while remaining_columns := columns[len(fitted) :]:
        batch_fences = (
            _fit_fences_from_counts(df, remaining_columns, k)
            if set(remaining_columns) <= set(few_valued)
            else None
        )
        for fences in batch_fences or fit_fences(df, remaining_columns[:1], k):
            fitted.append(fences)
            df = df.filter(fences.inside())
    return df, fitted


def list_outliers(df: DataFrame, fences: Sequence[Fences]) -> DataFrame:
    """Return each outlier row once per flagged column, with that column's median and fences."""
    outlier_structs = [
        when(
            fence.below() | fence.above(),
            struct(*fence.constants("median", "lower_bound", "upper_bound")),
        )
        for fence in fences
    ]
    outliers_df = df.filter(is_outlier(fences)).select(
        "*", inline(array_compact(array(*outlier_structs)))
    )
    return outliers_df.select(
        "feature", *map(quoted, df.columns), "median", "lower_bound", "upper_bound"
    )


def count_outliers(df: DataFrame, fences: Sequence[Fences]) -> DataFrame:
    """Return each column's quartiles and fences, with the outlier counts ``n_below`` and ``n_above``."""
    count_structs = [
        struct(
            count(quoted(fence.feature)).alias("n"),
            *fence.constants("q1", "median", "q3", "lower_bound", "upper_bound"),
            count_if(fence.below()).alias("n_below"),
            count_if(fence.above()).alias("n_above"),
        )
        for fence in fences
    ]
    counts_df = df.agg(array(*count_structs).alias("tallies")).select(inline("tallies"))
    return counts_df.select(
        *(field.name for field in fields(Fences)), "n_below", "n_above"
    )


def count_outliers_by_group(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    k: float = IQR_MULTIPLIER,
    rank_error: float = 0.005,
) -> DataFrame:
    """Fit per-group fences from approximate quartiles and return the exact count of values outside them."""
    stat_cols = ["n", "q1", "q3", "lower_bound", "upper_bound"]
    group_cols = [quoted(name) for name in by]
    values_df = df.selectExpr(*group_cols, f"{quoted(value)} AS _value")
    fences_df = with_fences(
        approx_quartiles(values_df, ["_value"], by, rank_error), k
    ).select(*group_cols, *stat_cols)
    return (
        join_group_statistics(values_df, fences_df, by)
        .groupBy(*group_cols)
        .agg(
            *(F.max(name).alias(name) for name in stat_cols),
            expr(
                "count_if(_value < lower_bound OR _value > upper_bound) AS n_outliers"
            ),
        )
    )


def _fit_fences_from_counts(
    df: DataFrame, columns: Sequence[str], k: float
) -> list[Fences] | None:
    """Fit the fences for a sequential trim from value combination counts, or return ``None`` if there are too many."""
    value_cols = [
        expr(f"{sql_nan_to_null(name)} AS value_{index}")
        for index, name in enumerate(columns)
    ]
    combinations = df.groupBy(*value_cols).count().limit(MAX_COMBINATIONS + 1).toArrow()
    if len(combinations) > MAX_COMBINATIONS:
        return None
    *value_arrays, counts = (column.to_numpy() for column in combinations.columns)
    fitted = []
    for name, values in zip(columns, value_arrays):
        order = values.argsort()[: np.count_nonzero(~np.isnan(values))]
        if not (n := int(counts[order].sum())):
            return fitted + [
                Fences(column, 0, *[None] * 5) for column in columns[len(fitted) :]
            ]
        cumulative_counts, ranks = np.cumsum(counts[order]), np.array(
            list(QUARTILES.values())
        ) * (n - 1)
        lower, upper = (
            values[order[cumulative_counts.searchsorted(round_fn(ranks), "right")]]
            for round_fn in (np.floor, np.ceil)
        )
        q1, median, q3 = (lower + (upper - lower) * (ranks % 1)).tolist()
        fitted.append(
            Fences(name, n, q1, median, q3, q1 - k * (q3 - q1), q3 + k * (q3 - q1))
        )
        counts = counts * (
            (values > fitted[-1].lower_bound) & (values < fitted[-1].upper_bound)
        )
    return fitted
