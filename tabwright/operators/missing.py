"""Measure completeness and drop columns and rows that are mostly null."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import expr

from tabwright.functions.sql_text import quoted, sql_sum
from tabwright.operators.columns import select_columns

BITS_PER_WORD = 63


@dataclass(frozen=True)
class Completeness:
    """A table's row count and per-column non-null counts."""

    n_rows: int
    n_values: dict[str, int]

    def dense_columns(self, min_fraction: float) -> list[str]:
        """Return the columns that are non-null in at least ``min_fraction`` of the rows."""
        return [
            name
            for name, count in self.n_values.items()
            if count >= fraction_to_count(min_fraction, self.n_rows)
        ]

    def nulls(self) -> dict[str, int]:
        """Return the null count of each column that contains nulls."""
        return {
            name: self.n_rows - count
            for name, count in self.n_values.items()
            if count < self.n_rows
        }


def pack_null_bitmap(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Select the ``keep`` columns plus a bitmap with one bit per input column, set if the value is non-null.

    This allows sparse columns and rows to be detected after a join or staging step without carrying the other
    columns through it. Pass the original column list as ``packed`` to the functions below.
    """
    words = defaultdict(list)
    for index, name in enumerate(df.columns):
        word, mask = _bitmap_position(index)
        words[word].append(f"nvl2({quoted(name)}, {mask}L, 0L)")
    return df.selectExpr(
        *map(quoted, keep),
        *(f"{sql_sum(bits)} AS {word}" for word, bits in words.items()),
    )


def measure_completeness(
    df: DataFrame, columns: Sequence[str] | None = None, packed: Sequence[str] = ()
) -> Completeness:
    """Count the rows and the non-null values in ``columns`` (all columns by default) in one pass."""
    columns = df.columns if columns is None else columns
    n_rows, *counts = df.selectExpr(
        "count(*)", *(f"sum({_sql_non_null_count([n], packed)})" for n in columns)
    ).first()
    return Completeness(
        n_rows, {name: count or 0 for name, count in zip(columns, counts)}
    )


def observe_nulls(df: DataFrame, observation: Observation) -> DataFrame:
    """Attach a null count metric named after each column, collected by the first action on the result."""
    return df.observe(
        observation,
        *(
            expr(f"count_if({name} IS NULL) AS {name}")
            for name in map(quoted, df.columns)
        ),
    )


def fraction_to_count(fraction: float, total: int) -> int:
    """Convert a fraction of ``total`` to an integer count, rounding half to even."""
    if not 0 <= fraction <= 1:
        raise ValueError("A required share must lie between 0 and 1")
    return round(fraction * total)


def is_dense_row(
    columns: Sequence[str], min_fraction: float, packed: Sequence[str] = ()
) -> Column:
    """Return a predicate for rows that are non-null in at least ``min_fraction`` of the columns."""
    return expr(_sql_non_null_count(columns, packed)) >= fraction_to_count(
        min_fraction, len(columns)
    )


def drop_sparse_columns(df: DataFrame, min_fraction: float) -> DataFrame:
    """Keep the columns that are non-null in at least ``min_fraction`` of the rows. Triggers a Spark job."""
    return select_columns(df, measure_completeness(df).dense_columns(min_fraction))


def drop_sparse(
    df: DataFrame, min_column_fraction: float, min_row_fraction: float
) -> DataFrame:
    """Drop sparse columns, then rows that are sparse in the remaining columns. Triggers a Spark job."""
    dense_df = drop_sparse_columns(df, min_column_fraction)
    return dense_df.filter(is_dense_row(dense_df.columns, min_row_fraction))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. pandas treats NaN as missing, while Spark orders it above every other number."""
    float_columns = [
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    ]
    return df.withColumns(
        {name: expr(f"nanvl({quoted(name)}, NULL)") for name in float_columns}
    )


def _bitmap_position(column_index: int) -> tuple[str, int]:
    word, bit = divmod(column_index, BITS_PER_WORD)
    return f"_filled_{word}", 1 << bit


def _sql_non_null_count(columns: Sequence[str], packed: Sequence[str]) -> str:
    masks = defaultdict(int)
    for word, mask in (
        _bitmap_position(packed.index(name)) for name in columns if name in packed
    ):
        masks[word] |= mask
    unpacked_terms = [
        f"int({quoted(name)} IS NOT NULL)" for name in columns if name not in packed
    ]
    return sql_sum(
        [
            *unpacked_terms,
            *(f"bit_count({word} & {mask}L)" for word, mask in masks.items()),
        ]
    )
