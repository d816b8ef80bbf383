"""Operators to select, drop and rename columns. They inspect only the schema."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType

from tabwright.functions.sql_text import quoted


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric (continuous) columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string (categorical) columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` if any of the given columns is missing."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"No such columns: {missing}")


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select columns by their literal names, which may contain dots or backticks."""
    return df.selectExpr(*map(quoted, names))


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns. Unknown names raise an error, unlike ``DataFrame.drop``, which silently ignores typos."""
    require_columns(df, names)
    return df.drop(*names)


def dedupe_column_names(df: DataFrame) -> DataFrame:
    """Keep the first column of each name (case-insensitive), e.g. after joining two tables that both have an ``id``."""
    names = df.columns
    lower_names = [name.lower() for name in df.columns]
    indexed_df = df.toDF(*(f"column_{index}" for index in range(len(names))))
    first_indices = map(lower_names.index, dict.fromkeys(lower_names))
    return indexed_df.selectExpr(
        *(f"column_{index} AS {quoted(names[index])}" for index in first_indices)
    )


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Lower-case all column names and replace dots with underscores."""
    names = [name.lower().replace(".", "_") for name in df.columns]
    if len(set(names)) < len(names):
        raise ValueError(
            f"Normalizing {df.columns} would give two columns the same name"
        )
    return df.toDF(*names)
