"""Row-level expressions for feature engineering."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_, or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, when

from tabwright.functions.sql_text import quoted_col, quoted, sql_sum


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return reduce(or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(and_, conditions, lit(True))


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true if none of the columns is null. Unlike ``dropna``, this supports predicate pushdown."""
    return all_of(quoted_col(column).isNotNull() for column in columns)


def exceeds(column: str, threshold: float) -> Column:
    """Return true if the value is above the threshold, and false otherwise, including for null."""
    return coalesce(quoted_col(column) > threshold, lit(False))


def presence_flag(column: str) -> Column:
    """Return 1 if a count is positive, and 0 otherwise, including for null."""
    return exceeds(column, 0).cast("int")


def recode(column: str, replacements: Mapping[Any, Any]) -> Column:
    """Replace values using a mapping. Unmapped values and nulls are unchanged."""
    value = quoted_col(column)
    recoded = value
    for old, new in replacements.items():
        recoded = when(value == old, lit(new)).otherwise(recoded)
    return recoded


def truncate_to_long(column: str) -> Column:
    """Truncate a floating-point code toward zero, returning null if it overflows a 64-bit integer."""
    value = quoted_col(column)
    # The cast alone would accept 2**63 and clamp it to the maximum long value.
    return when(value < 2.0**63, value.try_cast("long"))


def null_count(columns: Sequence[str]) -> Column:
    """Count the nulls in each row across the given columns."""
    return expr(sql_sum([f"int({quoted(column)} IS NULL)" for column in columns]))
