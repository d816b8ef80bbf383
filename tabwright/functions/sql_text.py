"""Helpers for formatting identifiers and literals as SQL strings.

Every ``Column`` method call is a round trip to the JVM. Expressions that repeat for each column of a wide table
are therefore built as SQL strings, which need only one round trip.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col


def quoted(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Return the column with exactly this name."""
    return col(quoted(name))


def sql_nan_to_null(name: str) -> str:
    """Build SQL that casts a column to double and replaces NaN with null."""
    return f"nanvl(double({quoted(name)}), NULL)"


def sql_string(text: str) -> str:
    """Format text as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_double(number: float | None) -> str:
    """Format a number as a SQL double literal without losing precision."""
    return "double(NULL)" if number is None else f"double('{float(number)!r}')"


def sql_array(expressions: Iterable[str]) -> str:
    """Combine SQL expressions into an array expression."""
    return f"array({', '.join(expressions)})"


def sql_sum(terms: Sequence[str]) -> str:
    """Sum SQL expressions as a balanced tree, since a chain of a thousand additions overflows the analyzer's stack."""
    if len(terms) < 2:
        return terms[0] if terms else "0"
    middle = len(terms) // 2
    return f"({sql_sum(terms[:middle])} + {sql_sum(terms[middle:])})"
