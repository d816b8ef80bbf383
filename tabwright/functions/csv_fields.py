"""Strict parsing of numeric CSV fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_replace, trim, when

# Strings that spreadsheets use to represent a missing value.
MISSING_MARKERS = ("", "NA", "N/A", "NaN", "null")

# Possessive quantifiers prevent backtracking, so matching stays linear on long runs of digits.
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_ENCLOSING_QUOTES_PATTERN = r'(?s)\A"(.*)"\z'


def unquote_field(field: Column) -> Column:
    """Trim leading and trailing spaces, then strip one pair of enclosing double quotes."""
    return regexp_replace(trim(field), _ENCLOSING_QUOTES_PATTERN, "$1")


def is_missing(field: Column) -> Column:
    """Return true if an unquoted field is a missing-value marker."""
    return field.isin(*MISSING_MARKERS)


def parse_finite_number(field: Column) -> Column:
    """Parse an unquoted field as a finite ASCII decimal number, returning null if it is invalid.

    A plain cast is too lenient: it also accepts ``inf``, ``1d``, hexadecimal and trailing tabs.
    """
    number = field.try_cast("double")
    return when(field.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)
