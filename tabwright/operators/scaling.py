"""Min-max scaling for scalar columns.

MLlib's scaler requires vector columns, rejects nulls and maps a constant column to 0.5. This implementation
preserves nulls and maps a constant column to 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from tabwright.functions.sql_text import quoted_col, sql_nan_to_null


@dataclass(frozen=True)
class ColumnRange:
    """The minimum and maximum of a column. Both are ``None`` if the column had no values."""

    feature: str
    minimum: float | None
    maximum: float | None

    def scaled(self) -> Column:
        """Map the minimum to 0 and the maximum to 1, without clipping. A zero range is treated as 1."""
        if self.minimum is None:
            return lit(None).cast("double")
        return (quoted_col(self.feature) - self.minimum) / (
            (self.maximum - self.minimum) or 1.0
        )


def fit_ranges(df: DataFrame, columns: Sequence[str]) -> list[ColumnRange]:
    """Compute each column's minimum and maximum in a single pass."""
    values = [sql_nan_to_null(name) for name in columns]
    min_max_row = df.selectExpr(
        *(f"array(min({value}), max({value}))" for value in values)
    ).first()
    return [ColumnRange(name, *bounds) for name, bounds in zip(columns, min_max_row)]


def min_max_scale(
    df: DataFrame, ranges: Sequence[ColumnRange], suffix: str = "_scaled"
) -> DataFrame:
    """Add a scaled copy of each column, with ``suffix`` appended to its name. An empty suffix overwrites it."""
    return df.withColumns(
        {col_range.feature + suffix: col_range.scaled() for col_range in ranges}
    )
