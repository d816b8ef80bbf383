"""Dummy (one-hot) encoding of a string column, using one sorted vocabulary shared by all dataset splits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat, lit, when

from tabwright.functions.sql_text import quoted_col


@dataclass(frozen=True)
class DummyEncoder:
    """Dummy encoder for one column. Nulls and values not in ``categories`` are encoded as all zeros."""

    feature: str
    categories: tuple[str, ...]

    def as_array(self) -> Column:
        """Return an array of 0/1 indicators in category order."""
        return array(*self._flags()).cast("array<int>")

    def as_columns(self) -> dict[str, Column]:
        """Return one 0/1 column per category, named ``<feature>_<category>``, for use with ``withColumns``.

        Spark column names are case-insensitive, so underscores are appended to any name that differs from an
        earlier one only in case.
        """
        columns, used_names = {}, set()
        for category, indicator in zip(self.categories, self._flags()):
            name = f"{self.feature}_{category}"
            while name.lower() in used_names:
                name += "_"
            used_names.add(name.lower())
            columns[name] = indicator
        return columns

    def active_name(self) -> Column:
        """Return ``<feature>_<category>`` for the row's category, or null if all its indicators are 0."""
        value = quoted_col(self.feature)
        return when(
            value.isin(*self.categories), concat(lit(f"{self.feature}_"), value)
        )

    def _flags(self) -> list[Column]:
        value = quoted_col(self.feature)
        return [value.eqNullSafe(category).cast("int") for category in self.categories]


def fit_dummy_encoder(
    df: DataFrame,
    feature: str,
    drop_first: bool = True,
    max_categories: int | None = None,
) -> DummyEncoder:
    """Fit an encoder on a column's distinct non-null values, sorted by code point.

    The first category is dropped by default because the others determine it. Each category widens every row, so
    set ``max_categories`` to raise an error on high-cardinality columns such as identifiers.
    """
    values = (
        df.select(quoted_col(feature).alias("value"))
        .filter("value IS NOT NULL")
        .distinct()
    )
    rows = (
        values.collect() if max_categories is None else values.take(max_categories + 1)
    )
    categories = sorted(row.value for row in rows)
    if max_categories is not None and len(categories) > max_categories:
        raise ValueError(
            f"{feature} has more than {max_categories} categories, too many for dummy columns"
        )
    return DummyEncoder(feature, tuple(categories[1:] if drop_first else categories))
