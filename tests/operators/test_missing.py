import math

import pytest

from tabwright.operators import missing
from tabwright.operators.impute import (
    fill_constant,
    fill_nulls,
    fit_fill_values,
    impute,
)
from tests.support import rows_of


def test_fraction_to_count_rounds_half_to_even():
    assert [missing.fraction_to_count(0.5, total) for total in (0, 1, 3, 5, 7)] == [
        0,
        0,
        2,
        2,
        4,
    ]


def test_drop_sparse_drops_columns_once_before_rows(spark):
    rows = [
        (1, "", 1, 1),
        (2, None, 2, None),
        (None, "x", None, None),
        (4, None, 4, None),
        (5, None, None, None),
    ]
    df = spark.createDataFrame(rows, "a int, b string, c int, d int")
    assert rows_of(missing.drop_sparse(df, 0.5, 0.5)) == [
        (1, "", 1),
        (2, None, 2),
        (4, None, 4),
    ]
    dense_columns_df = missing.drop_sparse_columns(df, 0.8)
    assert (dense_columns_df.columns, dense_columns_df.count()) == (["a"], 5)


def test_null_bitmap_gives_same_results_as_unpacked_columns(spark):
    wide_df = spark.range(40).selectExpr(
        "id", *(f"if(id * {i} % 7 < 3, NULL, 1) AS c{i}" for i in range(70))
    )
    bitmap_df = missing.pack_null_bitmap(wide_df, ["id"])
    assert len(bitmap_df.columns) == 3
    completeness = missing.measure_completeness(
        bitmap_df, wide_df.columns, packed=wide_df.columns
    )
    assert completeness == missing.measure_completeness(wide_df)
    dense_df = bitmap_df.filter(
        missing.is_dense_row(wide_df.columns, 0.5, packed=wide_df.columns)
    ).select("id")
    assert rows_of(dense_df) == rows_of(wide_df.dropna(thresh=36).select("id"))


def test_nan_becomes_null(spark):
    df = spark.createDataFrame(
        [(math.nan, math.nan, "NaN"), (1.0, 2.0, "x")], "a float, b double, c string"
    )
    assert rows_of(missing.nan_to_null(df)) == [(1, 2, "x"), (None, None, "NaN")]
    assert missing.nan_to_null(df).dtypes == df.dtypes


def test_fill_constant_casts_to_column_type(spark):
    df = spark.createDataFrame(
        [(None, None, None), (2.0, "Y", 1)], "a double, b string, c int"
    )
    assert rows_of(fill_constant(df, ["a", "b"], 0)) == [
        (0.0, "0", None),
        (2.0, "Y", 1),
    ]
    with pytest.raises(ValueError, match="typo"):
        fill_constant(df, ["typo"], 0)


def test_each_strategy_fills_only_nulls(spark):
    offset = 2**60
    rows = [
        (1.0, 1.0, offset + 3, "b"),
        (2.0, 2.0, offset + 3, "B"),
        (3.0, 3.0, offset + 1, None),
        (10.0, 10.0, offset + 1, None),
    ]
    df = spark.createDataFrame(
        [*rows, (None,) * 4], "a double, b double, c long, d string"
    )
    imputed_df = impute(
        df, {"a": "mean", "b": "median", "c": "most_frequent", "d": "most_frequent"}
    )
    assert set(rows_of(imputed_df)) == {
        *((*row[:3], row[3] or "B") for row in rows),
        (4.0, 2.5, offset + 1, "B"),
    }
    assert imputed_df.dtypes == df.dtypes


def test_grouped_imputation_uses_per_group_statistics(spark, any_size):
    values = [("x", 1.0), ("x", None), (None, 5.0), (None, None), ("empty", None)]
    df = spark.createDataFrame(
        [(g, v, v, v) for g, v in values], "g string, a double, b double, c double"
    )
    imputed_df = impute(
        df, {"a": "mean", "b": "median", "c": "most_frequent"}, by=["g"]
    )
    assert rows_of(imputed_df) == [
        ("empty", None, None, None),
        *[("x", 1, 1, 1)] * 2,
        *[(None, 5, 5, 5)] * 2,
    ]


def test_fitted_fill_values_apply_to_new_data(spark):
    fill_values = fit_fill_values(
        spark.createDataFrame([(1.0,), (3.0,)], "v double"), {"v": "mean"}
    )
    assert rows_of(
        fill_nulls(spark.createDataFrame([(None,), (50.0,)], "v double"), fill_values)
    ) == [(2,), (50,)]


def test_impute_rejects_unknown_strategy(spark):
    with pytest.raises(ValueError, match="strategies"):
        impute(spark.range(1), {"id": "mode"})
