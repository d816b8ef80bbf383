import numpy as np
import pytest

from tabwright.operators import outliers
from tests.support import rows_of


def collect_values(df):
    return [row[0] for row in rows_of(df.select("v"))]


@pytest.mark.parametrize(
    ("values", "listed", "after_trimming", "after_removal"),
    [
        ([1, 2, 3, 4, 7, None], [], [1, 2, 3, 4], [1, 2, 3, 4, 7, None]),
        ([5, 5, 5, 5, 9], [9], [], [5, 5, 5, 5]),
        ([None], [], [], [None]),
    ],
    ids=["value on a fence", "equal quartiles", "no values"],
)
def test_trim_list_and_remove_differ_on_edge_cases(
    spark, values, listed, after_trimming, after_removal
):
    df = spark.createDataFrame(zip(values), "v long")
    trimmed_df, fences = outliers.trim_sequentially(df, ["v"])
    assert collect_values(trimmed_df) == after_trimming
    assert collect_values(outliers.list_outliers(df, fences)) == listed
    assert collect_values(outliers.remove_outliers(df, fences)) == after_removal


def test_sequential_trimming_refits_on_remaining_rows(spark):
    rows = [(1, 1), (2, 2), (3, 3), (4, 4), (5, 12), (100, 13)]
    df = spark.createDataFrame(rows, "v long, w long")
    assert collect_values(outliers.trim_sequentially(df, ["v", "w"])[0]) == [1, 2, 3, 4]
    assert collect_values(outliers.trim_sequentially(df, ["w", "v"])[0]) == [
        1,
        2,
        3,
        4,
        5,
    ]


def test_fitted_fences_flag_new_rows_once_per_outlier_column(spark):
    train_df = spark.range(1, 6).selectExpr("id AS v", "id * 10 AS w")
    fences = outliers.fit_fences(train_df, ["v", "w"], k=1)
    test_df = spark.createDataFrame(
        [(-1, 61), (-1, 61), (0, 60), (None, 99)], "v long, w long"
    )
    assert rows_of(outliers.list_outliers(test_df, fences)) == [
        *[("v", -1, 61, 3, 0, 6)] * 2,
        *[("w", -1, 61, 30, 0, 60)] * 2,
        ("w", None, 99, 30, 0, 60),
    ]
    counts_df = outliers.count_outliers(test_df, fences).select(
        "feature", "n", "n_below", "n_above"
    )
    assert rows_of(counts_df) == [("v", 3, 2, 0), ("w", 4, 0, 3)]


def test_group_outlier_counts_are_exact_for_returned_fences(spark, any_size):
    df = spark.range(30_000).selectExpr("id % 7 div 5 AS g", "exp(randn(3)) AS v")
    pdf = df.toPandas()
    group_stats = outliers.count_outliers_by_group(df, "v", ["g"]).collect()
    assert len(group_stats) == 2
    for row in group_stats:
        values = pdf.v[pdf.g == row.g]
        assert row.n == len(values)
        assert [np.mean(values <= row.q1), np.mean(values <= row.q3)] == pytest.approx(
            [0.25, 0.75], abs=0.005
        )
        assert row.upper_bound == row.q3 + 1.5 * (row.q3 - row.q1)
        assert (
            row.n_outliers
            == ((values < row.lower_bound) | (values > row.upper_bound)).sum()
        )


@pytest.mark.parametrize(
    "most",
    [outliers.MAX_COMBINATIONS, 3],
    ids=["counted together", "too many to count"],
)
def test_batched_trimming_matches_per_column_fences(spark, monkeypatch, most):
    monkeypatch.setattr(outliers, "MAX_COMBINATIONS", most)
    df = spark.range(203).selectExpr(
        "nullif(id % 7 * id % 11, 3) AS a",
        "pow(id % 9, 4) / 7 AS b",
        "1 AS c",
        "id AS d",
    )
    trimmed_df, fences = outliers.trim_sequentially(
        df, df.columns, 0.4, few_valued=df.columns
    )
    assert (trimmed_df.count(), fences) == (
        0,
        outliers.trim_sequentially(df, df.columns, 0.4)[1],
    )
