import numpy as np
import pytest

from tabwright import sizing
from tabwright.operators import frequencies, profile, sketches
from tests.support import rows_of


@pytest.fixture
def table(spark):
    rows = [
        (1, "b", None),
        (2, "b", None),
        (3, "B", None),
        (4, "B", None),
        (None, "", None),
    ]
    return spark.createDataFrame(rows, "`a.b` long, `it's` string, blank string")


def test_null_profiles_treat_empty_string_as_non_null(table):
    assert rows_of(profile.null_profile_columns(table)) == [
        ("a.b", "bigint", 4, 1, 0.2),
        ("blank", "string", 0, 5, 1.0),
        ("it's", "string", 5, 0, 0.0),
    ]
    assert rows_of(profile.null_profile_rows(table, ["a.b"]))[-2:] == [
        (4, 1, 1 / 3),
        (None, 2, 2 / 3),
    ]
    assert rows_of(profile.columns_with_nulls(table)) == [("a.b", 0.2), ("blank", 1.0)]
    assert rows_of(profile.sparse_column_share(table, [0.1, 0.2])) == [
        (0.1, 2, 3, 2 / 3),
        (0.2, 1, 3, 1 / 3),
    ]


def test_shape_overall_and_per_group(table):
    assert rows_of(profile.table_shape(table)) == [(5, 3)]
    assert rows_of(profile.table_shape(table, by=["it's"])) == [
        ("", 1, 2),
        ("B", 2, 2),
        ("b", 2, 2),
    ]


def test_only_numeric_columns_get_statistics(table):
    summary_df = profile.describe_table(table).select(
        "feature", "data_type", "n", "median"
    )
    assert rows_of(summary_df) == [
        ("a.b", "bigint", 4, 2.5),
        ("blank", "string", 0, None),
        ("it's", "string", 5, None),
    ]


def test_frequency_ties_are_broken_lexicographically(table):
    columns = ["it's", "blank"]
    assert rows_of(
        frequencies.ranked_value_counts(table, columns).select("place", "value", "n")
    ) == [
        (1, "B", 2),
        (2, "b", 2),
        (3, "", 1),
    ]
    summary_df = frequencies.describe_categorical(table, columns)
    assert rows_of(summary_df) == [("blank", 0, 0, None, None), ("it's", 5, 3, "B", 2)]


def test_distinct_counts_include_null_and_preserve_bigint_precision(spark):
    df = spark.range(11).selectExpr(
        f"id + {2**60} AS huge",
        "nullif(id, 0) / 2 AS ten_and_null",
        "id % 10 AS ten",
        "id AS zip_code",
    )
    assert dict(rows_of(frequencies.distinct_counts(df))) == {
        "huge": 11,
        "ten_and_null": 11,
        "ten": 10,
        "zip_code": 11,
    }
    assert profile.get_quantitative_columns(df, code_markers=["code"]) == [
        "huge",
        "ten_and_null",
    ]
    assert rows_of(frequencies.distinct_values(df, ["ten_and_null"]))[-1] == (
        "ten_and_null",
        None,
        11,
    )


@pytest.fixture(scope="module")
def large(spark):
    df = spark.range(0, 120_000, numPartitions=16).selectExpr(
        "id AS unique",
        "if(id % 3 = 0, 7, floor(exp(8 + 2 * randn(1)))) AS skewed",
        "if(id % 10 = 0, id % 4, NULL) AS mostly_null",
        "double(NULL) AS blank",
    )
    return df, df.toPandas().astype(float)


@pytest.fixture(params=[3, sizing.TASKS_PER_TEAM])
def any_teams(request, monkeypatch):
    monkeypatch.setattr(sizing, "TASKS_PER_TEAM", request.param)


def test_sketches_handle_empty_input(large):
    empty_df = large[0].filter("unique < 0")
    assert rows_of(sketches.approx_quartiles(empty_df, ["unique"])) == [
        ("unique", 0, None, None, None, None, None)
    ]
    assert rows_of(sketches.approx_distinct_counts(empty_df, ["unique"])) == [
        ("unique", 0, False, 0)
    ]
    assert rows_of(sketches.approx_most_frequent(empty_df, ["unique"])) == [
        ("unique", 0, None, None)
    ]


def test_approx_quartiles_are_within_rank_error_bound(large, any_teams):
    df, pdf = large
    rows_by_feature = {
        row.feature: row for row in sketches.approx_quartiles(df, df.columns).collect()
    }
    assert tuple(rows_by_feature.pop("blank")) == (
        "blank",
        0,
        None,
        None,
        None,
        None,
        None,
    )
    for name, row in rows_by_feature.items():
        values = pdf[name].dropna()
        assert (row.n, row.min, row.max) == (len(values), values.min(), values.max())
        for probability, estimate in (
            (0.25, row.q1),
            (0.5, row.median),
            (0.75, row.q3),
        ):
            assert (
                np.mean(values < estimate) - 0.001
                <= probability
                <= np.mean(values <= estimate) + 0.001
            )


def test_approx_distinct_counts_are_within_five_percent(large, any_teams):
    df, pdf = large
    assert rows_of(sketches.approx_distinct_counts(df, df.columns)) == [
        (
            name,
            values.count(),
            values.hasnans,
            pytest.approx(values.nunique(dropna=False), rel=0.05),
        )
        for name, values in pdf.sort_index(axis=1).items()
    ]


def test_approx_most_frequent_is_within_frequency_error_bound(large, any_teams):
    df, pdf = large
    rows_by_feature = {
        row.feature: row
        for row in sketches.approx_most_frequent(df, df.columns).collect()
    }
    assert tuple(rows_by_feature.pop("blank")) == ("blank", 0, None, None)
    for name, row in rows_by_feature.items():
        counts = pdf[name].value_counts()
        assert row.n == counts.sum()
        assert counts[row.value] >= counts.max() - 0.001 * row.n
        assert 1 <= row.frequency == pytest.approx(counts[row.value], abs=0.001 * row.n)
