import pytest

from tabwright.operators import columns
from tabwright.operators.reshape import merge_by_key, stack_factors, union_all
from tests.support import rows_of


def test_selects_columns_by_type(spark):
    df = spark.sql(
        "SELECT 1 AS a, 1.5 AS b, 'x' AS c, true AS d, DATE '2017-01-01' AS e, array(1) AS f"
    )
    assert (columns.numeric_columns(df), columns.text_columns(df)) == (
        ["a", "b"],
        ["c"],
    )


def test_dropping_unknown_column_raises(spark):
    df = spark.sql("SELECT 1 AS `a.b`, 2 AS c")
    assert columns.drop_columns(df, ["a.b"]).columns == ["c"]
    assert columns.select_columns(df, ["a.b"]).columns == ["a.b"]
    with pytest.raises(ValueError, match="typo"):
        columns.drop_columns(df, ["c", "typo"])


def test_dedupe_column_names_keeps_first_occurrence(spark):
    deduped = columns.dedupe_column_names(spark.sql("SELECT 1 AS id, 2 AS x, 3 AS id"))
    assert deduped.first().asDict() == {"id": 1, "x": 2}


def test_normalizes_column_names_and_rejects_collisions(spark):
    df = spark.sql("SELECT 1 AS `Sepal.Length.CM`, 2 AS Species")
    assert columns.normalize_column_names(df).columns == ["sepal_length_cm", "species"]
    with pytest.raises(ValueError, match="same name"):
        columns.normalize_column_names(spark.sql("SELECT 1 AS `a.b`, 2 AS A_B"))


def test_union_all_aligns_by_name_and_keeps_duplicates(spark):
    first = spark.sql("SELECT 1 AS a, 2 AS b")
    second = spark.sql("SELECT 3 AS c, 4 AS a")
    assert rows_of(union_all([first, first, second])) == [
        (1, 2, None),
        (1, 2, None),
        (4, None, 3),
    ]


def test_merge_by_key_matches_null_keys(spark):
    left = spark.sql("VALUES (NULL, 1), (1, 2) t(k, a)")
    right = spark.sql("VALUES (NULL, 3), (2, 4) t(k, b)")
    assert rows_of(merge_by_key([left, right], ["k"])) == [
        (1, 2, None),
        (2, None, 4),
        (None, 1, 3),
    ]


def test_stack_factors_casts_mixed_types_to_string(spark):
    df = spark.sql("SELECT 9 AS v, 1 AS a, 2 AS b, 'x' AS c")
    assert rows_of(stack_factors(df, ["a", "b"], ["v"])) == [(9, "a", 1), (9, "b", 2)]
    assert rows_of(stack_factors(df, ["a", "c"], ["v"])) == [
        (9, "a", "1"),
        (9, "c", "x"),
    ]


def test_dedupe_column_names_is_case_insensitive(spark):
    assert columns.dedupe_column_names(
        spark.sql("SELECT 1 AS Id, 2 AS ID, 3 AS id")
    ).first().asDict() == {"Id": 1}
