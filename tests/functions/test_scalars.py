import math

from tabwright.functions.scalars import (
    all_not_null,
    exceeds,
    null_count,
    presence_flag,
    recode,
    truncate_to_long,
)
from tabwright.functions.sql_text import quoted, sql_double, sql_string


def evaluate(spark, values, expression):
    return [
        row[0]
        for row in spark.createDataFrame(zip(values), "`a.b` double")
        .select(expression)
        .collect()
    ]


def test_thresholds_are_strict_and_false_for_null(spark):
    assert evaluate(spark, [3.0, 3.5, None], exceeds("a.b", 3)) == [False, True, False]
    assert evaluate(spark, [-1.0, 0.0, 0.5, None], presence_flag("a.b")) == [0, 0, 1, 0]
    assert evaluate(spark, [0.0, None], all_not_null(["a.b"])) == [True, False]


def test_recode_maps_once_and_preserves_unmapped_values(spark):
    assert evaluate(spark, [1.0, 2.0, 2.5, 3.0, None], recode("a.b", {3: 2, 2: 1})) == [
        1,
        1,
        2.5,
        2,
        None,
    ]


def test_truncate_to_long_rounds_toward_zero_and_returns_null_on_overflow(spark):
    cases = {
        12.9: 12,
        -12.9: -12,
        2.0**62: 2**62,
        -(2.0**63): -(2**63),
        2.0**63: None,
        -1e19: None,
        None: None,
    }
    assert evaluate(spark, cases, truncate_to_long("a.b")) == list(cases.values())


def test_null_count_handles_very_wide_tables(spark):
    wide_df = spark.range(1).selectExpr(
        *(f"if({i} % 3 = 0, NULL, id) AS c{i}" for i in range(900))
    )
    assert tuple(
        wide_df.select(null_count(wide_df.columns), null_count([])).first()
    ) == (300, 0)


def test_sql_literals_and_identifiers_round_trip(spark):
    numbers = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, math.inf, None]
    text = "it's a \\ `name`"
    row = (
        spark.range(1)
        .selectExpr(*map(sql_double, numbers), f"{sql_string(text)} AS {quoted(text)}")
        .first()
    )
    assert list(row) == [*numbers, text]
    assert row[text] == text
