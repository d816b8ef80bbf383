import pytest

from tabwright.operators.encoding import fit_dummy_encoder
from tabwright.operators.scaling import fit_ranges, min_max_scale
from tabwright.sources.scratch import stage
from tests.support import rows_of


def test_min_max_scale_applies_training_ranges_to_each_row(spark):
    schema = "wide long, constant double, blank double"
    train_df = spark.createDataFrame([(10, 5.0, None), (20, 5.0, None)], schema)
    full_df = train_df.union(
        spark.createDataFrame([(25, 7.0, 1.0), (None, None, None)], schema)
    )
    ranges = fit_ranges(train_df, train_df.columns)
    expected = [(0, 0, None), (1, 0, None), (1.5, 2, None), (None, None, None)]
    assert rows_of(min_max_scale(full_df, ranges, suffix="")) == expected
    assert min_max_scale(train_df, ranges[:1]).columns == [
        *train_df.columns,
        "wide_scaled",
    ]


def test_dummy_encoder_drops_first_category_and_ignores_unseen_values(spark):
    encoder = fit_dummy_encoder(
        spark.createDataFrame(zip(["M", "F", None]), "g string"), "g"
    )
    test_df = spark.createDataFrame(zip(["F", "M", "unseen", None]), "g string")
    encoded = test_df.withColumns(encoder.as_columns())
    assert encoded.columns == ["g", "g_M"]
    assert rows_of(encoded.select("*", encoder.as_array(), encoder.active_name())) == [
        ("F", 0, [0], None),
        ("M", 1, [1], "g_M"),
        ("unseen", 0, [0], None),
        (None, 0, [0], None),
    ]


def test_categories_match_exactly_and_produce_writable_columns(spark):
    categories = ("", " f", "F", "f", "f.`'", "\uff21", "\U0001f600")
    df = spark.createDataFrame(zip(categories), "g string")
    encoder = fit_dummy_encoder(df, "g", drop_first=False)
    assert encoder.categories == categories
    staged_rows = rows_of(stage(df.withColumns(encoder.as_columns())))
    assert [row[1:].index(1) for row in staged_rows] == list(range(len(categories)))


def test_single_category_produces_no_dummies(spark):
    df = spark.sql("SELECT 'only' AS g")
    encoder = fit_dummy_encoder(df, "g")
    assert tuple(df.select(encoder.as_array(), encoder.active_name()).first()) == (
        [],
        None,
    )


def test_rejects_column_exceeding_max_categories(spark):
    with pytest.raises(ValueError, match="too many"):
        fit_dummy_encoder(
            spark.range(6).selectExpr("string(id) AS g"), "g", max_categories=5
        )


def test_categories_are_not_limited_by_default(spark):
    assert (
        len(
            fit_dummy_encoder(
                spark.range(20_000).selectExpr("string(id) AS g"), "g"
            ).categories
        )
        == 19_999
    )
