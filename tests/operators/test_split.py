from collections import Counter

import pytest

from tabwright.operators import split as splitting
from tabwright.operators.split import SPLIT_NAMES, three_way_split
from tests.support import get_physical_plan, rows_of


def get_split_sizes(split):
    counts = Counter(row.split for row in split.rows.collect())
    assert {name: counts[name] for name in SPLIT_NAMES} == split.sizes
    return tuple(split.sizes.values())


@pytest.mark.parametrize(
    ("n", "sizes"),
    [
        (0, (0, 0, 0)),
        (1, (0, 0, 1)),
        (11, (5, 3, 3)),
        (150, (84, 36, 30)),
        (200, (112, 48, 40)),
    ],
)
def test_splits_have_exact_sizes(spark, n, sizes):
    assert get_split_sizes(three_way_split(spark.range(n), ["id"])) == sizes


def test_split_fractions_are_configurable_and_use_decimal_arithmetic(spark):
    assert get_split_sizes(three_way_split(spark.range(100), ["id"], 0.07, 0)) == (
        93,
        0,
        7,
    )
    assert get_split_sizes(three_way_split(spark.range(100), ["id"], 0, 1)) == (
        0,
        100,
        0,
    )
    with pytest.raises(ValueError, match="between 0 and 1"):
        three_way_split(spark.range(100), ["id"], 20)


def test_split_assignment_depends_only_on_rows_and_seed(spark, monkeypatch):
    baseline = three_way_split(spark.range(3000), ["id"])
    assert "Exchange" not in get_physical_plan(baseline.rows)
    assert rows_of(three_way_split(spark.range(3000), ["id"], seed=1).rows) != rows_of(
        baseline.rows
    )
    monkeypatch.setattr(splitting, "BITS_PER_PASS", 3)
    monkeypatch.setattr(splitting, "MAX_LISTED_DRAWS", 4)
    assert rows_of(
        three_way_split(spark.range(2999, -1, -1, 5), ["id"]).rows
    ) == rows_of(baseline.rows)


def test_split_assignment_is_uniform_across_keys(spark):
    _, _, test_df = three_way_split(spark.range(20_000), ["id"]).sets()
    ids = [row.id for row in test_df.collect()]
    for bucket_counts in (
        Counter(i // 2000 for i in ids),
        Counter(i % 10 for i in ids),
    ):
        assert all(320 < count < 480 for count in bucket_counts.values())


def test_duplicate_rows_are_assigned_independently_without_key(spark):
    rows = [(1, None)] * 60 + [(None, 1)] * 39 + [(None, None)]
    split = three_way_split(spark.createDataFrame(rows, "a int, b int"), key=None)
    assert get_split_sizes(split) == (56, 24, 20)
    assert Counter(rows_of(split.rows.drop("split"))) == Counter(rows)


def test_rejects_non_unique_key(spark):
    with pytest.raises(ValueError, match="not unique"):
        three_way_split(spark.range(50).selectExpr("1 AS id"), ["id"])


def test_features_and_target_share_split_assignment(spark):
    split = three_way_split(
        spark.range(20).selectExpr("id", "id * 2 AS x", "id * 3 AS y"), ["id"]
    )
    features_df, target_df = split.features_and_target(["id"], "y")
    assert (features_df.columns, target_df.columns) == (
        ["id", "x", "split"],
        ["id", "y", "split"],
    )
    assert rows_of(features_df.drop("x")) == rows_of(target_df.drop("y"))
