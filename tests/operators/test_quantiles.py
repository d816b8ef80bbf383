import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabwright.operators import quantiles
from tabwright.operators.quantiles import summarize
from tests.support import assert_same_rows, rows_of

PROBABILITIES = {"p0": 0.0, "p10": 0.1, "p50": 0.5, "p99": 0.99, "p100": 1.0}


def summarize_values(spark, values, **options):
    return summarize(
        spark.createDataFrame(zip(values), "v double"), ["v"], **options
    ).first()


def test_quartiles_are_interpolated_and_skip_missing_values(spark):
    row = summarize_values(spark, [10.0, 1.0, None, 3.0, math.nan, 2.0])
    assert (row.n_rows, row.n, row.min, row.q1, row.median, row.q3, row.max) == (
        6,
        4,
        1,
        1.75,
        2.5,
        4.75,
        10,
    )


def test_stddev_is_null_for_single_value_and_zero_for_constant_column(spark):
    single = summarize_values(spark, [0.1])
    constant = summarize_values(spark, [0.1] * 7)
    assert (single.std, single.q1, single.q3) == (None, 0.1, 0.1)
    assert (constant.std, constant.median) == (0.0, 0.1)


@pytest.mark.parametrize("values", [[], [None, None]])
def test_empty_or_all_null_column_returns_summary_row(spark, values):
    assert tuple(summarize_values(spark, values)) == ("v", len(values), 0, *[None] * 7)


def test_oversized_buckets_are_refined_to_exact_quantiles(spark, monkeypatch, any_size):
    monkeypatch.setattr(quantiles, "MAX_SORTED_VALUES", 10)
    monkeypatch.setattr(quantiles, "PIECES_PER_RANGE", 16)
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {
            "size": rng.choice(["hot"] * 8 + ["rare", "other"], 2000),
            "narrow": 1e6 + rng.random(2000),
            "tails": rng.standard_cauchy(2000),
            "value": rng.integers(-2, 3, 2000).astype(float),
        }
    )
    columns = ["narrow", "tails", "value"]
    expected = [
        (
            group,
            name,
            len(v),
            len(v),
            v.mean(),
            v.std(),
            v.min(),
            v.max(),
            *v.quantile([*PROBABILITIES.values()]),
        )
        for group, rows in pdf.groupby("size")
        for name, v in rows[columns].items()
    ]
    actual = rows_of(
        summarize(spark.createDataFrame(pdf), columns, ["size"], PROBABILITIES)
    )
    assert_same_rows(actual, expected)
    np.testing.assert_allclose(
        [row[8:] for row in actual], [row[8:] for row in sorted(expected)], rtol=1e-13
    )


def test_distinguishes_adjacent_doubles_and_infinities(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "MAX_SORTED_VALUES", 1)
    next_up = math.nextafter(1.0, 2.0)
    row = summarize_values(
        spark, [-math.inf, 1.0, 1.0, 1.0, next_up, next_up, next_up, next_up, math.inf]
    )
    assert (row.q1, row.median, row.q3) == (1.0, next_up, next_up)


def test_null_key_forms_its_own_group(spark):
    df = spark.createDataFrame(
        [(None, 1.0), (None, 1.001), (None, 1.002), (1, None)], "g int, v double"
    )
    assert rows_of(summarize(df, ["v"], ["g"]).select("g", "n", "median")) == [
        (1, 0, None),
        (None, 3, 1.001),
    ]


@given(
    st.lists(
        st.floats(-1e100, 1e100) | st.sampled_from([0.0, -0.0, 1.0, 1.001]),
        min_size=1,
        max_size=40,
    )
)
def test_quartiles_match_numpy(spark, values):
    row = summarize_values(spark, values)
    expected = np.quantile(values, [0.25, 0.5, 0.75])
    assert [row.q1, row.median, row.q3] == pytest.approx(
        expected, abs=1e-14 * max(map(abs, values)) + 1e-300
    )


def test_rejects_out_of_range_probabilities(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        summarize_values(spark, [1.0], quantiles={"p50": 50})
