import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from tabwright.operators import significance
from tests.support import get_physical_plan, rows_of

A = [1, 2, 3, 4, 10]
B = [2, 4, 6, 8, 8, 12]
C = [5, 5, 7, 9]


def make_samples_df(spark, *groups):
    """Build a DataFrame with the first group at level 1, the second at level 0, and two incomplete rows to be skipped."""
    rows = [(1 - i, float(value)) for i, group in enumerate(groups) for value in group]
    return spark.createDataFrame([*rows, (None, 99.0), (1, None)], "g int, v double")


def run(test_fn, spark, *groups):
    (row,) = test_fn(make_samples_df(spark, *groups), "v", ["g"]).collect()
    return row


def test_f_statistic_equals_t_squared_with_large_offset(spark, separate_partitions):
    shifted_groups = [[value + 1e9 for value in group] for group in (A, B)]
    assert run(
        significance.anova_oneway, spark, *shifted_groups
    ).statistic == pytest.approx(1.2521076407**2, rel=1e-6)


@pytest.mark.parametrize(
    ("test", "groups"),
    [
        (significance.anova_oneway, [A]),
        (significance.anova_oneway, [[0.1] * 3, [0.7] * 3]),
        (significance.levene_test, [[0.1, 0.7], [0.3, 1000.1]]),
        (significance.mann_whitney_u, [A]),
        (significance.mann_whitney_u, [[3, 3], [3]]),
    ],
)
def test_p_value_is_null_for_undefined_statistic(spark, test, groups):
    assert run(test, spark, *groups).p_value is None


def test_mann_whitney_u_matches_pairwise_count_across_partitions(
    spark, separate_partitions
):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(
        {"subset": rng.integers(0, 2, 900), "v": rng.normal(size=900).round(1)}
    )
    pdf.loc[::3, "v"] = 0.0
    pdf = pdf.assign(common=rng.random(900) < 0.5, rare=rng.random(900) < 0.05)
    expected = []
    for subset, rows in pdf.groupby("subset"):
        for factor in ("common", "rare"):
            pair_signs = np.sign(
                np.subtract.outer(
                    rows.v[rows[factor]].values, rows.v[~rows[factor]].values
                )
            )
            expected.append(
                (subset, factor, *pair_signs.shape, (pair_signs + 1).sum() / 2)
            )
    result_df = significance.mann_whitney_u(
        spark.createDataFrame(pdf), "v", ["common", "rare"], by=["subset"]
    )
    assert rows_of(result_df.select("subset", "factor", "n1", "n2", "u")) == expected
    assert "SinglePartition" not in get_physical_plan(result_df)


def test_variance_check_selects_ttest_or_mann_whitney(spark):
    subsets = {
        "alike": (A, B),
        "unlike": (range(0, 400, 20), [1, 2, 3] * 7),
        "one sample": (A,),
    }
    dfs = [
        make_samples_df(spark, *groups).withColumn("subset", lit(name))
        for name, groups in subsets.items()
    ]
    result_df = significance.variance_guided_test(
        dfs[0].union(dfs[1]).union(dfs[2]), "v", ["g"], ["subset"]
    )
    assert rows_of(
        result_df.select("subset", "n1", "n2", "test", "statistic", "reject_null")
    ) == [
        ("alike", 5, 6, "ttest", pytest.approx(-1.2521076407), False),
        ("one sample", 5, 0, None, None, False),
        ("unlike", 20, 21, "mann_whitney", 19 * 21, True),
    ]
