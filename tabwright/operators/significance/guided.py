"""Two-sample test selection based on Levene's test for equal variances."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tabwright.functions.sql_text import quoted
from tabwright.operators.reshape import merge_by_key
from tabwright.operators.significance.f_tests import levene_test
from tabwright.operators.significance.ranks import mann_whitney_u
from tabwright.operators.significance.samples import (
    ALPHA,
    as_two_samples,
    with_decision,
)
from tabwright.operators.significance.t_tests import ttest_two_sample


def variance_guided_test(
    df: DataFrame,
    value: str,
    factors: Sequence[str],
    by: Sequence[str] = (),
    alpha: float = ALPHA,
) -> DataFrame:
    """Compare two samples with a t-test if their variances are equal, and a Mann-Whitney U test otherwise.

    The result has ``n1``, ``n2``, ``levene_p``, the selected ``test``, its ``statistic`` and ``p_value``, and
    ``reject_null``.
    """
    keys = [*map(quoted, by), "factor"]
    samples = as_two_samples(df, value, factors, by)
    test_results = [
        levene_test(samples, "_value", factors, by, alpha).selectExpr(
            *keys, "p_value AS levene_p", "equal_variance"
        ),
        ttest_two_sample(samples, "_value", factors, by).selectExpr(
            *keys, "n1", "n2", "t", "p_value AS t_p"
        ),
        mann_whitney_u(samples, "_value", factors, by).selectExpr(
            *keys, "u", "p_value AS u_p"
        ),
    ]
    result = merge_by_key(test_results, [*by, "factor"]).selectExpr(
        *keys,
        "n1",
        "n2",
        "levene_p",
        "CASE equal_variance WHEN true THEN 'ttest' WHEN false THEN 'mann_whitney' END AS test",
        "CASE equal_variance WHEN true THEN t WHEN false THEN u END AS statistic",
        "CASE equal_variance WHEN true THEN t_p WHEN false THEN u_p END AS p_value",
    )
    return with_decision(result, alpha)
