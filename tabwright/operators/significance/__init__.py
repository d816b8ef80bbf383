"""Hypothesis tests of a value column across grouping columns (factors).

A single job tests any number of factors, separately within each ``by`` group if given. Results have one
row per ``by`` group and ``factor``. Null values and null levels are ignored. If a statistic is undefined
because of too few rows or zero variance, it and its p-value are null and the null hypothesis is not rejected.
No multiple-testing correction is applied.
"""

from tabwright.operators.significance.f_tests import anova_oneway, f_test, levene_test
from tabwright.operators.significance.guided import variance_guided_test
from tabwright.operators.significance.ranks import mann_whitney_u

__all__ = [
    "anova_oneway",
    "f_test",
    "levene_test",
    "mann_whitney_u",
    "variance_guided_test",
]
