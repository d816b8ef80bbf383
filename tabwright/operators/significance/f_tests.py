"""F-tests for equality of means and variances across any number of groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide

from tabwright.functions.distributions import f_upper_tail
from tabwright.functions.sql_text import quoted
from tabwright.operators.joins import join_group_statistics
from tabwright.operators.quantiles import MEDIAN, summarize
from tabwright.operators.significance.samples import (
    ALPHA,
    by_level,
    moments,
    with_decision,
    with_every_factor,
)

# Each test's groups are pre-aggregated into at most this many buckets, so no single task receives all of them.
NUM_MERGE_BUCKETS = 1024
# Deviations that differ by less than this fraction of the values' magnitude differ only by floating-point error.
ROUNDING_TOLERANCE = 1e-15


def anova_oneway(
    df: DataFrame,
    value: str,
    factors: Sequence[str],
    by: Sequence[str] = (),
    alpha: float = ALPHA,
) -> DataFrame:
    """Test whether all levels of a factor have the same mean.

    The result has ``n``, ``n_groups``, the F ``statistic``, ``p_value`` and ``reject_null``.
    """
    group_stats = (
        by_level(df, value, factors, by)
        .groupBy(*map(quoted, by), "factor", "level")
        .agg(*moments("_value"))
    )
    return with_decision(f_test(with_every_factor(group_stats, factors, by), by), alpha)


def levene_test(
    df: DataFrame,
    value: str,
    factors: Sequence[str],
    by: Sequence[str] = (),
    alpha: float = ALPHA,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Test whether all levels of a factor have the same variance (Brown and Forsythe, 1974).

    Runs an F-test on each value's absolute deviation from its level's exact median. The result has ``n``,
    ``n_groups``, ``statistic``, ``p_value`` and ``equal_variance``. Pass a precomputed ``summary`` per
    factor and level to avoid the extra scans needed to compute it.
    """
    group_keys = [*by, "factor", "level"]
    long_df = by_level(df, value, factors, by)
    if summary is None:
        summary = summarize(long_df, ["_value"], group_keys, MEDIAN)
    deviation_stats = (
        join_group_statistics(
            long_df,
            summary.selectExpr(*map(quoted, group_keys), "median AS _median"),
            group_keys,
        )
        .withColumn("_distance", expr("abs(_value - _median)"))
        .groupBy(*map(quoted, group_keys))
        .agg(
            *moments("_distance"),
            expr(f"{ROUNDING_TOLERANCE} * max(abs(_value)) AS noise"),
        )
        .withColumn("spread", expr("if(spread > noise, spread, 0)"))
    )
    result = f_test(with_every_factor(deviation_stats, factors, by), by)
    return result.withColumn("equal_variance", col("p_value") >= alpha)


def f_test(group_stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Run a one-way ANOVA per ``factor``, given one row of ``moments`` per group."""
    keys = [*map(quoted, by), "factor"]
    partials = group_stats.selectExpr(
        *keys,
        f"spark_partition_id() % {NUM_MERGE_BUCKETS} AS _pool",
        "n",
        "mean",
        "bigint(n > 0) AS n_groups",
        "if(spread > 0, (n - 1) * std * std, 0) AS within",
        "0D AS between",
    )
    totals = _pool(_pool(partials, [*keys, "_pool"]), keys)
    f_ratio = "(between / (n_groups - 1)) / (within / (n - n_groups))"
    result = totals.selectExpr(
        *keys,
        "n",
        "n_groups",
        f"if(n_groups > 1 AND within > 0, {f_ratio}, NULL) AS statistic",
    )
    return result.withColumn(
        "p_value", f_upper_tail("statistic", "n_groups - 1", "n - n_groups")
    )


def _pool(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial sums of squares, centring on the pooled mean for numerical stability with large values."""
    window = Window.partitionBy(*keys)
    pooled_mean = try_divide(
        F.sum(expr("n * mean")).over(window), F.sum("n").over(window)
    )
    return (
        partials.withColumn("pooled_mean", pooled_mean)
        .groupBy(*keys)
        .agg(
            expr("coalesce(sum(n), 0) AS n"),
            expr("max(pooled_mean) AS mean"),
            expr("coalesce(sum(n_groups), 0) AS n_groups"),
            expr("sum(within) AS within"),
            expr("sum(between + n * pow(mean - pooled_mean, 2)) AS between"),
        )
    )
