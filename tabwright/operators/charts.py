"""Aggregations for histograms, box plots and scatter plots. The results stay small regardless of input size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, expr, lit

from tabwright.functions.scalars import all_not_null
from tabwright.functions.sql_text import quoted, sql_double, sql_nan_to_null
from tabwright.operators.joins import join_group_statistics
from tabwright.operators.outliers import IQR_MULTIPLIER, with_fences
from tabwright.operators.quantiles import summarize
from tabwright.operators.reshape import merge_by_key, feature_name, melt
from tabwright.operators.scaling import fit_ranges
from tabwright.sources.scratch import materialize

# The larger of the Sturges and Freedman-Diaconis bin counts. The latter is capped at 2 * sqrt(n) so that a
# long tail cannot produce millions of bins; when the IQR is zero it is null and ``least`` returns the cap.
_AUTO_BINS_SQL = """if(min = max, 1, ceil(greatest(
    log2(n) + 1, least(2 * sqrt(n), try_divide((max - min) * cbrt(n), 2 * (q3 - q1))))))"""


def histogram(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    bins: int | None = 10,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Count values in equal-width bins, using a separate range for each group and column.

    The result has ``by``, ``feature``, ``bin``, ``bin_start``, ``bin_end`` and ``n``, and includes empty bins.
    The last bin includes the maximum. A zero-width range is padded by 0.5 on each side, with the value in the
    middle bin. ``bins=None`` derives the bin count from the data. Pass a precomputed ``summary`` of the same rows
    to avoid extra scans.
    """
    keys = [*map(quoted, by), "feature_no"]
    values = melt(df, columns, by).filter("value IS NOT NULL AND NOT isnan(value)")
    if summary is None and bins is None:
        summary = summarize(df, columns, by)
    if summary is None:
        ranges = values.groupBy(*keys).agg(
            F.min("value").alias("min"), F.max("value").alias("max")
        )
    else:
        feature_index = array_position(lit(list(columns)), col("feature")) - 1
        ranges = summary.withColumn("feature_no", feature_index.cast("int"))
    bin_specs = materialize(
        ranges.filter("feature_no >= 0 AND min IS NOT NULL").selectExpr(
            *keys,
            "if(min = max, min - 0.5, min) AS lo",
            "if(min = max, max + 0.5, max) AS hi",
            f"int({bins or _AUTO_BINS_SQL}) AS bins",
            "min = max AS constant",
        )
    )
    bin_counts = (
        join_group_statistics(values, bin_specs, [*by, "feature_no"])
        .groupBy(
            *keys,
            expr(
                f"if(constant, int(bins / 2), {_sql_bin_index('value', 'lo', 'hi', 'bins')}) AS bin"
            ),
        )
        .agg(count("*").alias("n"))
    )
    all_bins = bin_specs.selectExpr(
        "*", "explode(sequence(0, bins - 1)) AS bin"
    ).selectExpr(
        *keys,
        "bin",
        "0L AS n",
        "lo + bin * (hi - lo) / bins AS bin_start",
        "lo + (bin + 1) * (hi - lo) / bins AS bin_end",
    )
    merged = merge_by_key([bin_counts, all_bins], [*by, "feature_no", "bin"])
    return merged.select(
        *map(quoted, by), feature_name(columns), "bin", "bin_start", "bin_end", "n"
    )


def box_stats(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    k: float = IQR_MULTIPLIER,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Compute the quartiles, whiskers and outlier count for each group with non-null values.

    Each whisker extends to the most extreme value within its Tukey fence, but never ends inside the box. Pass a
    precomputed ``summary`` of the same rows to avoid extra scans.
    """
    group_cols = [quoted(name) for name in by]
    values = df.selectExpr(*group_cols, f"{sql_nan_to_null(value)} AS _value").filter(
        "_value IS NOT NULL"
    )
    if summary is None:
        summary = summarize(values, ["_value"], by)
    group_stats = with_fences(summary.select(*group_cols, "q1", "median", "q3"), k)
    return (
        join_group_statistics(values, group_stats, by)
        .groupBy(*group_cols)
        .agg(
            expr("count(*) AS n"),
            *(F.max(name).alias(name) for name in ("q1", "median", "q3")),
            expr(
                "min(if(_value >= lower_bound, least(_value, q1), q1)) AS whisker_low"
            ),
            expr(
                "max(if(_value <= upper_bound, greatest(_value, q3), q3)) AS whisker_high"
            ),
            expr(
                "count_if(_value < lower_bound OR _value > upper_bound) AS n_outliers"
            ),
        )
    )


def density_grid(
    df: DataFrame, x: str, y: str, by: Sequence[str] = (), cells: int = 50
) -> DataFrame:
    """Count points per cell and group on a shared ``cells`` by ``cells`` grid. Empty cells are omitted."""
    points = df.filter(all_not_null([x, y]))
    bin_exprs = [
        expr(
            _sql_bin_index(
                quoted(axis.feature),
                sql_double(axis.minimum),
                sql_double(axis.maximum),
                str(cells),
            )
        )
        for axis in fit_ranges(points, [x, y])
    ]
    per_cell = points.groupBy(
        bin_exprs[0].alias("x_bin"), bin_exprs[1].alias("y_bin"), *map(quoted, by)
    )
    return per_cell.agg(count("*").alias("n"))


def _sql_bin_index(value: str, lo: str, hi: str, bins: str) -> str:
    return f"int(least(floor(coalesce(try_divide({bins} * ({value} - {lo}), {hi} - {lo}), 0)), {bins} - 1))"
