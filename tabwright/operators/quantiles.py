"""Exact quantiles for any number of columns and groups, regardless of group size.

Spark's ``percentile`` collects all distinct values of a group in one task, and ``percentile_approx``
is inexact and does not interpolate. This module uses histogram-based selection instead:

1. The first pass builds a histogram with narrow log-scale buckets. The cumulative counts identify the
   bucket containing each quantile. The same pass computes the count, mean, standard deviation, min and max.
2. While a target bucket is too large, another pass splits it into equal-width sub-buckets and counts again.
3. A final pass sorts the few values remaining in each target bucket.

A bucket of identical values resolves its quantile immediately, so count and code columns need only the first
pass, and later passes read only unresolved columns. Only counts and the values from step 3 are shuffled, unless
there are too many groups to broadcast their buckets; then each later pass shuffles the unresolved columns' values.

State is held in a DataFrame of *searches*, one row per group, column and probability. Each has bucket bounds
``lo`` and ``hi``, the bucket ``size``, the target ``position`` within it and, once resolved, the ``answer``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tabwright.functions.sql_text import quoted, sql_array, sql_double, sql_nan_to_null
from tabwright.operators.joins import lookup_join
from tabwright.operators.reshape import feature_name, build_feature_index, union_all
from tabwright.sources.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
MEDIAN = {"median": 0.5}

# First-pass buckets are 1/32 wide on the natural log scale, so all doubles fit in fewer than 100,000 buckets.
BUCKETS_PER_LOG_UNIT = 32
PIECES_PER_RANGE = 2048
# Maximum number of values per bucket to sort in memory.
MAX_SORTED_VALUES = 50_000

_SUMMARY_STAT_COLUMNS = ("n_rows", "n", "mean", "std", "min", "max")
_CONTAINS_POSITION = "position >= below AND position < below + size"


def summarize(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute summary statistics per group and numeric column, including those with no values.

    The result has ``by``, ``feature``, ``n_rows``, the non-null count ``n``, ``mean``, the sample standard
    deviation ``std``, ``min``, ``max`` and one column per entry in ``quantiles``. The quantile at ``p`` is
    linearly interpolated at position ``p * (n - 1)`` of the sorted values. NaN is treated as null, and null
    is a valid group key. The input is scanned several times, so stage it if it is expensive to compute.
    """
    if not quantiles or not all(
        0 <= probability <= 1 for probability in quantiles.values()
    ):
        raise ValueError("Give at least one probability, each between 0 and 1")
    values = _LongFormInput(df, columns, by)
    searches = first_pass = materialize(
        _init_quantile_searches(values, list(quantiles.values()))
    )
    needs_refinement = f"answer IS NULL AND size > {MAX_SORTED_VALUES}"
    while (bucket_values := values.inside(searches, needs_refinement)) is not None:
        unchanged = searches.filter(f"NOT ({needs_refinement})").drop(
            *_SUMMARY_STAT_COLUMNS
        )
        searches = materialize(
            unchanged.unionByName(_refine_buckets(bucket_values, values.keys))
        )

    dfs = [searches.selectExpr("*", "double(NULL) AS value")]
    if searches is not first_pass:
        dfs.append(first_pass.select(*values.keys, *_SUMMARY_STAT_COLUMNS))
    if (bucket_values := values.inside(searches, "answer IS NULL")) is not None:
        dfs.append(bucket_values.select(*values.keys, "search_no", "value"))
    if not by:
        n_rows = max(
            (row.n_rows for row in first_pass.select("n_rows").collect()), default=0
        )
        dfs.append(
            build_feature_index(df.sparkSession, columns).selectExpr(
                "*", f"{n_rows}L AS n_rows", "0L AS n"
            )
        )
    summary = _finalize_quantiles(union_all(dfs), values.keys, len(quantiles))
    group_cols = [col(key).alias(name) for key, name in zip(values.keys, by)]
    quantile_cols = [
        col(f"answer_{search_no}").alias(name)
        for search_no, name in enumerate(quantiles)
    ]
    return summary.select(
        *group_cols, feature_name(columns), *_SUMMARY_STAT_COLUMNS, *quantile_cols
    )


class _LongFormInput:
    """The input unpivoted to long format, with internal column names that cannot collide with the caller's."""

    def __init__(
        self, df: DataFrame, columns: Sequence[str], by: Sequence[str]
    ) -> None:
        self._df = df
        self._groups = [f"{quoted(name)} AS group_{i}" for i, name in enumerate(by)]
        self._values = [sql_nan_to_null(name) for name in columns]
        self.keys = [*(f"group_{i}" for i in range(len(by))), "feature_no"]

    def of(self, feature_indices: Sequence[int] | None = None) -> DataFrame:
        """Unpivot the columns at the given indices (all by default) into key columns and ``value``."""
        indices = (
            range(len(self._values)) if feature_indices is None else feature_indices
        )
        values_sql = (
            f"CAST({sql_array(self._values[i] for i in indices)} AS array<double>)"
        )
        # The coalesce default is never used. It marks the index as non-nullable, which speeds up joins on it.
        feature_no = f"coalesce(CAST({sql_array(map(str, indices))} AS array<int>)[place], -1) AS feature_no"
        exploded = self._df.selectExpr(
            *self._groups, f"posexplode({values_sql}) AS (place, value)"
        )
        return exploded.selectExpr(*self.keys[:-1], feature_no, "value")

    def inside(self, searches: DataFrame, condition: str) -> DataFrame | None:
        """Join each search matching ``condition`` to the values in its bucket. Return ``None`` if none match."""
        matching = searches.filter(condition).drop(*_SUMMARY_STAT_COLUMNS)
        index_df = matching.select("feature_no")
        indices = {
            row.feature_no
            for row in (
                index_df if searches.isLocal() else index_df.distinct()
            ).collect()
        }
        if not indices:
            return None
        candidates = lookup_join(
            self.of(sorted(indices)), matching, self.keys, match_nulls=True
        )
        return candidates.filter("value >= lo AND value <= hi")


def _init_quantile_searches(
    values: _LongFormInput, probabilities: Sequence[float]
) -> DataFrame:
    buckets = _with_summary_stats(
        _with_bucket_offsets(_aggregate_log_buckets(values), values.keys), values.keys
    )
    positions = sql_array(
        f"{sql_double(probability)} * (n - 1)" for probability in probabilities
    )
    searches = buckets.selectExpr(
        "*", f"posexplode({positions}) AS (search_no, position)"
    )
    return _advance_searches(
        searches.filter(f"n = 0 OR {_CONTAINS_POSITION}"),
        [*values.keys, *_SUMMARY_STAT_COLUMNS],
    )


def _aggregate_log_buckets(values: _LongFormInput) -> DataFrame:
    # The offset keeps positive and negative buckets disjoint. Zero has no logarithm, so it shares the null bucket.
    log_bucket = expr(
        f"signum(value) * (rint(ln(abs(value)) * {BUCKETS_PER_LOG_UNIT}) + 1e6) AS log_range"
    )
    # Without grouping columns, keeping the nulls of just one column is enough to get the row count.
    row_filter = (
        "true" if len(values.keys) > 1 else "value IS NOT NULL OR feature_no = 0"
    )
    return (
        values.of()
        .filter(row_filter)
        .groupBy(*values.keys, log_bucket)
        .agg(
            expr("count(*) AS range_rows"),
            expr("count(value) AS size"),
            expr("min(value) AS lo"),
            expr("max(value) AS hi"),
            expr("sum(value) AS total"),
            expr("var_pop(value) AS variance"),
        )
    )


def _with_summary_stats(buckets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each key's overall counts, mean, standard deviation, min and max to all of its buckets."""
    window = f"OVER (PARTITION BY {', '.join(keys)})"
    with_stats = buckets.selectExpr(
        "*",
        f"sum(range_rows) {window} AS n_rows",
        f"sum(size) {window} AS n",
        f"try_divide(sum(total) {window}, sum(size) {window}) AS mean",
        f"min(lo) {window} AS min",
        f"max(hi) {window} AS max",
    )
    sum_of_squares = (
        f"sum(size * (variance + pow(try_divide(total, size) - mean, 2))) {window}"
    )
    return with_stats.selectExpr(
        "*", f"sqrt(try_divide(if(min = max, 0, {sum_of_squares}), n - 1)) AS std"
    )


def _refine_buckets(bucket_values: DataFrame, keys: Sequence[str]) -> DataFrame:
    sub_bucket_id = expr(
        f"floor((value - lo) / (hi - lo) * {PIECES_PER_RANGE}) AS piece"
    )
    sub_buckets = bucket_values.groupBy(
        *keys, "search_no", "position", sub_bucket_id
    ).agg(expr("count(*) AS size"), expr("min(value) AS lo"), expr("max(value) AS hi"))
    return _advance_searches(
        _with_bucket_offsets(sub_buckets, [*keys, "search_no"]).filter(
            _CONTAINS_POSITION
        ),
        keys,
    )


def _with_bucket_offsets(buckets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the number of values in preceding buckets (``below``) and the next bucket's minimum (``following``)."""
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY lo)"
    return buckets.selectExpr(
        "*", f"sum(size) {window} - size AS below", f"lead(lo) {window} AS following"
    )


def _advance_searches(buckets: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Narrow each search to the bucket containing its position, resolving it if the bucket bounds suffice."""
    offset_from_last = "position - (below + size - 1)"
    quantile_sql = f"""CASE WHEN {offset_from_last} >= 0 THEN {_interpolate_sql("hi", "following", offset_from_last)}
                      WHEN lo = hi THEN lo END"""
    return buckets.selectExpr(
        *keep,
        "search_no",
        "position - below AS position",
        "lo",
        "hi",
        "size",
        f"{quantile_sql} AS answer",
    )


def _finalize_quantiles(
    df: DataFrame, keys: Sequence[str], n_searches: int
) -> DataFrame:
    """Aggregate to one row per key, interpolating unresolved quantiles from their bucket's sorted values."""
    agg_exprs = [f"max({name}) AS {name}" for name in _SUMMARY_STAT_COLUMNS]
    quantile_exprs = []
    for i in range(n_searches):
        search_filter = f"FILTER (WHERE search_no = {i})"
        agg_exprs.append(f"max(answer) {search_filter} AS known_{i}")
        agg_exprs.append(f"max(position) {search_filter} AS position_{i}")
        agg_exprs.append(
            f"sort_array(collect_list(value) {search_filter}) AS values_{i}"
        )
        lower, upper = (
            f"get(values_{i}, int(position_{i}) + {offset})" for offset in (0, 1)
        )
        quantile_exprs.append(
            f"coalesce(known_{i}, {_interpolate_sql(lower, upper, f'position_{i} % 1')}) AS answer_{i}"
        )
    return (
        df.groupBy(*keys)
        .agg(*map(expr, agg_exprs))
        .selectExpr(*keys, *_SUMMARY_STAT_COLUMNS, *quantile_exprs)
    )


def _interpolate_sql(lower: str, upper: str, fraction: str) -> str:
    return f"if({fraction} = 0, {lower}, {lower} + ({upper} - {lower}) * ({fraction}))"
