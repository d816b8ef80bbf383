"""SQL fragments shared by the ``sql`` modules, which define each job's expected result in DuckDB SQL.

Jobs never run this SQL. It is a simple reference implementation that the tests compare against.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from tabwright.sources.catalog import SCHEMAS

QUARTILE_AGGREGATES = "quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3"
SUMMARY_AGGREGATES = f"avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, {QUARTILE_AGGREGATES}, max(v) AS max"
IQR_BOUNDS = "q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound"
REJECT_NULL_EXPR = "coalesce(p_value < 0.05, false) AS reject_null"


def get_column_types(table: str) -> dict[str, str]:
    """Map a source table's columns to their types."""
    return dict(field.split() for field in SCHEMAS[table].split(","))


def repeat_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Format the template once per name, substituting it for ``{0}``, and join the results."""
    return separator.join(template.format(name) for name in names)


def unpivot_sql(table: str, columns: Iterable[str], as_type: str = "DOUBLE") -> str:
    """Build a subquery that unpivots columns into ``feature`` (name) and ``v`` (value), keeping the originals."""
    selects = repeat_template(
        f"SELECT '{{0}}' AS feature, {{0}}::{as_type} AS v, * FROM {table}",
        columns,
        " UNION ALL ",
    )
    return f"({selects})"


def feature_values_sql(
    table: str, columns: Sequence[str], as_type: str = "DOUBLE"
) -> str:
    """Build a subquery of ``feature`` and ``v`` that includes every column even if the table is empty."""
    quoted_names = repeat_template("'{0}'", columns)
    return f"(SELECT feature, v FROM {unpivot_sql(table, columns, as_type)} UNION ALL SELECT unnest([{quoted_names}]), NULL)"


def fences(table: str, column: str) -> str:
    """Build a single-row subquery with a column's quartiles and IQR bounds (Tukey fences)."""
    return f"(SELECT {QUARTILE_AGGREGATES}, {IQR_BOUNDS} FROM (SELECT {column}::DOUBLE AS v FROM {table}))"


def remove_outliers_sql(table: str, column: str) -> str:
    """Build a query for the rows whose value is strictly within the column's IQR bounds."""
    lower, upper = (
        f"(SELECT {bound} FROM {fences(table, column)})"
        for bound in ("lower_bound", "upper_bound")
    )
    return f"SELECT * FROM {table} WHERE {column} > {lower} AND {column} < {upper}"


def is_outlier_sql(train_table: str, columns: Iterable[str]) -> str:
    """Build a predicate that is true if any column is strictly outside its IQR bounds in ``train_table``."""
    bounds = fences(train_table, "{0}")
    out_of_bounds = f"{{0}} < (SELECT lower_bound FROM {bounds}) OR {{0}} > (SELECT upper_bound FROM {bounds})"
    return f"coalesce({repeat_template(out_of_bounds, columns, ' OR ')}, false)"


def scaled(value: str, train_table: str, column: str) -> str:
    """Build an expression that min-max scales a value using the range of ``column`` in ``train_table``."""
    value_range = f"(SELECT coalesce(nullif(max({column}) - min({column}), 0), 1) FROM {train_table})"
    return f"({value} - (SELECT min({column}) FROM {train_table})) / {value_range}"


def column_summary_sql(table: str, column_types: dict[str, str]) -> str:
    """Build a subquery with the data type, counts and summary statistics of every column."""
    selects = [
        f"""SELECT '{name}' AS feature, '{data_type}' AS data_type, count(*) AS n_rows, count({name}) AS n, {SUMMARY_AGGREGATES}
            FROM (SELECT {name}, {name if data_type in ("bigint", "double") else "NULL"}::DOUBLE AS v FROM {table})"""
        for name, data_type in column_types.items()
    ]
    return f"({' UNION ALL '.join(selects)})"


def grid_counts_sql(table: str, x: str, y: str, label: str) -> str:
    """Build a query that counts rows per 50x50 grid cell and label, skipping nulls in any of the three columns."""
    bin_template = """least(coalesce(floor((50 * ({0} - min({0}) OVER ()))
                                   / nullif(max({0}) OVER () - min({0}) OVER (), 0)), 0), 49)::INT"""
    return f"""SELECT *, count(*) AS n
        FROM (SELECT {bin_template.format(x)} AS x_bin, {bin_template.format(y)} AS y_bin, {label} FROM {table}
              WHERE {repeat_template("{0} IS NOT NULL", [x, y, label], " AND ")})
        GROUP BY ALL"""


def f_upper_tail_sql(f: str, d1: str, d2: str) -> str:
    """Build an expression for the F distribution's upper-tail probability, using the faster-converging series."""
    x = f"(({d1}) * ({f}) / (({d2}) + ({d1}) * ({f})))"
    return f"""CASE WHEN ({f}) IS NULL THEN NULL WHEN ({f}) = 0 THEN 1
        WHEN {x} < 0.5 AND ({d1}) * ({f}) < 2000 + ({d1}) THEN 1 - {_incomplete_beta_sql(x, f"({d1}) / 2", f"({d2}) / 2")}
        ELSE {_incomplete_beta_sql(f"(1 - {x})", f"({d2}) / 2", f"({d1}) / 2")} END"""


def normal_two_tailed_sql(z: str) -> str:
    """Build an expression for the two-tailed p-value: twice the standard normal upper tail, capped at 1."""
    term = f"exp((0.5 + i) * ln({z} * {z} / 2) - {z} * {z} / 2 - lgamma(1.5 + i))"
    return f"CASE WHEN {z} <= 0 THEN 1 WHEN {z} > 30 THEN 0 WHEN {z} > 0 THEN 1 - {_series_sum_sql(term)} END"


def _incomplete_beta_sql(x: str, a: str, b: str) -> str:
    log_coefficient = f"lgamma({a} + {b} + i) - lgamma({a} + 1 + i) - lgamma({b})"
    return _series_sum_sql(
        f"exp({log_coefficient} + ({a} + i) * ln({x}) + {b} * ln(1 - {x}))"
    )


def _series_sum_sql(term: str) -> str:
    return f"list_sum([{term} FOR i IN range(4000)])"
