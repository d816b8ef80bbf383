"""DuckDB reference queries for the expected output of the parcel jobs."""

from __future__ import annotations

from tabwright.plans.sql_fragments import (
    IQR_BOUNDS,
    QUARTILE_AGGREGATES,
    SUMMARY_AGGREGATES,
    column_summary_sql,
    get_column_types,
    repeat_template,
    grid_counts_sql,
    unpivot_sql,
    remove_outliers_sql,
    feature_values_sql,
)

_COLUMN_TYPES = get_column_types("properties_2017")
_NUMERIC_VALUES = feature_values_sql(
    "properties_2017",
    [name for name, dtype in _COLUMN_TYPES.items() if dtype != "string"],
)
_COLUMN_SUMMARY = column_summary_sql("properties_2017", _COLUMN_TYPES)
_DISCRETE_COLUMNS = "calculatedbathnbr fullbathcnt regionidcity regionidzip yearbuilt censustractandblock".split()
_CONTINUOUS_COLUMNS = """calculatedfinishedsquarefeet finishedsquarefeet12 lotsizesquarefeet structuretaxvaluedollarcnt
    taxvaluedollarcnt landtaxvaluedollarcnt taxamount""".split()
_PARCELS_WITH_LAND_USE = "(SELECT * FROM properties_2017 LEFT JOIN propertylandusetype USING (propertylandusetypeid))"
_TEXT_VALUES = feature_values_sql(
    _PARCELS_WITH_LAND_USE,
    ["propertyzoningdesc", "taxdelinquencyflag", "propertylandusedesc"],
    "VARCHAR",
)
_TEXT_VALUE_COUNTS = f"(SELECT feature, v AS value, nullif(count(v), 0) AS n FROM {_TEXT_VALUES} GROUP BY ALL)"
_GEOCODED_PARCELS = "(SELECT * FROM properties_2017 WHERE longitude IS NOT NULL AND latitude IS NOT NULL)"


def _impute_sql(columns: list[str], fill_query: str) -> str:
    return f"""SELECT parcelid, {repeat_template(f"coalesce({{0}}, ({fill_query})) AS {{0}}", columns)},
                      ({repeat_template("({0} IS NULL)::INT", columns, " + ")})::INT AS n_missing FROM properties_2017"""


def _mode_sql(condition: str = "true") -> str:
    return f"""SELECT {{0}} FROM properties_2017 other WHERE {{0}} IS NOT NULL AND {condition}
               GROUP BY {{0}} ORDER BY count(*) DESC, {{0}} LIMIT 1"""


def _nearest_centroid_sql(group_column: str) -> str:
    return f"""(SELECT parcelid, first(c.label ORDER BY d, c.label) AS cluster, min(d) AS squared,
                       count(c.label) AS k
        FROM {_GEOCODED_PARCELS} p
        LEFT JOIN (SELECT {group_column} AS label, avg(longitude) AS x, avg(latitude) AS y
                   FROM {_GEOCODED_PARCELS} WHERE {group_column} IS NOT NULL GROUP BY ALL) c ON true,
        LATERAL (SELECT pow(longitude - x, 2) + pow(latitude - y, 2) AS d)
        GROUP BY parcelid)"""


def _lloyd_iteration_cte(number: int) -> str:
    return f"""centres_{number} AS MATERIALIZED (
        SELECT {number} AS iteration, cluster, count(px) AS n,
               coalesce(avg(px), any_value(x)) AS x, coalesce(avg(py), any_value(y)) AS y
        FROM centres_{number - 1} LEFT JOIN (
            SELECT longitude AS px, latitude AS py,
                   first(cluster ORDER BY pow(longitude - x, 2) + pow(latitude - y, 2), cluster) AS cluster
            FROM {_GEOCODED_PARCELS}, centres_{number - 1} GROUP BY parcelid, px, py) USING (cluster)
        GROUP BY cluster)"""


NULL_PROFILE_COLUMNS_SQL = f"""
SELECT feature, data_type, n AS n_rows_filled, n_rows - n AS n_rows_null,
       (n_rows - n) / nullif(n_rows, 0) AS pct_rows_null
FROM {_COLUMN_SUMMARY}"""

NULL_PROFILE_ROWS_SQL = f"""
SELECT parcelid, ({repeat_template("({0} IS NULL)::INT", _COLUMN_TYPES, " + ")})::INT AS n_cols_null,
       n_cols_null / 39 AS pct_cols_null
FROM properties_2017"""

COLUMNS_WITH_NULLS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, feature, (n_rows - n) / n_rows AS pct_rows_null
        FROM {column_summary_sql(table, get_column_types(table))} WHERE n < n_rows"""
    for table in (
        "properties_2017",
        "predictions_2017",
        "mall_customers",
        "measurements",
    )
)

SPARSE_COLUMN_SHARE_SQL = f"""
SELECT threshold, (count(*) FILTER (WHERE pct_rows_null > threshold))::INT AS n_sparse,
       count(*)::INT AS n_columns, n_sparse / n_columns AS share
FROM (SELECT *, unnest([0.3, 0.5, 0.6, 0.98]::DOUBLE[]) AS threshold FROM ({NULL_PROFILE_COLUMNS_SQL}))
GROUP BY threshold"""

COLUMN_ROLES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, '{"discrete" if dtype == "string" else "continuous"}' AS role,
               count(*) AS n_distinct,
               role = 'continuous' AND n_distinct > 10 AND NOT regexp_matches(feature, 'regionid|census')
                   AS quantitative
        FROM (SELECT DISTINCT {name} FROM properties_2017)"""
    for name, dtype in _COLUMN_TYPES.items()
)

DESCRIBE_NUMERIC_SQL = f"SELECT feature, count(v) AS n, {SUMMARY_AGGREGATES} FROM {_NUMERIC_VALUES} GROUP BY feature"

EXACT_QUANTILES_SQL = f"""
SELECT regionidzip, feature, count(v) AS n, {QUARTILE_AGGREGATES}
FROM {unpivot_sql("properties_2017", ["calculatedfinishedsquarefeet", "taxvaluedollarcnt", "taxamount"])}
WHERE regionidzip IS NOT NULL GROUP BY ALL"""

HISTOGRAM_NUMERIC_SQL = f"""
WITH numbers AS (SELECT feature, v FROM {_NUMERIC_VALUES} WHERE v IS NOT NULL),
axes AS (SELECT feature, if(min(v) = max(v), 0.5, 0) AS pad, min(v) - pad AS lo, max(v) + pad AS hi
         FROM numbers GROUP BY feature),
counts AS (SELECT feature, if(pad > 0, 5, least(floor((10 * (v - lo)) / (hi - lo)), 9)) AS bin, count(*) AS n
           FROM numbers JOIN axes USING (feature) GROUP BY ALL)
SELECT feature, bin::INT AS bin, lo + bin * (hi - lo) / 10 AS bin_start,
       lo + (bin + 1) * (hi - lo) / 10 AS bin_end, coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(10)) AS bin FROM axes) LEFT JOIN counts USING (feature, bin)"""

VALUE_COUNTS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY feature ORDER BY n DESC, value) AS place
FROM {_TEXT_VALUE_COUNTS} WHERE value IS NOT NULL"""

DESCRIBE_CATEGORICAL_SQL = f"""
SELECT feature, coalesce(sum(counts.n), 0)::BIGINT AS n, count(value) AS n_distinct,
       first(value ORDER BY counts.n DESC NULLS LAST, value) AS top_value, max(counts.n) AS top_count
FROM {_TEXT_VALUE_COUNTS} counts GROUP BY feature"""

FREQUENCY_SUMMARY_SQL = f"""
SELECT feature, count(v) AS n_categories, {SUMMARY_AGGREGATES}
FROM (SELECT feature, n::DOUBLE AS v FROM {_TEXT_VALUE_COUNTS}) GROUP BY feature"""

DISTINCT_VALUES_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY feature) AS n_distinct
FROM (SELECT DISTINCT feature, v AS value
      FROM {unpivot_sql("properties_2017", ["fips", "regionidzip", "censustractandblock"], "BIGINT")})"""

IQR_BOUNDS_SQL = f"""
WITH numbers AS {feature_values_sql("properties_2017", ["bedroomcnt", "bathroomcnt", *_CONTINUOUS_COLUMNS])},
bounds AS (SELECT feature, count(v) AS n, {QUARTILE_AGGREGATES}, {IQR_BOUNDS} FROM numbers GROUP BY feature)
SELECT bounds.*, count(*) FILTER (WHERE v < lower_bound) AS n_below,
       count(*) FILTER (WHERE v > upper_bound) AS n_above
FROM numbers JOIN bounds USING (feature) GROUP BY ALL"""

REMOVE_OUTLIERS_SEQUENTIAL_SQL = f"""
WITH by_area AS ({remove_outliers_sql("properties_2017", "calculatedfinishedsquarefeet")}),
by_bedrooms AS ({remove_outliers_sql("by_area", "bedroomcnt")})
SELECT parcelid, calculatedfinishedsquarefeet, bedroomcnt, bathroomcnt
FROM ({remove_outliers_sql("by_bedrooms", "bathroomcnt")})"""

DROP_SPARSE_SQL = f"""
SELECT parcelid, count(*)::INT AS n_columns, count(v)::INT AS n_values
FROM {unpivot_sql("properties_2017", _COLUMN_TYPES, "VARCHAR")}
WHERE feature IN (SELECT feature FROM {_COLUMN_SUMMARY} WHERE n >= round_even(n_rows / 2, 0))
GROUP BY parcelid HAVING n_values >= round_even(n_columns / 2, 0)"""

DROP_SPARSE_COLUMNS_SQL = f"""
SELECT proportion, feature, n AS n_values, round_even(proportion * n_rows, 0)::BIGINT AS n_required,
       n >= n_required AS kept
FROM (SELECT *, unnest([0.9, 1.0]::DOUBLE[]) AS proportion FROM {_COLUMN_SUMMARY})"""

IMPUTE_MEAN_SQL = _impute_sql(
    _CONTINUOUS_COLUMNS, "SELECT avg({0}) FROM properties_2017"
)

IMPUTE_MEDIAN_SQL = _impute_sql(
    _CONTINUOUS_COLUMNS, "SELECT median({0}) FROM properties_2017"
)

IMPUTE_MOST_FREQUENT_SQL = _impute_sql(_DISCRETE_COLUMNS, _mode_sql())

_ZIP_CODE_MODE = f"coalesce({{0}}, ({_mode_sql('other.regionidzip IS NOT DISTINCT FROM own.regionidzip')})) AS {{0}}"
_ZIP_CODE_MEAN = "coalesce({0}, avg({0}) OVER (PARTITION BY regionidzip)) AS {0}"

IMPUTE_WITHIN_GROUPS_SQL = f"""
SELECT parcelid, regionidzip, {repeat_template(_ZIP_CODE_MODE, ["calculatedbathnbr", "regionidcity", "yearbuilt"])},
       {repeat_template(_ZIP_CODE_MEAN, ["calculatedfinishedsquarefeet", "lotsizesquarefeet", "taxvaluedollarcnt"])}
FROM properties_2017 own"""

RECODE_UNIT_COUNT_SQL = """
SELECT parcelid, unitcnt AS unitcnt_before, if(unitcnt IN (2, 3), 1, unitcnt) AS unitcnt FROM properties_2017"""

CAST_CODE_TO_INT_SQL = """
SELECT parcelid, rawcensustractandblock, try_cast(trunc(rawcensustractandblock) AS BIGINT) AS code
FROM properties_2017"""

ONE_HOT_ENCODE_SQL = f"""
SELECT parcelid, propertylandusedesc,
       [(category IS NOT DISTINCT FROM propertylandusedesc)::INT FOR category IN categories] AS dummies,
       if(propertylandusedesc IN categories, 'propertylandusedesc_' || propertylandusedesc, NULL) AS dummy_name
FROM (SELECT *, (SELECT coalesce(list_sort(list_distinct(list(propertylandusedesc)))[2:], [])
                 FROM {_PARCELS_WITH_LAND_USE}) AS categories
      FROM {_PARCELS_WITH_LAND_USE})"""

LOCATION_DENSITY_GRID_SQL = grid_counts_sql(
    "properties_2017", "longitude", "latitude", "fips"
)

NEAREST_CENTROID_ASSIGNMENT_SQL = f"""
SELECT parcelid, cluster, sqrt(squared) AS distance FROM {_nearest_centroid_sql("regionidcity")}"""

CENTROID_INERTIA_SQL = " UNION ALL ".join(
    f"""SELECT '{group_column}' AS centres, coalesce(max(k), 0) AS k, count(*) AS n, sum(squared) AS inertia
        FROM {_nearest_centroid_sql(group_column)}"""
    for group_column in ("fips", "regionidcity")
)

KMEANS_RESUMED_SQL = f"""
WITH centres_0 AS (
    SELECT cluster, min(longitude) + along * (max(longitude) - min(longitude)) AS x,
           min(latitude) + up * (max(latitude) - min(latitude)) AS y
    FROM {_GEOCODED_PARCELS}, (VALUES (0, 0.25, 0.25), (1, 0.25, 0.75), (2, 0.75, 0.25), (3, 0.75, 0.75))
         starts(cluster, along, up)
    GROUP BY cluster, along, up),
{", ".join(map(_lloyd_iteration_cte, range(1, 11)))}
SELECT iteration, cluster, n, x AS centroid_longitude, y AS centroid_latitude
FROM ({repeat_template("SELECT * FROM centres_{0}", map(str, range(1, 11)), " UNION ALL ")})"""
