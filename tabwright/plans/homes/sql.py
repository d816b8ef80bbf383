"""DuckDB reference queries for the home cleaning jobs."""

from __future__ import annotations

from tabwright.plans.parcels.roll import (
    LOOKUP_NAMES,
    CONTINUOUS_COLUMNS,
    DISCRETE_COLUMNS,
)
from tabwright.plans.sales.sql import PROPERTY_LATEST_SALES_SQL, PROPERTY_WIDE_TABLE_SQL
from tabwright.plans.sql_fragments import (
    SUMMARY_AGGREGATES,
    column_summary_sql,
    get_column_types,
    repeat_template,
    unpivot_sql,
    remove_outliers_sql,
    feature_values_sql,
)

_COLUMN_TYPES = {
    **get_column_types("predictions_2017"),
    **get_column_types("properties_2017"),
    **{f"{name}desc": "string" for name in LOOKUP_NAMES},
}
_NON_IMPUTABLE_COLUMNS = "heatingorsystemtypeid buildingqualitytypeid propertyzoningdesc unitcnt heatingorsystemdesc".split()
_NON_IMPUTABLE_NUMERIC_COLUMNS = [
    name for name in _NON_IMPUTABLE_COLUMNS if _COLUMN_TYPES[name] != "string"
]

_OUTLIER_REMOVAL_CTES = f"""
WITH latest AS MATERIALIZED ({PROPERTY_LATEST_SALES_SQL}),
land_use AS (SELECT * FROM latest WHERE propertylandusedesc IN (
    'Single Family Residential', 'Mobile Home', 'Manufactured, Modular, Prefabricated Homes')),
area AS MATERIALIZED ({remove_outliers_sql("land_use", "calculatedfinishedsquarefeet")}),
bedrooms AS MATERIALIZED ({remove_outliers_sql("area", "bedroomcnt")}),
bathrooms AS MATERIALIZED ({remove_outliers_sql("bedrooms", "bathroomcnt")}),
cells AS MATERIALIZED (SELECT parcelid, feature, v FROM {unpivot_sql("bathrooms", _COLUMN_TYPES, "VARCHAR")}),
filled AS (FROM {column_summary_sql("bathrooms", _COLUMN_TYPES)}),"""

_DROP_SPARSE_CTES = """
dense AS (SELECT feature FROM filled WHERE n >= round_even(n_rows * {column_share}::DOUBLE, 0)),
homes AS MATERIALIZED (
    SELECT * FROM bathrooms
    WHERE parcelid IN (SELECT parcelid FROM cells JOIN dense USING (feature)
                       GROUP BY parcelid HAVING count(v) >= round_even(count(*) * {row_share}::DOUBLE, 0)))"""

_CLEANING_CTES = _OUTLIER_REMOVAL_CTES + _DROP_SPARSE_CTES.format(
    column_share=0.5, row_share=0.5
)

PROPERTY_SUMMARY_REPORT_SQL = f"""
WITH latest AS MATERIALIZED ({PROPERTY_LATEST_SALES_SQL})
SELECT feature, data_type, n_rows, n_rows - n AS null_rows, null_rows / nullif(n_rows, 0) AS pct_null,
       mean, std, min, q1, median, q3, max
FROM {column_summary_sql("latest", _COLUMN_TYPES)}"""

_SELECT_HOMES = """
SELECT parcelid, id, logerror, transactiondate, propertylandusetypeid, propertylandusedesc, latitude,
       longitude, fips, bedroomcnt, bathroomcnt, rawcensustractandblock, calculatedbathnbr, fullbathcnt,
       regionidcity, regionidzip, yearbuilt, censustractandblock, calculatedfinishedsquarefeet,
       finishedsquarefeet12, lotsizesquarefeet, structuretaxvaluedollarcnt, taxvaluedollarcnt,
       landtaxvaluedollarcnt, taxamount
FROM homes"""

SINGLE_UNIT_HOMES_SQL = _CLEANING_CTES + _SELECT_HOMES

STRICTLY_CLEANED_HOMES_SQL = (
    _OUTLIER_REMOVAL_CTES
    + _DROP_SPARSE_CTES.format(column_share=0.6, row_share=0.75)
    + _SELECT_HOMES
)

CLEANING_STAGE_COUNTS_SQL = f"""{_CLEANING_CTES}
SELECT 1 AS stage_no, 'joined' AS stage, count(*) AS n_rows, 48 AS n_columns FROM ({PROPERTY_WIDE_TABLE_SQL})
UNION ALL SELECT 2, 'latest', count(*), 48 FROM latest
UNION ALL SELECT 3, 'land_use', count(*), 48 FROM land_use
UNION ALL SELECT 4, 'area', count(*), 48 FROM area
UNION ALL SELECT 5, 'bedrooms', count(*), 48 FROM bedrooms
UNION ALL SELECT 6, 'bathrooms', count(*), 48 FROM bathrooms
UNION ALL SELECT 7, 'sparse_columns', count(*), (SELECT count(*)::INT FROM dense) FROM bathrooms
UNION ALL SELECT 8, 'sparse_rows', count(*), (SELECT count(*)::INT FROM dense) FROM homes
UNION ALL SELECT 9, 'final', count(*),
    (SELECT count(*)::INT FROM dense WHERE feature NOT IN ({repeat_template("'{0}'", _NON_IMPUTABLE_COLUMNS)})) FROM homes"""

HOME_COLUMN_GAPS_SQL = f"""{_CLEANING_CTES}
SELECT feature, n_rows - n AS n_rows_null, n_rows_null / n_rows AS pct_rows_null,
       CASE WHEN feature NOT IN (FROM dense) THEN 'drop_sparse'
            WHEN feature IN ({repeat_template("'{0}'", _NON_IMPUTABLE_COLUMNS)}) THEN 'drop_unfillable'
            WHEN feature IN ({repeat_template("'{0}'", DISCRETE_COLUMNS)}) THEN 'most_frequent'
            WHEN feature IN ({repeat_template("'{0}'", CONTINUOUS_COLUMNS)}) THEN 'mean' ELSE 'leave' END AS treatment
FROM {column_summary_sql("bathrooms", _COLUMN_TYPES)} WHERE n < n_rows"""

UNFILLABLE_COLUMN_SUMMARY_SQL = f"""{_CLEANING_CTES},
counts AS (
    SELECT feature, sum(frequency)::BIGINT AS n, count(v) AS n_distinct,
           first(v ORDER BY frequency DESC, v) AS top_value, nullif(max(frequency), 0) AS top_count
    FROM (SELECT feature, v, count(v) AS frequency FROM {feature_values_sql("homes", _NON_IMPUTABLE_COLUMNS, "VARCHAR")} GROUP BY ALL)
    GROUP BY feature),
figures AS (SELECT feature, {SUMMARY_AGGREGATES} FROM {feature_values_sql("homes", _NON_IMPUTABLE_NUMERIC_COLUMNS)} GROUP BY feature)
FROM counts LEFT JOIN figures USING (feature)"""

DROPPED_COLUMN_NUMERIC_REVIEW_SQL = f"""{_CLEANING_CTES},
recoded AS (SELECT *, if(unitcnt IN (2, 3), 1, unitcnt) AS unitcnt_recoded FROM homes)
SELECT feature, count(v) AS n, {SUMMARY_AGGREGATES}
FROM {feature_values_sql("recoded", [*_NON_IMPUTABLE_NUMERIC_COLUMNS, "unitcnt_recoded"])} GROUP BY feature"""
