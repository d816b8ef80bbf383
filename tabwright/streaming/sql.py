"""DuckDB reference queries for the expected output of each streaming job once all input is processed."""

from __future__ import annotations

from tabwright.plans.sales.sql import LATEST_SALE_AND_COUNT_SQL, one_sample_t_test_sql
from tabwright.plans.sql_fragments import (
    column_summary_sql,
    get_column_types,
    repeat_template,
    is_outlier_sql,
    scaled,
)

_FEATURE_COLUMNS = [
    "calculatedfinishedsquarefeet",
    "lotsizesquarefeet",
    "taxvaluedollarcnt",
]
_MEAN_IMPUTE_TEMPLATE = "coalesce({0}, (SELECT avg({0}) FROM properties_2017))"

LATEST_SALES_SQL = f"SELECT * EXCLUDE (n_sales) FROM ({LATEST_SALE_AND_COUNT_SQL})"

ZIP_ERRORS_SQL = one_sample_t_test_sql(
    """(SELECT regionidzip, logerror FROM predictions_2017 JOIN properties_2017 USING (parcelid)
        WHERE logerror IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
          AND regionidzip IS NOT NULL)""",
    "regionidzip",
)

PREPARED_SALES_SQL = f"""
SELECT sale.id, parcelid, {is_outlier_sql("properties_2017", _FEATURE_COLUMNS)} AS outlier,
       {repeat_template(scaled(_MEAN_IMPUTE_TEMPLATE, "properties_2017", "{0}") + " AS {0}_scaled", _FEATURE_COLUMNS)}
FROM predictions_2017 sale JOIN properties_2017 parcel USING (parcelid)"""

PARCEL_PROFILE_SQL = f"""
SELECT feature, n_rows, n_rows - n AS n_rows_null, n_rows_null / nullif(n_rows, 0) AS pct_rows_null,
       mean, std, min, max
FROM {column_summary_sql("properties_2017", get_column_types("properties_2017"))}"""
