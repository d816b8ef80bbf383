"""DuckDB reference queries for the customer jobs."""

from __future__ import annotations

from tabwright.plans.sql_fragments import (
    column_summary_sql,
    get_column_types,
    repeat_template,
    fences,
    remove_outliers_sql,
)

CUSTOMER_TABLE_SQL = "SELECT * FROM mall_customers"

CUSTOMER_SUMMARY_REPORT_SQL = f"""
SELECT * FROM {column_summary_sql("mall_customers", get_column_types("mall_customers"))}"""

CUSTOMER_OUTLIERS_SQL = repeat_template(
    f"""SELECT '{{0}}' AS feature, customer.*, median, lower_bound, upper_bound
        FROM mall_customers customer
        JOIN {fences("mall_customers", "{0}")} ON {{0}} < lower_bound OR {{0}} > upper_bound""",
    ["age", "annual_income", "spending_score"],
    " UNION ALL ",
)

REMOVE_OUTLIERS_SINGLE_SQL = remove_outliers_sql("mall_customers", "annual_income")
