"""Compare each job that can be expressed in SQL against its reference query."""

import pytest

from tabwright.plans.customers import jobs as customers
from tabwright.plans.customers import sql as customer_sql
from tabwright.plans.flowers import jobs as flowers
from tabwright.plans.flowers import sql as flower_sql
from tabwright.plans.homes import cleaning as homes
from tabwright.plans.homes import sql as home_sql
from tabwright.plans.parcels import cleaning, locations, profile
from tabwright.plans.parcels import sql as parcel_sql
from tabwright.plans.points import jobs as points
from tabwright.plans.points import sql as point_sql
from tabwright.plans.sales import errors, ledger, preparation, tables
from tabwright.plans.sales import sql as sales_sql
from tests.support import assert_matches_sql, get_physical_plan

EXPECTED_SQL_BY_JOB = {
    profile.null_profile_columns: parcel_sql.NULL_PROFILE_COLUMNS_SQL,
    profile.null_profile_rows: parcel_sql.NULL_PROFILE_ROWS_SQL,
    profile.columns_with_nulls: parcel_sql.COLUMNS_WITH_NULLS_SQL,
    profile.sparse_column_share: parcel_sql.SPARSE_COLUMN_SHARE_SQL,
    profile.column_roles: parcel_sql.COLUMN_ROLES_SQL,
    profile.describe_numeric: parcel_sql.DESCRIBE_NUMERIC_SQL,
    profile.exact_quantiles: parcel_sql.EXACT_QUANTILES_SQL,
    profile.histogram_numeric: parcel_sql.HISTOGRAM_NUMERIC_SQL,
    profile.value_counts: parcel_sql.VALUE_COUNTS_SQL,
    profile.describe_categorical: parcel_sql.DESCRIBE_CATEGORICAL_SQL,
    profile.frequency_summary: parcel_sql.FREQUENCY_SUMMARY_SQL,
    profile.distinct_values: parcel_sql.DISTINCT_VALUES_SQL,
    cleaning.iqr_bounds: parcel_sql.IQR_BOUNDS_SQL,
    cleaning.remove_outliers_sequential: parcel_sql.REMOVE_OUTLIERS_SEQUENTIAL_SQL,
    cleaning.drop_sparse: parcel_sql.DROP_SPARSE_SQL,
    cleaning.drop_sparse_columns: parcel_sql.DROP_SPARSE_COLUMNS_SQL,
    cleaning.impute_mean: parcel_sql.IMPUTE_MEAN_SQL,
    cleaning.impute_median: parcel_sql.IMPUTE_MEDIAN_SQL,
    cleaning.impute_most_frequent: parcel_sql.IMPUTE_MOST_FREQUENT_SQL,
    cleaning.impute_within_groups: parcel_sql.IMPUTE_WITHIN_GROUPS_SQL,
    cleaning.recode_unit_count: parcel_sql.RECODE_UNIT_COUNT_SQL,
    cleaning.cast_code_to_int: parcel_sql.CAST_CODE_TO_INT_SQL,
    cleaning.one_hot_encode: parcel_sql.ONE_HOT_ENCODE_SQL,
    locations.location_density_grid: parcel_sql.LOCATION_DENSITY_GRID_SQL,
    locations.nearest_centroid_assignment: parcel_sql.NEAREST_CENTROID_ASSIGNMENT_SQL,
    locations.centroid_inertia: parcel_sql.CENTROID_INERTIA_SQL,
    locations.kmeans_resumed: parcel_sql.KMEANS_RESUMED_SQL,
    tables.property_wide_table: sales_sql.PROPERTY_WIDE_TABLE_SQL,
    tables.property_csv_cache: sales_sql.PROPERTY_WIDE_TABLE_SQL,
    tables.first_rows_preview: sales_sql.FIRST_ROWS_PREVIEW_SQL,
    tables.property_latest_sales: sales_sql.PROPERTY_LATEST_SALES_SQL,
    tables.property_features: sales_sql.PROPERTY_FEATURES_SQL,
    tables.sales_sorted_by_date: sales_sql.SALES_SORTED_BY_DATE_SQL,
    ledger.merge_sales_batch: sales_sql.LATEST_SALE_AND_COUNT_SQL,
    preparation.remove_outliers_fitted: sales_sql.REMOVE_OUTLIERS_FITTED_SQL,
    preparation.min_max_scale_fitted: sales_sql.MIN_MAX_SCALE_FITTED_SQL,
    errors.ttest_one_sample: sales_sql.TTEST_ONE_SAMPLE_SQL,
    errors.anova_oneway: sales_sql.ANOVA_ONEWAY_SQL,
    errors.levene_test: sales_sql.LEVENE_TEST_SQL,
    errors.ttest_two_sample: sales_sql.TTEST_TWO_SAMPLE_SQL,
    errors.mann_whitney_u: sales_sql.MANN_WHITNEY_U_SQL,
    errors.variance_guided_tests: sales_sql.VARIANCE_GUIDED_TESTS_SQL,
    errors.histogram_by_county: sales_sql.HISTOGRAM_BY_COUNTY_SQL,
    errors.box_stats_by_factor: sales_sql.BOX_STATS_BY_FACTOR_SQL,
    homes.property_summary_report: home_sql.PROPERTY_SUMMARY_REPORT_SQL,
    homes.single_unit_homes: home_sql.SINGLE_UNIT_HOMES_SQL,
    homes.cleaning_stage_counts: home_sql.CLEANING_STAGE_COUNTS_SQL,
    homes.home_column_gaps: home_sql.HOME_COLUMN_GAPS_SQL,
    homes.unfillable_column_summary: home_sql.UNFILLABLE_COLUMN_SUMMARY_SQL,
    homes.dropped_column_numeric_review: home_sql.DROPPED_COLUMN_NUMERIC_REVIEW_SQL,
    homes.export_clean_homes: home_sql.SINGLE_UNIT_HOMES_SQL,
    customers.customer_table_cached: customer_sql.CUSTOMER_TABLE_SQL,
    customers.customer_summary_report: customer_sql.CUSTOMER_SUMMARY_REPORT_SQL,
    customers.customer_outliers: customer_sql.CUSTOMER_OUTLIERS_SQL,
    customers.remove_outliers_single: customer_sql.REMOVE_OUTLIERS_SINGLE_SQL,
    flowers.labelled_measurements: flower_sql.LABELLED_MEASUREMENTS_SQL,
    flowers.min_max_scale_table: flower_sql.MIN_MAX_SCALE_TABLE_SQL,
    points.point_file_ingest: point_sql.POINT_FILE_INGEST_SQL,
    points.point_density_grid: point_sql.POINT_DENSITY_GRID_SQL,
}


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB)
def test_job_matches_reference_sql(spark, source, job):
    result_df = job(spark, source)
    plan = get_physical_plan(result_df)
    assert not any(
        node in plan
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )
    assert_matches_sql(result_df, EXPECTED_SQL_BY_JOB[job], source)


@pytest.mark.parametrize(
    "job",
    [
        tables.property_wide_table,
        profile.exact_quantiles,
        cleaning.impute_within_groups,
        errors.levene_test,
    ],
)
def test_job_matches_reference_sql_with_broadcast_disabled(
    spark, source, nothing_is_small, job
):
    assert_matches_sql(job(spark, source), EXPECTED_SQL_BY_JOB[job], source)


@pytest.mark.parametrize(
    "job",
    [
        profile.sparse_column_share,
        profile.column_roles,
        profile.frequency_summary,
        cleaning.iqr_bounds,
        locations.kmeans_resumed,
        errors.levene_test,
        errors.ttest_two_sample,
        errors.mann_whitney_u,
        tables.property_wide_table,
        tables.property_latest_sales,
        tables.first_rows_preview,
        homes.cleaning_stage_counts,
        homes.dropped_column_numeric_review,
    ],
)
def test_job_matches_reference_sql_on_empty_tables(spark, empty_source, job):
    assert_matches_sql(job(spark, empty_source), EXPECTED_SQL_BY_JOB[job], empty_source)
