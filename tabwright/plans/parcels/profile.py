"""Data profiling jobs for the parcel table: nulls, summary statistics, frequencies and distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabwright.operators import frequencies, profile, sketches
from tabwright.operators.charts import histogram
from tabwright.operators.columns import numeric_columns
from tabwright.operators.quantiles import summarize
from tabwright.operators.reshape import union_all
from tabwright.plans.parcels.roll import (
    CODE_COLUMN_SUBSTRINGS,
    DISCRETE_COLUMNS,
    join_lookup_labels,
)
from tabwright.plans.registry import job
from tabwright.sources.catalog import CUSTOMERS, MEASUREMENTS, PARCELS, SALES, Catalog

TEXT_FEATURES = ("propertyzoningdesc", "taxdelinquencyflag", "propertylandusedesc")
GEO_CODE_COLUMNS = ("fips", "regionidzip", "censustractandblock")
SIZE_VALUE_TAX_COLUMNS = (
    "calculatedfinishedsquarefeet",
    "taxvaluedollarcnt",
    "taxamount",
)

# Candidate null fractions above which a column is considered sparse.
SPARSITY_THRESHOLDS = (0.3, 0.5, 0.6, 0.98)


@job
def null_profile_columns(spark: SparkSession, source: str) -> DataFrame:
    """Report the data type and null statistics of each parcel column."""
    return profile.null_profile_columns(Catalog(spark, source).read(PARCELS))


@job
def null_profile_rows(spark: SparkSession, source: str) -> DataFrame:
    """Report the count and fraction of null columns in each parcel record."""
    return profile.null_profile_rows(Catalog(spark, source).read(PARCELS), ["parcelid"])


@job
def columns_with_nulls(spark: SparkSession, source: str) -> DataFrame:
    """List the columns that contain nulls in the parcel, sales, customer and flower measurement tables."""
    catalog = Catalog(spark, source)
    return union_all(
        profile.columns_with_nulls(catalog.read(table)).select(
            lit(table).alias("table_name"), "*"
        )
        for table in (PARCELS, SALES, CUSTOMERS, MEASUREMENTS)
    )


@job
def sparse_column_share(spark: SparkSession, source: str) -> DataFrame:
    """Report how many parcel columns would be dropped at each sparsity threshold."""
    return profile.sparse_column_share(
        Catalog(spark, source).read(PARCELS), SPARSITY_THRESHOLDS
    )


@job
def column_roles(spark: SparkSession, source: str) -> DataFrame:
    """Classify each parcel column as discrete or continuous, and flag the quantitative ones."""
    return profile.infer_column_roles(
        Catalog(spark, source).read(PARCELS), CODE_COLUMN_SUBSTRINGS
    )


@job
def describe_numeric(spark: SparkSession, source: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric parcel column."""
    parcels = Catalog(spark, source).read(PARCELS)
    return summarize(parcels, numeric_columns(parcels)).select(
        "feature", "n", *profile.STATISTICS
    )


@job
def exact_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact quartiles of home size, value and tax per zip code."""
    parcels = Catalog(spark, source).read(PARCELS).filter("regionidzip IS NOT NULL")
    summary = summarize(parcels, SIZE_VALUE_TAX_COLUMNS, by=["regionidzip"])
    return summary.select("regionidzip", "feature", "n", "q1", "median", "q3")


@job
def histogram_numeric(spark: SparkSession, source: str) -> DataFrame:
    """Compute a ten-bin histogram of each numeric parcel column."""
    parcels = Catalog(spark, source).read(PARCELS)
    return histogram(parcels, numeric_columns(parcels))


@job
def value_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count and rank the values of the zoning description, tax delinquency flag and land use columns."""
    return frequencies.ranked_value_counts(
        _load_parcels_with_land_use(spark, source), TEXT_FEATURES
    )


@job
def describe_categorical(spark: SparkSession, source: str) -> DataFrame:
    """Compute the count, distinct count and mode of the parcel text columns."""
    return frequencies.describe_categorical(
        _load_parcels_with_land_use(spark, source), TEXT_FEATURES
    )


@job
def frequency_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize category frequencies in the parcel text columns, to help identify rare categories to drop."""
    return frequencies.frequency_summary(
        _load_parcels_with_land_use(spark, source), TEXT_FEATURES
    )


@job
def distinct_values(spark: SparkSession, source: str) -> DataFrame:
    """List the distinct counties, zip codes and census blocks in the parcel table."""
    return frequencies.distinct_values(
        Catalog(spark, source).read(PARCELS), GEO_CODE_COLUMNS
    )


@job
def approx_quantile_summary(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the quartiles of every numeric parcel column in one pass."""
    parcels = Catalog(spark, source).read(PARCELS)
    return sketches.approx_quartiles(parcels, numeric_columns(parcels))


@job
def approx_distinct_counts(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each parcel column's cardinality in one pass, to distinguish categorical codes from quantities."""
    parcels = Catalog(spark, source).read(PARCELS)
    return sketches.approx_distinct_counts(parcels, parcels.columns)


@job
def approx_most_frequent(spark: SparkSession, source: str) -> DataFrame:
    """Find the approximate mode of each discrete column in one pass, as a cheap imputation value."""
    return sketches.approx_most_frequent(
        Catalog(spark, source).read(PARCELS), DISCRETE_COLUMNS
    )


def _load_parcels_with_land_use(spark: SparkSession, source: str) -> DataFrame:
    catalog = Catalog(spark, source)
    return join_lookup_labels(catalog, catalog.read(PARCELS), ["propertylanduse"])
