"""Price estimate error analysis: the distribution of ``logerror`` and hypothesis tests on its drivers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from tabwright.functions.scalars import presence_flag
from tabwright.operators import significance
from tabwright.operators.charts import box_stats, histogram
from tabwright.operators.joins import join_group_statistics
from tabwright.operators.reshape import merge_by_key, stack_factors
from tabwright.operators.split import three_way_split
from tabwright.plans.parcels.locations import fit_regions
from tabwright.plans.parcels.roll import load_geocoded_parcels, load_parcel_zip_codes
from tabwright.plans.registry import job
from tabwright.plans.sales.tables import join_parcels
from tabwright.sources.catalog import PARCELS, SALES, Catalog
from tabwright.sources.output import JobOutput
from tabwright.sources.scratch import create_local_dataframe, materialize, stage

# Maps each amenity to the column that is positive when a home has it.
AMENITY_COLUMNS = {
    "garage": "garagecarcnt",
    "pool": "poolcnt",
    "hot_tub": "hashottuborspa",
    "fireplace": "fireplacecnt",
}

# County, zip code and land use.
GROUPING_COLUMNS = ("fips", "regionidzip", "propertylandusetypeid")


@job
def zip_error_screen(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Find the zip codes whose mean error differs significantly from the training set mean.

    Each zip code in the training set is tested using its sales from all splits. Returns every zip code with
    its test result, and writes the significant ones to ``significant_zip_codes``.
    """
    catalog = Catalog(spark, source)
    errors = join_parcels(
        _load_sales_with_logerror(catalog), load_parcel_zip_codes(catalog)
    )
    split = three_way_split(
        stage(errors.select("id", "regionidzip", "logerror")), ["id"], seed=42
    )
    zip_stats = materialize(
        split.rows.groupBy("regionidzip").agg(
            *significance.moments("logerror"),
            expr("count_if(split = 'train') AS n_train"),
            expr("sum(if(split = 'train', logerror, 0)) AS train_sum"),
        )
    )
    train_mean = zip_stats.selectExpr(
        "try_divide(sum(train_sum), sum(n_train)) AS train_mean"
    )
    expected_mean = when(col("n_train") > 0, col("train_mean"))
    test_results = significance.ttest_one_sample(
        join_group_statistics(zip_stats, train_mean), expected_mean
    )
    JobOutput(spark, output).write(
        "significant_zip_codes",
        test_results.filter("reject_null").select("regionidzip"),
    )
    return test_results


@job
def ttest_one_sample(spark: SparkSession, source: str) -> DataFrame:
    """Test each city's mean error against the mean error of all sales."""
    errors = _load_log_errors(Catalog(spark, source), ["regionidcity"])
    city_stats = errors.groupBy("regionidcity").agg(*significance.moments("logerror"))
    return significance.ttest_against_overall_mean(city_stats).filter(
        "regionidcity IS NOT NULL"
    )


@job
def anova_oneway(spark: SparkSession, source: str) -> DataFrame:
    """Test whether the mean error is the same across counties, across zip codes and across land uses."""
    return significance.anova_oneway(
        _load_log_errors(Catalog(spark, source), GROUPING_COLUMNS),
        "logerror",
        GROUPING_COLUMNS,
    )


@job
def levene_test(spark: SparkSession, source: str) -> DataFrame:
    """Test whether the error variance is the same across counties, zip codes and land uses."""
    return significance.levene_test(
        stage(_load_log_errors(Catalog(spark, source), GROUPING_COLUMNS)),
        "logerror",
        GROUPING_COLUMNS,
    )


@job
def ttest_two_sample(spark: SparkSession, source: str) -> DataFrame:
    """Test whether homes with and without each amenity have the same mean error."""
    errors = _load_log_errors(Catalog(spark, source), _amenity_flags())
    return significance.ttest_two_sample(errors, "logerror", list(AMENITY_COLUMNS))


@job
def mann_whitney_u(spark: SparkSession, source: str) -> DataFrame:
    """Compare errors between homes with and without each amenity using the Mann-Whitney U test."""
    errors = _load_log_errors(Catalog(spark, source), _amenity_flags())
    return significance.mann_whitney_u(errors, "logerror", list(AMENITY_COLUMNS))


@job
def variance_guided_tests(spark: SparkSession, source: str) -> DataFrame:
    """Test each amenity's effect per county, choosing a t-test or a rank test based on equality of variances."""
    errors = stage(
        _load_log_errors(Catalog(spark, source), ["fips", *_amenity_flags()]).filter(
            "fips IS NOT NULL"
        )
    )
    return significance.variance_guided_test(
        errors, "logerror", list(AMENITY_COLUMNS), by=["fips"]
    )


@job
def geo_cluster_error_test(spark: SparkSession, source: str) -> DataFrame:
    """Cluster all parcels into four regions, and test whether the mean error differs between them."""
    catalog = Catalog(spark, source)
    parcels = load_geocoded_parcels(catalog)
    model = fit_regions(parcels)
    errors = join_parcels(
        _load_sales_with_logerror(catalog),
        model.assign(parcels).select("parcelid", "cluster"),
    )
    centroid_rows = [
        (cluster, *centroid, 0) for cluster, centroid in enumerate(model.centres)
    ]
    cluster_dfs = [
        create_local_dataframe(
            spark,
            centroid_rows,
            "cluster int, centroid_longitude double, centroid_latitude double, n bigint",
        ),
        errors.groupBy("cluster").agg(*significance.moments("logerror")),
    ]
    region_stats = materialize(
        merge_by_key(cluster_dfs, ["cluster"]).withColumn("factor", lit("region"))
    )
    test_result = significance.f_test(region_stats).selectExpr(
        "n AS n_total", "statistic", "p_value"
    )
    return significance.with_decision(
        join_group_statistics(region_stats.drop("std", "spread", "factor"), test_result)
    )


@job
def histogram_by_county(spark: SparkSession, source: str) -> DataFrame:
    """Compute an error histogram per county to assess normality, with a bin count chosen from each county's data."""
    errors = stage(
        _load_log_errors(Catalog(spark, source), ["fips"]).filter("fips IS NOT NULL")
    )
    bins = histogram(errors, ["logerror"], by=["fips"], bins=None)
    return bins.drop("feature").withColumnRenamed("n", "n_sales")


@job
def box_stats_by_factor(spark: SparkSession, source: str) -> DataFrame:
    """Compute box plot statistics of the error per county, and for homes with and without each amenity."""
    errors = stage(
        _load_log_errors(
            Catalog(spark, source), [col("fips").alias("county"), *_amenity_flags()]
        )
    )
    errors_by_level = stack_factors(
        errors, ["county", *AMENITY_COLUMNS], ["logerror"]
    ).filter("level IS NOT NULL")
    return box_stats(errors_by_level, "logerror", by=["factor", "level"])


def _load_sales_with_logerror(catalog: Catalog) -> DataFrame:
    return catalog.read(SALES).filter("logerror IS NOT NULL")


def _load_log_errors(
    catalog: Catalog, parcel_columns: Sequence[str | Column]
) -> DataFrame:
    """Return ``logerror`` and the given parcel columns for sales with a non-null error and a matching parcel."""
    parcels = catalog.read(PARCELS).select("parcelid", *parcel_columns)
    return join_parcels(_load_sales_with_logerror(catalog), parcels).select(
        "logerror", *parcels.columns[1:]
    )


def _amenity_flags() -> list[Column]:
    return [
        presence_flag(column).cast("long").alias(amenity)
        for amenity, column in AMENITY_COLUMNS.items()
    ]
