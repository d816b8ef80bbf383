"""Jobs that load, profile, clean and segment mall customers. Duplicate rows are not removed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, lit

from tabwright.functions.scalars import all_not_null
from tabwright.operators.charts import density_grid
from tabwright.operators.encoding import fit_dummy_encoder
from tabwright.operators.kmeans import fit_kmeans
from tabwright.operators.outliers import (
    IQR_MULTIPLIER,
    fit_fences,
    list_outliers,
    remove_outliers,
    trim_sequentially,
)
from tabwright.operators.scaling import fit_ranges, min_max_scale
from tabwright.operators.split import three_way_split
from tabwright.plans.registry import job, storing_job
from tabwright.plans.summary import write_summary
from tabwright.sources.catalog import CUSTOMERS, Catalog
from tabwright.sources.output import JobOutput

ALL_CUSTOMERS_QUERY = "SELECT * FROM {mall_customers}"

FEATURE_COLUMNS = ("age", "annual_income", "spending_score")
SCALED_FEATURE_COLUMNS = tuple(f"{name}_scaled" for name in FEATURE_COLUMNS)
INCOME_SCORE_COLUMNS = ("annual_income", "spending_score")
NUM_SEGMENTS = 5


@storing_job
def customer_table_cached(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Warm the query cache with the customer table, then read it back from the cached CSV."""
    job_output = JobOutput(spark, output)
    job_output.cache().query(Catalog(spark, source), ALL_CUSTOMERS_QUERY)
    return _load_cached_customers(spark, source, job_output)


@job
def customer_summary_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Profile the customer table: data type, completeness and summary statistics for each column.

    Also writes ``customer_value_counts`` and ``customer_histograms``.
    """
    job_output = JobOutput(spark, output)
    return write_summary(
        _load_cached_customers(spark, source, job_output), job_output, "customer"
    )


@job
def customer_outliers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    columns: Sequence[str] = FEATURE_COLUMNS,
    fence_factor: float = IQR_MULTIPLIER,
) -> DataFrame:
    """List customers whose age, income or spending score is an outlier, and report each column's IQR fences."""
    customers = Catalog(spark, source).read(CUSTOMERS)
    fences = fit_fences(customers, columns, fence_factor)
    JobOutput(spark, output).report(
        "customer_outliers", {"fences": list(map(asdict, fences))}
    )
    return list_outliers(customers, fences)


@job
def remove_outliers_single(
    spark: SparkSession,
    source: str,
    *,
    column: str = "annual_income",
    fence_factor: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Keep customers whose ``column`` value (income by default) lies strictly within its IQR fences."""
    trimmed, _ = trim_sequentially(
        Catalog(spark, source).read(CUSTOMERS), [column], fence_factor
    )
    return trimmed


@storing_job
def customer_training_sets(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    max_categories: int | None = None,
) -> DataFrame:
    """Split the customers, dummy-encode gender and scale the numeric features, fitting on the training set only.

    Writes ``customer_sets``, partitioned by split with one column per dummy variable, and reports the split sizes.
    """
    job_output = JobOutput(spark, output)
    split = three_way_split(
        _load_cached_customers(spark, source, job_output), key=None, seed=123
    )
    train, _, _ = split.sets()
    encoder = fit_dummy_encoder(train, "gender", max_categories=max_categories)
    scaled = min_max_scale(split.rows, fit_ranges(train, FEATURE_COLUMNS))
    job_output.write(
        "customer_sets",
        scaled.withColumns(encoder.as_columns()),
        partition_by=["split"],
    )
    job_output.report("customer_sets", {"sizes": split.sizes})
    return scaled.select(
        *split.rows.columns,
        encoder.as_array().alias("gender_dummies"),
        *SCALED_FEATURE_COLUMNS,
    )


@storing_job
def customer_segments(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    k: int = NUM_SEGMENTS,
) -> DataFrame:
    """Cluster customers into ``k`` segments (five by default) on unscaled income and spending score.

    Writes ``segmented_customers``. The segment is null for customers missing either value.
    """
    customers = Catalog(spark, source).read(CUSTOMERS)
    model = fit_kmeans(customers, INCOME_SCORE_COLUMNS, k)
    centroid = model.centre_of("cluster")
    segmented = model.assign(customers).withColumns(
        {"centroid_income": centroid[0], "centroid_score": centroid[1]}
    )
    return JobOutput(spark, output).write("segmented_customers", segmented)


@job
def customer_segment_grid(
    spark: SparkSession, source: str, *, k: int = NUM_SEGMENTS
) -> DataFrame:
    """Count customers by income bin, spending score bin and segment, as an alternative to a scatter plot."""
    customers = Catalog(spark, source).read(CUSTOMERS)
    model = fit_kmeans(customers, INCOME_SCORE_COLUMNS, k)
    return density_grid(model.assign(customers), *INCOME_SCORE_COLUMNS, by=["cluster"])


@job
def customer_segment_profiles(
    spark: SparkSession, source: str, *, k: int = NUM_SEGMENTS
) -> DataFrame:
    """Remove outliers, cluster on scaled age, income and spending score, and profile each segment."""
    customers = Catalog(spark, source).read(CUSTOMERS)
    inliers = remove_outliers(customers, fit_fences(customers, FEATURE_COLUMNS)).filter(
        all_not_null(FEATURE_COLUMNS)
    )
    scaled = min_max_scale(inliers, fit_ranges(inliers, FEATURE_COLUMNS))
    model = fit_kmeans(scaled, SCALED_FEATURE_COLUMNS, k)
    return (
        model.assign(scaled)
        .groupBy("cluster")
        .agg(
            model.centre_of("cluster").alias("centroid"),
            count("*").alias("n"),
            lit(model.n).cast("long").alias("n_total"),
            avg("age").alias("mean_age"),
            avg("annual_income").alias("mean_income"),
            avg("spending_score").alias("mean_score"),
        )
    )


def _load_cached_customers(
    spark: SparkSession, source: str, job_output: JobOutput
) -> DataFrame:
    return job_output.cache().query(Catalog(spark, source), ALL_CUSTOMERS_QUERY)
