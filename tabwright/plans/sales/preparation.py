"""Prepare sales for modeling: dataset splits, and preprocessing steps fitted on training rows only."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tabwright.operators import split as splitting
from tabwright.operators.outliers import fit_fences, remove_outliers
from tabwright.operators.scaling import fit_ranges, min_max_scale
from tabwright.plans.parcels.roll import HOME_SIZE_COLUMNS
from tabwright.plans.registry import job, storing_job
from tabwright.plans.sales.tables import load_sales_with_parcels, join_parcels
from tabwright.sources.catalog import PARCELS, SALES, Catalog
from tabwright.sources.output import JobOutput
from tabwright.sources.scratch import stage

TARGET = "logerror"

# Sales before this date form the training set in time-based splits.
TRAIN_CUTOFF_DATE = date(2017, 7, 1)


@job
def three_way_split(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    test_share: float = 0.2,
    validate_share: float = 0.3,
    seed: int = 123,
) -> DataFrame:
    """Split sales deterministically into train, validation and test sets of exact sizes, and report the sizes."""
    split = splitting.three_way_split(
        Catalog(spark, source).read(SALES), ["id"], test_share, validate_share, seed
    )
    JobOutput(spark, output).report("sales_split", split.sizes)
    return split.rows


@storing_job
def feature_target_split(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Split sales three ways and write features and target separately to prevent target leakage.

    Writes ``features`` and ``target``, both partitioned by split. Returns each sale's main features joined
    to its target, as read back from the two outputs.
    """
    catalog = Catalog(spark, source)
    parcels = catalog.read(PARCELS).drop("id")
    # Splitting scans its input several times, so the parcel columns are joined in afterwards.
    matched_sales = stage(join_parcels(catalog.read(SALES), parcels.select("parcelid")))
    sales, target = splitting.three_way_split(
        matched_sales, ["id"], seed=123
    ).features_and_target(["id"], TARGET)
    job_output = JobOutput(spark, output)
    features = job_output.write(
        "features", join_parcels(sales, parcels), partition_by=["split"]
    )
    target = job_output.write("target", target, partition_by=["split"])
    joined = features.join(target, ["id", "split"])
    return joined.select(
        "id",
        "split",
        *HOME_SIZE_COLUMNS,
        "taxvaluedollarcnt",
        col(TARGET).alias("target"),
    )


@job
def remove_outliers_fitted(spark: SparkSession, source: str) -> DataFrame:
    """Fit outlier bounds on sales from the first half of the year, and drop all sales outside any bound."""
    columns = ["calculatedfinishedsquarefeet", "lotsizesquarefeet", "taxvaluedollarcnt"]
    sales = stage(_split_by_time(Catalog(spark, source), columns))
    return remove_outliers(
        sales, fit_fences(sales.filter("is_train"), [TARGET, *columns])
    )


@job
def min_max_scale_fitted(spark: SparkSession, source: str) -> DataFrame:
    """Fit min-max scaling on sales from the first half of the year, and add scaled columns to all sales."""
    columns = ["calculatedfinishedsquarefeet", "taxvaluedollarcnt", "poolcnt"]
    sales = stage(_split_by_time(Catalog(spark, source), columns))
    return min_max_scale(
        sales, fit_ranges(sales.filter("is_train"), [TARGET, *columns])
    )


def _split_by_time(catalog: Catalog, parcel_columns: Sequence[str]) -> DataFrame:
    is_train = coalesce(col("transactiondate") < TRAIN_CUTOFF_DATE, lit(False))
    return load_sales_with_parcels(catalog, parcel_columns).select(
        "id", is_train.alias("is_train"), TARGET, *parcel_columns
    )
