"""Standalone cleaning jobs on the full parcel table: outliers, sparse data, imputation and encoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tabwright.functions.scalars import (
    all_not_null,
    null_count,
    recode,
    truncate_to_long,
)
from tabwright.operators import missing
from tabwright.operators.columns import select_columns
from tabwright.operators.encoding import fit_dummy_encoder
from tabwright.operators.impute import Strategy, impute
from tabwright.operators.outliers import (
    IQR_MULTIPLIER,
    count_outliers,
    fit_fences,
    count_outliers_by_group,
    trim_sequentially,
)
from tabwright.plans.parcels.roll import (
    CONTINUOUS_COLUMNS,
    DISCRETE_COLUMNS,
    HOME_SIZE_COLUMNS,
    ROOM_COUNT_COLUMNS,
    join_lookup_labels,
)
from tabwright.plans.registry import job, storing_job
from tabwright.sources.catalog import PARCELS, Catalog
from tabwright.sources.output import JobOutput
from tabwright.sources.scratch import create_local_dataframe

OUTLIER_COLUMNS = (*ROOM_COUNT_COLUMNS, *CONTINUOUS_COLUMNS)

# Unit counts of 2 or 3 are treated as data entry errors and recoded to 1.
UNIT_COUNT_REPLACEMENTS = {2: 1, 3: 1}

# For each threshold, one table is written with the columns that meet it.
MIN_NON_NULL_RATIOS = (0.9, 1.0)

ZIP_CODE_IMPUTE_STRATEGIES: dict[str, Strategy] = {
    "calculatedbathnbr": "most_frequent",
    "regionidcity": "most_frequent",
    "yearbuilt": "most_frequent",
    "calculatedfinishedsquarefeet": "mean",
    "lotsizesquarefeet": "mean",
    "taxvaluedollarcnt": "mean",
}


@job
def iqr_bounds(
    spark: SparkSession,
    source: str,
    *,
    columns: Sequence[str] = OUTLIER_COLUMNS,
    fence_factor: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Return the quartiles, IQR fences and outlier counts for the parcel room, size and tax columns."""
    parcels = Catalog(spark, source).read(PARCELS)
    return count_outliers(parcels, fit_fences(parcels, columns, fence_factor))


@job
def approx_outlier_fences(
    spark: SparkSession, source: str, *, fence_factor: float = IQR_MULTIPLIER
) -> DataFrame:
    """Count assessed value outliers per zip code, using IQR fences from approximate quartiles."""
    parcels = (
        Catalog(spark, source)
        .read(PARCELS)
        .filter(all_not_null(["regionidzip", "taxvaluedollarcnt"]))
    )
    return count_outliers_by_group(
        parcels, "taxvaluedollarcnt", by=["regionidzip"], k=fence_factor
    )


@job
def remove_outliers_sequential(
    spark: SparkSession,
    source: str,
    *,
    columns: Sequence[str] = HOME_SIZE_COLUMNS,
    fence_factor: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Remove outliers by area, then bedrooms, then bathrooms, refitting the IQR fences on the remaining rows."""
    trimmed, _ = trim_sequentially(
        Catalog(spark, source).read(PARCELS), columns, fence_factor, ROOM_COUNT_COLUMNS
    )
    return trimmed.select("parcelid", *columns)


@storing_job
def drop_sparse(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    column_share: float = 0.5,
    row_share: float = 0.5,
) -> DataFrame:
    """Drop parcel columns with a non-null ratio below ``column_share``, then rows with one below ``row_share``.

    Writes ``dense_parcels``, and returns the column count and non-null count for each remaining parcel.
    """
    dense_parcels = missing.drop_sparse(
        Catalog(spark, source).read(PARCELS), column_share, row_share
    )
    stored = JobOutput(spark, output).write("dense_parcels", dense_parcels)
    n_columns = lit(len(stored.columns))
    n_values = n_columns - null_count(stored.columns)
    return stored.select(
        "parcelid", n_columns.alias("n_columns"), n_values.alias("n_values")
    )


@job
def drop_sparse_columns(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    shares: Sequence[float] = MIN_NON_NULL_RATIOS,
) -> DataFrame:
    """Select the parcel columns that meet each non-null threshold (90% and 100% by default).

    Writes ``parcels_90_percent_filled`` and ``parcels_100_percent_filled``, and returns each keep/drop decision.
    """
    parcels = Catalog(spark, source).read(PARCELS)
    completeness = missing.measure_completeness(parcels)
    job_output = JobOutput(spark, output)
    decisions = []
    for threshold in shares:
        dense_columns = completeness.dense_columns(threshold)
        job_output.write(
            f"parcels_{threshold * 100:.0f}_percent_filled",
            select_columns(parcels, dense_columns),
        )
        n_required = missing.fraction_to_count(threshold, completeness.n_rows)
        decisions += [
            (threshold, name, n, n_required, name in dense_columns)
            for name, n in completeness.n_values.items()
        ]
    schema = "proportion double, feature string, n_values bigint, n_required bigint, kept boolean"
    return create_local_dataframe(spark, decisions, schema)


@job
def impute_mean(
    spark: SparkSession, source: str, *, columns: Sequence[str] = CONTINUOUS_COLUMNS
) -> DataFrame:
    """Impute missing size and tax values with the column mean."""
    return _impute_parcel_columns(spark, source, columns, "mean")


@job
def impute_median(
    spark: SparkSession, source: str, *, columns: Sequence[str] = CONTINUOUS_COLUMNS
) -> DataFrame:
    """Impute missing size and tax values with the exact column median."""
    return _impute_parcel_columns(spark, source, columns, "median")


@job
def impute_most_frequent(
    spark: SparkSession, source: str, *, columns: Sequence[str] = DISCRETE_COLUMNS
) -> DataFrame:
    """Impute missing counts, years and region codes with the column's most frequent value."""
    return _impute_parcel_columns(spark, source, columns, "most_frequent")


@job
def impute_within_groups(spark: SparkSession, source: str) -> DataFrame:
    """Impute missing values within each zip code. Parcels with a null zip code form their own group."""
    parcels = (
        Catalog(spark, source)
        .read(PARCELS)
        .select("parcelid", "regionidzip", *ZIP_CODE_IMPUTE_STRATEGIES)
    )
    return impute(parcels, ZIP_CODE_IMPUTE_STRATEGIES, by=["regionidzip"])


@job
def recode_unit_count(spark: SparkSession, source: str) -> DataFrame:
    """Recode unit counts of 2 or 3 to 1, returning both the original and recoded values."""
    return (
        Catalog(spark, source)
        .read(PARCELS)
        .select(
            "parcelid",
            col("unitcnt").alias("unitcnt_before"),
            recode("unitcnt", UNIT_COUNT_REPLACEMENTS).alias("unitcnt"),
        )
    )


@job
def cast_code_to_int(spark: SparkSession, source: str) -> DataFrame:
    """Truncate the floating-point census code to a long."""
    census_column = "rawcensustractandblock"
    return (
        Catalog(spark, source)
        .read(PARCELS)
        .select(
            "parcelid", census_column, truncate_to_long(census_column).alias("code")
        )
    )


@job
def one_hot_encode(
    spark: SparkSession, source: str, *, max_categories: int | None = None
) -> DataFrame:
    """One-hot encode each parcel's land use, dropping the first category."""
    catalog = Catalog(spark, source)
    parcels = join_lookup_labels(catalog, catalog.read(PARCELS), ["propertylanduse"])
    encoder = fit_dummy_encoder(
        parcels, "propertylandusedesc", max_categories=max_categories
    )
    return parcels.select(
        "parcelid",
        "propertylandusedesc",
        encoder.as_array().alias("dummies"),
        encoder.active_name().alias("dummy_name"),
    )


def _impute_parcel_columns(
    spark: SparkSession, source: str, columns: Sequence[str], strategy: Strategy
) -> DataFrame:
    parcels = Catalog(spark, source).read(PARCELS)
    parcels_with_null_count = parcels.select(
        "parcelid", *columns, null_count(columns).alias("n_missing")
    )
    return impute(parcels_with_null_count, dict.fromkeys(columns, strategy))
