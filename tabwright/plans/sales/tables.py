"""The analysis table, which joins sales to parcels and lookup labels, and the tables derived from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    broadcast,
    col,
    count_if,
    expr,
    lit,
)

from tabwright.functions.scalars import all_not_null, presence_flag
from tabwright.operators.columns import drop_columns
from tabwright.operators.impute import fill_constant
from tabwright.operators.joins import lookup_join
from tabwright.operators.ordering import get_latest_per_key, add_row_numbers
from tabwright.plans.parcels.roll import (
    LOCATION_COLUMNS,
    load_geocoded_parcels,
    join_lookup_labels,
)
from tabwright.plans.registry import job, storing_job
from tabwright.sources.catalog import PARCELS, SALES, SCHEMAS, Catalog
from tabwright.sources.output import JobOutput
from tabwright.sources.scratch import create_local_dataframe

SINGLE_FAMILY = "Single Family Residential"
PREVIEW_ROWS = 5
# Number of lowest-id sales to look up in the parcels table on each attempt, before joining the whole tables.
PREVIEW_TRIES = (20, 400, 8000)

# Columns that duplicate information in the columns retained for exploratory analysis.
REDUNDANT_COLUMNS = (
    "calculatedbathnbr",
    "finishedfloor1squarefeet",
    "finishedsquarefeet12",
    "regionidcity",
    "landtaxvaluedollarcnt",
    "taxamount",
    "rawcensustractandblock",
)

# Columns where null means the parcel does not have the feature.
ZERO_FILL_COLUMNS = (
    "fireplacecnt",
    "garagecarcnt",
    "garagetotalsqft",
    "hashottuborspa",
    "poolcnt",
    "threequarterbathnbr",
    "taxdelinquencyflag",
)

# Maps each presence flag to the count column it is derived from.
PRESENCE_FLAGS = {
    "has_garage": "garagecarcnt",
    "has_pool": "poolcnt",
    "has_fireplace": "fireplacecnt",
}


def join_parcels(sales: DataFrame, parcels: DataFrame) -> DataFrame:
    """Inner-join sales to parcels on ``parcelid``, spreading skewed keys across tasks."""
    return lookup_join(sales, parcels, ["parcelid"], row_key="id")


def load_sales_with_parcels(
    catalog: Catalog, parcel_columns: Sequence[str]
) -> DataFrame:
    """Return the sales that have a matching parcel, with the selected parcel columns."""
    return join_parcels(
        catalog.read(SALES), catalog.read(PARCELS).select("parcelid", *parcel_columns)
    )


def get_latest_sale_per_parcel(
    sales: DataFrame, summed: Sequence[str] = ()
) -> DataFrame:
    """Return the latest sale per parcel. A null date counts as the latest, and the highest id breaks ties."""
    return get_latest_per_key(
        sales.filter("parcelid IS NOT NULL"),
        ["parcelid"],
        "transactiondate",
        "id",
        summed,
    )


def analysis_table(
    catalog: Catalog, land_uses: Sequence[str] | None = None
) -> DataFrame:
    """Return every sale of a geocoded parcel, with the parcel's columns and seven lookup labels."""
    return join_lookup_labels(
        catalog,
        join_parcels(catalog.read(SALES), load_geocoded_parcels(catalog, land_uses)),
    )


def latest_sales(catalog: Catalog) -> DataFrame:
    """Return the analysis table deduplicated to the latest sale per parcel."""
    return _join_unskewed_sales(
        catalog,
        get_latest_sale_per_parcel(catalog.read(SALES)),
        load_geocoded_parcels(catalog),
    )


def count_sales_and_parcels(catalog: Catalog) -> tuple[int, int]:
    """Count the rows and distinct parcels of the analysis table, using only the key columns."""
    sale_counts = (
        catalog.read(SALES)
        .groupBy("parcelid")
        .count()
        .join(load_geocoded_parcels(catalog), "parcelid", "semi")
    )
    return tuple(sale_counts.selectExpr("coalesce(sum(count), 0)", "count(*)").first())


def build_single_family_features(catalog: Catalog) -> DataFrame:
    """Return single-family sales with code and redundant columns dropped, and amenities zero-filled and flagged."""
    catalog.check_columns(PARCELS)
    sales = analysis_table(catalog, [SINGLE_FAMILY])
    code_columns = [name for name in sales.columns if "typeid" in name]
    filled = fill_constant(
        drop_columns(sales, ["parcelid", *code_columns, *REDUNDANT_COLUMNS]),
        ZERO_FILL_COLUMNS,
        0,
    )
    return filled.withColumns(
        {
            flag: presence_flag(count_column)
            for flag, count_column in PRESENCE_FLAGS.items()
        }
    )


@storing_job
def property_wide_table(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the analysis table: every sale of a geocoded parcel, with its attributes and labels.

    Writes ``analysis_table`` after validating that no row has a null coordinate.
    """
    observation = Observation()
    table = analysis_table(Catalog(spark, source)).observe(
        observation, count_if(~all_not_null(LOCATION_COLUMNS)).alias("gaps")
    )

    def validate_coordinates() -> None:
        if observation.get["gaps"]:
            raise ValueError("The analysis table has rows without coordinates")

    return JobOutput(spark, output).write(
        "analysis_table", table, check=validate_coordinates
    )


@storing_job
def property_csv_cache(
    spark: SparkSession, source: str, output: str | None = None, *, cached: bool = False
) -> DataFrame:
    """Refresh and read the CSV cache of the analysis table; with ``cached``, reuse an existing entry."""
    cache = JobOutput(spark, output).cache()
    return cache.table(
        source,
        "analysis_table",
        lambda: analysis_table(Catalog(spark, source)),
        not cached,
    )


@job
def first_rows_preview(spark: SparkSession, source: str) -> DataFrame:
    """Return the five rows of the analysis table with the lowest ids."""
    catalog = Catalog(spark, source)
    preview_rows = _collect_preview_sales(catalog)
    sales = broadcast(create_local_dataframe(spark, preview_rows, SCHEMAS[SALES]))
    return (
        _join_unskewed_sales(
            catalog, sales, _load_parcels_for_sales(catalog, preview_rows)
        )
        .orderBy("id")
        .limit(PREVIEW_ROWS)
    )


@storing_job
def property_latest_sales(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the analysis table to the latest sale per parcel.

    Writes ``latest_parcel_sales`` and reports the row counts before and after, observed during the write.
    """
    catalog = Catalog(spark, source)
    job_output = JobOutput(spark, output)
    observation = Observation()
    sales = get_latest_sale_per_parcel(
        catalog.read(SALES).withColumn("n_sales", lit(1)), summed=["n_sales"]
    )
    count_metrics = expr("coalesce(sum(n_sales), 0) AS rows_before"), expr(
        "count(*) AS rows_after"
    )
    table = _join_unskewed_sales(
        catalog, sales, load_geocoded_parcels(catalog)
    ).observe(observation, *count_metrics)
    stored = job_output.write("latest_parcel_sales", table.drop("n_sales"))
    job_output.report("latest_sales", observation.get)
    return stored


@job
def property_features(spark: SparkSession, source: str) -> DataFrame:
    """Prepare single-family sales for exploration: drop code columns, zero-fill amenities and flag them."""
    return build_single_family_features(Catalog(spark, source))


@job
def sales_sorted_by_date(spark: SparkSession, source: str) -> DataFrame:
    """Assign row numbers to all sales, ordered by date (nulls last) and then by id."""
    sales = Catalog(spark, source).read(SALES)
    numbered = add_row_numbers(
        sales, [asc_nulls_last("transactiondate"), asc("id")], "row_no"
    )
    return numbered.select("row_no", *sales.columns)


def _join_unskewed_sales(
    catalog: Catalog, sales: DataFrame, parcels: DataFrame
) -> DataFrame:
    """Add parcel columns and labels with a plain join. Assumes ``sales`` has no skew on ``parcelid``."""
    joined = sales.join(parcels, "parcelid").select(
        *sales.columns, *parcels.drop("parcelid").columns
    )
    return join_lookup_labels(catalog, joined)


def _collect_preview_sales(catalog: Catalog) -> list[Row]:
    """Collect the preview's sales. They are usually among the lowest ids, in which case no shuffle is needed."""
    sales = catalog.read(SALES).filter("parcelid IS NOT NULL")
    for limit in PREVIEW_TRIES:
        candidates = sales.orderBy("id").take(limit)
        geocoded_ids = {
            parcel_id
            for (parcel_id,) in _load_parcels_for_sales(catalog, candidates)
            .select("parcelid")
            .collect()
        }
        matched = [sale for sale in candidates if sale.parcelid in geocoded_ids]
        if len(matched) >= PREVIEW_ROWS or len(candidates) < limit:
            return matched[:PREVIEW_ROWS]
    return (
        join_parcels(sales, load_geocoded_parcels(catalog).select("parcelid"))
        .orderBy("id")
        .take(PREVIEW_ROWS)
    )


def _load_parcels_for_sales(catalog: Catalog, sales: Sequence[Row]) -> DataFrame:
    """Return the geocoded parcels for a small list of sales, using predicate pushdown."""
    return load_geocoded_parcels(catalog).filter(
        col("parcelid").isin(sorted({sale.parcelid for sale in sales}))
    )
