"""Jobs that clean the raw tables into single-unit homes and build imputed train, validation and test sets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from tabwright.functions.scalars import all_of, null_count, recode
from tabwright.operators.columns import numeric_columns
from tabwright.operators.frequencies import describe_categorical
from tabwright.operators.impute import Strategy, impute
from tabwright.operators.missing import (
    Completeness,
    is_dense_row,
    measure_completeness,
    observe_nulls,
    pack_null_bitmap,
)
from tabwright.operators.outliers import IQR_MULTIPLIER, Fences, trim_sequentially
from tabwright.operators.profile import STATISTICS
from tabwright.operators.quantiles import summarize
from tabwright.operators.split import three_way_split
from tabwright.plans.parcels.cleaning import UNIT_COUNT_REPLACEMENTS
from tabwright.plans.parcels.roll import (
    CONTINUOUS_COLUMNS,
    DISCRETE_COLUMNS,
    HOME_SIZE_COLUMNS,
    ROOM_COUNT_COLUMNS,
    load_geocoded_parcels,
    join_lookup_labels,
)
from tabwright.plans.registry import job, storing_job
from tabwright.plans.sales.tables import (
    SINGLE_FAMILY,
    count_sales_and_parcels,
    get_latest_sale_per_parcel,
    latest_sales,
)
from tabwright.plans.summary import write_summary
from tabwright.sources.catalog import SALES, Catalog
from tabwright.sources.output import JobOutput
from tabwright.sources.scratch import create_local_dataframe, stage
from tabwright.sources.stored_table import export_csv

# Land use types for detached homes.
SINGLE_UNIT_LAND_USES = (
    SINGLE_FAMILY,
    "Mobile Home",
    "Manufactured, Modular, Prefabricated Homes",
)

# Columns that may meet the non-null threshold but have too many nulls to impute.
NON_IMPUTABLE_COLUMNS = (
    "heatingorsystemtypeid",
    "buildingqualitytypeid",
    "propertyzoningdesc",
    "unitcnt",
    "heatingorsystemdesc",
)

OUTLIER_STAGE_NAMES = dict(zip(HOME_SIZE_COLUMNS, ("area", "bedrooms", "bathrooms")))

IMPUTE_STRATEGIES: dict[str, Strategy] = {
    **dict.fromkeys(DISCRETE_COLUMNS, "most_frequent"),
    **dict.fromkeys(CONTINUOUS_COLUMNS, "mean"),
}

# Columns the jobs return for each home. This schema is fixed, whereas the written columns depend on the data.
HOME_COLUMNS = (
    "parcelid",
    "id",
    "logerror",
    "transactiondate",
    "propertylandusetypeid",
    "propertylandusedesc",
    "latitude",
    "longitude",
    "fips",
    "bedroomcnt",
    "bathroomcnt",
    "rawcensustractandblock",
    *IMPUTE_STRATEGIES,
)


@dataclass(frozen=True)
class CleaningRules:
    """The IQR multiplier, the columns to trim (in order), and the minimum non-null ratios for columns, then rows."""

    fence_factor: float = IQR_MULTIPLIER
    fenced_columns: Sequence[str] = HOME_SIZE_COLUMNS
    column_share: float = 0.5
    row_share: float = 0.5


DEFAULT_CLEANING_RULES = CleaningRules()


@dataclass(frozen=True)
class HomeCleaningResult:
    """The latest sales of single-unit homes, their cleaning filters, and the statistics the filters are based on."""

    candidates: DataFrame
    row_filters: list[Column]
    fences: list[Fences]
    completeness: Completeness
    dense_columns: list[str]

    @property
    def all_columns(self) -> list[str]:
        """All columns of the joined table, including any pruned from ``candidates``."""
        return list(self.completeness.n_values)

    @property
    def homes(self) -> DataFrame:
        """The candidates that pass every filter."""
        return self.candidates.filter(all_of(self.row_filters))

    @property
    def kept_columns(self) -> list[str]:
        """The columns of the cleaned table."""
        return [
            name for name in self.dense_columns if name not in NON_IMPUTABLE_COLUMNS
        ]


def clean_homes(
    catalog: Catalog, rules: CleaningRules, needed: Sequence[str] | None = None
) -> HomeCleaningResult:
    """Remove area and room count outliers, identify the dense columns, and drop rows with too many nulls in them.

    The join runs once, and every later step filters its staged result. If ``needed`` is given, unused
    parcel columns are pruned but still count towards completeness through a null bitmap.
    """
    sales = get_latest_sale_per_parcel(catalog.read(SALES))
    parcels = load_geocoded_parcels(catalog, SINGLE_UNIT_LAND_USES)
    if needed is None:
        candidates = stage(join_lookup_labels(catalog, sales.join(parcels, "parcelid")))
        all_columns = candidates.columns
        bitmap_columns = []
    else:
        labelled = join_lookup_labels(catalog, parcels)
        required_columns = {"parcelid", *rules.fenced_columns, *needed}
        pruned_parcels = pack_null_bitmap(
            labelled,
            keep=[name for name in labelled.columns if name in required_columns],
        )
        candidates = stage(sales.join(pruned_parcels, "parcelid"))
        all_columns = list(dict.fromkeys([*sales.columns, *labelled.columns]))
        bitmap_columns = labelled.columns

    trimmed, fences = trim_sequentially(
        candidates, rules.fenced_columns, rules.fence_factor, ROOM_COUNT_COLUMNS
    )
    completeness = measure_completeness(trimmed, all_columns, bitmap_columns)
    dense_columns = completeness.dense_columns(rules.column_share)
    row_filters = [
        *map(Fences.inside, fences),
        is_dense_row(dense_columns, rules.row_share, bitmap_columns),
    ]
    return HomeCleaningResult(
        candidates, row_filters, fences, completeness, dense_columns
    )


@job
def property_summary_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Profile the latest sale per parcel: data type, null count and summary statistics for each column.

    Also writes ``property_value_counts`` and ``property_histograms``.
    """
    summary = write_summary(
        latest_sales(Catalog(spark, source)), JobOutput(spark, output), "property"
    )
    null_exprs = [
        "n_rows - n AS null_rows",
        "try_divide(n_rows - n, n_rows) AS pct_null",
    ]
    return summary.selectExpr(
        "feature", "data_type", "n_rows", *null_exprs, *STATISTICS
    )


@storing_job
def single_unit_homes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
) -> DataFrame:
    """Filter the latest sales to single-unit homes, removing outliers and sparse data.

    Writes ``clean_homes`` with the retained dense columns, and reports the IQR fences and the dropped columns.
    """
    cleaning_result = clean_homes(Catalog(spark, source), rules)
    job_output = JobOutput(spark, output)
    job_output.write(
        "clean_homes", cleaning_result.homes.select(*cleaning_result.kept_columns)
    )
    dropped_columns = [
        name
        for name in cleaning_result.all_columns
        if name not in cleaning_result.kept_columns
    ]
    job_output.report(
        "clean_homes",
        {
            "fences": list(map(asdict, cleaning_result.fences)),
            "dropped_columns": dropped_columns,
        },
    )
    return cleaning_result.homes.select(*HOME_COLUMNS)


@storing_job
def export_clean_homes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
) -> DataFrame:
    """Clean the homes and export them as plain CSV, overwriting any previous export.

    Writes the ``clean_homes_csv`` directory: UTF-8 files with a header row and nulls as empty fields.
    """
    homes = clean_homes(Catalog(spark, source), rules, HOME_COLUMNS).homes.select(
        *HOME_COLUMNS
    )
    return export_csv(homes, JobOutput(spark, output).path("clean_homes_csv"))


@job
def cleaning_stage_counts(
    spark: SparkSession, source: str, *, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Return the row and column counts after each stage of home cleaning."""
    catalog = Catalog(spark, source)
    cleaning_result = clean_homes(catalog, rules, needed=())
    count_exprs = [
        count_if(condition)
        for condition in accumulate(cleaning_result.row_filters, and_)
    ]
    *row_counts, n_dense_rows = cleaning_result.candidates.agg(
        F.count("*"), *count_exprs
    ).first()
    n_joined_rows, n_latest_rows = count_sales_and_parcels(catalog)
    n_all_columns, n_dense_columns, n_final_columns = map(
        len,
        (
            cleaning_result.all_columns,
            cleaning_result.dense_columns,
            cleaning_result.kept_columns,
        ),
    )
    outlier_stages = [
        OUTLIER_STAGE_NAMES.get(name, name) for name in rules.fenced_columns
    ]
    stages = [
        ("joined", n_joined_rows, n_all_columns),
        ("latest", n_latest_rows, n_all_columns),
        *(
            (name, n_rows, n_all_columns)
            for name, n_rows in zip(["land_use", *outlier_stages], row_counts)
        ),
        ("sparse_columns", row_counts[-1], n_dense_columns),
        ("sparse_rows", n_dense_rows, n_dense_columns),
        ("final", n_dense_rows, n_final_columns),
    ]
    rows = [
        (stage_no, *stage_counts)
        for stage_no, stage_counts in enumerate(stages, start=1)
    ]
    return create_local_dataframe(
        spark, rows, "stage_no int, stage string, n_rows bigint, n_columns int"
    )


@job
def home_column_gaps(
    spark: SparkSession, source: str, *, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """List the columns that contain nulls after outlier removal, and how cleaning handles each.

    ``treatment`` is ``drop_sparse``, ``drop_unfillable``, an imputation strategy (``mean`` or ``most_frequent``), or ``leave``.
    """
    cleaning_result = clean_homes(Catalog(spark, source), rules, needed=())
    treatments = (
        dict.fromkeys(NON_IMPUTABLE_COLUMNS, "drop_unfillable") | IMPUTE_STRATEGIES
    )
    treatments |= {
        name: "drop_sparse"
        for name in cleaning_result.all_columns
        if name not in cleaning_result.dense_columns
    }
    rows = [
        (
            name,
            n_nulls,
            n_nulls / cleaning_result.completeness.n_rows,
            treatments.get(name, "leave"),
        )
        for name, n_nulls in cleaning_result.completeness.nulls().items()
    ]
    return create_local_dataframe(
        spark,
        rows,
        "feature string, n_rows_null bigint, pct_rows_null double, treatment string",
    )


@job
def unfillable_column_summary(
    spark: SparkSession, source: str, *, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Profile the five non-imputable columns over the cleaned homes, to validate the decision to drop them.

    Returns counts and the most frequent value for each column, plus summary statistics for the three numeric ones.
    """
    non_imputable = _load_non_imputable_columns(spark, source, rules)
    numeric_stats = summarize(non_imputable, numeric_columns(non_imputable)).select(
        "feature", *STATISTICS
    )
    return describe_categorical(non_imputable, NON_IMPUTABLE_COLUMNS).join(
        numeric_stats, "feature", "left"
    )


@job
def dropped_column_numeric_review(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
) -> DataFrame:
    """Summarize the three numeric non-imputable columns, plus the recoded unit count to check whether it still varies.

    Also writes ``unit_counts``, the number of cleaned homes per ``unitcnt`` value before recoding.
    """
    non_imputable = _load_non_imputable_columns(spark, source, rules)
    unit_counts = (
        non_imputable.filter("unitcnt IS NOT NULL")
        .groupBy("unitcnt")
        .agg(F.count("*").alias("n"))
    )
    JobOutput(spark, output).write("unit_counts", unit_counts)
    recoded = non_imputable.withColumn(
        "unitcnt_recoded", recode("unitcnt", UNIT_COUNT_REPLACEMENTS)
    )
    return summarize(recoded, numeric_columns(recoded)).select(
        "feature", "n", *STATISTICS
    )


@storing_job
def property_training_sets(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
    fill_most_frequent: Sequence[str] = DISCRETE_COLUMNS,
    fill_mean: Sequence[str] = CONTINUOUS_COLUMNS,
) -> DataFrame:
    """Build cleaned, imputed train, validation and test sets of homes from the raw sales and parcels.

    Each split is imputed from its own statistics. Writes ``home_sets``, partitioned by split, and reports the
    split sizes and remaining null counts. ``n_missing`` is each row's original null count in the imputed columns.
    """
    cleaning_result = clean_homes(Catalog(spark, source), rules)
    strategies = dict.fromkeys(fill_most_frequent, "most_frequent") | dict.fromkeys(
        fill_mean, "mean"
    )
    columns = dict.fromkeys([*HOME_COLUMNS, *cleaning_result.kept_columns, *strategies])
    split = three_way_split(
        cleaning_result.homes.select(*columns), ["parcelid"], seed=123
    )
    imputed = impute(
        split.rows.withColumn("n_missing", null_count(list(strategies))),
        strategies,
        by=["split"],
    )
    job_output = JobOutput(spark, output)
    null_observation = Observation()
    stored = job_output.write(
        "home_sets", observe_nulls(imputed, null_observation), partition_by=["split"]
    )
    remaining_nulls = {
        name: count for name, count in null_observation.get.items() if count
    }
    job_output.report(
        "home_sets", {"sizes": split.sizes, "nulls_left": remaining_nulls}
    )
    return stored.select(*HOME_COLUMNS, "split", "n_missing")


def _load_non_imputable_columns(
    spark: SparkSession, source: str, rules: CleaningRules
) -> DataFrame:
    return clean_homes(
        Catalog(spark, source), rules, NON_IMPUTABLE_COLUMNS
    ).homes.select(*NON_IMPUTABLE_COLUMNS)
