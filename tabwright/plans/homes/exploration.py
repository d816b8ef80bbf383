"""Exploratory analysis of which home features are associated with estimation error in single-family sales."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from tabwright.operators import significance
from tabwright.operators.charts import box_stats, histogram
from tabwright.operators.missing import measure_completeness
from tabwright.operators.outliers import Fences, fit_fences, is_outlier
from tabwright.operators.profile import get_quantitative_columns, table_shape
from tabwright.operators.quantiles import summarize
from tabwright.operators.reshape import stack_factors, union_all
from tabwright.operators.split import SPLIT_NAMES, three_way_split
from tabwright.plans.parcels.roll import CODE_COLUMN_SUBSTRINGS
from tabwright.plans.registry import job, storing_job
from tabwright.plans.sales.tables import build_single_family_features
from tabwright.sources.catalog import Catalog
from tabwright.sources.output import JobOutput
from tabwright.sources.scratch import materialize, stage

COUNTY_COLUMN = "fips"

# Binary amenity factors compared with a t-test and with a Mann-Whitney U test, respectively.
T_TEST_FACTORS = ("has_garage", "has_pool")
RANK_TEST_FACTORS = ("hashottuborspa", "has_fireplace")

# County factor over all sales. COUNTY_COLUMN as a factor covers only the non-outlier training sales.
_ALL_SALES_COUNTY_FACTOR = "fips_of_all_sales"


@dataclass(frozen=True)
class ExplorationData:
    """Single-family sales with ``split`` and ``outlier`` columns, plus split sizes, null-free columns and IQR fences."""

    sales: DataFrame
    sizes: dict[str, int]
    complete_columns: list[str]
    fences: list[Fences]


def prepare_exploration_data(catalog: Catalog) -> ExplorationData:
    """Split the sales with a non-null ``logerror`` and flag outliers using IQR fences fitted on the training set.

    The columns checked for outliers depend on the data: only quantitative columns without nulls are used.
    """
    sales = stage(build_single_family_features(catalog).filter("logerror IS NOT NULL"))
    complete_columns = measure_completeness(sales).dense_columns(1.0)
    quantitative_columns = get_quantitative_columns(
        sales.select(*complete_columns).drop("id"), CODE_COLUMN_SUBSTRINGS
    )
    split = three_way_split(sales, ["id"], seed=42)
    fences = fit_fences(split.rows.filter("split = 'train'"), quantitative_columns)
    return ExplorationData(
        split.rows.withColumn("outlier", is_outlier(fences)),
        split.sizes,
        complete_columns,
        fences,
    )


@storing_job
def exploration_sets(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Split the single-family sales and flag outliers using IQR fences fitted on the training set.

    Writes ``trimmed_sets``, partitioned by split, excluding outliers and columns that contain nulls.
    Reports the fences and the size of each split before and after outlier removal.
    """
    exploration = prepare_exploration_data(Catalog(spark, source))
    job_output = JobOutput(spark, output)
    trimmed = exploration.sales.filter("NOT outlier").select(
        *exploration.complete_columns, "split"
    )
    stored = job_output.write("trimmed_sets", trimmed, partition_by=["split"])
    sizes_after = {
        row.split: row.n_rows for row in table_shape(stored, by=["split"]).collect()
    }
    metrics = {
        "fences": list(map(asdict, exploration.fences)),
        "sizes_before": exploration.sizes,
        "sizes_after": {name: sizes_after.get(name, 0) for name in SPLIT_NAMES},
    }
    job_output.report("trimmed_sets", metrics)
    factors = [
        COUNTY_COLUMN,
        "hashottuborspa",
        "has_garage",
        "has_pool",
        "has_fireplace",
    ]
    n_quantitative = lit(len(exploration.fences)).alias("n_quantitative")
    return exploration.sales.select(
        "id", "logerror", *factors, n_quantitative, "split", "outlier"
    )


@job
def factor_test_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Test whether ``logerror`` differs by county, garage, pool, hot tub or fireplace.

    Runs Levene's test for equal variances and one test of the effect for each factor. Counties are compared over
    all sales, and amenities over the non-outlier training sales. Writes ``error_boxes`` and ``error_histograms``
    for those training sales, for checking the test assumptions.
    """
    errors = stage(
        _errors_with_factor_levels(
            prepare_exploration_data(Catalog(spark, source)).sales
        )
    )
    amenities = [*T_TEST_FACTORS, *RANK_TEST_FACTORS]
    group_columns = ["factor", "level"]
    stacked = stack_factors(
        errors, [_ALL_SALES_COUNTY_FACTOR, COUNTY_COLUMN, *amenities], ["logerror"]
    ).dropna()
    summary = materialize(summarize(stacked, ["logerror"], group_columns))

    is_train_factor = col("factor") != _ALL_SALES_COUNTY_FACTOR
    train = stacked.filter(is_train_factor)
    train_summary = summary.filter(is_train_factor)
    job_output = JobOutput(spark, output)
    job_output.write(
        "error_boxes",
        box_stats(train, "logerror", group_columns, summary=train_summary),
    )
    job_output.write(
        "error_histograms",
        histogram(train, ["logerror"], group_columns, None, train_summary),
    )

    t_test_results = significance.t_test(
        _extract_factor_moments(summary, T_TEST_FACTORS).withColumn(
            "level", expr("boolean(level)")
        )
    )
    mann_whitney_results = significance.mann_whitney_u(
        errors, "logerror", RANK_TEST_FACTORS
    )
    results_by_test = {
        "levene": significance.levene_test(
            errors, "logerror", [_ALL_SALES_COUNTY_FACTOR, *amenities], summary=summary
        ),
        "anova": significance.f_test(
            _extract_factor_moments(summary, [_ALL_SALES_COUNTY_FACTOR])
        ),
        "ttest": t_test_results.selectExpr("*", "n1 + n2 AS n", "t AS statistic"),
        "mann_whitney": mann_whitney_results.selectExpr(
            "*", "n1 + n2 AS n", "u AS statistic"
        ),
    }
    report = union_all(
        result.withColumn("test", lit(name)) for name, result in results_by_test.items()
    ).select(
        when(is_train_factor, col("factor")).otherwise(COUNTY_COLUMN).alias("factor"),
        "test",
        when(is_train_factor, "train").otherwise("all").alias("population"),
        "n",
        "statistic",
        "p_value",
    )
    return significance.with_decision(report)


def _extract_factor_moments(summary: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Extract per-level moments for ``factors`` from the summary, avoiding an extra scan per test."""
    moments = summary.filter(col("factor").isin(*factors)).withColumn(
        "spread", expr("max - min")
    )
    return significance.with_every_factor(moments, factors, by=())


def _errors_with_factor_levels(sales: DataFrame) -> DataFrame:
    """Select ``logerror`` and one level column per factor, set to null for rows outside that factor's population."""
    is_train_inlier = expr("split = 'train' AND NOT outlier")
    levels = {
        _ALL_SALES_COUNTY_FACTOR: col(COUNTY_COLUMN),
        COUNTY_COLUMN: when(is_train_inlier, col(COUNTY_COLUMN)),
        **{
            factor: when(
                is_train_inlier & col(factor).isin(0, 1), col(factor).cast("long")
            )
            for factor in (*T_TEST_FACTORS, *RANK_TEST_FACTORS)
        },
    }
    return sales.select(
        "logerror", *(level.alias(name) for name, level in levels.items())
    )
