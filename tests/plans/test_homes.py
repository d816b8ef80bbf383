import math

import numpy as np
import pandas as pd
import pytest

from tabwright.plans.homes import cleaning, exploration, geography
from tabwright.plans.homes.sql import SINGLE_UNIT_HOMES_SQL, STRICTLY_CLEANED_HOMES_SQL
from tabwright.plans.parcels.roll import (
    CONTINUOUS_COLUMNS,
    DISCRETE_COLUMNS,
    HOME_SIZE_COLUMNS,
    LOCATION_COLUMNS,
)
from tabwright.plans.sales.sql import PROPERTY_FEATURES_SQL, PROPERTY_LATEST_SALES_SQL
from tabwright.sources.output import JobOutput
from tests import support
from tests.support import (
    assert_near_optimal_clusters,
    assert_split_sizes,
    compute_f_p_value,
    compute_f_statistic,
    query_to_pandas,
)

CENTROID_COLUMNS = ["centroid_longitude", "centroid_latitude"]


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory):
    return JobOutput(spark, str(tmp_path_factory.mktemp("homes")))


@pytest.fixture(scope="module")
def homes(source):
    return (
        query_to_pandas(SINGLE_UNIT_HOMES_SQL, source)
        .set_index("parcelid")
        .sort_index()
    )


@pytest.fixture(scope="module")
def explored(spark, source, output):
    return (
        exploration.exploration_sets(spark, source, output.folder)
        .toPandas()
        .set_index("id")
        .sort_index()
    )


def read_output_table(output, name):
    return output.table(name).read().toPandas()


def test_summary_report_writes_value_counts_and_histograms(spark, source, output):
    cleaning.property_summary_report(spark, source, output.folder)
    non_null_counts = (
        query_to_pandas(PROPERTY_LATEST_SALES_SQL, source)
        .drop(columns="transactiondate")
        .count()
    )
    counts_pdf = pd.concat(
        [
            read_output_table(output, "property_value_counts"),
            read_output_table(output, "property_histograms"),
        ]
    )
    assert (
        counts_pdf.groupby("feature").n.sum().to_dict()
        == non_null_counts[non_null_counts > 0].to_dict()
    )


def test_clean_homes_are_written_without_sparse_columns(spark, source, output, homes):
    cleaning.single_unit_homes(spark, source, output.folder)
    clean_pdf = read_output_table(output, "clean_homes")
    report = output.read_report("clean_homes")
    assert sorted(clean_pdf.parcelid) == list(homes.index)
    assert clean_pdf.notna().mean().min() >= 0.5
    all_columns = [*clean_pdf.columns, *report["dropped_columns"]]
    assert len(set(all_columns)) == len(all_columns) == 48
    assert {"poolcnt", *cleaning.NON_IMPUTABLE_COLUMNS} <= set(
        report["dropped_columns"]
    )
    assert tuple(fence["feature"] for fence in report["fences"]) == HOME_SIZE_COLUMNS


def test_export_with_stricter_rules_overwrites_default_export(spark, source, output):
    cleaning.export_clean_homes(spark, source, output.folder)
    rules = cleaning.CleaningRules(column_share=0.6, row_share=0.75)
    schema = cleaning.export_clean_homes(
        spark, source, output.folder, rules=rules
    ).schema
    exported_df = spark.read.csv(output.path("clean_homes_csv"), schema, header=True)
    support.assert_matches_sql(exported_df, STRICTLY_CLEANED_HOMES_SQL, source)


def test_empty_tables_give_empty_training_sets(spark, empty_source, tmp_path):
    assert (
        cleaning.property_training_sets(spark, empty_source, str(tmp_path)).collect()
        == []
    )
    assert JobOutput(spark, str(tmp_path)).read_report("home_sets")["nulls_left"] == {}


def test_each_split_is_imputed_from_its_own_statistics(spark, source, output, homes):
    splits_pdf = cleaning.property_training_sets(
        spark, source, output.folder
    ).toPandas()
    splits_pdf = splits_pdf.set_index("parcelid").sort_index()
    expected = homes.assign(
        split=splits_pdf.split,
        n_missing=homes[list(cleaning.IMPUTE_STRATEGIES)].isna().sum(axis=1),
    )
    for name in DISCRETE_COLUMNS:
        expected[name] = (
            homes[name]
            .groupby(splits_pdf.split)
            .transform(lambda values: values.fillna(values.mode()[0]))
        )
    for name in CONTINUOUS_COLUMNS:
        expected[name] = (
            homes[name]
            .groupby(splits_pdf.split)
            .transform(lambda values: values.fillna(values.mean()))
        )
    pd.testing.assert_frame_equal(
        splits_pdf, expected, check_dtype=False, rtol=0, atol=1e-6
    )
    report = output.read_report("home_sets")
    assert report["sizes"] == assert_split_sizes(splits_pdf.split)
    assert (
        report["nulls_left"]
        == read_output_table(output, "home_sets")
        .isna()
        .sum()[lambda null_counts: null_counts > 0]
        .to_dict()
    )


def test_outliers_are_flagged_using_training_set_fences(source, output, explored):
    sales_pdf = (
        query_to_pandas(PROPERTY_FEATURES_SQL, source)
        .dropna(subset="logerror")
        .set_index("id")
        .sort_index()
    )
    complete_pdf = sales_pdf.dropna(axis=1)
    quantitative_pdf = complete_pdf.select_dtypes("number").filter(
        regex="^(?!.*(regionid|census))"
    )
    quantitative_pdf = quantitative_pdf.loc[:, quantitative_pdf.nunique() > 10]
    q1, q3 = (
        quantitative_pdf[explored.split == "train"].quantile(probability)
        for probability in (0.25, 0.75)
    )
    outlier_mask = (quantitative_pdf < q1 - 1.5 * (q3 - q1)) | (
        quantitative_pdf > q3 + 1.5 * (q3 - q1)
    )
    assert explored.outlier.to_dict() == outlier_mask.any(axis=1).to_dict()
    assert set(explored.n_quantitative) == {len(quantitative_pdf.columns)}

    inliers_pdf = explored[~explored.outlier]
    report = output.read_report("trimmed_sets")
    trimmed_pdf = read_output_table(output, "trimmed_sets").set_index("id")
    assert (list(trimmed_pdf.columns), trimmed_pdf.split.to_dict()) == (
        [*complete_pdf.columns, "split"],
        inliers_pdf.split.to_dict(),
    )
    assert [fence["feature"] for fence in report["fences"]] == list(
        quantitative_pdf.columns
    )
    assert report["sizes_before"] == assert_split_sizes(explored.split)
    assert report["sizes_after"] == inliers_pdf.split.value_counts().to_dict()


def reference_test_result(test_name, groups):
    """Compute the reference statistic and p-value of a significance test by brute force."""
    n = sum(map(len, groups))
    if test_name == "mann_whitney":
        pair_scores = (np.sign(np.subtract.outer(*map(np.array, groups))) + 1) / 2
        tie_counts = pd.concat(groups).value_counts()
        variance = (
            pair_scores.size
            / 12
            * (n + 1 - (tie_counts**3 - tie_counts).sum() / (n * (n - 1)))
        )
        return pair_scores.sum(), min(
            1,
            math.erfc(
                (abs(pair_scores.sum() - pair_scores.size / 2) - 0.5)
                / math.sqrt(2 * variance)
            ),
        )
    f_stat = compute_f_statistic(
        [(group - group.median()).abs() for group in groups]
        if test_name == "levene"
        else groups
    )
    statistic = (
        math.copysign(math.sqrt(f_stat), groups[0].mean() - groups[1].mean())
        if test_name == "ttest"
        else f_stat
    )
    return statistic, compute_f_p_value(f_stat, len(groups) - 1, n - len(groups))


def test_factor_report_matches_reference_results_on_exploration_sets(
    spark, source, output, explored
):
    train_pdf = explored[(explored.split == "train") & ~explored.outlier]
    cases = [
        (
            "fips",
            "anova",
            "all",
            [log_errors for _, log_errors in explored.groupby("fips").logerror],
        )
    ]
    for test_name, factors in (
        ("ttest", ("has_garage", "has_pool")),
        ("mann_whitney", ("hashottuborspa", "has_fireplace")),
    ):
        cases += [
            (
                name,
                test_name,
                "train",
                [train_pdf.logerror[train_pdf[name] == level] for level in (1, 0)],
            )
            for name in factors
        ]
    expected = []
    for factor, main_test_name, population, groups in cases:
        for test_name in ("levene", main_test_name):
            statistic, p_value = reference_test_result(test_name, groups)
            expected.append(
                (
                    factor,
                    test_name,
                    population,
                    sum(map(len, groups)),
                    statistic,
                    p_value,
                    p_value < 0.05,
                )
            )
    support.assert_same_rows(
        exploration.factor_test_report(spark, source, output.folder).collect(), expected
    )

    group_sizes = {
        (factor, level): n
        for factor, *_ in cases
        for level, n in train_pdf[factor].value_counts().items()
    }
    for name in ("error_boxes", "error_histograms"):
        assert (
            read_output_table(output, name)
            .groupby(["factor", "level"])
            .n.sum()
            .to_dict()
            == group_sizes
        )


def test_location_elbow_curve_is_near_optimal(spark, source, homes):
    points = homes[list(LOCATION_COLUMNS)].to_numpy()
    support.assert_good_elbow_curve(
        geography.geo_elbow_curve(spark, source), points, range(2, 12), slack=0.05
    )


def test_geo_clusters_assigns_homes_to_four_clusters(spark, source, output, homes):
    clustered_pdf = geography.geo_clusters(spark, source, output.folder).toPandas()
    assert sorted(clustered_pdf.parcelid) == list(homes.index)
    assert_near_optimal_clusters(
        clustered_pdf, LOCATION_COLUMNS, clustered_pdf[CENTROID_COLUMNS], 4, slack=0.05
    )
    assert (
        read_output_table(output, "cluster_map")
        .groupby("cluster")
        .n.sum()
        .equals(clustered_pdf.groupby("cluster").size())
    )
    assert (
        list(
            read_output_table(output, "location_histograms").groupby("feature").n.sum()
        )
        == [len(homes)] * 2
    )


def test_choose_cluster_count_recovers_true_number_of_clusters(spark, source, output):
    clustered_pdf = geography.choose_cluster_count(
        spark, source, output.folder
    ).toPandas()
    assert (
        set(clustered_pdf.k) == {output.read_report("cluster_count")["chosen"]} == {4}
    )
    assert_near_optimal_clusters(
        clustered_pdf, LOCATION_COLUMNS, clustered_pdf[CENTROID_COLUMNS], 4, slack=0.05
    )
