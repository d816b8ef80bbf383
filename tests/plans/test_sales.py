import math
from datetime import date

import pytest

from tabwright.plans.parcels.roll import load_parcel_zip_codes
from tabwright.plans.sales import errors, preparation, tables
from tabwright.plans.sales.ledger import SalesLedger
from tabwright.plans.sales.sql import LATEST_SALE_AND_COUNT_SQL, PROPERTY_WIDE_TABLE_SQL
from tabwright.sources import keyed_table
from tabwright.sources.catalog import PARCELS, SALES, Catalog
from tabwright.sources.keyed_table import KeyedTable
from tabwright.sources.output import JobOutput
from tests import support
from tests.support import (
    assert_matches_sql,
    assert_split_sizes,
    compute_f_p_value,
    query_to_pandas,
    get_physical_plan,
    rows_of,
)

GEOCODED_ERRORS_SQL = """
    SELECT logerror, regionidzip, longitude, latitude FROM predictions_2017 JOIN properties_2017 USING (parcelid)
    WHERE logerror + longitude + latitude IS NOT NULL"""


def test_zip_error_screen_runs_t_tests_against_training_mean(spark, source, tmp_path):
    results = errors.zip_error_screen(spark, source, str(tmp_path)).collect()
    sales = query_to_pandas(GEOCODED_ERRORS_SQL, source).dropna()
    by_zip = dict(list(sales.groupby("regionidzip").logerror))
    assert sorted(row.regionidzip for row in results) == sorted(by_zip)
    n_train = sum(row.n_train for row in results)
    assert n_train == len(sales) * 8 // 10 * 7 // 10
    train_mean = sum(row.train_sum for row in results) / n_train
    for row in results:
        sample = by_zip[row.regionidzip]
        assert (row.n, row.mean, row.train_mean) == pytest.approx(
            (len(sample), sample.mean(), train_mean)
        )
        if row.n_train and sample.nunique() > 1:
            t = (sample.mean() - train_mean) / (sample.std() / math.sqrt(len(sample)))
            p_value = compute_f_p_value(t * t, 1, len(sample) - 1)
            assert (row.t, row.p_value, row.reject_null) == pytest.approx(
                (t, p_value, p_value < 0.05)
            )
        else:
            assert (row.t, row.p_value, row.reject_null) == (None, None, False)
    significant = sorted((row.regionidzip,) for row in results if row.reject_null)
    assert significant
    assert (
        rows_of(JobOutput(spark, str(tmp_path)).table("significant_zip_codes").read())
        == significant
    )


def test_anova_compares_errors_across_geo_clusters(spark, source):
    clusters = (
        errors.geo_cluster_error_test(spark, source).toPandas().sort_values("cluster")
    )
    centroids = clusters[["centroid_longitude", "centroid_latitude"]].to_numpy()
    coords = (
        query_to_pandas("SELECT longitude, latitude FROM properties_2017", source)
        .dropna()
        .to_numpy()
    )
    assert support.squared_distances(coords, centroids).min(
        axis=1
    ).sum() <= 1.05 * support.best_inertia(coords, 4)
    sales = query_to_pandas(GEOCODED_ERRORS_SQL, source)
    groups = sales.logerror.groupby(
        support.squared_distances(sales[["longitude", "latitude"]], centroids).argmin(1)
    )
    f = support.compute_f_statistic([sample for _, sample in groups])
    assert list(clusters.n) == list(groups.size())
    assert list(clusters["mean"]) == pytest.approx(list(groups.mean()))
    for row in clusters.itertuples():
        expected = (len(sales), f, compute_f_p_value(f, 3, len(sales) - 4))
        assert (row.n_total, row.statistic, row.p_value) == pytest.approx(expected)


def test_split_preserves_all_sales_and_reports_sizes(spark, source, tmp_path):
    split_df = preparation.three_way_split(spark, source, str(tmp_path))
    assert_matches_sql(split_df.drop("split"), "FROM predictions_2017", source)
    assert JobOutput(spark, str(tmp_path)).read_report(
        "sales_split"
    ) == assert_split_sizes(split_df.toPandas().split)


def test_features_and_target_are_written_to_separate_tables(spark, source, tmp_path):
    labeled_df = preparation.feature_target_split(spark, source, str(tmp_path))
    expected = """
        SELECT sale.id, calculatedfinishedsquarefeet, bedroomcnt, bathroomcnt, taxvaluedollarcnt,
               logerror AS target
        FROM predictions_2017 sale JOIN properties_2017 USING (parcelid)"""
    assert_matches_sql(labeled_df.drop("split"), expected, source)
    assert_split_sizes(labeled_df.toPandas().split)
    output = JobOutput(spark, str(tmp_path))
    assert "logerror" not in output.table("features").read().columns
    assert output.table("target").read().columns == ["id", "logerror", "split"]
    assert len(list(tmp_path.glob("*/split=*"))) == 6


def test_latest_sales_reports_row_counts_before_and_after_deduplication(
    spark, source, tmp_path
):
    tables.property_latest_sales(spark, source, str(tmp_path))
    wide_pdf = query_to_pandas(PROPERTY_WIDE_TABLE_SQL, source)
    report = JobOutput(spark, str(tmp_path)).read_report("latest_sales")
    assert report == {
        "rows_before": len(wide_pdf),
        "rows_after": wide_pdf.parcelid.nunique(),
    }


def test_csv_cache_is_reused_only_when_requested(spark, tmp_path):
    def write_sales(n_sales):
        parcel = {"parcelid": 1, "id": 1, "longitude": 1.0, "latitude": 2.0}
        sales = [{"id": sale_id, "parcelid": 1} for sale_id in range(n_sales)]
        return support.write_source(
            tmp_path / "source", properties_2017=[parcel], predictions_2017=sales
        )

    output = str(tmp_path / "output")
    assert (
        tables.property_csv_cache(spark, write_sales(1), output, cached=True).count()
        == 1
    )
    assert (
        tables.property_csv_cache(spark, write_sales(2), output, cached=True).count()
        == 1
    )
    assert tables.property_csv_cache(spark, write_sales(3), output).count() == 3


def test_property_features_raises_on_missing_parcel_column(spark, source, tmp_path):
    Catalog(spark, source).read(PARCELS).drop("poolcnt").write.parquet(
        str(tmp_path / f"{PARCELS}.parquet")
    )
    with pytest.raises(ValueError, match="poolcnt"):
        tables.property_features(spark, str(tmp_path))


def test_scans_use_predicate_pushdown_and_column_pruning(spark, source):
    catalog = Catalog(spark, source)
    plan = get_physical_plan(
        tables.join_parcels(catalog.read(SALES), load_parcel_zip_codes(catalog))
    )
    assert (
        "PushedFilters: [IsNotNull(longitude), IsNotNull(latitude), IsNotNull(regionidzip)"
        in plan
    )
    assert (
        "struct<parcelid:bigint,latitude:double,longitude:double,regionidzip:bigint>"
        in plan
    )


def test_ledger_merge_handles_overlapping_and_out_of_order_batches(
    spark, source, tmp_path
):
    sales_df = Catalog(spark, source).read(SALES)
    ledger = SalesLedger(JobOutput(spark, str(tmp_path)))
    recent_df = sales_df.filter("transactiondate >= '2017-05-01'")
    for batch in (
        recent_df.union(recent_df),
        sales_df.filter("NOT coalesce(transactiondate >= '2017-09-01', false)"),
        recent_df,
    ):
        ledger.merge(batch)
    assert_matches_sql(ledger.read(), LATEST_SALE_AND_COUNT_SQL, source)


def test_interrupted_merge_leaves_table_readable_and_recovers_on_retry(
    spark, tmp_path, monkeypatch
):
    def make_batch(sale_id, month):
        schema = "id long, parcelid long, logerror double, transactiondate date"
        return spark.createDataFrame([(sale_id, 7, None, date(2017, month, 1))], schema)

    def raise_interrupted(*_):
        raise InterruptedError

    ledger = SalesLedger(JobOutput(spark, str(tmp_path)))
    ledger.merge(make_batch(1, month=3))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", raise_interrupted)
        ledger.merge(make_batch(2, month=9))
    restarted = SalesLedger(JobOutput(spark, str(tmp_path)))
    assert rows_of(restarted.read()) == [(7, 1, None, date(2017, 3, 1), 1)]
    restarted.merge(make_batch(2, month=9))
    assert rows_of(restarted.read()) == [(7, 2, None, date(2017, 9, 1), 2)]


def test_repeated_merges_compact_parts_and_push_down_id_ranges(
    spark, tmp_path, monkeypatch
):
    def make_sales(start, stop):
        columns = (
            "id",
            "id % 3 AS parcelid",
            "0D AS logerror",
            "date'2017-01-01' AS transactiondate",
        )
        return spark.range(start, stop, numPartitions=1).selectExpr(*columns)

    monkeypatch.setattr(keyed_table, "COMBINE_AT_PARTS", 2)
    output = JobOutput(spark, str(tmp_path))
    for start, stop in [
        (0, 30_000),
        *((start, start + 9) for start in range(29_997, 30_033, 6)),
    ]:
        SalesLedger(output).merge(make_sales(start, stop))
        assert len(output.table("recorded_sales").part_sizes()) <= 3
    assert [row.n_sales for row in SalesLedger(output).read().collect()] == [
        30_036 // 3
    ] * 3
    plan = get_physical_plan(
        SalesLedger(output)._unrecorded(
            make_sales(5, 7).union(make_sales(30_035, 30_040))
        )
    )
    pushed_filters = plan.partition("PushedFilters: ")[2]
    assert "GreaterThanOrEqual(id,5),LessThanOrEqual(id,6)" in pushed_filters


@pytest.mark.parametrize(
    "tries", [tables.PREVIEW_TRIES, (20,)], ids=["looked up", "joined"]
)
def test_preview_skips_any_number_of_unmatched_sales(
    spark, tmp_path, monkeypatch, tries
):
    monkeypatch.setattr(tables, "PREVIEW_TRIES", tries)
    parcels = [
        {
            "parcelid": n,
            "id": 0,
            "longitude": 1.0,
            "latitude": n or None,
            "yearbuilt": 1990 + n,
        }
        for n in range(3)
    ]
    sales = [
        {"id": n, "parcelid": n % 3 if n >= 1000 else n % 2 * 9}
        for n in reversed(range(1200))
    ]
    source = support.write_source(
        tmp_path, properties_2017=parcels, predictions_2017=sales
    )
    preview_df = tables.first_rows_preview(spark, source)
    plan = get_physical_plan(preview_df)
    assert "In(parcelid, [1,2])" in plan and "Exchange hashpartitioning" not in plan
    expected = [(1000, 1991), (1001, 1992), (1003, 1991), (1004, 1992), (1006, 1991)]
    assert [(row.id, row.yearbuilt) for row in preview_df.collect()] == expected
