import pytest

from tabwright.plans.parcels import cleaning, locations, profile
from tabwright.plans.parcels.sql import KMEANS_RESUMED_SQL
from tabwright.sources.output import JobOutput
from tests.support import assert_matches_sql, query_to_pandas


@pytest.fixture(scope="module")
def parcels(source):
    return query_to_pandas("FROM properties_2017", source)


def assert_near_quantile(estimate, values, quantile, rank_error):
    assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1


def test_approximate_quartiles(spark, source, parcels):
    rows = profile.approx_quantile_summary(spark, source).collect()
    assert len(rows) == 37
    for row in rows:
        values = parcels[row.feature].dropna()
        assert (row.n, row.min, row.max) == (len(values), values.min(), values.max())
        for estimate, quantile in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
            assert_near_quantile(estimate, values, quantile, 0.001)


def test_approximate_distinct_counts(spark, source, parcels):
    estimates = {
        row.feature: row.n_distinct
        for row in profile.approx_distinct_counts(spark, source).collect()
    }
    assert estimates == pytest.approx(parcels.nunique(dropna=False).to_dict(), rel=0.05)


def test_approximate_most_frequent_values(spark, source, parcels):
    rows = profile.approx_most_frequent(spark, source).collect()
    assert len(rows) == 6
    for row in rows:
        counts = parcels[row.feature].value_counts()
        assert (counts[row.value], row.frequency) == pytest.approx(
            (counts.max(),) * 2, abs=0.001 * row.n
        )


def test_approximate_outlier_bounds_per_zip_code(spark, source, parcels):
    by_zip = dict(
        list(
            parcels.dropna(subset="taxvaluedollarcnt")
            .groupby("regionidzip")
            .taxvaluedollarcnt
        )
    )
    rows = cleaning.approx_outlier_fences(spark, source).collect()
    assert sorted(row.regionidzip for row in rows) == sorted(by_zip)
    for row in rows:
        values = by_zip[row.regionidzip]
        assert_near_quantile(row.q1, values, 0.25, 0.005)
        assert_near_quantile(row.q3, values, 0.75, 0.005)
        assert (row.n, row.n_outliers) == (
            len(values),
            sum(~values.between(row.lower_bound, row.upper_bound)),
        )


def test_dense_parcels_are_written_unchanged(spark, source, parcels, tmp_path):
    dense_pdf = cleaning.drop_sparse(spark, source, str(tmp_path)).toPandas()
    columns = ", ".join(parcels.columns[parcels.count() >= len(parcels) / 2])
    expected = f"SELECT {columns} FROM properties_2017 WHERE parcelid IN {dense_pdf.parcelid.tolist()}"
    assert_matches_sql(
        JobOutput(spark, str(tmp_path)).table("dense_parcels").read(), expected, source
    )


def test_writes_one_table_per_completeness_threshold(spark, source, parcels, tmp_path):
    retained = (
        cleaning.drop_sparse_columns(spark, source, str(tmp_path))
        .filter("kept")
        .toPandas()
    )
    for percent in (90, 100):
        stored_df = (
            JobOutput(spark, str(tmp_path))
            .table(f"parcels_{percent}_percent_filled")
            .read()
        )
        assert stored_df.columns == list(
            retained.feature[retained.proportion == percent / 100]
        )
        assert stored_df.count() == len(parcels)


def test_resumed_kmeans_matches_uninterrupted_trace(spark, source, tmp_path):
    assert (
        locations.kmeans_resumed(spark, source, str(tmp_path), iterations=2).count()
        == 8
    )
    assert_matches_sql(
        locations.kmeans_resumed(spark, source, str(tmp_path)),
        KMEANS_RESUMED_SQL,
        source,
    )
