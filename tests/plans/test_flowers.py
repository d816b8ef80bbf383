import numpy as np
import pandas as pd
import pytest

from tabwright.operators.kmeans import fit_kmeans
from tabwright.plans.flowers import jobs
from tabwright.plans.flowers.sql import LABELLED_MEASUREMENTS_SQL
from tabwright.sources.output import JobOutput
from tests import support

WIDTH_COLUMNS = ["petal_width", "sepal_width"]


@pytest.fixture(scope="module")
def flowers(source):
    return support.query_to_pandas(LABELLED_MEASUREMENTS_SQL, source).dropna(
        subset=WIDTH_COLUMNS
    )


def test_width_elbow_curve_is_near_optimal(spark, source, flowers):
    curve_df = jobs.measurement_elbow_curve(spark, source)
    support.assert_good_elbow_curve(
        curve_df, flowers[WIDTH_COLUMNS].to_numpy(), range(2, 11), slack=0.05
    )


def test_clusters_are_cross_tabulated_with_species(spark, source, flowers, tmp_path):
    crosstab_pdf = jobs.measurement_clusters(spark, source, str(tmp_path)).toPandas()
    clustered_pdf = (
        JobOutput(spark, str(tmp_path)).table("clustered_flowers").read().toPandas()
    )
    grid_df = spark.read.parquet(str(tmp_path / "cluster_grid"))
    support.assert_grid_counts(
        grid_df,
        clustered_pdf,
        "petal_width",
        "sepal_width",
        ["cluster_of_3", "cluster_of_6"],
    )
    assert sorted(set(crosstab_pdf.k)) == [3, 6]
    for k, rows in crosstab_pdf.groupby("k"):
        centroids = rows.groupby("cluster")[
            ["centroid_petal_width", "centroid_sepal_width"]
        ].first()
        distances = support.squared_distances(flowers[WIDTH_COLUMNS], centroids)
        assert distances.min(axis=1).sum() <= 1.05 * support.best_inertia(
            flowers[WIDTH_COLUMNS].to_numpy(), k
        )
        expected = pd.crosstab(distances.argmin(axis=1), flowers.species_id.to_numpy())
        assert np.array_equal(
            rows.pivot(index="cluster", columns="species_id", values="n"), expected
        )
        assert rows.n_species.equals(rows.groupby("species_id").n.transform("sum"))
        assert list(clustered_pdf.groupby(f"cluster_of_{k}").size()) == list(
            expected.sum(axis=1)
        )


def test_grid_counts_all_flowers_by_species_and_cluster(spark, source, flowers):
    centroids = fit_kmeans(
        spark.createDataFrame(flowers[WIDTH_COLUMNS]), WIDTH_COLUMNS, 3
    ).centres
    clustered_pdf = flowers.assign(
        cluster=support.squared_distances(flowers[WIDTH_COLUMNS], centroids).argmin(
            axis=1
        )
    )
    grid_df = jobs.measurement_cluster_grid(spark, source)
    support.assert_grid_counts(
        grid_df,
        clustered_pdf,
        "petal_width",
        "sepal_width",
        ["species_name", "cluster"],
    )


def test_three_feature_clustering_labels_all_complete_rows(spark, source, flowers):
    clustered_pdf = jobs.measurement_clusters_three_features(spark, source).toPandas()
    assert len(clustered_pdf) == flowers.petal_length.count()
    support.assert_near_optimal_clusters(
        clustered_pdf,
        [*WIDTH_COLUMNS, "petal_length"],
        np.stack(clustered_pdf.centroid),
        6,
        slack=0.05,
    )


def test_load_sample_normalizes_column_names(spark, tmp_path):
    (tmp_path / "sample.csv").write_text(
        "Sepal.Length,Petal.Width,Species\n5.1,,007\n,,\n"
    )
    sample_df = jobs.load_sample(spark, str(tmp_path))
    assert sample_df.dtypes == [
        ("sepal_length", "double"),
        ("petal_width", "double"),
        ("species", "string"),
    ]
    assert support.rows_of(sample_df) == [(5.1, None, "007"), (None, None, None)]
