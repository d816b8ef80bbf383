import numpy as np
import pandas as pd
import pytest

from tabwright.operators import kmeans, nearest, seeding
from tabwright.operators.kmeans import (
    KMeansModel,
    find_elbow,
    fit_kmeans,
    fit_kmeans_models,
    run_lloyd,
)
from tabwright.sources.journal import Journal
from tests.support import best_inertia, get_physical_plan, rows_of, squared_distances

XY = ["x", "y"]
CLUSTER_CENTERS = [[0, 0], [1, 30], [30, 2], [31, 31]]


def table(spark, points):
    return spark.createDataFrame(pd.DataFrame(np.array(points, float), columns=XY))


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(0)
    return np.vstack(
        [
            rng.normal(center, 1, (size, 2))
            for center, size in zip(CLUSTER_CENTERS, (3000, 2000, 1000, 800))
        ]
    )


def test_inertia_is_near_optimal_for_each_k(spark, points):
    models = fit_kmeans_models(table(spark, points), XY, range(2, 9))
    for k, model in models.items():
        assert (model.n, len(model.centres), model.centres) == (
            len(points),
            k,
            sorted(model.centres),
        )
        assert model.inertia == pytest.approx(
            squared_distances(points, model.centres).min(axis=1).sum()
        )
        assert model.inertia <= 1.03 * best_inertia(points, k)
    np.testing.assert_allclose(models[4].centres, CLUSTER_CENTERS, atol=0.2)
    assert find_elbow(models) == 4


def test_fit_is_independent_of_row_order_and_partitioning(spark, points):
    baseline_model = fit_kmeans(table(spark, points), XY, 6)
    reordered_model = fit_kmeans(table(spark, points[::-1]).repartition(3), XY, 6)
    np.testing.assert_allclose(
        baseline_model.centres, reordered_model.centres, rtol=1e-9
    )


def test_finds_small_cluster_among_many_distinct_points(spark):
    large_clusters_df = spark.range(300_000).selectExpr(
        "id % 2 * 9 + randn(1) AS x", "randn(2) AS y"
    )
    small_cluster_df = spark.range(12).selectExpr("300 + id / 100 AS x", "300D AS y")
    model = fit_kmeans(large_clusters_df.union(small_cluster_df), XY, 3)
    np.testing.assert_allclose(
        model.centres, [[0, 0], [9, 0], [300.055, 300]], atol=0.02
    )
    assert (model.n, model.converged) == (300_012, True)


def test_selects_best_initialization_on_all_rows_and_reports_non_convergence(
    spark, points, monkeypatch
):
    bad_init = [[0, 0], [0, 1], [1, 0], [9, 9]]
    good_init = [[x + 3, y] for x, y in CLUSTER_CENTERS]
    monkeypatch.setattr(
        kmeans, "starting_centres", lambda *_: [bad_init, good_init, bad_init]
    )
    (model,) = fit_kmeans_models(
        table(spark, points), XY, [4], max_iterations=1
    ).values()
    assert (model.centres, model.converged) == (good_init, False)


def test_distant_outlier_gets_its_own_cluster(spark, points, monkeypatch):
    monkeypatch.setattr(seeding, "CANDIDATES_PER_CLUSTER_AND_PASS", 1)
    assert fit_kmeans(table(spark, [*points, [1e5, 1e5]]), XY, 5).centres[-1] == [
        1e5,
        1e5,
    ]


def test_no_empty_clusters_when_initialization_misses_rare_points(spark, monkeypatch):
    monkeypatch.setattr(
        kmeans, "starting_centres", lambda *_: [[[0, 0], [9, 9], [50, 50]]]
    )
    model = fit_kmeans(table(spark, [[0, 0], [9, 9]] * 2000 + [[4, 4], [5, 5]]), XY, 4)
    assert (model.centres, model.inertia) == ([[0, 0], [4, 4], [5, 5], [9, 9]], 0)


def test_distinct_points_become_centroids_when_fewer_than_k(spark):
    df = spark.createDataFrame(
        [(0.1, 0.7)] * 3 + [(0.3, 0.2), (None, 5.0)], "x double, y double"
    )
    model = fit_kmeans(df, XY, 5)
    assert model == KMeansModel(XY, [[0.1, 0.7], [0.3, 0.2]], 4, 0.0)
    empty_model = fit_kmeans(df.filter("x IS NULL"), XY, 5)
    assert (
        rows_of(empty_model.assign(df).select("cluster", empty_model.centre_of()))
        == [(None, None)] * 5
    )


@pytest.mark.parametrize("k", [3, 40], ids=["written out", "looped"])
def test_assign_breaks_ties_by_lowest_cluster_id_and_skips_incomplete_rows(spark, k):
    model = KMeansModel(XY, [[2.0 * i, 0.0] for i in range(k)], 0, 0.0)
    assigned_df = model.assign(
        spark.createDataFrame([(1, 0), (4, 9), (None, 0)], "x long, y long")
    )
    assert rows_of(assigned_df.select("x", "cluster", model.centre_of())) == [
        (1, 0, [0, 0]),
        (4, 2, [4, 0]),
        (None, None, None),
    ]


def test_fit_and_assign_treat_nan_as_missing(spark):
    df = spark.createDataFrame([(1.0, 1.0), (float("nan"), 2.0)], "x double, y double")
    model = fit_kmeans(df, XY, 2)
    assert (model.centres, rows_of(model.assign(df).select("y", "cluster"))) == (
        [[1, 1]],
        [(1, 0), (2, None)],
    )


def test_interrupted_run_resumes_from_last_checkpoint(
    spark, points, tmp_path, monkeypatch
):
    df = table(spark, points)
    initial_centroids = [[0.0, 0.0], [0.5, 0.5], [1.0, 1.0], [900.0, 900.0]]
    full_run = run_lloyd(
        df, XY, initial_centroids, 4, Journal(spark, str(tmp_path / "whole"))
    )
    assert (full_run[-1].sizes[3], full_run[-1].centres[3]) == (0, initial_centroids[3])

    journal = Journal(spark, str(tmp_path / "stopped"))
    run_lloyd(df, XY, initial_centroids, 3, journal)
    calls, original_iterate = [], kmeans._iterate
    monkeypatch.setattr(
        kmeans, "_iterate", lambda *args: calls.append(1) or original_iterate(*args)
    )
    resumed_run = run_lloyd(df, XY, initial_centroids, 4, journal)
    assert len(calls) <= 1
    assert [iteration.sizes for iteration in resumed_run] == [
        iteration.sizes for iteration in full_run
    ]
    np.testing.assert_allclose(
        resumed_run[-1].centres, full_run[-1].centres, rtol=1e-12
    )
    with pytest.raises(ValueError, match="other starting centres"):
        run_lloyd(df, XY, initial_centroids[:2], 4, journal)


@pytest.mark.parametrize("listed", [1024, 0], ids=["listed", "by grid"])
def test_nearest_centroid_is_exact_with_many_centroids(spark, monkeypatch, listed):
    monkeypatch.setattr(nearest, "MAX_LISTED_CENTRES", listed)
    rng = np.random.default_rng(4)
    centroids = rng.integers(0, 30, (150, 2)).astype(float)
    query_points = np.vstack([rng.integers(-10, 40, (500, 2)), [[300, -200]]])
    centroids_df = spark.createDataFrame(
        enumerate(centroids.tolist()), "cluster long, centre array<double>"
    )
    df = table(spark, query_points).union(spark.sql("SELECT double(NULL), 1D"))
    distances = squared_distances(query_points, centroids)
    expected = sorted(
        zip(*query_points.T, distances.argmin(axis=1), distances.min(axis=1))
    )
    assigned_df = nearest.assign_nearest_centroid(df, XY, centroids_df)
    assert rows_of(assigned_df) == [*expected, (None, 1, None, None)]
    assert "NestedLoop" not in get_physical_plan(assigned_df)


def test_nearest_centroid_avoids_python_udf_with_few_centroids(spark):
    centroids_df = spark.createDataFrame(
        pd.DataFrame({"cluster": [7, 8], "centre": [[0.0, 0.0], [4.0, 0.0]]})
    )
    assigned_df = nearest.assign_nearest_centroid(
        spark.range(2, 4).selectExpr("id AS x", "1 AS y"), XY, centroids_df
    )
    assert rows_of(assigned_df) == [(2, 1, 7, 5), (3, 1, 8, 2)]
    assert "Python" not in get_physical_plan(assigned_df)


def test_nearest_centroid_is_null_without_centroids(spark):
    df = spark.sql("SELECT 1D AS x, 2D AS y, bigint(NULL) AS city")
    assigned_df = nearest.assign_nearest_centroid(
        df, XY, nearest.compute_centroids(df, XY, "city")
    )
    assert rows_of(assigned_df) == [(1, 2, None, None, None)]
