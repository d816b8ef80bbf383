"""Jobs that cluster flowers by their measurements and compare the clusters with the species labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tabwright.functions.scalars import all_not_null
from tabwright.operators.charts import density_grid
from tabwright.operators.columns import normalize_column_names
from tabwright.operators.joins import lookup_join
from tabwright.operators.kmeans import (
    compare_with_labels,
    elbow_curve,
    fit_kmeans,
    fit_kmeans_models,
)
from tabwright.operators.reshape import union_all
from tabwright.operators.scaling import fit_ranges, min_max_scale
from tabwright.plans.registry import job, storing_job
from tabwright.sources.catalog import MEASUREMENTS, SPECIES, Catalog
from tabwright.sources.csv import read_csv
from tabwright.sources.output import JobOutput

MEASUREMENT_COLUMNS = ("sepal_length", "sepal_width", "petal_length", "petal_width")
WIDTH_COLUMNS = ("petal_width", "sepal_width")
THREE_FEATURE_COLUMNS = (*WIDTH_COLUMNS, "petal_length")

# SMALL_K is one cluster per species, LARGE_K is the elbow point, and MAX_K is the largest k on the elbow curve.
SMALL_K = 3
LARGE_K = 6
MAX_K = 10


def load_labelled_measurements(
    catalog: Catalog, required_columns: Sequence[str] = ()
) -> DataFrame:
    """Join measurements to species names, dropping unmatched rows and rows with nulls in ``required_columns``."""
    complete_rows = catalog.read(MEASUREMENTS).filter(all_not_null(required_columns))
    return lookup_join(complete_rows, catalog.read(SPECIES), ["species_id"]).select(
        "species_id", "species_name", *MEASUREMENT_COLUMNS
    )


def load_sample(spark: SparkSession, path: str) -> DataFrame:
    """Load flowers from CSV files with headers such as ``Sepal.Length``, inferring the schema.

    Measurement columns are cast to double because the type of an all-null column cannot be inferred.
    """
    flowers = normalize_column_names(read_csv(spark, path, text_columns=["Species"]))
    return flowers.withColumns(
        {
            name: col(name).cast("double")
            for name in MEASUREMENT_COLUMNS
            if name in flowers.columns
        }
    )


@storing_job
def labelled_measurements(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Add the species name to each measurement. The result is cached as CSV and reused by later runs."""
    cache = JobOutput(spark, output).cache()
    return cache.table(
        source,
        "labelled_measurements",
        lambda: load_labelled_measurements(Catalog(spark, source)),
    )


@job
def min_max_scale_table(spark: SparkSession, source: str) -> DataFrame:
    """Replace the measurement columns with values min-max scaled to [0, 1] over the whole table."""
    flowers = Catalog(spark, source).read(MEASUREMENTS)
    return min_max_scale(flowers, fit_ranges(flowers, MEASUREMENT_COLUMNS), suffix="")


@job
def measurement_elbow_curve(
    spark: SparkSession, source: str, *, max_k: int = MAX_K
) -> DataFrame:
    """Compute the elbow curve (k-means inertia for each k) for petal and sepal width."""
    return elbow_curve(
        spark,
        fit_kmeans_models(
            load_labelled_measurements(Catalog(spark, source)),
            WIDTH_COLUMNS,
            range(2, max_k + 1),
        ),
    )


@job
def measurement_clusters(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    ks: Sequence[int] = (SMALL_K, LARGE_K),
) -> DataFrame:
    """Cluster flowers on petal and sepal width for each k (3 and 6 by default), and count them by cluster and species.

    Writes ``clustered_flowers``, with the columns ``cluster_of_3`` and ``cluster_of_6``, and
    ``cluster_grid``, which counts flowers by width bins and cluster as an alternative to scatter plots.
    """
    flowers = load_labelled_measurements(Catalog(spark, source), WIDTH_COLUMNS)
    models = fit_kmeans_models(flowers, WIDTH_COLUMNS, ks)
    for k, model in models.items():
        flowers = model.assign(flowers, f"cluster_of_{k}")
    job_output = JobOutput(spark, output)
    stored = job_output.write("clustered_flowers", flowers)
    job_output.write(
        "cluster_grid",
        density_grid(stored, *WIDTH_COLUMNS, by=[f"cluster_of_{k}" for k in models]),
    )
    return union_all(
        compare_with_labels(
            stored, f"cluster_of_{k}", ["species_id", "species_name"], model
        ).select(
            lit(k).alias("k"),
            "cluster",
            "species_id",
            "species_name",
            col("n_label").alias("n_species"),
            "n",
            model.centre_of("cluster")[0].alias("centroid_petal_width"),
            model.centre_of("cluster")[1].alias("centroid_sepal_width"),
        )
        for k, model in models.items()
    )


@job
def measurement_cluster_grid(
    spark: SparkSession, source: str, *, k: int = SMALL_K
) -> DataFrame:
    """Count flowers by petal and sepal width bins, species and cluster, as an alternative to paired scatter plots."""
    flowers = load_labelled_measurements(Catalog(spark, source), WIDTH_COLUMNS)
    model = fit_kmeans(flowers, WIDTH_COLUMNS, k)
    return density_grid(
        model.assign(flowers), *WIDTH_COLUMNS, by=["species_name", "cluster"]
    )


@job
def measurement_clusters_three_features(
    spark: SparkSession, source: str, *, k: int = LARGE_K
) -> DataFrame:
    """Assign each flower to one of ``k`` clusters (six by default) on petal width, sepal width and petal length."""
    flowers = load_labelled_measurements(
        Catalog(spark, source), THREE_FEATURE_COLUMNS
    ).select("species_name", *THREE_FEATURE_COLUMNS)
    model = fit_kmeans(flowers, THREE_FEATURE_COLUMNS, k)
    return model.assign(flowers).withColumn("centroid", model.centre_of("cluster"))
