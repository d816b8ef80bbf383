"""Parcel location jobs: spatial density, and distances to precomputed or fitted centroids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, sqrt

from tabwright.operators.charts import density_grid
from tabwright.operators.kmeans import KMeansModel, fit_kmeans, run_lloyd
from tabwright.operators.nearest import assign_nearest_centroid, compute_centroids
from tabwright.operators.reshape import union_all
from tabwright.operators.scaling import fit_ranges
from tabwright.plans.parcels.roll import LOCATION_COLUMNS, load_geocoded_parcels
from tabwright.plans.registry import job
from tabwright.sources.catalog import Catalog
from tabwright.sources.output import JobOutput
from tabwright.sources.scratch import create_local_dataframe, materialize

NUM_REGIONS = 4

# Centers of the bounding box's four quadrants, as fractions of the longitude and latitude ranges.
QUADRANT_CENTERS = ((0.25, 0.25), (0.25, 0.75), (0.75, 0.25), (0.75, 0.75))


def fit_regions(df: DataFrame, k: int = NUM_REGIONS) -> KMeansModel:
    """Fit a k-means model that clusters rows into geographic regions by their coordinates."""
    return fit_kmeans(df, LOCATION_COLUMNS, k)


def with_region(df: DataFrame, model: KMeansModel) -> DataFrame:
    """Add ``cluster``, ``centroid_longitude`` and ``centroid_latitude``."""
    centroid = model.centre_of("cluster")
    return model.assign(df).withColumns(
        {"centroid_longitude": centroid[0], "centroid_latitude": centroid[1]}
    )


@job
def location_density_grid(spark: SparkSession, source: str) -> DataFrame:
    """Count parcels per grid cell and county, as an alternative to a scatter plot."""
    parcels = load_geocoded_parcels(Catalog(spark, source)).filter("fips IS NOT NULL")
    return density_grid(parcels, *LOCATION_COLUMNS, by=["fips"])


@job
def nearest_centroid_assignment(spark: SparkSession, source: str) -> DataFrame:
    """Assign each parcel to the nearest city centroid, which may belong to a different city than the parcel."""
    parcels = load_geocoded_parcels(Catalog(spark, source))
    city_centroids = compute_centroids(parcels, LOCATION_COLUMNS, "regionidcity")
    assigned = assign_nearest_centroid(
        parcels.select("parcelid", *LOCATION_COLUMNS), LOCATION_COLUMNS, city_centroids
    )
    return assigned.select(
        "parcelid", "cluster", sqrt("squared_distance").alias("distance")
    )


@job
def centroid_inertia(spark: SparkSession, source: str) -> DataFrame:
    """Compute the k-means inertia of the county centroids and the city centroids over all parcels."""
    parcels = load_geocoded_parcels(Catalog(spark, source))
    scores = []
    for group_column in ("fips", "regionidcity"):
        centroids = materialize(
            compute_centroids(parcels, LOCATION_COLUMNS, group_column)
        )
        score = assign_nearest_centroid(
            parcels.select(*LOCATION_COLUMNS), LOCATION_COLUMNS, centroids
        ).select(
            lit(group_column).alias("centres"),
            lit(centroids.count()).cast("long").alias("k"),
            count("*").alias("n"),
            F.sum("squared_distance").alias("inertia"),
        )
        scores.append(score)
    return union_all(scores)


@job
def kmeans_resumed(
    spark: SparkSession, source: str, output: str | None = None, *, iterations: int = 10
) -> DataFrame:
    """Run k-means on parcel locations from fixed initial centroids, returning one row per iteration and cluster.

    Centroids are checkpointed after each iteration, so rerunning with the same ``output`` resumes an
    interrupted run. If the locations have changed since then, the run restarts from scratch.
    """
    parcels = load_geocoded_parcels(Catalog(spark, source))
    ranges = fit_ranges(parcels, LOCATION_COLUMNS)
    history = []
    if ranges[0].minimum is not None:
        initial_centroids = [
            [
                axis.minimum + fraction * (axis.maximum - axis.minimum)
                for axis, fraction in zip(ranges, center)
            ]
            for center in QUADRANT_CENTERS
        ]
        journal = JobOutput(spark, output).journal("kmeans_iterations")
        history = run_lloyd(
            parcels, LOCATION_COLUMNS, initial_centroids, iterations, journal
        )
    rows = [
        (iteration_number, cluster, size, *iteration.centres[cluster])
        for iteration_number, iteration in enumerate(history, start=1)
        for cluster, size in enumerate(iteration.sizes)
    ]
    schema = "iteration int, cluster int, n bigint, centroid_longitude double, centroid_latitude double"
    return create_local_dataframe(spark, rows, schema)
