"""Jobs that cluster the cleaned homes by location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabwright.operators.charts import density_grid, histogram
from tabwright.operators.kmeans import elbow_curve, find_elbow, fit_kmeans_models
from tabwright.plans.homes.cleaning import (
    DEFAULT_CLEANING_RULES,
    CleaningRules,
    clean_homes,
)
from tabwright.plans.parcels.locations import NUM_REGIONS, fit_regions, with_region
from tabwright.plans.parcels.roll import LOCATION_COLUMNS
from tabwright.plans.registry import job
from tabwright.sources.catalog import Catalog
from tabwright.sources.output import JobOutput

# Largest k on the elbow curve, which starts at k=2.
MAX_REGIONS = 11


@job
def geo_elbow_curve(
    spark: SparkSession,
    source: str,
    *,
    max_k: int = MAX_REGIONS,
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
) -> DataFrame:
    """Compute the elbow curve (k-means inertia for each k) for the locations of the cleaned homes."""
    homes = _load_home_locations(spark, source, rules)
    return elbow_curve(
        spark, fit_kmeans_models(homes, LOCATION_COLUMNS, range(2, max_k + 1))
    )


@job
def geo_clusters(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    k: int = NUM_REGIONS,
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
) -> DataFrame:
    """Group the cleaned homes into ``k`` geographic clusters (four by default).

    Also writes ``location_histograms``, and ``cluster_map`` with home counts by grid cell and cluster.
    """
    homes = _load_home_locations(spark, source, rules)
    clustered = with_region(homes, fit_regions(homes, k))
    job_output = JobOutput(spark, output)
    job_output.write(
        "location_histograms", histogram(homes, LOCATION_COLUMNS, bins=None)
    )
    job_output.write(
        "cluster_map", density_grid(clustered, *LOCATION_COLUMNS, by=["cluster"])
    )
    return clustered


@job
def choose_cluster_count(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    max_k: int = MAX_REGIONS,
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
) -> DataFrame:
    """Select the number of geographic clusters with the elbow method, and assign each home to a cluster.

    Returns each home with the selected ``k``, its cluster and the cluster centroid. Also reports the elbow curve.
    """
    homes = _load_home_locations(spark, source, rules)
    models = fit_kmeans_models(homes, LOCATION_COLUMNS, range(2, max_k + 1))
    k = find_elbow(models)
    curve = [
        {"k": n_clusters, "inertia": model.inertia}
        for n_clusters, model in sorted(models.items())
    ]
    JobOutput(spark, output).report("cluster_count", {"chosen": k, "curve": curve})
    return with_region(homes.withColumn("k", lit(k)), models[k])


def _load_home_locations(
    spark: SparkSession, source: str, rules: CleaningRules
) -> DataFrame:
    return clean_homes(Catalog(spark, source), rules, LOCATION_COLUMNS).homes.select(
        "parcelid", *LOCATION_COLUMNS
    )
