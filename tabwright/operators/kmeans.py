"""Euclidean k-means implemented with DataFrame aggregations.

Each iteration of Lloyd's algorithm is a single pass that shuffles only a few partial sums per task. Unlike
MLlib's k-means, this implementation accepts initial centroids, is resumable, is independent of partitioning,
and updates the centroids for every ``k`` of an elbow curve in the same pass. Duplicate points are first
aggregated into one weighted point, and rows with a missing feature are ignored.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Hashable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import count, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tabwright.functions.geometry import (
    sql_argmin,
    sql_point_sets,
    sql_points,
    sql_squared_distances,
    sql_weighted_mean,
)
from tabwright.functions.scalars import all_not_null
from tabwright.functions.sql_text import quoted, sql_array
from tabwright.operators.seeding import starting_centres, build_coreset
from tabwright.sources.journal import Journal
from tabwright.sources.scratch import create_local_dataframe, staged_and_cached

logger = logging.getLogger(__name__)

Centroids = list[list[float]]

# Each restart proposes an initialization. The top candidates are evaluated on all rows and the best is kept.
N_RESTARTS = 20
N_BEST_CANDIDATES = 3
# A fit has converged once updating its centroids would reduce the inertia by at most this fraction.
TOLERANCE = 1e-4


@dataclass(frozen=True)
class KMeansModel:
    """Fitted centroids in ascending order, with the training row count and inertia.

    A cluster's ID is the index of its centroid. ``inertia`` is the sum of squared distances from each row to
    its nearest centroid. ``converged`` is false if the fit hit the iteration limit before converging.
    All fields are plain Python values, so the model can be serialized with ``asdict``.
    """

    features: list[str]
    centres: Centroids
    n: int
    inertia: float
    converged: bool = True

    def assign(self, df: DataFrame, name: str = "cluster") -> DataFrame:
        """Add each row's nearest cluster ID, or null if a feature is missing. Ties go to the lowest ID."""
        distances_sql = sql_squared_distances(
            self.features, "_centres", len(self.centres)
        )
        distances_df = df.withColumn("_centres", expr(sql_points(self.centres)))
        distances_df = distances_df.withColumn("_distances", expr(distances_sql))
        return distances_df.withColumn(name, expr(sql_argmin("_distances"))).drop(
            "_centres", "_distances"
        )

    def centre_of(self, cluster: str = "cluster") -> Column:
        """Return the centroid for the ID in the ``cluster`` column, as an array in feature order."""
        return expr(f"get({sql_points(self.centres)}, {quoted(cluster)})")


@dataclass(frozen=True)
class Iteration:
    """The result of one iteration: cluster sizes, inertia before the update, and updated centroids."""

    sizes: list[int]
    inertia: float
    centres: Centroids


def fit_kmeans(
    df: DataFrame, features: Sequence[str], k: int, seed: int = 42
) -> KMeansModel:
    """Fit ``k`` non-empty clusters. With fewer than ``k`` distinct points, each point is its own cluster."""
    return fit_kmeans_models(df, features, [k], seed)[k]


def fit_kmeans_models(
    df: DataFrame,
    features: Sequence[str],
    k_values: Iterable[int],
    seed: int = 42,
    max_iterations: int | None = None,
) -> dict[int, KMeansModel]:
    """Fit one model per value of ``k``, sharing each pass over the data between all models.

    Each model is iterated until it converges or reaches ``max_iterations``, if given.
    """
    k_values = list(k_values)
    if not features or min(k_values) < 1:
        raise ValueError("K-means needs at least one feature and one cluster")
    axes = _axis_columns(features)
    with staged_and_cached(_aggregate_weighted_points(df, features)) as points:
        coreset = build_coreset(points, axes, max(k_values), seed)
        if not (n := int(coreset.weights.sum())):
            return {k: KMeansModel(list(features), [], 0, 0.0) for k in k_values}
        active_fits = {
            k: starting_centres(coreset, k, N_RESTARTS, seed)[:N_BEST_CANDIDATES]
            for k in k_values
        }
        models = {}
        for _ in islice(count(), max_iterations):
            for k, (centres, iteration) in _iterate_and_select_best(
                points, axes, active_fits
            ).items():
                non_empty_centres = [
                    centre
                    for centre, size in zip(iteration.centres, iteration.sizes)
                    if size
                ]
                if n_missing := min(k, coreset.n_distinct) - len(non_empty_centres):
                    active_fits[k] = [
                        sorted(
                            non_empty_centres
                            + _find_furthest_points(
                                points, axes, non_empty_centres, n_missing
                            )
                        )
                    ]
                elif (
                    _inertia_reduction(centres, iteration)
                    > TOLERANCE * iteration.inertia
                ):
                    active_fits[k] = [sorted(non_empty_centres)]
                else:
                    del active_fits[k]
                # Floating-point error can keep the centroids changing after the inertia has stopped decreasing.
                if k in models and not iteration.inertia < models[k].inertia:
                    active_fits.pop(k, None)
                models[k] = KMeansModel(
                    list(features),
                    centres,
                    n,
                    iteration.inertia,
                    converged=k not in active_fits,
                )
            if not active_fits:
                return models
        logger.warning("K-means has not converged for k in %s", sorted(active_fits))
        return models


def run_lloyd(
    df: DataFrame,
    features: Sequence[str],
    start: Centroids,
    iterations: int,
    journal: Journal,
) -> list[Iteration]:
    """Run a fixed number of Lloyd iterations from the given centroids. Empty clusters keep their centroid.

    Each iteration is checkpointed to the journal with a fingerprint of the points. A later call resumes from the
    last checkpoint with a matching fingerprint, or starts from scratch if there is none.
    """
    with staged_and_cached(_aggregate_weighted_points(df, features)) as points:
        fingerprint = list(
            points.selectExpr("sum(weight)", "bit_xor(xxhash64(*))").first()
        )
        entries = [
            entry for entry in journal.entries() if entry.get("points") == fingerprint
        ]
        if any(entry["start"] != start for entry in entries):
            raise ValueError("The journal belongs to a run with other starting centres")
        history = [Iteration(**entry["iteration"]) for entry in entries[:iterations]]
        while len(history) < iterations:
            trajectory = [start, *(iteration.centres for iteration in history)]
            converged = len(trajectory) > 1 and trajectory[-1] == trajectory[-2]
            history.append(
                history[-1]
                if converged
                else _iterate(points, _axis_columns(features), {0: trajectory[-1]})[0]
            )
            journal.append(
                {
                    "points": fingerprint,
                    "start": start,
                    "iteration": asdict(history[-1]),
                }
            )
    return history


def elbow_curve(spark: SparkSession, models: Mapping[int, KMeansModel]) -> DataFrame:
    """Return one row per fitted model, with columns ``k``, ``n``, ``inertia`` and ``centroids``."""
    rows = [
        (k, model.n, model.inertia, model.centres)
        for k, model in sorted(models.items())
    ]
    return create_local_dataframe(
        spark, rows, "k int, n bigint, inertia double, centroids array<array<double>>"
    )


def find_elbow(models: Mapping[int, KMeansModel]) -> int:
    """Return the ``k`` whose inertia is furthest below the line joining the endpoints of the curve.

    This matches the elbow one would identify visually (Satopaa et al., 2011). Ties go to the smaller ``k``.
    """
    min_k, max_k = min(models), max(models)
    slope = (models[max_k].inertia - models[min_k].inertia) / max(max_k - min_k, 1)
    return min(sorted(models), key=lambda k: models[k].inertia - slope * (k - min_k))


def compare_with_labels(
    df: DataFrame, cluster: str, labels: Sequence[str], model: KMeansModel
) -> DataFrame:
    """Cross-tabulate the model's clusters against known labels, including zero counts.

    Returns the ``labels`` columns, ``cluster``, the row count per pair ``n``, and the total per label ``n_label``.
    """
    counts_sql = sql_array(
        f"count_if({quoted(cluster)} = {cluster_id})"
        for cluster_id in range(len(model.centres))
    )
    totals_df = df.groupBy(*map(quoted, labels)).agg(
        expr(f"CAST({counts_sql} AS array<bigint>) AS counts"),
        expr("count(*) AS n_label"),
    )
    return totals_df.selectExpr(
        *map(quoted, labels), "posexplode(counts) AS (cluster, n)", "n_label"
    )


def _axis_columns(features: Sequence[str]) -> list[str]:
    return [f"axis_{index}" for index in range(len(features))]


def _aggregate_weighted_points(df: DataFrame, features: Sequence[str]) -> DataFrame:
    axes = _axis_columns(features)
    complete_df = df.filter(all_not_null(features))
    points = complete_df.selectExpr(
        *(f"double({quoted(name)}) AS {axis}" for name, axis in zip(features, axes))
    )
    return points.dropna().groupBy(*axes).agg(F.count("*").alias("weight"))


def _iterate_and_select_best(
    points: DataFrame,
    axes: Sequence[str],
    candidates_by_k: Mapping[int, Sequence[Centroids]],
) -> dict[int, tuple[Centroids, Iteration]]:
    """Iterate each candidate centroid set once and return the one with the lowest updated inertia per ``k``."""
    fits = {
        (k, index): centres
        for k, candidates in candidates_by_k.items()
        for index, centres in enumerate(candidates)
    }
    iterations = _iterate(points, axes, fits)
    keys_worst_first = sorted(
        fits,
        key=lambda key: _inertia_reduction(fits[key], iterations[key])
        - iterations[key].inertia,
    )
    return {key[0]: (fits[key], iterations[key]) for key in keys_worst_first}


def _iterate(
    points: DataFrame, axes: Sequence[str], fits: Mapping[Hashable, Centroids]
) -> dict[Hashable, Iteration]:
    """Run one Lloyd iteration for several centroid sets in a single pass."""
    max_k = max(map(len, fits.values()))
    # Passing the centroids as one array literal keeps them out of the generated code, so every iteration reuses it.
    cluster_stats_df = (
        points.selectExpr(
            "*", f"posexplode({sql_point_sets(fits.values(), max_k)}) AS (fit, centres)"
        )
        .selectExpr(
            "fit",
            "weight",
            *axes,
            f"{sql_squared_distances(axes, 'centres', max_k)} AS distances",
        )
        .groupBy("fit", expr(f"{sql_argmin('distances')} AS cluster"))
        .agg(
            expr("sum(weight) AS size"),
            expr("sum(array_min(distances) * weight) AS inertia"),
            expr(f"{sql_weighted_mean(axes)} AS mean"),
        )
    )
    cluster_stats = {(row.fit, row.cluster): row for row in cluster_stats_df.collect()}
    iterations = {}
    for fit_index, (key, centres) in enumerate(fits.items()):
        cluster_rows = [
            cluster_stats.get((fit_index, cluster)) for cluster in range(len(centres))
        ]
        iterations[key] = Iteration(
            sizes=[row.size if row else 0 for row in cluster_rows],
            inertia=math.fsum(row.inertia for row in cluster_rows if row),
            centres=[
                row.mean if row else centre
                for row, centre in zip(cluster_rows, centres)
            ],
        )
    return iterations


def _find_furthest_points(
    points: DataFrame, axes: Sequence[str], centres: Centroids, n_points: int
) -> Centroids:
    """Return the points furthest from their nearest centroid, for reseeding empty clusters."""
    distance = expr(f"array_min({sql_squared_distances(axes, sql_points(centres))})")
    return [
        list(row)
        for row in points.orderBy(distance.desc(), *axes).select(*axes).take(n_points)
    ]


def _inertia_reduction(centres: Centroids, iteration: Iteration) -> float:
    """Return the decrease in inertia from updating each centroid to the mean of its points."""
    shifts = map(math.dist, centres, iteration.centres)
    return sum(size * shift**2 for size, shift in zip(iteration.sizes, shifts))
