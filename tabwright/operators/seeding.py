"""K-means centre initialization over the full dataset (k-means||; Bahmani et al., 2012).

A few passes sample candidates with probability proportional to their squared distance from the existing candidates,
so even a small, distant cluster almost certainly gets one. A final pass assigns every point to its nearest candidate.
The means and weights of the resulting Voronoi cells form a coreset, on which k-means++ selects the initial centres.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, expr, lit

from tabwright.functions.geometry import (
    MAX_UNROLLED_TERMS,
    sql_argmin,
    sql_point_sets,
    sql_squared_distances,
    sql_weighted_mean,
)

SAMPLING_ROUNDS = 3
CANDIDATES_PER_CLUSTER_AND_PASS = 16
CONVERGENCE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Coreset:
    """A weighted summary of the data: each cell's mean (one per row) and row count, and the total distinct points."""

    means: np.ndarray
    weights: np.ndarray
    n_distinct: int


def build_coreset(
    points: DataFrame, features: Sequence[str], k: int, seed: int
) -> Coreset:
    """Build a coreset large enough for ``k`` clusters from distinct points with ``features`` and ``weight`` columns."""
    sample_size = CANDIDATES_PER_CLUSTER_AND_PASS * k
    n_distinct = points.count()
    candidates: list[list[float]] = []
    with_distance = points.withColumn("_distance", lit(1))
    for round_index in range(SAMPLING_ROUNDS):
        candidates += _sample_candidates(
            with_distance, features, sample_size, SAMPLING_ROUNDS * seed + round_index
        )
        with_distance = _with_nearest_candidate(points, features, candidates)
        if len(candidates) == n_distinct:
            break
    agg_exprs = expr(sql_weighted_mean(features)).alias("mean"), F.sum("weight").alias(
        "weight"
    )
    cells = sorted(with_distance.groupBy("_place").agg(*agg_exprs).collect())
    return Coreset(
        np.array([cell.mean for cell in cells]),
        np.array([cell.weight for cell in cells]),
        n_distinct,
    )


def starting_centres(
    cells: Coreset, k: int, restarts: int, seed: int
) -> list[list[list[float]]]:
    """Run k-means++ on the coreset ``restarts`` times and return the distinct converged centre sets, best first."""
    rng = np.random.default_rng([seed, k])
    runs = [
        _run_lloyd(cells, _init_kmeans_plus_plus(cells, k, rng))
        for _ in range(restarts)
    ]
    cost_by_centres = {
        tuple(sorted(map(tuple, centres.tolist()))): cost for cost, centres in runs
    }
    return [
        list(map(list, centres))
        for centres in sorted(cost_by_centres, key=cost_by_centres.get)
    ]


def _sample_candidates(
    points: DataFrame, features: Sequence[str], count: int, seed: int
) -> list[list[float]]:
    """Sample by ``weight * _distance``. Sort keys are coordinate hashes, so they don't depend on partitioning."""
    uniform = f"(shiftrightunsigned(xxhash64({seed}L, {', '.join(features)}), 11) + 1) / pow(2, 53)"
    keyed = points.selectExpr(
        *features, f"try_divide(-ln({uniform}), weight * _distance) AS lot"
    )
    return [
        point
        for *point, sort_key in keyed.orderBy(asc_nulls_last("lot")).take(count)
        if sort_key is not None
    ]


def _with_nearest_candidate(
    points: DataFrame, features: Sequence[str], candidates: list[list[float]]
) -> DataFrame:
    """Add the index of the nearest candidate (``_place``) and the squared distance to it (``_distance``).

    Distances are computed in blocks of candidates small enough for code generation. An aggregation then picks
    the nearest across blocks, which needs no shuffle if the points are already partitioned by their columns.
    """
    size = max(1, MAX_UNROLLED_TERMS // len(features))
    blocks = sql_point_sets(
        [candidates[start : start + size] for start in range(0, len(candidates), size)],
        size,
    )
    exploded = points.selectExpr("*", f"posexplode({blocks}) AS (block, centres)")
    exploded = exploded.withColumn(
        "distances", expr(sql_squared_distances(features, "centres", size))
    )
    index_sql = f"min_by(block * {size} + {sql_argmin('distances')}, array_min(distances)) AS _place"
    return exploded.groupBy(*points.columns).agg(
        expr(index_sql), expr("min(array_min(distances)) AS _distance")
    )


def _init_kmeans_plus_plus(
    cells: Coreset, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++ (Arthur and Vassilvitskii, 2007), adding the best of a few sampled points each step."""
    centres = []
    min_distances = np.full(len(cells.weights), np.inf)
    cum_weights = np.cumsum(cells.weights)
    while len(centres) < k and cum_weights[-1] > 0:
        n_trials = 2 + int(math.log(k)) if centres else 1
        candidates = cells.means[
            np.searchsorted(cum_weights, rng.uniform(0, cum_weights[-1], n_trials))
        ]
        trial_distances = np.minimum(min_distances, _distances(cells.means, candidates))
        best = np.argmin(trial_distances @ cells.weights)
        centres.append(candidates[best])
        min_distances = trial_distances[best]
        cum_weights = np.cumsum(trial_distances[best] * cells.weights)
    return np.array(centres)


def _run_lloyd(cells: Coreset, centres: np.ndarray) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm until the cost converges. Return the cost and the centres."""
    weighted = np.column_stack([cells.means * cells.weights[:, None], cells.weights])
    cost = np.inf
    while True:
        distances = _distances(cells.means, centres)
        previous_cost = cost
        cost = distances.min(axis=0) @ cells.weights
        if not 0 < cost < previous_cost * (1 - CONVERGENCE_TOLERANCE):
            return cost, centres
        totals = np.eye(len(centres))[:, distances.argmin(axis=0)] @ weighted
        centres = np.divide(
            totals[:, :-1], totals[:, -1:], out=centres.copy(), where=totals[:, -1:] > 0
        )


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, with one row per centre and one column per point."""
    return sum((coords - centres[:, [dim]]) ** 2 for dim, coords in enumerate(points.T))
