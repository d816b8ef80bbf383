"""Nearest-centroid assignment that scales to any number of centroids."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, arrow_udf, col, expr, lit, sqrt

from tabwright.functions.geometry import (
    should_unroll,
    sql_argmin,
    sql_points,
    squared_distance,
    sql_squared_distances,
)
from tabwright.functions.scalars import all_not_null
from tabwright.functions.sql_text import quoted_col, quoted, sql_array, sql_double
from tabwright.operators.joins import join_group_statistics, lookup_join
from tabwright.operators.scaling import fit_ranges
from tabwright.sources.scratch import materialize, stage

# Up to this many centroids are inlined in the query plan and searched by brute force.
MAX_LISTED_CENTRES = 1024
# With more centroids, a grid is refined until every cell has at most this many nearest-centroid candidates.
MAX_CANDIDATES = 32
# Subdivisions per axis at each grid level. Must be a power of two so that cells nest exactly.
SPLITS_PER_AXIS = 4
# At this depth, cells span 1e-12 of the data's extent, so only tied centroids remain as candidates.
MAX_GRID_DEPTH = 20


def compute_centroids(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Return each non-null label as ``cluster``, with the mean of its rows without null features as ``centre``."""
    means_sql = sql_array(f"double(avg({quoted(name)}))" for name in features)
    grouped = df.filter(all_not_null([*features, label])).groupBy(
        quoted_col(label).alias("cluster")
    )
    return grouped.agg(expr(means_sql).alias("centre"))


def assign_nearest_centroid(
    df: DataFrame, features: Sequence[str], centres: DataFrame
) -> DataFrame:
    """Add the nearest centroid's ``cluster`` and the ``squared_distance`` to it. Ties go to the lowest cluster.

    ``centres`` has the schema returned by :func:`compute_centroids`. Both new columns are null if a feature is
    missing or there are no centroids. A small set of centroids needs no join. With a large set, each row is
    joined only to the candidates for its grid cell; the result is still exact.
    """
    centres = materialize(centres)
    centre_rows = sorted(centres.take(MAX_LISTED_CENTRES + 1))
    if len(centre_rows) <= MAX_LISTED_CENTRES:
        labels = lit([row.cluster for row in centre_rows]).cast(
            f"array<{dict(centres.dtypes)['cluster']}>"
        )
        assigned_df = _with_nearest_centroid(
            df, features, [row.centre for row in centre_rows]
        ).withColumn("_labels", labels)
    else:
        assigned_df = _brute_force_nearest(
            _with_candidate_centroids(df, features, centres), features
        )
    return assigned_df.selectExpr(
        *map(quoted, df.columns),
        "_labels[_place] AS cluster",
        "_distance AS squared_distance",
    )


def _with_nearest_centroid(
    df: DataFrame, features: Sequence[str], centres: Sequence[Sequence[float]]
) -> DataFrame:
    """Add the index (``_place``) and squared distance (``_distance``) of the nearest centroid, the first on a tie.

    If the list is short enough to unroll into generated code, the search runs in the JVM instead of a UDF.
    """
    centres_literal = expr(sql_points(centres))
    if should_unroll(features, len(centres)):
        return _brute_force_nearest(
            df.withColumn("_centres", centres_literal), features, len(centres)
        )
    assigned_df = df.withColumn(
        "_place", _nearest_centroid_index(centres, features)
    ).withColumn("_centres", centres_literal)
    distance_sql = squared_distance(
        features, [f"_centres[_place][{axis}]" for axis in range(len(features))]
    )
    return assigned_df.withColumn("_distance", expr(distance_sql)).drop("_centres")


def _brute_force_nearest(
    df: DataFrame, features: Sequence[str], count: int | None = None
) -> DataFrame:
    distances_df = df.withColumn(
        "_distances", expr(sql_squared_distances(features, "_centres", count))
    )
    nearest_exprs = {
        "_place": sql_argmin("_distances"),
        "_distance": "nanvl(array_min(_distances), NULL)",
    }
    return distances_df.withColumns(
        {name: expr(sql) for name, sql in nearest_exprs.items()}
    ).drop("_centres", "_distances")


def _nearest_centroid_index(
    centres: Sequence[Sequence[float]], features: Sequence[str]
) -> Column:
    """Return the index of the nearest centroid, the first on a tie.

    Spark SQL can only loop over a hundred centroids in interpreted mode. NumPy on Arrow batches is many times faster.
    """

    @arrow_udf("int")
    def find_nearest(*axes: pa.Array) -> pa.Array:
        coordinates = [axis.to_numpy(zero_copy_only=False) for axis in axes]
        min_distances = np.full(len(axes[0]), np.inf)
        nearest_indices = np.full(len(axes[0]), -1, np.int32)
        for index, centre in enumerate(centres):
            distances = sum(
                (values - coordinate) ** 2
                for values, coordinate in zip(coordinates, centre)
            )
            np.putmask(nearest_indices, distances < min_distances, index)
            np.fmin(min_distances, distances, out=min_distances)
        return pa.array(nearest_indices, mask=nearest_indices < 0)

    return find_nearest(*(quoted_col(name).cast("double") for name in features))


def _with_candidate_centroids(
    df: DataFrame, features: Sequence[str], centres: DataFrame
) -> DataFrame:
    """Add each row's candidate centroids by refining a grid until each occupied cell has only a few.

    Based on Kanungo et al. (2002). A cell inherits its parent's candidates and prunes those whose distance to
    its midpoint exceeds the minimum by more than the cell diagonal, as they cannot be nearest to any point in it.
    """
    points_df = stage(df.filter(all_not_null(features)).select(*map(quoted, features)))
    ranges = fit_ranges(points_df, features)
    origin = [sql_double(axis.minimum) for axis in ranges]
    cell_width = (
        max((axis.maximum or 0.0) - (axis.minimum or 0.0) for axis in ranges) * 2 or 1.0
    )
    candidates_df = centres.withColumn(
        "_cell", array_repeat(lit(0).cast("long"), len(features))
    )
    for _ in range(MAX_GRID_DEPTH):
        cell_width /= SPLITS_PER_AXIS
        width_sql = sql_double(cell_width)
        cell = expr(
            sql_array(
                f"floor(({quoted(n)} - {low}) / {width_sql})"
                for n, low in zip(features, origin)
            )
        )
        occupied_df = points_df.select(cell.alias("_cell")).distinct()
        occupied_df = materialize(
            occupied_df.withColumn(
                "parent", expr(f"transform(_cell, i -> i div {SPLITS_PER_AXIS})")
            )
        )
        deltas = [
            f"centre[{axis}] - {low} - (_cell[{axis}] + 0.5D) * {width_sql}"
            for axis, low in enumerate(origin)
        ]
        midpoint_distance = sqrt(
            expr(" + ".join(f"pow({delta}, 2)" for delta in deltas))
        )
        inherited_df = lookup_join(
            candidates_df.withColumnRenamed("_cell", "parent"), occupied_df, ["parent"]
        )
        min_distance_df = inherited_df.groupBy("_cell").agg(
            F.min(midpoint_distance).alias("shortest")
        )
        # The tolerance factors allow for floating-point error.
        is_candidate = midpoint_distance <= col("shortest") * (
            1 + 1e-12
        ) + 1.01 * cell_width * math.sqrt(len(features))
        pruned_df = join_group_statistics(
            inherited_df, min_distance_df, ["_cell"]
        ).filter(is_candidate)
        candidates_df = stage(pruned_df.select("_cell", "cluster", "centre"))
        if (
            candidates_df.groupBy("_cell")
            .count()
            .filter(f"count > {MAX_CANDIDATES}")
            .isEmpty()
        ):
            break
    cell_candidates_df = candidates_df.groupBy("_cell").agg(
        expr("sort_array(collect_list(struct(cluster, centre))) AS all")
    )
    cell_candidates_df = cell_candidates_df.selectExpr(
        "_cell", "all.cluster AS _labels", "all.centre AS _centres"
    )
    return join_group_statistics(
        df.withColumn("_cell", cell), cell_candidates_df, ["_cell"]
    )
