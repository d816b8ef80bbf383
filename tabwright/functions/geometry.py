"""SQL expression builders for Euclidean distances between a row and a list of centroids."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from tabwright.functions.sql_text import quoted, sql_array

# Expressions with up to this many terms are unrolled so that Spark can use codegen. Above the limit the generated
# method would be too large for the JVM to JIT-compile, so an interpreted loop is used instead.
MAX_UNROLLED_TERMS = 48


def sql_points(points: Iterable[Sequence[float | None]]) -> str:
    """Format points as a nested array literal. Using JSON makes hundreds of points as cheap to plan as one."""
    coordinates = [
        [None if coordinate is None else float(coordinate) for coordinate in point]
        for point in points
    ]
    return f"from_json('{json.dumps(coordinates)}', 'array<array<double>>')"


def sql_point_sets(point_sets: Iterable[Sequence[Sequence[float]]], size: int) -> str:
    """Format point sets as a single literal, padding each set to ``size`` with all-null points."""
    padded = [
        [*points, *[[None] * len(points[0])] * (size - len(points))]
        for points in point_sets
    ]
    return f"from_json('{json.dumps(padded)}', 'array<array<array<double>>>')"


def squared_distance(features: Sequence[str], centroid: Sequence[str]) -> str:
    """Build SQL for the squared distance to a centroid given as SQL expressions. Null if any feature is null."""
    diffs = [
        f"({quoted(feature)} - {coordinate})"
        for feature, coordinate in zip(features, centroid)
    ]
    return "(" + " + ".join(f"{diff} * {diff}" for diff in diffs) + ")"


def sql_squared_distances(
    features: Sequence[str], centroids: str, n_centroids: int | None = None
) -> str:
    """Build SQL for the array of squared distances to each centroid. Pass ``n_centroids`` if the count is fixed."""

    def distance_to(centroid: str) -> str:
        return squared_distance(
            features, [f"{centroid}[{axis}]" for axis in range(len(features))]
        )

    if n_centroids and should_unroll(features, n_centroids):
        return sql_array(
            distance_to(f"{centroids}[{index}]") for index in range(n_centroids)
        )
    return f"transform({centroids}, _centre -> {distance_to('_centre')})"


def should_unroll(features: Sequence[str], n_centroids: int) -> bool:
    """Return whether the distance expression for this many centroids is small enough to unroll."""
    return n_centroids * len(features) <= MAX_UNROLLED_TERMS


def sql_weighted_mean(axes: Sequence[str]) -> str:
    """Build SQL for the mean of points weighted by ``weight``. A single point is returned as is to avoid rounding."""
    return sql_array(
        f"if(count(*) = 1, max({axis}), sum({axis} * weight) / sum(weight))"
        for axis in axes
    )


def sql_argmin(distances: str) -> str:
    """Build SQL for the zero-based index of an array's first minimum. Null if it has only nulls and NaNs."""
    return f"int(array_position({distances}, nanvl(array_min({distances}), NULL)) - 1)"
