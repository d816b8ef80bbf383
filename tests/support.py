"""Test helpers for comparing results with DuckDB and reference implementations, and for writing source data."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tabwright.plans.sql_fragments import get_column_types, f_upper_tail_sql
from tabwright.sources.catalog import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
}
_DUCKDB_TYPES = {"int": "INTEGER", "string": "VARCHAR", "array<int>": "INTEGER[]"}


def connect_duckdb(source: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with each table in the source folder registered as a view."""
    connection = duckdb.connect()
    for path in Path(source).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def query_to_pandas(sql: str, source: str) -> pd.DataFrame:
    """Run a DuckDB query and return a pandas DataFrame, using the same type conversions as ``toPandas``."""
    with connect_duckdb(source) as connection:
        return connection.sql(sql).to_arrow_table().to_pandas()


def assert_matches_sql(result_df: DataFrame, sql: str, source: str) -> None:
    """Assert that a DataFrame has the same schema and rows as the DuckDB query result."""
    with connect_duckdb(source) as connection:
        expected = connection.sql(sql)
        assert result_df.columns == expected.columns
        assert [_DUCKDB_TYPES.get(t, t.upper()) for _, t in result_df.dtypes] == list(
            map(str, expected.types)
        )
        assert_same_rows(result_df.collect(), expected.fetchall())


def assert_same_rows(
    actual: Iterable[Sequence[Any]], expected: Iterable[Sequence[Any]]
) -> None:
    """Assert that two collections contain the same rows in any order, within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, but expected {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert got == wanted or _is_close(got, wanted), f"{got} differs from {wanted}"


def rows_of(df: DataFrame) -> list[tuple[Any, ...]]:
    """Collect a DataFrame as tuples, sorted by all columns in order with nulls last."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def write_table(path: Path, table: str, rows: Iterable[Mapping[str, Any]]) -> None:
    """Write rows to Parquet using a source table's schema. Omitted columns default to null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in get_column_types(table).items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_source(folder: Path, **tables: Iterable[Mapping[str, Any]]) -> str:
    """Write a source folder and return its path. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def squared_distances(
    points: np.ndarray, centroids: Sequence[Sequence[float]]
) -> np.ndarray:
    """Return pairwise squared Euclidean distances, with one row per point and one column per centroid."""
    return (
        (np.asarray(points, float)[:, None, :] - np.asarray(centroids, float)[None])
        ** 2
    ).sum(axis=2)


def best_inertia(points: np.ndarray, k: int, runs: int = 10) -> float:
    """Return the lowest inertia over several reference k-means++ runs on all points, each run to convergence."""
    rng = np.random.default_rng(k)
    min_inertia = math.inf
    for _ in range(runs):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            weights = squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [centroids, rng.choice(points, p=weights / weights.sum())]
            )
        for _ in range(300):
            labels = squared_distances(points, centroids).argmin(axis=1)
            previous = centroids
            centroids = np.array(
                [points[labels == j].mean(axis=0) for j in np.unique(labels)]
            )
            if np.array_equal(previous, centroids):
                break
        min_inertia = min(
            min_inertia, squared_distances(points, centroids).min(axis=1).sum()
        )
    return min_inertia


def assert_near_optimal_clusters(
    pdf: pd.DataFrame,
    features: Sequence[str],
    centroids: np.ndarray,
    k: int,
    slack: float,
) -> None:
    """Assert that each row is assigned to the nearest of ``k`` centroids and that the inertia is near-optimal."""
    points = pdf[list(features)].to_numpy(float)
    cluster_centroids = np.unique(np.column_stack([pdf.cluster, centroids]), axis=0)
    assert list(cluster_centroids[:, 0]) == list(range(k))
    distances = squared_distances(points, cluster_centroids[:, 1:])
    assert list(distances.argmin(axis=1)) == list(pdf.cluster)
    assert distances.min(axis=1).sum() <= (1 + slack) * best_inertia(points, k)


def assert_good_elbow_curve(
    curve_df: DataFrame, points: np.ndarray, k_values: Iterable[int], slack: float
) -> None:
    """Assert that each row has ``k`` near-optimal centroids in ascending order, with their exact inertia."""
    rows = rows_of(curve_df)
    assert [row[0] for row in rows] == list(k_values)
    for k, n, inertia, centroids in rows:
        assert (n, len(centroids), centroids) == (len(points), k, sorted(centroids))
        assert math.isclose(
            inertia, squared_distances(points, centroids).min(axis=1).sum()
        )
        assert inertia <= (1 + slack) * best_inertia(points, k)


def assert_grid_counts(
    grid_df: DataFrame, points: pd.DataFrame, x: str, y: str, label_cols: Sequence[str]
) -> None:
    """Assert that the grid matches a 50x50 equal-width histogram of the points, grouped by the label columns."""
    bins = [
        (50 * (axis - axis.min()) / np.ptp(axis)).astype(int).clip(0, 49)
        for axis in (points[x], points[y])
    ]
    labels = (
        points[list(label_cols)]
        .astype(object)
        .where(points[list(label_cols)].notna(), None)
    )
    expected = Counter(zip(*bins, *(labels[column] for column in label_cols)))
    assert {
        tuple(key): n
        for *key, n in grid_df.select("x_bin", "y_bin", *label_cols, "n").collect()
    } == expected


def assert_split_sizes(splits: pd.Series) -> dict[str, int]:
    """Assert that test has 20% of the rows and validation 30% of the rest, rounded up. Return the split sizes."""
    n_test = -(-len(splits) // 5)
    n_validate = -(-3 * (len(splits) - n_test) // 10)
    sizes = {
        "train": len(splits) - n_test - n_validate,
        "validate": n_validate,
        "test": n_test,
    }
    assert splits.value_counts().to_dict() == sizes
    return sizes


def compute_f_statistic(groups: Sequence[pd.Series]) -> float:
    """Return the one-way ANOVA F-statistic, computed directly from its definition."""
    pooled = pd.concat(groups)
    ss_between = sum(
        len(group) * (group.mean() - pooled.mean()) ** 2 for group in groups
    )
    ss_within = sum(((group - group.mean()) ** 2).sum() for group in groups)
    return (ss_between / (len(groups) - 1)) / (ss_within / (len(pooled) - len(groups)))


def compute_f_p_value(f: float, d1: int, d2: int) -> float:
    """Return the upper-tail probability of the F-distribution, computed by series expansion."""
    return duckdb.sql(
        f"SELECT {f_upper_tail_sql(f'{f}::DOUBLE', str(d1), str(d2))}"
    ).fetchall()[0][0]


def inject_failure(df: DataFrame, condition: str) -> DataFrame:
    """Return a DataFrame that raises a "stopped" error when it evaluates a row matching the condition."""
    return df.filter(f"if({condition}, raise_error('stopped'), true)")


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row: Sequence[Any]) -> list[Any]:
    """Sort by non-float columns first so that floating-point error cannot misalign the compared rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return [
        exact_values,
        [float(f"{value:.9g}") for value in row if isinstance(value, float)],
    ]


def _is_close(got: Any, wanted: Any) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-8)
    return got == wanted
