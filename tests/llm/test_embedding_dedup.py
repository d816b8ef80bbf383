import math

import numpy as np
import pytest

from tabwright.llm.embedding_dedup import find_similar_vectors
from tabwright.llm.projections import (
    N_PROJECTIONS,
    BINS_PER_UNIT,
    Projections,
    _random_projections,
)
from tabwright.sources.scratch import create_local_dataframe
from tests.llm.support import brute_force_components, min_non_null_id
from tests.support import assert_same_rows

EDGE_CASE_VECTORS = [
    *enumerate(
        [
            None,
            [],
            [0.0, 0.0],
            [0.0, 0.0],
            [1.0, None],
            [1.0, math.nan],
            [1.0, math.nan],
            [math.inf, 1.0],
        ],
        -20,
    ),
    *enumerate(
        [
            [1.0, 0.0],
            [1.0, -0.0],
            [1e200, 1e199],
            [1e-200, 0.0],
            [-1.0, 0.0],
            [1.0, 0.0, 0.0],
        ],
        -10,
    ),
    (-1, [0.0, 1.0]),
    (-1, [0.0, 1.0]),
    (None, [0.0, 2.0]),
    (None, [5.0]),
]


def table(spark, rows):
    vectors_df = create_local_dataframe(
        spark, rows, "vec_id bigint, embedding array<double>"
    )
    return vectors_df.selectExpr("*", "1 AS vector", "1 AS node", "1 AS kept")


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(rng, vectors, cosine):
    """Return random vectors with exactly the given cosine similarity to the input unit vectors."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = unit(noise - np.vecdot(noise, vectors)[..., None] * vectors)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(rows):
    def normalize(vector):
        is_valid = (
            vector and None not in vector and np.isfinite(vector).all() and any(vector)
        )
        return (
            unit(np.array(vector) / np.abs(vector).max()) if is_valid else np.zeros(0)
        )

    components, degrees = brute_force_components(
        [normalize(row[1]) for row in rows],
        lambda a, b: len(a) == len(b) and a @ b >= 0.9,
    )
    component_ids = [
        min_non_null_id(rows[index][0] for index in component)
        for component in components
    ]
    return [
        (row[0], degree, component_id, row[0] == component_id)
        for row, degree, component_id in zip(rows, degrees, component_ids)
    ]


@pytest.mark.parametrize("cell_size", [1024, 16], ids=["roomy cells", "crowded cells"])
def test_degrees_and_components_match_brute_force(spark, cell_size, nothing_is_small):
    rng = np.random.default_rng(0)
    base_vectors = unit(rng.normal(size=(200, 32)))
    chain = [base_vectors[1]]
    for _ in range(20):
        chain.append(rotate_vectors(rng, chain[-1], 0.93))
    cluster = [
        rotate_vectors(rng, base_vectors[0], cosine)
        for cosine in rng.uniform(0.92, 1, 150)
    ]
    vectors = [
        *base_vectors,
        *chain,
        *cluster,
        *[cluster[0]] * 100,
        *rotate_vectors(rng, base_vectors[2:30], 0.8999),
    ]
    rows = [*enumerate(rng.permutation(vectors).tolist()), *EDGE_CASE_VECTORS]
    result_df = find_similar_vectors(
        table(spark, rows), recall=1 - 1e-7, cell_size=cell_size
    )
    assert_same_rows(result_df.collect(), brute_force_dedup(rows))


@pytest.mark.parametrize("recall", [0.9, 0.999])
def test_meets_target_recall_at_similarity_threshold(spark, recall):
    rng = np.random.default_rng(1)
    base_vectors = unit(rng.normal(size=(3000, 64)))
    rows = enumerate(
        [*base_vectors.tolist(), *rotate_vectors(rng, base_vectors, 0.9001).tolist()]
    )
    missed_pairs = (
        find_similar_vectors(table(spark, rows), recall=recall, cell_size=100)
        .filter("n_links = 0")
        .count()
        / 2
    )
    expected_misses = 3000 * (1 - recall)
    assert missed_pairs <= expected_misses + 3 * math.sqrt(expected_misses)


@pytest.mark.parametrize("count", [1, 64, 65, 127, 300])
def test_collision_counts_match_brute_force(count):
    projections = Projections.for_recall(0.9, 0.999, n_cells=1)
    queries, vectors = np.split(
        projections.positions(np.random.default_rng(2).normal(size=(40 + count, 64))),
        [40],
    )
    diffs = queries[:, None].astype(int) - vectors
    counts = projections.collisions(queries, vectors)
    np.testing.assert_array_equal(
        counts, (np.abs(diffs) <= projections.half_width).sum(axis=2)
    )
    assert (counts >= projections.min_collisions).mean() < 0.01


@pytest.mark.parametrize("half_width", [0, 19, 300])
def test_collisions_handle_boundary_positions_and_full_count_range(half_width):
    projections = Projections(
        half_width, min_collisions=1, cell_bits=1, n_cuttings=1, seed=0
    )
    boundary_positions = 255 * np.tri(N_PROJECTIONS + 1, N_PROJECTIONS, -1, np.uint8)
    positions = np.vstack(
        [
            boundary_positions,
            np.random.default_rng(4).integers(
                256, size=(130, N_PROJECTIONS), dtype=np.uint8
            ),
        ]
    )
    expected = (np.abs(positions[:, None].astype(int) - positions) <= half_width).sum(
        axis=2
    )
    np.testing.assert_array_equal(
        projections.collisions(positions, positions), expected
    )
    assert projections.collisions(positions[:0], positions).shape == (0, len(positions))
    assert projections.collisions(positions, positions[:0]).shape == (len(positions), 0)


@pytest.mark.parametrize(
    ("threshold", "dimensions"), [(0.1, 3), (0.9, 64), (0.9, 1536), (0.9999, 64)]
)
def test_uint8_quantization_preserves_collisions(threshold, dimensions):
    projections = Projections.for_recall(threshold, 0.999, n_cells=1)
    rng = np.random.default_rng(3)
    queries = unit(rng.normal(size=(200, dimensions)))
    vectors = rotate_vectors(rng, queries, threshold)
    projection_matrix = _random_projections(projections.seed, dimensions, N_PROJECTIONS)
    exact_counts = (
        np.abs((queries - vectors) @ projection_matrix.T)
        <= projections.half_width / BINS_PER_UNIT
    ).sum(axis=1)
    quantized = projections.positions(queries), projections.positions(vectors)
    assert quantized[0].nbytes == len(queries) * N_PROJECTIONS
    assert (projections.collisions(*quantized).diagonal() >= exact_counts).all()
