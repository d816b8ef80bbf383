"""Find similar unit vectors using query-aware locality-sensitive hashing (QALSH; Huang et al., 2015).

Random projections roughly preserve the distance between vectors. A vector collides with a query if its projection
falls within a window centred on the query's projection. Similar pairs collide on most projections, others on few.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from statistics import NormalDist

import numpy as np

from tabwright.llm.calibration import (
    validate_threshold_and_recall,
    binomial_lower_bound,
)

N_PROJECTIONS = 64
# Each projection is quantised to one byte, covering four standard deviations on either side of zero.
N_BINS = 256
BINS_PER_UNIT = 32
# Windows are sized so that a pair exactly at the threshold collides on this fraction of the projections.
COLLISION_PROBABILITY = 0.8
# Chosen so that the windows for one batch of queries fit in the CPU cache.
QUERY_BATCH_SIZE = 64
BITSET_DTYPE = np.dtype("<u8")


@dataclass(frozen=True)
class Projections:
    """Random projections for collision counting, plus random hyperplanes that partition the space into cells.

    A window covers a fixed fraction of a projection, so counting over a whole table would take quadratic time.
    Collisions are instead counted within cells: LSH buckets of vectors with the same signs on ``cell_bits``
    projections. There are ``n_cuttings`` independent hash tables, so a similar pair is likely to share a cell in at
    least one of them.
    """

    half_width: int
    min_collisions: int
    cell_bits: int
    n_cuttings: int
    seed: int

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, n_cells: float, seed: int = 0
    ) -> Projections:
        """Tune for ``recall`` at the threshold, splitting the miss rate evenly between bucketing and counting."""
        validate_threshold_and_recall(threshold, recall)
        miss_rate = (1 - recall) / 2
        angle = max(math.acos(threshold), 1e-6)
        half_width = (
            2
            * math.sin(angle / 2)
            * NormalDist().inv_cdf((1 + COLLISION_PROBABILITY) / 2)
        )
        cell_bits = math.ceil(math.log2(max(2, n_cells)))
        n_hash_tables = math.ceil(
            math.log(miss_rate) / math.log1p(-((1 - angle / math.pi) ** cell_bits))
        )
        # Round the window up so that quantisation never loses a collision.
        half_width_bins = math.ceil(half_width * BINS_PER_UNIT)
        return cls(
            half_width_bins,
            binomial_lower_bound(N_PROJECTIONS, COLLISION_PROBABILITY, miss_rate),
            cell_bits,
            n_hash_tables,
            seed,
        )

    def positions(self, vectors: np.ndarray) -> np.ndarray:
        """Normalise each vector and return its bin index on every projection."""
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        projected = (
            unit_vectors
            @ _random_projections(self.seed, vectors.shape[1], N_PROJECTIONS).T
        )
        return np.clip(
            np.floor(projected * BINS_PER_UNIT) + N_BINS // 2, 0, N_BINS - 1
        ).astype(np.uint8)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cell id in every hash table. Earlier tables have lower cell ids."""
        hyperplanes = _random_projections(
            self.seed,
            vectors.shape[1],
            N_PROJECTIONS + self.n_cuttings * self.cell_bits,
        )[N_PROJECTIONS:]
        sign_bits = (vectors @ hyperplanes.T > 0).reshape(
            len(vectors), self.n_cuttings, self.cell_bits
        )
        return sign_bits @ (1 << np.arange(self.cell_bits)) + (
            np.arange(self.n_cuttings) << self.cell_bits
        )

    def collisions(
        self, query_positions: np.ndarray, vector_positions: np.ndarray
    ) -> np.ndarray:
        """Count the projections on which each vector (column) falls within the window of each query (row)."""
        prefix_bitsets = _build_prefix_bitsets(vector_positions)
        bins = np.arange(N_BINS)
        starts, stops = np.clip(
            [bins - self.half_width, bins + self.half_width + 1], 0, N_BINS
        )
        windows = prefix_bitsets[stops] ^ prefix_bitsets[starts]
        counts = np.zeros((len(query_positions), len(vector_positions)), np.uint8)
        for start in range(0, len(query_positions), QUERY_BATCH_SIZE):
            centres = query_positions[start : start + QUERY_BATCH_SIZE]
            batch_counts = counts[start : start + QUERY_BATCH_SIZE]
            for bit_plane in reversed(
                _sum_bitsets(windows[centres.T, np.arange(N_PROJECTIONS)[:, None]])
            ):
                batch_counts += batch_counts
                batch_counts += np.unpackbits(
                    bit_plane.view(np.uint8),
                    axis=1,
                    count=len(vector_positions),
                    bitorder="little",
                )
        return counts


def _build_prefix_bitsets(positions: np.ndarray) -> np.ndarray:
    """Return, for each bin and projection, a bitset of the vectors in lower bins, built with a counting sort.

    Each bitset has one bit per vector, so the vectors in any range of bins are the difference of two bitsets.
    """
    word_indices, bit_indices = np.divmod(np.arange(len(positions))[:, None], 64)
    bitsets = np.zeros(
        (N_BINS + 1, N_PROJECTIONS, math.ceil(len(positions) / 64)), BITSET_DTYPE
    )
    flat_indices = np.ravel_multi_index(
        (positions.astype(int) + 1, np.arange(N_PROJECTIONS), word_indices),
        bitsets.shape,
    )
    np.add.at(
        bitsets.ravel(),
        flat_indices.ravel(),
        np.repeat(1 << bit_indices.astype(BITSET_DTYPE), N_PROJECTIONS),
    )
    for lower, upper in pairwise(bitsets):
        upper |= lower
    return bitsets


def _sum_bitsets(bitsets: np.ndarray) -> list[np.ndarray]:
    """Count how many bitsets have each bit set. Return the counts as bit planes, least significant first.

    Bitsets are stacked along the first axis, whose length must be a power of two. The two halves are added repeatedly
    until one sum remains.
    """
    bit_planes = [np.ascontiguousarray(bitsets)]
    while half := len(bit_planes[0]) // 2:
        lowest, *higher = bit_planes
        bit_planes, carry = [lowest[:half] ^ lowest[half:]], lowest[:half] & lowest[
            half:
        ]
        for bit_plane in higher:
            partial_sum = bit_plane[:half] ^ bit_plane[half:]
            bit_planes.append(partial_sum ^ carry)
            carry = bit_plane[:half] & bit_plane[half:] | partial_sum & carry
        bit_planes.append(carry)
    return [bit_plane[0] for bit_plane in bit_planes]


@lru_cache(maxsize=4)
def _random_projections(seed: int, dimensions: int, count: int) -> np.ndarray:
    return np.random.default_rng([seed, dimensions]).standard_normal(
        (count, dimensions)
    )
