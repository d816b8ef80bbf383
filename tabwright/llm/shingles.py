"""Word shingle sets, MinHash signatures and exact pairwise intersection sizes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabwright.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from tabwright.llm.words import Words

SIGNATURE_SIZE = 128
TOKEN_DTYPE = np.dtype("<u2")
MATMUL_BLOCK_SIZE = 4096


def build_shingle_sets(texts: pa.Array, ngram_size: int) -> Ragged:
    """Return the distinct word n-grams of each text as sorted 64-bit hashes, ignoring ASCII case.

    A text with fewer than ``ngram_size`` words yields one shingle of all its words. A text without words yields none.
    """
    words = Words.split(pc.ascii_lower(texts))
    n_words = words.codes.lengths
    padded = words.codes.with_values(words.hashes()[words.codes.values]).padded(
        0, ngram_size - 1
    )
    n_windows = len(padded.values) - (ngram_size - 1)
    hashes = np.zeros(n_windows, np.uint64)
    for offset in range(ngram_size):
        hashes += padded.values[offset : offset + n_windows]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> 29
    counts = np.maximum(n_words - (ngram_size - 1), n_words > 0)
    shingles = Ragged(
        hashes[concat_ranges(padded.starts, counts)], lengths_to_offsets(counts)
    )
    for row in shingles:
        row.sort()
    is_first = np.ones(len(shingles.values), bool)
    is_first[1:] = shingles.values[1:] != shingles.values[:-1]
    is_first[shingles.starts[counts > 0]] = True
    return shingles.where(is_first)


def compute_minhash_signatures(sets: Ragged, seed: int) -> np.ndarray:
    """Return one MinHash signature per set. The fraction of matching tokens estimates the Jaccard similarity."""
    multipliers, increments = np.random.default_rng(seed).integers(
        2**32, size=(2, SIGNATURE_SIZE), dtype=np.uint32
    )
    non_empty = sets.lengths > 0
    values = sets.values.astype(np.uint32)
    min_hashes = np.zeros((len(sets), SIGNATURE_SIZE), np.uint32)
    for i, (multiplier, increment) in enumerate(zip(multipliers | 1, increments)):
        min_hashes[non_empty, i] = np.minimum.reduceat(
            values * multiplier + increment, sets.starts[non_empty]
        )
    return (min_hashes * np.uint32(0x9E3779B1) >> 16).astype(TOKEN_DTYPE)


def count_pairwise_intersections(sets: Ragged) -> np.ndarray:
    """Return the intersection size of every pair of different rows, using incidence matrix products."""
    if len(sets) == 2:
        return np.full(
            (2, 2), len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        )
    order = sets.values.argsort()
    is_duplicate = np.diff(sets.values[order]) == 0
    equals_prev = np.append(False, is_duplicate)
    equals_next = np.append(is_duplicate, False)
    shared_indices = np.flatnonzero(equals_prev | equals_next)
    rows = sets.row_numbers()[order[shared_indices]]
    columns = np.cumsum(~equals_prev[shared_indices]) - 1
    n_columns = columns.max(initial=-1) + 1
    counts = np.zeros((len(sets), len(sets)), np.int64)
    for block_start in range(0, n_columns, MATMUL_BLOCK_SIZE):
        start, stop = np.searchsorted(
            columns, [block_start, block_start + MATMUL_BLOCK_SIZE]
        )
        incidence = np.zeros(
            (len(sets), min(MATMUL_BLOCK_SIZE, n_columns - block_start)), np.float32
        )
        incidence[rows[start:stop], columns[start:stop] - block_start] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    return counts
