"""Reproducible random train, validation and test splits with exact sizes.

``randomSplit`` only approximates the requested sizes, and its output depends on partitioning. Here each
row gets a seeded hash of its key, and the rows with the lowest hashes form the test and validation sets.
The two cutoff hashes are found by radix selection, so the table is neither sorted nor shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, shiftright, when

from tabwright.functions.sql_text import quoted
from tabwright.operators.columns import drop_columns, select_columns
from tabwright.operators.ordering import number_duplicates
from tabwright.sources.scratch import stage

SPLIT_NAMES = ("train", "validate", "test")

# Each counting pass resolves this many more leading bits of a cutoff, until the matching hashes can be collected.
BITS_PER_PASS = 12
MAX_LISTED_DRAWS = 65_536


@dataclass(frozen=True)
class DatasetSplit:
    """All rows, labelled by a ``split`` column, and the row count of each split."""

    rows: DataFrame
    sizes: dict[str, int]

    def sets(self) -> tuple[DataFrame, ...]:
        """Return the train, validation and test sets as separate DataFrames."""
        return tuple(
            self.rows.filter(col("split") == name).drop("split") for name in SPLIT_NAMES
        )

    def features_and_target(
        self, key: Sequence[str], target: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return the features and the target as separate DataFrames. Both keep the key and ``split`` columns."""
        return drop_columns(self.rows, [target]), select_columns(
            self.rows, [*key, target, "split"]
        )


class _Cutoff(NamedTuple):
    """The ``rank``-th smallest (1-based) of the ``size`` hashes whose leading bits equal ``prefix``."""

    prefix: int
    rank: int
    size: int


def three_way_split(
    df: DataFrame,
    key: Sequence[str] | None,
    test_share: float = 0.2,
    validate_share: float = 0.3,
    seed: int = 123,
) -> DatasetSplit:
    """Assign ``test_share`` of the rows to test and ``validate_share`` of the remainder to validation, rounding up.

    ``key`` must be unique. Pass ``None`` if there is no unique key; duplicate rows are then assigned independently,
    at the cost of a shuffle. The input is scanned two to four times, so stage it if it is expensive to compute.
    """
    if not (0 <= test_share <= 1 and 0 <= validate_share <= 1):
        raise ValueError("The shares of a split must lie between 0 and 1")
    if key is None:
        numbered = stage(number_duplicates(df, "_copy"))
        split = three_way_split(
            numbered, numbered.columns, test_share, validate_share, seed
        )
        return DatasetSplit(split.rows.drop("_copy"), split.sizes)

    # xxhash64 skips nulls; without the IS NULL flags, (null, 1) and (1, null) would collide.
    hash_inputs = ", ".join(f"{quoted(name)} IS NULL, {quoted(name)}" for name in key)
    key_hash = expr(f"xxhash64({seed}L, {hash_inputs})")
    hashes = df.select(key_hash.alias("draw"))
    counts = _count_prefixes(hashes, 64 - BITS_PER_PASS)
    sizes = compute_split_sizes(sum(counts.values()), test_share, validate_share)
    cutoff_ranks = {
        "validate": sizes["test"] + sizes["validate"],
        "test": sizes["test"],
    }
    cutoffs = _find_values_at_ranks(
        hashes, counts, {name: rank for name, rank in cutoff_ranks.items() if rank}
    )
    label = lit("train")
    for name, cutoff in cutoffs.items():
        label = when(key_hash <= cutoff, name).otherwise(label)
    return DatasetSplit(df.withColumn("split", label), sizes)


def compute_split_sizes(
    n_rows: int, test_share: float, validate_share: float
) -> dict[str, int]:
    """Return the row count of each split. Shares are treated as exact decimals to avoid floating-point error."""
    n_test = math.ceil(Fraction(str(test_share)) * n_rows)
    n_validate = math.ceil(Fraction(str(validate_share)) * (n_rows - n_test))
    return {
        "train": n_rows - n_test - n_validate,
        "validate": n_validate,
        "test": n_test,
    }


def _find_values_at_ranks(
    hashes: DataFrame, counts: dict[int, int], ranks: dict[str, int]
) -> dict[str, int]:
    """Find the hash at each rank by radix selection, starting from the first pass's prefix counts."""
    remaining_bits = 64 - BITS_PER_PASS
    cutoffs = {name: _find_cutoff(counts, rank) for name, rank in ranks.items()}
    while cutoffs and remaining_bits:
        can_collect = all(
            cutoff.size <= MAX_LISTED_DRAWS for cutoff in cutoffs.values()
        )
        step_bits = (
            remaining_bits if can_collect else min(remaining_bits, BITS_PER_PASS)
        )
        candidates = hashes.filter(
            shiftright("draw", remaining_bits).isin(
                [c.prefix for c in cutoffs.values()]
            )
        )
        remaining_bits -= step_bits
        counts = _count_prefixes(candidates, remaining_bits)
        for name, cutoff in cutoffs.items():
            child_counts = {
                prefix: count
                for prefix, count in counts.items()
                if prefix >> step_bits == cutoff.prefix
            }
            cutoffs[name] = _find_cutoff(child_counts, cutoff.rank)
    if any(cutoff.rank < cutoff.size for cutoff in cutoffs.values()):
        raise ValueError(
            "The sets cannot have exact sizes, because the key of the split is not unique"
        )
    return {name: cutoff.prefix for name, cutoff in cutoffs.items()}


def _count_prefixes(hashes: DataFrame, remaining_bits: int) -> dict[int, int]:
    return dict(hashes.groupBy(shiftright("draw", remaining_bits)).count().collect())


def _find_cutoff(counts: dict[int, int], rank: int) -> _Cutoff:
    for prefix, size in sorted(counts.items()):
        if rank <= size:
            return _Cutoff(prefix, rank, size)
        rank -= size
    raise RuntimeError("The table changed while it was being split")
