"""Small test corpora and brute-force reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Synthetic rows covering null, empty, blank, duplicate, very long and unusual Unicode text, plus null and duplicate IDs.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n"),
    (-4, "12 + 7 = 19 !"),
    (-5, "one whole row that is there twice"),
    (-5, "one whole row that is there twice"),
    (-6, "two texts under one id"),
    (-6, "and here is the other of them"),
    (None, "a row without any id"),
    (-(2**63), "ΣΊΣΥΦΟΣ İi é   你好 😀 \x00 ▁"),
    (
        2**63 - 1,
        " ".join(f"w{number % 9973}x{number % 101}" for number in range(400_000)),
    ),
]

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = "score verdict row group kept key digest size node bucket text_hash example part length".split()


def documents(spark: SparkSession, rows: Iterable[Sequence[Any]]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, with extra columns that collide with internal column names."""
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    df = spark.createDataFrame(pa.table({"doc_id": ids, "text": texts}))
    return df.withColumns(dict.fromkeys(COLLIDING_COLUMN_NAMES, lit("mine")))


def generate_text(
    rng: random.Random,
    n_words: int,
    syllables: str = "ba de fi go ku la me ni po ru sa te",
) -> str:
    """Generate random sentences in a synthetic language built from the given syllables."""
    words = [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )


def mutate_text(rng: random.Random, text: str, n_changes: int) -> str:
    """Replace ``n_changes`` randomly chosen words with new random tokens."""
    words = text.split()
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"new{rng.getrandbits(40)}"
    return " ".join(words)


def shingles_of(text: str | None, width: int = 5) -> set[tuple[bytes, ...]]:
    """Return the set of word shingles in a text, using a naive reference implementation."""
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_components(
    items: Sequence[Any], has_edge: Callable[[Any, Any], bool]
) -> tuple[list[set[int]], list[int]]:
    """Compare all pairs and return each item's connected component (as a set of indices) and degree."""
    components = [{index} for index in range(len(items))]
    degrees = [0] * len(items)
    for i, j in combinations(range(len(items)), 2):
        if has_edge(items[i], items[j]):
            degrees[i] += 1
            degrees[j] += 1
            if components[i] is not components[j]:
                merged = components[i] | components[j]
                for index in merged:
                    components[index] = merged
    return components, degrees


def min_non_null_id(ids: Iterable[int | None]) -> int | None:
    """Return the minimum non-null ID, or None if there is none."""
    return min((id_ for id_ in ids if id_ is not None), default=None)
