import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tabwright.llm import sharding
from tabwright.llm.sharding import assign_shards, find_minimax_boundaries, write_shards
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows, rows_of


def optimal_max_shard_size(sizes, n_shards):
    """Return the minimum size of the largest shard, using dynamic programming over all boundaries."""
    prefix_sums = np.cumsum([0, *sizes])
    best = prefix_sums
    for _ in range(n_shards - 1):
        best = np.array(
            [
                np.maximum(best[: n + 1], prefix_sums[n] - prefix_sums[: n + 1]).min()
                for n in range(len(prefix_sums))
            ]
        )
    return best[-1]


@pytest.mark.parametrize(
    ("n_groups", "n_shards", "tail"),
    [(1, 4, 1), (3, 5, 1), (50, 1, 1), (900, 7, 1), (400, 9, 3)],
)
def test_boundaries_minimize_max_shard_size(
    spark, monkeypatch, n_groups, n_shards, tail
):
    monkeypatch.setattr(sharding, "RESOLUTION", 16)
    sizes = 1 + np.random.default_rng(n_groups).lognormal(5, tail, n_groups).astype(int)
    boundaries = find_minimax_boundaries(
        spark.createDataFrame(pd.DataFrame({"position": sizes.cumsum()})), n_shards
    )
    assert (
        len(boundaries) <= n_shards
        and boundaries[-1] == sizes.sum()
        and set(boundaries) <= set(sizes.cumsum())
    )
    assert np.diff([0, *boundaries]).max() == optimal_max_shard_size(sizes, n_shards)


def test_hot_group_gets_its_own_shard_and_others_stay_balanced(
    spark, separate_partitions
):
    rows = [(n, "the same" if n % 3 == 0 else f"{n:08d}") for n in range(3000)]
    assignments = assign_shards(documents(spark, rows), 8).toPandas()
    sizes = assignments.groupby("shard").size()
    (hot_shard,) = set(assignments.shard[assignments.doc_id % 3 == 0])
    assert (sorted(assignments.doc_id), list(sizes.index), sizes[hot_shard]) == (
        list(range(3000)),
        list(range(8)),
        1000,
    )
    assert sizes.drop(hot_shard).max() <= 2000 / 6 + 1
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard").slot
    )


def test_supports_custom_group_and_size_columns(spark):
    rows = [(1, "b", 4), (2, "a", 3), (3, None, None), (4, "c", 2), (5, "c", 2)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n long")
    assignments = assign_shards(df, 3, group=col("text"), size=col("n"))
    assert rows_of(assignments.select("shard", "slot", "doc_id")) == [
        (0, 0, 3),
        (0, 1, 2),
        (1, 0, 1),
        (2, 0, 4),
        (2, 1, 5),
    ]


def test_all_edge_case_rows_are_assigned_and_written(spark, tmp_path):
    df = documents(spark, EDGE_CASE_ROWS)
    assignments = assign_shards(df, 4)
    contents = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS]
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content)) for doc_id, content in contents
    ]
    assert_same_rows(
        assignments.select("doc_id", "size", "text_crc32").collect(), expected
    )
    write_shards(df, assignments, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(written.select("doc_id", "text").collect(), EDGE_CASE_ROWS)
    assert rows_of(written.select("shard", "slot", "doc_id")) == rows_of(
        assignments.select("shard", "slot", "doc_id")
    )


def test_rows_with_colliding_id_and_checksum_are_all_written(spark, tmp_path, any_size):
    assert zlib.crc32(b"plumless") == zlib.crc32(b"buckeroo")
    rows = [
        (None, "plumless"),
        (None, "buckeroo"),
        (1, None),
        (1, ""),
        *[(2, "a repeated row")] * 500,
    ]
    df = documents(spark, rows)
    write_shards(df, assign_shards(df, 2), str(tmp_path / "shards"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "text").collect(),
        rows,
    )
