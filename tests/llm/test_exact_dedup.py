import hashlib
from collections import defaultdict

import pytest

from tabwright.llm.exact_dedup import (
    Directory,
    HashIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows, get_physical_plan, rows_of

ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (n, "hot" + " " * (n % 7) if n % 3 == 0 else f"text {n // 4}")
        for n in range(600)
    ),
    (600, "é\x0b\x0cé"),
    (601, "é é"),
    (602, "é é"),
    (None, "text 1"),
]


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[b"".join((text or "").encode().split())].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return [
        (
            member[2],
            min(group)[2],
            len(group),
            member == min(group),
            hashlib.sha256(content).digest(),
        )
        for content, group in groups.items()
        for member in group
    ]


@pytest.mark.parametrize(
    "settings",
    [{}, {"key_bits": 3, "bucket_capacity": 2}],
    ids=["wide keys", "colliding keys"],
)
def test_duplicate_groups_and_retained_rows_match_brute_force(
    spark, settings, nothing_is_small
):
    result_df = find_exact_duplicates(documents(spark, ROWS), **settings)
    assert_same_rows(
        result_df.select("doc_id", "keep_id", "group_size", "kept", "digest").collect(),
        brute_force_dedup(ROWS),
    )
    assert not any(
        name in get_physical_plan(result_df) for name in ("Python", "Arrow", "Pandas")
    )


def test_directory_doubling_splits_only_overflowing_buckets(spark):
    keys_df = spark.createDataFrame(
        [(key,) for key in (0b0000, 0b0001, 0b0010, 0b0011, 0b0100, 0b1100)], "key long"
    )
    directory = Directory.grow(keys_df, capacity=2, key_bits=4)
    _, local_depths, min_keys = zip(*rows_of(directory.buckets()))
    assert (local_depths, min_keys) == (
        (3, 3, 2, 2, 1, 1, 1, 1),
        (0, 2, 4, 4, 8, 8, 8, 8),
    )


def test_persisted_index_is_range_partitioned_and_supports_lookups(spark, tmp_path):
    find_exact_duplicates(
        documents(spark, ROWS), index_folder=str(tmp_path), bucket_capacity=20
    )
    buckets = (
        spark.read.parquet(str(tmp_path / "buckets"))
        .selectExpr("key", "_metadata.file_name AS file")
        .toPandas()
    )
    assert (
        buckets.file.nunique() > 1
        and buckets.sort_values("key").file.is_monotonic_increasing
    )
    index = HashIndex(spark, str(tmp_path))
    result_df = index.probe(
        index.fingerprints(documents(spark, [(900, "h o t"), (901, "unseen")]))
    )
    assert rows_of(result_df.select("doc_id", "keep_id", "group_size")) == [
        (900, 6, 200),
        (901, None, None),
    ]


def test_drop_exact_duplicates_keeps_one_row_per_text(spark, any_size):
    df = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(df)
    assert deduped_df.columns == df.columns
    expected = {(row[0], row[4]) for row in brute_force_dedup(ROWS) if row[3]}
    assert_same_rows(
        [
            (row[0], row[4])
            for row in brute_force_dedup(deduped_df.select("doc_id", "text").collect())
        ],
        expected,
    )
