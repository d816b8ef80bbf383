import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tabwright import sizing
from tabwright.operators import joins
from tabwright.operators.joins import (
    CachedLookupTable,
    join_group_statistics,
    compute_salt_counts,
    lookup_join,
)
from tabwright.sources.scratch import create_local_dataframe
from tests.support import get_physical_plan, rows_of


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: half the rows have key 7, a tenth have a null key, and some keys are unmatched."""
    key = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 10 = 1 THEN NULL ELSE id END"
    return spark.range(0, 4000, numPartitions=32).selectExpr("id", f"{key} AS key")


@pytest.fixture
def table(spark):
    """Return a lookup table with one null key and a narrower key type (int) than the fact table (bigint)."""
    return spark.range(3000).selectExpr("int(nullif(id, 0)) AS key", "id * 10 AS label")


@pytest.mark.parametrize(
    ("how", "match_nulls"), [("inner", False), ("left", False), ("semi", True)]
)
def test_lookup_join_matches_plain_join(facts, table, any_size, how, match_nulls):
    condition = (
        facts.key.eqNullSafe(table.key) if match_nulls else facts.key == table.key
    )
    expected = facts.join(table, condition, how).drop(table.key)
    assert rows_of(
        lookup_join(facts, table, ["key"], how, match_nulls=match_nulls)
    ) == rows_of(expected)


@pytest.mark.parametrize("row_key", ["id", None])
def test_hot_key_is_spread_across_partitions(
    spark, facts, table, nothing_is_small, row_key
):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = lookup_join(facts, table, ["key"], "left", row_key=row_key)
        partition_sizes = [
            row["count"]
            for row in joined.groupBy(spark_partition_id()).count().collect()
        ]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert "Broadcast" not in get_physical_plan(joined)
    assert sum(partition_sizes) == 4000
    assert max(partition_sizes) < 1200


def test_cached_lookup_table_is_not_reshuffled(facts, table, nothing_is_small):
    cached_table = CachedLookupTable(
        table.selectExpr("bigint(key) AS key", "label"), ["key"]
    )
    plan_above_cache = get_physical_plan(
        cached_table.join(facts.selectExpr("id AS key"))
    ).partition("InMemoryRelation")[0]
    joined = cached_table.join(facts, "left")
    assert (
        plan_above_cache.count("Exchange"),
        plan_above_cache.count("InMemoryTableScan"),
    ) == (1, 1)
    assert rows_of(joined) == rows_of(
        facts.join(table, "key", "left").select(*joined.columns)
    )
    cached_table.release()
    assert "InMemory" not in get_physical_plan(cached_table.join(facts))


@pytest.mark.parametrize("tasks_per_team", [1000, 3])
def test_only_hot_keys_are_salted(facts, monkeypatch, tasks_per_team):
    monkeypatch.setattr(sizing, "TASKS_PER_TEAM", tasks_per_team)
    # 400 rows with a null key and 2,001 rows with key 7, at 125 rows per salt bucket.
    assert sorted(compute_salt_counts(facts, ["key"]).values()) == [4, 17]
    assert list(compute_salt_counts(facts.filter("key = 7"), ["key"]).values()) == [32]
    assert compute_salt_counts(facts, ["id"]) == {}
    assert compute_salt_counts(facts.limit(0), ["key"]) == {}


def test_large_lookup_table_is_never_broadcast(spark, facts):
    large_df = spark.range(10**9).selectExpr("id AS key", "id AS label")
    assert "BuildRight" not in get_physical_plan(lookup_join(facts, large_df, ["key"]))


def test_local_dataframe_is_broadcast_only_within_size_limit(
    spark, facts, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_LOCAL_BYTES", 1000)
    small_df, large_df = (
        create_local_dataframe(spark, zip(range(size)), "key bigint")
        for size in (10, 1000)
    )
    assert [
        "Broadcast" in get_physical_plan(lookup_join(facts, df, ["key"]))
        for df in (small_df, large_df)
    ] == [True, False]


def test_ungrouped_statistics_need_no_join(facts):
    with_stats = join_group_statistics(
        facts, facts.agg(F.max("id").alias("top")), by=()
    )
    assert "Join" not in get_physical_plan(with_stats)
    assert with_stats.first().top == 3999


def test_rejects_full_join_that_would_expose_replicated_rows(facts, table):
    with pytest.raises(ValueError, match="full"):
        lookup_join(facts, table, ["key"], "full")
