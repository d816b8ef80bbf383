from dataclasses import dataclass, field

import pytest
from pyspark.sql import SparkSession

from tabwright.sources.cache import QueryCache
from tests.support import rows_of, inject_failure


@dataclass
class RecordingSource:
    spark: SparkSession
    address: str
    asked: list[str] = field(default_factory=list)

    def query(self, sql):
        self.asked.append(sql)
        return self.spark.sql(
            f"{sql}, '{self.address}' AS source, {len(self.asked)} AS request"
        )


def test_cache_is_keyed_by_source_and_query(spark, tmp_path):
    cache = QueryCache(spark, str(tmp_path))
    north = RecordingSource(spark, "north")
    south = RecordingSource(spark, "south")
    requests = [
        (north, "SELECT 1 AS x"),
        (north, "SELECT 2 AS x"),
        (south, "SELECT 1 AS x"),
    ]
    for _ in range(2):
        results = [tuple(cache.query(*request).first()) for request in requests]
        assert results == [(1, "north", 1), (2, "north", 2), (1, "south", 1)]
    assert (len(north.asked), len(south.asked)) == (2, 1)
    assert next(tmp_path.rglob("*.csv")).read_text().startswith("x,source,request\n")


def test_refresh_overwrites_cache_entry(spark, tmp_path):
    cache = QueryCache(spark, str(tmp_path))
    source = RecordingSource(spark, "north")
    cache.query(source, "SELECT 1 AS x")
    cache.query(source, "SELECT 1 AS x", refresh=True)
    assert rows_of(cache.query(source, "SELECT 1 AS x")) == [(1, "north", 2)]
    assert [file.read_text() for file in tmp_path.rglob("*.csv")] == [
        "x,source,request\n1,north,2\n"
    ]


def test_partially_written_entry_is_a_cache_miss(spark, tmp_path):
    cache = QueryCache(spark, str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        cache.table("north", "ids", lambda: inject_failure(spark.range(100), "id = 99"))
    assert cache.table("north", "ids", lambda: spark.range(100)).count() == 100
