"""A query cache that runs each query once and serves later reads from CSV."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tabwright.sources.files import join_path
from tabwright.sources.stored_table import StoredTable


class SqlSource(Protocol):
    """A data source that can be queried with SQL, such as a database or a directory of tables."""

    @property
    def address(self) -> str:
        """Return the unique identifier of this source."""

    def query(self, sql: str) -> DataFrame:
        """Return the result of a query."""


class QueryCache:
    """Caches results as CSV with a header, keyed by source and query, preserving all types and values.

    An entry left incomplete by an interrupted write is treated as a cache miss.
    """

    def __init__(self, spark: SparkSession, cache_dir: str) -> None:
        self._spark = spark
        self._folder = cache_dir

    def query(self, source: SqlSource, sql: str, refresh: bool = False) -> DataFrame:
        """Return a query's cached result. The source is queried only on a cache miss or a refresh."""
        return self.table(source.address, sql, lambda: source.query(sql), refresh)

    def table(
        self,
        address: str,
        name: str,
        build: Callable[[], DataFrame],
        refresh: bool = False,
    ) -> DataFrame:
        """Return the cached table keyed by ``address`` and ``name``, calling ``build`` on a miss or a refresh."""
        cache_key = hashlib.sha256(json.dumps([address, name]).encode()).hexdigest()
        cached_table = StoredTable(
            self._spark, join_path(self._folder, cache_key), "lossless.csv"
        )
        if refresh or not cached_table.exists():
            cached_table.replace(build())
        return cached_table.read()
