"""The output directory where a job writes its tables and reports."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tabwright.sources.cache import QueryCache
from tabwright.sources.files import join_path
from tabwright.sources.journal import Journal
from tabwright.sources.scratch import new_scratch_folder
from tabwright.sources.stored_table import StoredTable

logger = logging.getLogger(__name__)


class JobOutput:
    """Manages named tables, reports and cached queries under one directory, which defaults to scratch space."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        self._spark = spark
        self.folder = str(output_dir or new_scratch_folder(spark, "output").path)

    def path(self, *parts: str) -> str:
        """Return a path inside the output directory."""
        return join_path(self.folder, *parts)

    def table(self, name: str) -> StoredTable:
        """Return a handle to the named table, which may not exist yet."""
        return StoredTable(self._spark, self.path(name))

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        check: Callable[[], None] | None = None,
    ) -> DataFrame:
        """Write a table as Parquet, replacing any previous version, and return the stored rows."""
        table = self.table(name)
        table.replace(df, partition_by=partition_by, check=check)
        logger.info("Wrote %s", self.path(name))
        return table.read()

    def report(self, name: str, metrics: dict[str, Any]) -> None:
        """Log metrics and persist them as JSON."""
        logger.info("%s: %s", name, metrics)
        self.journal("reports", name).append(metrics)

    def read_report(self, name: str) -> dict[str, Any] | None:
        """Return the latest metrics reported under this name."""
        return self.journal("reports", name).latest()

    def journal(self, *parts: str) -> Journal:
        """Return a journal for persisting fitted models and other small state."""
        return Journal(self._spark, self.path(*parts))

    def cache(self) -> QueryCache:
        """Return the query cache shared by all jobs that use this output directory."""
        return QueryCache(self._spark, self.path("cache"))
