"""Crash-safe tables stored as plain folders of Parquet or CSV files.

Spark's overwrite mode deletes the target folder before the new data exists. Here, new rows are first written to a
hidden staging folder. Once that write completes, a manifest is committed and each file is published under a numbered
name managed by the table. Obsolete data files are overwritten with empty ones. External readers of the folder
therefore see exactly the current rows, and unrelated files are never modified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from operator import call
from typing import Any, Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabwright.functions.sql_text import quoted
from tabwright.sources import files
from tabwright.sources.csv import (
    read_csv,
    read_lossless_csv,
    write_csv,
    write_lossless_csv,
)
from tabwright.sources.files import ManagedFolder, join_path
from tabwright.sources.journal import Journal
from tabwright.sources.scratch import create_local_dataframe

FileFormat = Literal["parquet", "csv", "lossless.csv"]

# Large tables have many files, and object stores have high per-file latency.
MAX_CONCURRENT_FILE_OPERATIONS = 32

_DATA_FILE_PATTERN = re.compile(
    r"(?:(?P<place>.+)/)?rows-(?P<number>\d{6,})\.(?:parquet|csv)"
)
_PLACEHOLDER_COLUMN = "_blank"


class StoredTable:
    """A single-writer table stored in a folder. Only Parquet tables can be partitioned.

    The files of an unpartitioned table are grouped into *parts*: one for the last overwrite, then one per append.
    DataFrames read before a call to ``replace`` are stale afterwards and must be read again.
    """

    def __init__(
        self, spark: SparkSession, folder: str, file_format: FileFormat = "parquet"
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._format = file_format
        self._suffix = file_format.rpartition(".")[2]
        self._manifests = Journal(spark, join_path(folder, "_manifests"))

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._manifest())

    def part_sizes(self) -> list[int]:
        """Return the size of each part in bytes."""
        file_sizes = files.list_files(self._spark, self._folder)
        part_ends = self._manifest().get("part_ends", [])
        return [
            sum(file_sizes.get(self._name("", n), 0) for n in range(*bounds))
            for bounds in zip([0, *part_ends], part_ends)
        ]

    def last_batch(self) -> int:
        """Return the batch ID of the last write, or -1 if there is none."""
        return self._manifest().get("batch", -1)

    def read(
        self, first_part: int = 0, merge: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the rows from ``first_part`` onwards, applying ``merge`` if they span multiple parts."""
        manifest = self._manifest()
        if not manifest:
            raise FileNotFoundError(f"No table has been stored in {self._folder}")
        schema = StructType.fromJson(manifest["schema"])
        part_starts = [0, *manifest["part_ends"][:-1]][first_part:]
        names = [
            self._name(partition, n)
            for partition, count in manifest["counts"].items()
            for n in range(part_starts[0], count)
        ]
        pending = self._unpublished(manifest)
        files_by_folder = {
            self._folder: [name for name in names if name not in pending],
            join_path(self._folder, manifest["incoming"]): [
                pending[name] for name in names if name in pending
            ],
        }
        dfs = [
            self._load(folder, names, schema)
            for folder, names in files_by_folder.items()
            if names
        ]
        df = reduce(
            DataFrame.union,
            dfs or [create_local_dataframe(self._spark, [], schema.toDDL())],
        )
        return merge(df) if merge and len(part_starts) > 1 else df

    def replace(
        self,
        df: DataFrame,
        *,
        first_part: int = 0,
        partition_by: Sequence[str] = (),
        batch: int = -1,
        check: Callable[[], None] | None = None,
    ) -> None:
        """Overwrite the rows from ``first_part`` onwards with ``df``.

        ``check`` is called after the new rows are staged. If it raises, the existing rows are left unchanged.
        """
        retained_part_ends = self._manifest().get("part_ends", [])[:first_part]
        self._write(
            df,
            retained_part_ends,
            max(retained_part_ends, default=0),
            batch,
            partition_by,
            check,
        )

    def append(self, df: DataFrame, *, batch: int = -1, new_part: bool = True) -> None:
        """Append rows with a matching schema to an unpartitioned table, as a new part or by extending the last one."""
        manifest = self._manifest()
        if (
            manifest
            and StructType.fromJson(manifest["schema"]).simpleString()
            != df.schema.simpleString()
        ):
            raise ValueError(
                f"The table in {self._folder} has other columns than {df.dtypes}"
            )
        part_ends = manifest.get("part_ends", [])
        self._write(
            df,
            part_ends if new_part else part_ends[:-1],
            max(part_ends, default=0),
            batch,
        )

    def _manifest(self) -> dict[str, Any]:
        return self._manifests.latest() or {}

    def _name(self, partition: str, file_index: int) -> str:
        return f"{partition}/rows-{file_index:06d}.{self._suffix}".lstrip("/")

    def _write(
        self,
        df: DataFrame,
        retained_part_ends: list[int],
        num_retained_files: int,
        batch: int,
        partition_by: Sequence[str] = (),
        check: Callable[[], None] | None = None,
    ) -> None:
        staging_dir = ManagedFolder(self._spark, self._folder, "_incoming")
        try:
            staged_files = self._save(df, staging_dir.path, partition_by)
            if check:
                check()
        except BaseException:
            staging_dir.delete()
            raise
        if previous_manifest := self._manifest():
            self._publish(previous_manifest)

        file_counts = Counter({"": num_retained_files})
        moves = {}
        for name in staged_files:
            partition = name.rpartition("/")[0]
            moves[self._name(partition, file_counts[partition])] = name
            file_counts[partition] += 1
        obsolete_files = (
            []
            if num_retained_files == previous_manifest.get("part_ends", [0])[-1] > 0
            else self._surplus(file_counts)
        )
        if obsolete_files:
            self._save(
                df.drop(*partition_by).limit(0),
                join_path(staging_dir.path, _PLACEHOLDER_COLUMN),
                (),
            )
        layout = {
            "part_ends": [*retained_part_ends, file_counts[""]],
            "counts": file_counts,
            "moves": moves,
            "surplus": obsolete_files,
        }
        self._manifests.append(
            {
                "batch": batch,
                "incoming": staging_dir.name,
                "schema": df.schema.jsonValue(),
                **layout,
            }
        )
        self._publish(self._manifest())
        staging_dir.delete()

    def _surplus(self, file_counts: Counter[str]) -> list[str]:
        """List the table's data files that are obsolete given the new file count of each partition."""
        matches = filter(
            None, map(_DATA_FILE_PATTERN.fullmatch, self._data_files(self._folder))
        )
        return [
            match.group()
            for match in matches
            if int(match["number"]) >= file_counts[match["place"] or ""]
        ]

    def _unpublished(self, manifest: dict[str, Any]) -> dict[str, str]:
        """Map target names to staged files that are not yet published, e.g. after an interrupted write."""
        staged_files = files.list_files(
            self._spark, join_path(self._folder, manifest["incoming"])
        )
        return {
            name: source
            for name, source in manifest["moves"].items()
            if source in staged_files
        }

    def _publish(self, manifest: dict[str, Any]) -> None:
        """Apply the latest manifest to the folder. Idempotent, so it can be retried after a crash at any point."""
        staging_dir = join_path(self._folder, manifest["incoming"])
        _run_concurrently(
            partial(
                files.publish_file,
                self._spark,
                join_path(staging_dir, source),
                join_path(self._folder, name),
            )
            for name, source in self._unpublished(manifest).items()
        )
        for empty_file in self._data_files(join_path(staging_dir, _PLACEHOLDER_COLUMN)):
            content = files.read_file(
                self._spark, join_path(staging_dir, _PLACEHOLDER_COLUMN, empty_file)
            )
            obsolete_paths = (
                join_path(self._folder, name) for name in manifest["surplus"]
            )
            _run_concurrently(
                partial(files.write_file, self._spark, path, content)
                for path in obsolete_paths
            )

    def _save(
        self, df: DataFrame, folder: str, partition_by: Sequence[str]
    ) -> list[str]:
        if self._format == "parquet":
            df.write.partitionBy(*partition_by).parquet(folder)
        else:
            (write_csv if self._format == "csv" else write_lossless_csv)(df, folder)
        return self._data_files(folder)

    def _data_files(self, folder: str) -> list[str]:
        return sorted(
            name
            for name in files.list_files(self._spark, folder)
            if name.endswith(f".{self._suffix}")
        )

    def _load(self, folder: str, names: Sequence[str], schema: StructType) -> DataFrame:
        paths = [join_path(folder, name) for name in names]
        if self._format != "parquet":
            return (read_csv if self._format == "csv" else read_lossless_csv)(
                self._spark, paths, schema
            )
        df = self._spark.read.schema(schema).option("basePath", folder).parquet(*paths)
        # Spark moves partition columns to the end, so restore the original column order.
        return (
            df
            if df.columns == schema.names
            else df.selectExpr(*map(quoted, schema.names))
        )


def export_csv(df: DataFrame, folder: str) -> DataFrame:
    """Export a DataFrame as plain CSV with a header, overwriting any previous export, and read it back."""
    table = StoredTable(df.sparkSession, folder, "csv")
    table.replace(df)
    return table.read()


def _run_concurrently(operations: Iterable[Callable[[], None]]) -> None:
    """Run independent file operations concurrently. On failure, cancel pending ones and wait for running ones."""
    with ThreadPoolExecutor(MAX_CONCURRENT_FILE_OPERATIONS) as pool:
        list(pool.map(call, operations))
