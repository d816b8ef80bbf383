"""Scratch storage for intermediate results that are computed once and survive executor loss.

Results are stored in the shared directory configured by ``spark.checkpoint.dir`` and are deleted when
the application exits.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

from tabwright.functions.sql_text import quoted, sql_sum
from tabwright.sizing import estimate_input_bytes
from tabwright.sources.files import ManagedFolder

# Size limits for collecting a statistics table to the driver instead of staging it.
MAX_LOCAL_ROWS = 100_000
MAX_LOCAL_BYTES = 32 * 1024**2
MAX_LOCAL_ROW_BYTES = 1024
# Statistics over inputs larger than this are staged before the size check to avoid recomputing them.
COSTLY_INPUT_BYTES = 1024**3

_application_folders: dict[str, ManagedFolder] = {}
_scoped_folders: ContextVar[list[ManagedFolder]] = ContextVar("scoped_folders")


def new_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Return a new scratch folder accessible to all executors."""
    folder = ManagedFolder(spark, get_application_folder(spark).path, label)
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete on exit all scratch folders that the current thread allocated inside the block."""
    folders: list[ManagedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.delete()


def stage(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, for callers that scan it multiple times.

    The staged copy is Parquet, so later scans benefit from column pruning.
    """
    return _write_and_read(df, new_scratch_folder(df.sparkSession, "stage"))


@contextmanager
def staged_and_cached(df: DataFrame) -> Iterator[DataFrame]:
    """Stage and cache a DataFrame for an iterative computation, releasing both copies on exit.

    The result is hash-partitioned on all columns, with at least one partition per core.
    """
    folder = new_scratch_folder(df.sparkSession, "stage")
    staged_df = _write_and_read(df, folder)
    num_partitions = max(
        len(staged_df.inputFiles()), df.sparkSession.sparkContext.defaultParallelism
    )
    staged_df = staged_df.repartition(num_partitions, *map(quoted, df.columns))
    try:
        yield staged_df.persist()
    finally:
        staged_df.unpersist()
        folder.delete()


def materialize(stats_df: DataFrame) -> DataFrame:
    """Eagerly evaluate a statistics table, collecting it to the driver if small and staging it otherwise."""
    if stats_df.isLocal():
        return stats_df
    is_expensive = estimate_input_bytes(stats_df) > COSTLY_INPUT_BYTES
    candidate_df = stage(stats_df) if is_expensive else stats_df
    if (rows := _collect_if_small(candidate_df)) is None:
        return candidate_df if is_expensive else stage(stats_df)
    return stats_df.sparkSession.createDataFrame(rows, stats_df.schema)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def empty_like(df: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the schema of a batch or streaming DataFrame."""
    return create_local_dataframe(df.sparkSession, [], df.schema.toDDL())


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temporary directory if unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tabwright-"))
    return sc.getCheckpointDir()


def get_application_folder(spark: SparkSession) -> ManagedFolder:
    """Return the application's root scratch folder, which is deleted when the application exits."""
    checkpoint_dir = get_checkpoint_folder(spark)
    if checkpoint_dir not in _application_folders:
        _application_folders[checkpoint_dir] = ManagedFolder(
            spark, checkpoint_dir, "tabwright"
        )
        _application_folders[checkpoint_dir].delete_on_exit()
    return _application_folders[checkpoint_dir]


def _collect_if_small(df: DataFrame) -> pa.Table | None:
    """Collect a DataFrame as an Arrow table, or return None if it exceeds the row or byte limits.

    Oversized rows are flagged and their non-numeric values nulled before they are sent to the driver.
    """
    non_numeric_cols = [
        quoted(field.name)
        for field in df.schema
        if not isinstance(field.dataType, NumericType)
    ]
    size_exprs = [
        f"coalesce(octet_length(string({name})), 0)" for name in non_numeric_cols
    ]
    is_oversized = f"{sql_sum(size_exprs)} > {MAX_LOCAL_ROW_BYTES}"
    masked_exprs = [
        (
            f"if({is_oversized}, NULL, {name}) AS {name}"
            if name in non_numeric_cols
            else name
        )
        for name in map(quoted, df.columns)
    ]
    head = (
        df.selectExpr(is_oversized, *masked_exprs).limit(MAX_LOCAL_ROWS + 1).toArrow()
    )
    too_large = (
        head.num_rows > MAX_LOCAL_ROWS
        or head.nbytes > MAX_LOCAL_BYTES
        or head[0].to_numpy().any()
    )
    return None if too_large else head.remove_column(0)


def _write_and_read(df: DataFrame, folder: ManagedFolder) -> DataFrame:
    df.write.parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)
