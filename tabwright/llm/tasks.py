"""Run vectorised Python in Spark tasks, on chunks whose size is independent of the session configuration."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tabwright
from tabwright.llm.columns import document_text
from tabwright.sources.files import create_file, join_path
from tabwright.sources.scratch import get_application_folder

# Intermediate arrays use a few dozen times the memory of their chunk. A row above this limit gets its own chunk.
CHUNK_BYTES = 3 * 1024**2

# One NumPy array, Arrow array or list per column.
Columns = Sequence[Any]

_shipped_app_ids: set[str] = set()


def map_partitions(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``transform`` to each partition's iterator of chunks, producing any number of output batches."""
    _ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in transform(
            chunk for batch in batches for chunk in _iter_chunks(batch, CHUNK_BYTES)
        ):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_chunks(
    df: DataFrame, transform: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``transform`` to each chunk of rows, producing one output batch per chunk."""
    return map_partitions(df, lambda chunks: map(transform, chunks), schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[pa.RecordBatch, np.ndarray], Columns],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Repartition by integer keys and call ``transform`` with chunks of complete groups and their group offsets.

    Unlike ``applyInArrow``, this has almost no per-group overhead. The caller must bound the group size, and may pass
    ``order`` to sort the rows within each group.
    """

    def process_groups(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffered: list[pa.RecordBatch] = []
        for chunk in chunks:
            buffered.append(chunk)
            if sum(batch.nbytes for batch in buffered) >= CHUNK_BYTES:
                combined = pa.concat_batches(buffered)
                offsets = _find_group_offsets(combined, keys)[:-1]
                buffered = [combined.slice(offsets[-1])]
                if offsets[-1]:
                    yield transform(combined.slice(0, offsets[-1]), offsets)
        if buffered:
            combined = pa.concat_batches(buffered)
            yield transform(combined, _find_group_offsets(combined, keys))

    return map_partitions(
        df.repartition(*keys).sortWithinPartitions(*keys, *order),
        process_groups,
        schema,
    )


def apply_text_udf(
    spark: SparkSession,
    judge: Callable[[pa.Array], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Return a struct column computed from each document's text. ``judge`` is broadcast along with its state."""
    _ship_library(spark)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    func_bc = spark.sparkContext.broadcast(judge)

    def process_texts(texts: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(func_bc.value(chunk), arrow_schema)
            for chunk in _iter_chunks(texts, chunk_bytes)
        ]
        return pa.concat_batches(batches).to_struct_array()

    return arrow_udf(process_texts, spark_schema)(document_text())


def _iter_chunks(batch: pa.RecordBatch | pa.Array, max_bytes: int) -> Iterator[Any]:
    if len(batch) > 1 and batch.nbytes > max_bytes:
        step = max(1, len(batch) * max_bytes // (batch.nbytes + batch.nbytes // 8))
        for start in range(0, len(batch), step):
            yield from _iter_chunks(batch.slice(start, step), max_bytes)
    elif len(batch):
        yield batch


def _find_group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    key_changed = np.any([np.diff(batch[key].to_numpy()) for key in keys], axis=0)
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(batch)]])


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=arrow_schema)


def _ship_library(spark: SparkSession) -> None:
    """Ship the library source to the executors once per application, so only the driver needs it installed."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    package_dir = Path(tabwright.__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for file in package_dir.rglob("*.py"):
            archive.writestr(
                file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
            )
    zip_path = join_path(
        get_application_folder(spark).path, f"library-{sc.applicationId}.zip"
    )
    create_file(spark, zip_path, zip_buffer.getvalue())
    sc.addPyFile(zip_path)
    _shipped_app_ids.add(sc.applicationId)
