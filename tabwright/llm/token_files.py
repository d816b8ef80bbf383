"""Store a corpus as binary files of token ids, bit-packed to the minimum width for the vocabulary.

The folder contains ``tokens/*.bin`` and the Parquet table ``index``. Each file has an eight-byte header (the magic
bytes ``TWTOKS``, a version and the bit width) followed by blocks. A block holds the ids of consecutive whole documents
in the ``bit_packing`` layout. The index records each document's file, the byte offset of its block and its position in
that block, so any range of ids needs a single read and no decompression.

Each task attempt writes to a unique file name, and Spark commits the index last, so orphaned files from lost executors
are never read.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, substring

from tabwright.llm.bit_packing import FRAME_SIZE, required_bits, pack, unpack
from tabwright.llm.columns import document_id, document_text, text_hash
from tabwright.llm.ragged import Ragged
from tabwright.llm.running_totals import with_partition_offsets
from tabwright.llm.tasks import Columns, map_partitions
from tabwright.llm.tokenization import TextEncoder
from tabwright.sizing import get_shuffle_partitions
from tabwright.sources.files import exists, qualify_path, join_path
from tabwright.sources.scratch import stage

HEADER_FORMAT = "<6sBB"
MAGIC = b"TWTOKS"
VERSION = 1
# Rows with the same id are sorted by a text prefix of this many bytes and then by a hash, to keep sort keys small.
ORDERING_BYTES = 32

DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint"
INDEX_SCHEMA = (
    f"{DOCUMENT_SCHEMA}, part int, file string, block_offset bigint, position bigint"
)


class TokenFile:
    """Random-access reader for an open token file, usable from any Python process, such as a training data loader."""

    def __init__(self, stream: pa.NativeFile) -> None:
        self._stream = stream
        magic, version, self.bits = struct.unpack(
            HEADER_FORMAT, stream.read_at(struct.calcsize(HEADER_FORMAT), 0)
        )
        if (magic, version) != (MAGIC, VERSION):
            raise ValueError("This is not a file of packed token ids")

    def read(self, block_offset: int, position: int, count: int) -> np.ndarray:
        """Return ``count`` ids starting at ``position`` in a block, reading only the frames that contain them."""
        first_frame, frame_offset = divmod(position, FRAME_SIZE)
        n_bytes = -(-(frame_offset + count) // FRAME_SIZE) * self.bits
        data = self._stream.read_at(n_bytes, block_offset + first_frame * self.bits)
        if len(data) < n_bytes:
            raise EOFError("The file of token ids is cut short")
        return unpack(data, self.bits)[frame_offset : frame_offset + count]


@dataclass(frozen=True)
class TokenStore:
    """A folder of token files on a file system that all executors can access through PyArrow."""

    spark: SparkSession
    folder: str

    def write(self, documents: DataFrame, encoder: TextEncoder) -> None:
        """Encode every text in full and write the ids in ascending ``doc_id`` order, one file per range partition.

        A null or empty text is stored as just the EOS id. Rows with a null ``doc_id`` sort first. Rows with a duplicate
        ``doc_id`` are all stored, ordered deterministically by their text and split across tasks if there are many.
        Raises ``FileExistsError`` if the folder already contains a committed store.
        """
        if exists(self.spark, join_path(self.folder, "index", "_SUCCESS")):
            raise FileExistsError(f"{self.folder} already holds token files")
        encoder_bc = self.spark.sparkContext.broadcast(encoder)
        bits = required_bits(encoder.n_ids)
        uri = self._address()

        def write_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            if (first_chunk := next(chunks, None)) is None:
                return
            file_name = f"{first_chunk['part'][0].as_py():06d}-{uuid4().hex}.bin"
            start = 0
            fs, tokens_dir = _resolve_filesystem(uri)
            fs.create_dir(tokens_dir)
            with fs.open_output_stream(
                join_path(tokens_dir, file_name), compression=None
            ) as stream:
                stream.write(struct.pack(HEADER_FORMAT, MAGIC, VERSION, bits))
                for chunk in chain([first_chunk], chunks):
                    ids = encoder_bc.value.encode(chunk["text"])
                    block_location = pa.repeat(file_name, len(chunk)), pa.repeat(
                        stream.tell(), len(chunk)
                    )
                    stream.write(pack(ids.values, bits))
                    yield chunk["doc_id"], start + ids.starts, ids.lengths, chunk[
                        "part"
                    ], *block_location, ids.starts
                    start += len(ids.values)

        sorted_df = _range_partition_by_id(documents).select(
            "doc_id", document_text(), spark_partition_id().alias("part")
        )
        staged_df = stage(map_partitions(sorted_df, write_partition, INDEX_SCHEMA))
        index_df = with_partition_offsets(
            staged_df, "part", {"start": F.sum("n_tokens")}
        )
        index_df.write.parquet(join_path(self.folder, "index"))

    def index(self) -> DataFrame:
        """Return the location of each document. ``start`` is the total token count of all preceding documents."""
        return self.spark.read.schema(INDEX_SCHEMA).parquet(
            join_path(self.folder, "index")
        )

    def read(self, where: Column | None = None) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` per document, optionally filtering the index."""
        return self.summarize(lambda ids: [ids.to_arrow()], "ids array<int>", where)

    def summarize(
        self,
        summary: Callable[[Ragged], Columns],
        schema: str,
        where: Column | None = None,
    ) -> DataFrame:
        """Read like :meth:`read`, but return the columns that ``summary`` computes from the ids in the same task."""
        uri = self._address()

        def read_blocks(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            fs, tokens_dir = _resolve_filesystem(uri)
            blocks = (block for chunk in chunks for block in _split_by_block(chunk))
            for file_name, file_blocks in groupby(
                blocks, lambda block: block["file"][0].as_py()
            ):
                with fs.open_input_file(join_path(tokens_dir, file_name)) as stream:
                    token_file = TokenFile(stream)
                    for index_rows in file_blocks:
                        ids = _read_documents(token_file, index_rows)
                        yield index_rows["doc_id"], index_rows[
                            "start"
                        ], ids.lengths, *summary(ids)

        index_df = self.index() if where is None else self.index().filter(where)
        # Set the partition count explicitly: the index is tiny, so its size would yield too few tasks for the files.
        partitioned_df = index_df.repartition(
            get_shuffle_partitions(self.spark), "part", "block_offset"
        ).sortWithinPartitions("start")
        return map_partitions(
            partitioned_df, read_blocks, f"{DOCUMENT_SCHEMA}, {schema}"
        )

    def _address(self) -> str:
        return qualify_path(self.spark, join_path(self.folder, "tokens"))


def _range_partition_by_id(documents: DataFrame) -> DataFrame:
    """Range-partition and sort by id, which may span partitions. Identical rows are salted by input partition id."""
    df = documents.select(
        document_id(), "text", text_hash(), spark_partition_id().alias("reader")
    )
    sort_keys = [
        "doc_id",
        substring(col("text").cast("binary"), 1, ORDERING_BYTES),
        "text_hash",
    ]
    return df.repartitionByRange(*sort_keys, "reader").sortWithinPartitions(*sort_keys)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(), path
    return FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)


def _split_by_block(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    boundaries = (
        np.flatnonzero(
            np.diff(batch["part"].to_numpy())
            | np.diff(batch["block_offset"].to_numpy())
        )
        + 1
    )
    return (
        batch.slice(start, stop - start)
        for start, stop in zip([0, *boundaries], [*boundaries, len(batch)])
    )


def _read_documents(token_file: TokenFile, index_rows: pa.RecordBatch) -> Ragged:
    """Load documents from one block in a single read. ``index_rows`` must be sorted by position."""
    positions = index_rows["position"].to_numpy()
    counts = index_rows["n_tokens"].to_numpy()
    starts = positions - positions[0]
    ids = token_file.read(
        index_rows["block_offset"][0].as_py(),
        int(positions[0]),
        int(starts[-1] + counts[-1]),
    )
    return Ragged.from_rows(
        [ids[start : start + count] for start, count in zip(starts, counts)]
    )
