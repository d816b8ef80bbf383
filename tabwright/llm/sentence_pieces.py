"""SentencePiece encoding with byte offsets into the original text, and decoding.

Texts are normalised here, by longest-prefix matching against the model's compiled character map, while tracking the
source offset of every normalised byte. The ``sentencepiece`` library segments the normalised text, and the piece
boundaries are mapped back through those offsets. The ids match the library's output for the original text exactly.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, col
from sentencepiece import SentencePieceProcessor

from tabwright.llm.columns import document_id, document_text
from tabwright.llm.normalization import SPACE, SPACE_MARK, Normalizer
from tabwright.llm.piece_model import PieceModel
from tabwright.llm.ragged import Ragged, lengths_to_offsets
from tabwright.llm.tasks import Columns, map_chunks
from tabwright.llm.words import WordCache, Words
from tabwright.sources.files import read_file


class Pieces(NamedTuple):
    """Piece ids and their begin and end byte offsets in the original text, with one row per text."""

    ids: Ragged
    begins: Ragged
    ends: Ragged


@dataclass(frozen=True)
class PieceCodec:
    """Batch encoder and decoder for a SentencePiece model."""

    model: PieceModel

    def encode(self, texts: pa.Array) -> Pieces:
        """Encode texts without BOS or EOS ids. If a character yields several pieces, the last one gets its span."""
        source = Ragged.of_bytes(texts)
        aligned = self._normalizer.apply(source)
        ids = self._cache.encode(self._split(aligned.text))
        begins = aligned.origins[
            lengths_to_offsets(self._widths(ids, aligned.text))[:-1]
        ]
        ends = np.roll(begins, -1)
        non_empty = ids.lengths > 0
        ends[ids.offsets[1:][non_empty] - 1] = aligned.ends[non_empty]
        text_starts = ids.spread(source.starts.astype(np.int32))
        return Pieces(
            ids,
            ids.with_values(begins - text_starts),
            ids.with_values(ends - text_starts),
        )

    def decode(self, ids: Ragged) -> list[str]:
        """Decode each row of ids into text."""
        return [self._decoder.decode(row) for row in ids]

    @cached_property
    def _normalizer(self) -> Normalizer:
        return self.model.normalizer()

    @cached_property
    def _decoder(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model.content)

    @cached_property
    def _segmenter(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(
            model_proto=self.model.with_normalizer(b"", False, False).content
        )

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(partial(self._segmenter.encode, num_threads=1))

    @cached_property
    def _spellings(self) -> list[str]:
        pieces = self._segmenter.id_to_piece(list(range(self._segmenter.vocab_size())))
        if SPACE_MARK not in pieces:
            raise ValueError("The model has no piece for a space")
        return [piece.replace(SPACE_MARK, " ") for piece in pieces]

    @cached_property
    def _piece_widths(self) -> np.ndarray:
        is_byte = self._segmenter.is_byte
        return np.array(
            [
                1 if is_byte(i) else len(piece.encode())
                for i, piece in enumerate(self._spellings)
            ]
        )

    @cached_property
    def _words_are_independent(self) -> bool:
        """Whether this is a BPE model whose pieces have only leading spaces, so no merge crosses a word boundary."""
        return self.model.merges_pairs() and not any(
            " " in piece.lstrip(" ") for piece in self._spellings
        )

    def _split(self, normalized: Ragged) -> Words:
        """Split texts into words with their leading spaces, or keep them whole if words are not independent."""
        is_boundary = np.zeros(len(normalized.values) + 1, bool)
        if self._words_are_independent:
            is_space = normalized.values == SPACE
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[normalized.offsets] = True
        offsets = np.flatnonzero(is_boundary)
        return Words.number(
            Ragged(normalized.values, offsets).to_strings(),
            np.searchsorted(offsets, normalized.offsets),
        )

    def _widths(self, ids: Ragged, normalized: Ragged) -> np.ndarray:
        """Return the normalised byte length of each piece. The id determines it, except for unknown pieces."""
        widths = ids.with_values(self._piece_widths[ids.values])
        unk_positions = np.flatnonzero(ids.values == self._segmenter.unk_id())
        for row in np.unique(np.searchsorted(ids.offsets, unk_positions, "right") - 1):
            pieces = self._segmenter.encode_as_pieces(
                normalized[row].tobytes().decode()
            )
            widths[row][:] = [
                len(piece.replace(SPACE_MARK, " ").encode()) for piece in pieces
            ]
        return widths.values


def load_piece_model(spark: SparkSession, path: str) -> PieceModel:
    """Load a model from any file system and check that it is supported. Executors do not need a copy of the file."""
    model = PieceModel(read_file(spark, path))
    model.normalizer()
    return model


def encode_pieces(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Return ``doc_id`` and the arrays ``ids``, ``begins`` and ``ends`` for every row, without a shuffle.

    Piece ``i`` covers the UTF-8 byte range ``[begins[i], ends[i])`` of the full original text. A null or empty text
    has no pieces. Rows with a null or duplicate id are encoded like any other.
    """
    schema = "ids array<int>, begins array<int>, ends array<int>"
    return summarize_pieces(
        documents,
        model,
        lambda pieces, _: [field.to_arrow() for field in pieces],
        schema,
    )


def summarize_pieces(
    documents: DataFrame,
    model: PieceModel,
    summary_fn: Callable[[Pieces, PieceCodec], Columns],
    schema: str,
) -> DataFrame:
    """Encode like :func:`encode_pieces`, but return the columns that ``summary_fn`` computes in the same task."""
    codec_bc = documents.sparkSession.sparkContext.broadcast(PieceCodec(model))

    def encode_chunk(chunk: pa.RecordBatch) -> Columns:
        return chunk["doc_id"], *summary_fn(
            codec_bc.value.encode(chunk["text"]), codec_bc.value
        )

    return map_chunks(
        documents.select(document_id(), document_text()),
        encode_chunk,
        f"doc_id bigint, {schema}",
    )


def decode_pieces(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from ``ids``. Nulls are skipped; out-of-range ids raise an error."""
    codec_bc = encoded_df.sparkSession.sparkContext.broadcast(PieceCodec(model))

    def decode_chunk(chunk: pa.RecordBatch) -> Columns:
        return chunk["doc_id"], codec_bc.value.decode(Ragged.from_arrow(chunk["ids"]))

    ids = array_compact(col("ids").cast("array<int>")).alias("ids")
    return map_chunks(
        encoded_df.select(document_id(), ids),
        decode_chunk,
        "doc_id bigint, text string",
    )
