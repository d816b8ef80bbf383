"""Encode texts as token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tabwright.llm.columns import document_id, document_text, text_hash
from tabwright.llm.ragged import Ragged
from tabwright.llm.tasks import Columns, map_chunks
from tabwright.llm.words import WordCache, Words
from tabwright.sources.files import read_file

# Most words consist of Latin-1 letters with optional trailing punctuation.
LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
PUNCTUATION = '!"#$%&()*+,-./:;?'
SIMPLE_WORD_PATTERN = re.compile(f"([{LETTERS}]+)([{re.escape(PUNCTUATION)}]{{0,8}})")

# Detects tokenizers that preserve whitespace or use context across it: they encode this differently word by word.
SPACING_PROBE = (
    " It's  4 o'clock,\tso the\r\nquick Zoë jumps (twice) over 12 lazy brown foxes! \n"
)
# Checks that a tokenizer keeps runs of letters together and splits off trailing punctuation.
LETTER_PROBE = " ".join(
    [LETTERS, LETTERS[::-1], *(f"Word{mark} word{mark}{mark}." for mark in PUNCTUATION)]
)


@dataclass(frozen=True)
class TextEncoder:
    """A serialised tokenizer and the end-of-sequence (EOS) id appended to each document.

    ``word_by_word`` declares that the tokenizer splits on whitespace, discards it, and passes each run of Latin letters
    to its model as one pre-token, with at most per-character normalisation. Each worker then caches word encodings and
    calls the model directly for most words, which is several times faster.
    """

    definition: bytes
    end_id: int
    word_by_word: bool = False

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, end_id: int, *, word_by_word: bool = False
    ) -> TextEncoder:
        """Load a tokenizer from any file system. Executors do not need a copy of the file."""
        definition = read_file(spark, path)
        if word_by_word:
            probes = pa.array([SPACING_PROBE, LETTER_PROBE])
            encodings = [
                cls(definition, end_id, mode).encode(probes) for mode in (False, True)
            ]
            if encodings[0].values.tolist() != encodings[1].values.tolist():
                raise ValueError(
                    f"The tokenizer in {path} cannot be applied word by word"
                )
        return cls(definition, end_id, word_by_word)

    def __reduce__(self) -> tuple[type, tuple]:
        """Pickle only the fields, so that cached state is not sent to the executors."""
        return type(self), (self.definition, self.end_id, self.word_by_word)

    @property
    def n_ids(self) -> int:
        """The highest possible token id plus one."""
        return (
            max(
                self.end_id,
                *Tokenizer.from_buffer(self.definition).get_vocab().values(),
            )
            + 1
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text without truncation and append the EOS id. No other special tokens are added."""
        if self.word_by_word:
            return self._cache.encode(Words.split(texts)).padded(self.end_id)
        ids = pa.array(
            [self._encode_text(text) for text in texts.to_pylist()],
            pa.list_(pa.int32()),
        )
        return Ragged.from_arrow(ids).padded(self.end_id)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words)

    @cached_property
    def _spellings(self) -> dict[int, str]:
        """A ``str.translate`` table that maps each letter to its normalised, pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = [
            normalizer.normalize_str(letter) if normalizer else letter
            for letter in LETTERS
        ]
        if pre_tokenizer:
            normalized = [
                "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(char))
                for char in normalized
            ]
        return dict(zip(map(ord, LETTERS), normalized))

    @cached_property
    def _encode_marks(self) -> Callable[[str], list[int]]:
        return lru_cache(maxsize=4096)(self._encode_text)

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_words(self, words: Sequence[str]) -> list[list[int]]:
        tokenize_word = self._tokenizer.model.tokenize
        char_map = self._spellings
        encode_punct = self._encode_marks
        return [
            (
                [token.id for token in tokenize_word(match[1].translate(char_map))]
                + encode_punct(match[2])
                if (match := SIMPLE_WORD_PATTERN.fullmatch(word))
                else self._encode_text(word)
            )
            for word in words
        ]


def tokenize(documents: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``ids`` for every row. A null or empty text yields only the EOS id."""
    encoder_bc = documents.sparkSession.sparkContext.broadcast(encoder)

    def encode_chunk(chunk: pa.RecordBatch) -> Columns:
        return (
            chunk["doc_id"],
            chunk["text_hash"],
            encoder_bc.value.encode(chunk["text"]).to_arrow(),
        )

    return map_chunks(
        _select_keyed_texts(documents),
        encode_chunk,
        "doc_id bigint, text_hash bigint, ids array<int>",
    )


def count_tokens(documents: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``n_tokens`` (including EOS) per row. Token ids never leave the task."""
    encoder_bc = documents.sparkSession.sparkContext.broadcast(encoder)

    def count_chunk(chunk: pa.RecordBatch) -> Columns:
        return (
            chunk["doc_id"],
            chunk["text_hash"],
            encoder_bc.value.encode(chunk["text"]).lengths,
        )

    return map_chunks(
        _select_keyed_texts(documents),
        count_chunk,
        "doc_id bigint, text_hash bigint, n_tokens bigint",
    )


def _select_keyed_texts(documents: DataFrame) -> DataFrame:
    return documents.select(document_id(), text_hash(), document_text())
