"""Dictionary encoding of the words in a chunk of texts, so that expensive operations run once per distinct word."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tabwright.llm.ragged import Ragged, lengths_to_offsets

MAX_CACHE_BYTES = 48 * 1024**2
TOKENIZER_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. ``codes`` has one row per text, and each code is an index into ``vocabulary``."""

    vocabulary: pa.Array
    codes: Ragged

    @classmethod
    def split(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace: spaces, tabs and the four line break characters."""
        token_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        tokens = token_lists.flatten()
        words = cls.number(
            tokens, lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())
        )
        return cls(
            words.vocabulary, words.codes.where(pc.binary_length(tokens).to_numpy() > 0)
        )

    @classmethod
    def number(cls, words: pa.Array, offsets: np.ndarray) -> Words:
        """Dictionary-encode words that are already split. ``offsets`` marks the boundaries between texts."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, Ragged(encoded.indices.to_numpy(), offsets))

    def lowered_and_split(self, replacements: Sequence[tuple[str, str]]) -> Words:
        """Lower-case the words, apply regex replacements to those with non-letter characters, and split again."""
        lowered = pc.utf8_lower(self.vocabulary)
        non_alpha_mask = pc.invert(pc.utf8_is_alpha(lowered))
        replaced = lowered.filter(non_alpha_mask)
        for pattern, replacement in replacements:
            replaced = pc.replace_substring_regex(replaced, pattern, replacement)
        tokens = Words.split(pc.replace_with_mask(lowered, non_alpha_mask, replaced))
        return Words(tokens.vocabulary, self.codes.expand(tokens.codes))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word in the vocabulary."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )


class WordCache:
    """Cache of token ids by word for one Python worker, to avoid tokenizing the same word repeatedly.

    When full, it evicts the newest half of its entries, since the words seen first tend to be the most frequent.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], Sequence[Sequence[int]]],
        capacity: int = MAX_CACHE_BYTES,
    ) -> None:
        self._encode = encode
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, words: Words) -> Ragged:
        """Return the concatenated token ids of each text's words."""
        # Arrow builds a hash table from the second argument, so pass the chunk's vocabulary there, not the cache.
        codes = pc.index_in(self._words, words.vocabulary)
        cache_indices = np.full(len(words.vocabulary), -1)
        cache_indices[codes.drop_null().to_numpy()] = pc.indices_nonzero(
            codes.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._learn(words.vocabulary.take(cache_misses))
        token_ids = Ragged.from_arrow(
            self._ids.take(cache_indices).take(words.codes.values)
        )
        while self._words.nbytes + self._ids.nbytes > self._capacity and len(
            self._words
        ):
            self._words, self._ids = (
                array.slice(0, len(array) // 2) for array in (self._words, self._ids)
            )
        return Ragged(token_ids.values, token_ids.offsets[words.codes.offsets])

    def _learn(self, words: pa.Array) -> None:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        batches = (
            word_list[start : start + TOKENIZER_BATCH_SIZE]
            for start in range(0, len(word_list), TOKENIZER_BATCH_SIZE)
        )
        self._ids = pa.concat_arrays(
            [
                self._ids,
                *(pa.array(self._encode(batch), self._ids.type) for batch in batches),
            ]
        )
        self._words = pa.concat_arrays([self._words, words])
