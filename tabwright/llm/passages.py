"""Split texts into passages and extract a language-agnostic feature vector for each."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabwright.llm.ragged import Ragged, lengths_to_offsets
from tabwright.llm.words import Words

MAX_PASSAGE_WORDS = 48

# A word's shape combines its case and the class of its last character. Each has an extra catch-all class.
CASE_PREDICATES = (pc.utf8_is_lower, pc.utf8_is_title, pc.utf8_is_upper)
ENDING_CHAR_CLASSES = (".", ",;:", "!?", string.digits, string.punctuation)
N_WORD_SHAPES = (len(CASE_PREDICATES) + 1) * (len(ENDING_CHAR_CLASSES) + 1)
WORD_LENGTH_BINS = (2, 3, 4, 6, 9, 14, 24)
N_WORD_BUCKETS = 48
COUNTED_CHAR_CLASSES = (string.digits, string.punctuation)

# Three histograms, the character class ratios, three repetition metrics, and the passage length.
N_FEATURES = (
    N_WORD_SHAPES
    + len(WORD_LENGTH_BINS)
    + 1
    + N_WORD_BUCKETS
    + len(COUNTED_CHAR_CLASSES)
    + 4
)


def extract_passage_features(texts: pa.Array) -> Ragged:
    """Return one row per text with a feature vector per passage. Texts without words have an empty row.

    Each text is split into the fewest passages of at most ``MAX_PASSAGE_WORDS`` words, all of roughly equal length.
    Each feature is the square root of a ratio, which keeps common features from dominating rare ones.
    """
    words = Words.split(texts)
    codes = words.codes
    n_passages = -(-codes.lengths // MAX_PASSAGE_WORDS)
    offsets = lengths_to_offsets(n_passages)
    if not offsets[-1]:
        return Ragged(np.zeros((0, N_FEATURES), np.float32), offsets)
    passage_ids = codes.spread(offsets[:-1]) + codes.places() * codes.spread(
        n_passages
    ) // codes.spread(codes.lengths)
    word_counts = np.bincount(passage_ids)
    word_bytes = Ragged.of_bytes(words.vocabulary)

    def compute_histogram(classes: np.ndarray, n_classes: int) -> np.ndarray:
        counts = np.bincount(
            passage_ids * n_classes + classes[codes.values],
            minlength=len(word_counts) * n_classes,
        )
        return counts.reshape(-1, n_classes) / word_counts[:, None]

    def count_characters(charset: str) -> np.ndarray:
        counts_per_word = np.diff(
            lengths_to_offsets(_is_in_charset(word_bytes.values, charset))[
                word_bytes.offsets
            ]
        )
        return np.bincount(passage_ids, counts_per_word[codes.values])

    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    n_characters = np.bincount(passage_ids, word_lengths[codes.values])
    ratios = [
        compute_histogram(
            _encode_word_shapes(words.vocabulary, word_bytes), N_WORD_SHAPES
        ),
        compute_histogram(
            np.digitize(word_lengths, WORD_LENGTH_BINS), len(WORD_LENGTH_BINS) + 1
        ),
        compute_histogram(
            (words.hashes() % N_WORD_BUCKETS).astype(np.int64), N_WORD_BUCKETS
        ),
        *(count_characters(charset) / n_characters for charset in COUNTED_CHAR_CLASSES),
        *(
            repeats / word_counts
            for repeats in _count_repetitions(
                Ragged(codes.values, lengths_to_offsets(word_counts))
            )
        ),
        word_counts / MAX_PASSAGE_WORDS,
    ]
    return Ragged(np.sqrt(np.column_stack(ratios), dtype=np.float32), offsets)


def _encode_word_shapes(vocabulary: pa.Array, word_bytes: Ragged) -> np.ndarray:
    case_class = np.select(
        [
            predicate(vocabulary).to_numpy(zero_copy_only=False)
            for predicate in CASE_PREDICATES
        ],
        range(1, len(CASE_PREDICATES) + 1),
    )
    last_bytes = word_bytes.values[word_bytes.offsets[1:] - 1]
    ending_class = np.select(
        [_is_in_charset(last_bytes, charset) for charset in ENDING_CHAR_CLASSES],
        range(1, len(ENDING_CHAR_CLASSES) + 1),
    )
    return case_class * (len(ENDING_CHAR_CLASSES) + 1) + ending_class


def _count_repetitions(passages: Ragged) -> list[np.ndarray]:
    """Count, per passage, repeats of the previous word, of any earlier word, and of the most frequent word."""
    repeats_previous = np.concatenate(
        [[False], passages.values[1:] == passages.values[:-1]]
    )
    repeats_previous[passages.starts] = False
    distinct, counts = passages.tally()
    return [
        np.add.reduceat(repeats_previous, passages.starts),
        passages.lengths - distinct.lengths,
        np.maximum.reduceat(counts, distinct.starts) - 1,
    ]


def _is_in_charset(data: np.ndarray, charset: str) -> np.ndarray:
    return np.isin(np.arange(256), list(charset.encode()))[data]
