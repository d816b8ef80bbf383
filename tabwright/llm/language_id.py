"""Language identification for documents that may mix languages.

Each word is modelled as drawn from one language, with a likelihood given by its byte n-grams.
Expectation-maximisation estimates each language's share of a document's words, and a language is added to the mixture
only if it improves the log-likelihood by more than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tabwright.llm.columns import document_id, document_text
from tabwright.llm.ragged import Ragged, lengths_to_offsets
from tabwright.llm.tasks import CHUNK_BYTES, Columns, map_partitions, apply_text_udf
from tabwright.llm.words import Words
from tabwright.sources.scratch import stage

UNDETERMINED = "und"

MAX_NGRAM_ORDER = 4
BUCKET_BITS = 18
N_BUCKETS = 2**BUCKET_BITS
# The model takes one megabyte per language and is broadcast.
MAX_LANGUAGES = 512
# Fraction of each language's n-gram probability mass that is spread uniformly over all buckets.
SMOOTHING = 0.01
# Lower bound on a word's likelihood in any language, relative to its most likely language.
LIKELIHOOD_FLOOR = 1e-4
# A document has converged once an iteration changes all of its language shares by less than this.
TOLERANCE = 2e-3

NON_LETTER_REWRITES = ((r"[^\pL\pM]+\pM*|^\pM+", " "),)
RESULT_SCHEMA = (
    "lang string, score double, mixture array<struct<lang: string, share: double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-probabilities of hashed n-grams, and log priors from each language's share of the documents.

    Each language after the first must improve the log-likelihood by ``penalty`` plus ``penalty_per_word`` per word.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    log_priors: np.ndarray
    penalty: float = 12.0
    penalty_per_word: float = 0.02

    def judge(self, texts: pa.Array) -> Columns:
        """Return each text's primary language, its score, and the language mixture in descending order of share."""
        words = _split_letter_words(texts)
        distinct_words, counts = words.codes.tally()
        shares = np.zeros((len(texts), len(self.languages) + 1))
        confidence = np.zeros(len(texts))
        nonempty_rows = np.flatnonzero(distinct_words.lengths)
        if self.languages and len(nonempty_rows):
            word_indices = Ragged(
                np.arange(len(counts)), np.unique(distinct_words.offsets)
            )
            bags = _BagsOfWords(
                self._word_likelihoods(words.vocabulary),
                distinct_words.values,
                counts.astype(np.float32),
                word_indices,
            )
            shares[nonempty_rows, 1:], confidence[nonempty_rows] = (
                self._select_mixtures(bags)
            )
        ranking = np.argsort(-shares, axis=1, stable=True)
        shares = np.take_along_axis(shares, ranking, axis=1)
        labels = pa.array([UNDETERMINED, *self.languages])
        present = shares > 0
        entries = pa.StructArray.from_arrays(
            [labels.take(ranking[present]), pa.array(shares[present])],
            ["lang", "share"],
        )
        mixtures = pa.ListArray.from_arrays(
            pa.array(lengths_to_offsets(present.sum(axis=1)), pa.int32()), entries
        )
        return (
            labels.take(ranking[:, 0]),
            np.clip(shares[:, 0] * confidence, 0, 1),
            mixtures,
        )

    def _word_likelihoods(self, vocabulary: pa.Array) -> np.ndarray:
        """Return word likelihoods, one row per language.

        Each byte is part of an n-gram of every order, so the log-likelihoods are averaged over the orders.
        """
        ngrams = _hash_ngrams(vocabulary)
        log_probs = np.array(
            [
                np.add.reduceat(row.take(ngrams.values), ngrams.starts)
                for row in self.log_probabilities
            ]
        )
        return np.maximum(
            np.exp((log_probs - log_probs.max(axis=0)) / MAX_NGRAM_ORDER),
            np.float32(LIKELIHOOD_FLOOR),
        )

    def _select_mixtures(self, bags: _BagsOfWords) -> tuple[np.ndarray, np.ndarray]:
        """Choose between the best single language and mixtures of the top k languages of the unrestricted fit."""
        n_languages = len(self.languages)
        all_rows = np.arange(len(bags.uses))
        single_language_scores = bags.single_language_fits()
        log_posterior = single_language_scores + self.log_priors
        shares = np.eye(n_languages)[log_posterior.argmax(axis=1)]
        best_scores = single_language_scores.max(axis=1)
        unrestricted_shares, upper_bound = bags.fit_shares(
            all_rows, np.ones_like(shares)
        )
        ranks = np.argsort(-unrestricted_shares, axis=1, stable=True).argsort(axis=1)
        penalty = self.penalty + self.penalty_per_word * np.add.reduceat(
            bags.counts, bags.uses.starts
        )
        for k in range(2, n_languages + 1):
            candidates = all_rows[upper_bound - (k - 1) * penalty > best_scores]
            if not len(candidates):
                break
            top_k_shares, scores = bags.fit_shares(
                candidates, unrestricted_shares[candidates] * (ranks[candidates] < k)
            )
            scores -= (k - 1) * penalty[candidates]
            improved = scores > best_scores[candidates]
            shares[candidates[improved]], best_scores[candidates[improved]] = (
                top_k_shares[improved],
                scores[improved],
            )
        odds = np.exp(log_posterior - log_posterior.max(axis=1, keepdims=True))
        return shares, (odds * (shares > 0)).sum(axis=1) / odds.sum(axis=1)


def fit_languages(documents: DataFrame, label_col: str = "lang") -> LanguageModel:
    """Train a model by counting n-grams per label. Rows with a null label or no letters are ignored.

    Counts are pre-aggregated by language and bucket within each task, regardless of its input size. Raises
    ``ValueError`` if there are more than ``MAX_LANGUAGES`` distinct labels.
    """
    labelled = documents.select(
        col(label_col).cast("string").alias("lang"), document_text()
    ).dropna()
    partial_counts = map_partitions(
        labelled, _count_ngrams, "lang string, bucket int, n bigint"
    )
    counts = stage(partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")))
    languages = sorted(
        row.lang
        for row in counts.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"Column {label_col} has more than {MAX_LANGUAGES} distinct values"
        )
    arrow_counts = counts.toArrow()
    count_matrix = np.zeros((len(languages), N_BUCKETS + 1))
    language_indices = pc.index_in(
        arrow_counts["lang"], pa.array(languages, arrow_counts["lang"].type)
    ).to_numpy()
    count_matrix[language_indices, arrow_counts["bucket"].to_numpy()] = arrow_counts[
        "n"
    ].to_numpy()
    ngram_counts = count_matrix[:, :-1]
    n_documents = count_matrix[:, -1]
    probabilities = (1 - SMOOTHING) * ngram_counts / ngram_counts.sum(
        axis=1, keepdims=True
    ) + SMOOTHING / N_BUCKETS
    log_probabilities = np.pad(
        np.log(probabilities, dtype=np.float32), ((0, 0), (0, 1))
    )
    return LanguageModel(
        tuple(languages), log_probabilities, np.log(n_documents / n_documents.sum())
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``score`` and ``mixture`` for every row, without a shuffle.

    ``lang`` is the language with the largest share of the whole text's words, with ties broken by name. ``score`` is
    that share times the probability that the best single language is among those selected. A text that is null or has
    no letters gets ``und``, score 0 and an empty mixture, as does every text if the model has no languages. Rows with
    a null or duplicate id are treated like any other.
    """
    chunk_bytes = CHUNK_BYTES // (1 + len(model.languages) // 8)
    prediction = apply_text_udf(
        documents.sparkSession, model.judge, RESULT_SCHEMA, chunk_bytes
    )
    return documents.select(document_id(), prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


@dataclass(frozen=True)
class _BagsOfWords:
    """Documents as bags of words. ``uses`` has one row per document, of indices into ``words`` and ``counts``."""

    likelihoods: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    uses: Ragged

    def single_language_fits(self) -> np.ndarray:
        """Return log-likelihoods with one row per document and one column per language."""
        log_likelihoods = (
            np.log(self.likelihoods).take(self.words, axis=1) * self.counts
        )
        return np.add.reduceat(log_likelihoods, self.uses.starts, axis=1, dtype=float).T

    def fit_shares(
        self, documents: np.ndarray, start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run expectation-maximisation from the initial weights ``start``. Return the shares and log-likelihoods."""
        shares = start / start.sum(axis=1, keepdims=True)
        log_likelihoods = np.zeros(len(documents))
        active_rows = np.arange(len(documents))
        while len(active_rows):
            word_indices = self.uses.take(documents[active_rows])
            counts = self.counts[word_indices.values]
            joint = self.likelihoods.take(self.words[word_indices.values], axis=1)
            joint *= np.repeat(
                shares[active_rows].T.astype(np.float32), word_indices.lengths, axis=1
            )
            marginal = joint.sum(axis=0)
            log_likelihoods[active_rows] = np.add.reduceat(
                counts * np.log(marginal), word_indices.starts, dtype=float
            )
            expected_counts = np.add.reduceat(
                joint * (counts / marginal), word_indices.starts, axis=1
            ).T.astype(float)
            new_shares = expected_counts / expected_counts.sum(axis=1, keepdims=True)
            unconverged = (
                np.abs(new_shares - shares[active_rows]).max(axis=1) >= TOLERANCE
            )
            shares[active_rows] = new_shares
            active_rows = active_rows[unconverged]
        return shares, log_likelihoods


def _split_letter_words(texts: pa.Array) -> Words:
    return Words.split(texts).lowered_and_split(NON_LETTER_REWRITES)


def _hash_ngrams(vocabulary: pa.Array) -> Ragged:
    """Return the hash buckets of each space-padded word's n-grams. Unused positions are filled with ``N_BUCKETS``."""
    word_bytes = Ragged.of_bytes(pc.binary_join_element_wise("", vocabulary, "", " "))
    n_bytes = len(word_bytes.values)
    remaining = word_bytes.spread(word_bytes.offsets[1:]) - np.arange(n_bytes)
    padded = np.pad(word_bytes.values, (0, MAX_NGRAM_ORDER))
    ngram = np.zeros(n_bytes, np.uint32)
    buckets = np.empty((n_bytes, MAX_NGRAM_ORDER), np.intp)
    for offset in range(MAX_NGRAM_ORDER):
        ngram = ngram << 8 | padded[offset : offset + n_bytes]
        buckets[:, offset] = np.where(
            remaining > offset,
            ngram * np.uint32(0x9E3779B1) >> (32 - BUCKET_BITS),
            N_BUCKETS,
        )
    return Ragged(buckets.ravel(), word_bytes.offsets * MAX_NGRAM_ORDER)


def _count_ngrams(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Count n-grams by language and bucket. The extra last bucket holds the document count."""
    totals: dict[str, np.ndarray] = {}

    def flush() -> Iterator[Columns]:
        while totals:
            language, counts = totals.popitem()
            buckets = np.flatnonzero(counts)
            yield pa.repeat(language, len(buckets)), buckets, counts[buckets].astype(
                np.int64
            )

    for chunk in chunks:
        for language in chunk["lang"].unique().to_pylist():
            words = _split_letter_words(
                chunk["text"].filter(pc.equal(chunk["lang"], language))
            )
            ngrams = _hash_ngrams(words.vocabulary)
            word_counts = np.bincount(
                words.codes.values, minlength=len(words.vocabulary)
            )
            counts = np.bincount(
                ngrams.values, ngrams.spread(word_counts), N_BUCKETS + 1
            )
            counts[N_BUCKETS] = np.count_nonzero(words.codes.lengths)
            totals[language] = totals.get(language, 0) + counts
            if len(totals) * counts.nbytes > 16 * CHUNK_BYTES:
                yield from flush()
    yield from flush()
