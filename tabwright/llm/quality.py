"""Document quality scoring using attention-based multiple-instance learning.

Each document is a bag of passages, labelled only at the document level. The network learns which passages to attend
to, so one low-quality section can cause a long text to be rejected while a line of boilerplate need not.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tabwright.llm.attention import AttentionNetwork
from tabwright.llm.columns import document_id
from tabwright.llm.passages import N_FEATURES, extract_passage_features
from tabwright.llm.ragged import Ragged
from tabwright.llm.tasks import Columns, map_chunks, apply_text_udf
from tabwright.llm.training import sample_labelled_documents
from tabwright.sources.scratch import stage

SCORE_SCHEMA = "score double, n_passages int, key_passage int"


@dataclass(frozen=True)
class QualityModel:
    """A trained quality classifier. If ``network`` is None, every text with at least one word scores 1."""

    network: AttentionNetwork | None

    def judge(self, texts: pa.Array) -> Columns:
        """Return each text's score, passage count, and the index of the passage with the highest attention weight."""
        passages = extract_passage_features(texts)
        has_words = passages.lengths > 0
        scores = has_words.astype(float)
        key_passages = np.zeros(len(texts), np.int32)
        if self.network and has_words.any():
            bags = Ragged(passages.values, np.unique(passages.offsets))
            activations = self.network.forward(bags)
            scores[has_words] = activations.scores
            key_passages[has_words] = [
                attention.argmax()
                for attention in bags.with_values(activations.attention)
            ]
        return scores, passages.lengths, pa.array(key_passages, mask=~has_words)


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    max_documents: int = 8000,
    max_passages: int = 100_000,
    seed: int = 0,
) -> QualityModel:
    """Train a model on a random sample of whole documents, labelled 1 (high quality) or 0 (low quality) in ``labels``.

    The sample is capped at ``max_documents`` documents and ``max_passages`` passages, which bounds training memory at
    about 350 bytes per passage. Documents that exceed ``max_passages`` on their own are excluded.
    """
    sample = sample_labelled_documents(documents, labels, label, max_documents)
    features = map_chunks(
        sample.texts,
        _featurize_examples,
        "example int, n_passages int, features array<float>",
    )
    features = stage(features.filter(col("n_passages").between(1, max_passages)))
    passage_counts = (
        features.select("example", "n_passages").toArrow().sort_by("example")
    )
    selected_ids = passage_counts["example"].to_numpy()[
        np.cumsum(passage_counts["n_passages"].to_numpy()) <= max_passages
    ]
    if not len(selected_ids):
        return QualityModel(None)
    examples = (
        features.filter(col("example") <= int(selected_ids[-1]))
        .toArrow()
        .sort_by("example")
    )
    flat_features = Ragged.from_arrow(examples["features"].combine_chunks())
    bags = Ragged(
        flat_features.values.reshape(-1, N_FEATURES),
        flat_features.offsets // N_FEATURES,
    )
    return QualityModel(AttentionNetwork.fit(bags, sample.labels[selected_ids], seed))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``score``, ``n_passages`` and ``key_passage`` for every row, without a shuffle.

    All passages contribute to the score; long texts are not truncated. Texts that are null or contain no words score 0
    and have a null ``key_passage``. Rows with a null or duplicate id are scored normally.
    """
    return documents.select(
        document_id(), _score_column(documents, model).alias("verdict")
    ).select("doc_id", "verdict.*")


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Keep the documents that score at least ``threshold``, preserving all columns."""
    return documents.filter(_score_column(documents, model)["score"] >= threshold)


def _score_column(documents: DataFrame, model: QualityModel) -> Column:
    return apply_text_udf(documents.sparkSession, model.judge, SCORE_SCHEMA)


def _featurize_examples(chunk: pa.RecordBatch) -> Columns:
    passages = extract_passage_features(chunk["text"])
    return (
        chunk["example"],
        passages.lengths,
        Ragged(passages.values.ravel(), passages.offsets * N_FEATURES).to_arrow(),
    )
