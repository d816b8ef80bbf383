"""Shared training utilities for the classifiers: bounded sampling of labelled documents, and an optimiser."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, col, crc32, lit, xxhash64

from tabwright.llm.columns import document_id, document_text, text_hash
from tabwright.sources.scratch import create_local_dataframe, stage


class LabelledSample(NamedTuple):
    """A training sample. ``texts`` has columns ``example`` and ``text``; example ids run from 0 in random order."""

    texts: DataFrame
    labels: np.ndarray


def in_fold(num_folds: int, fold: int) -> Column:
    """Return a predicate for membership in ``fold``, using a CRC32 of the document id so other tools can reproduce it."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold,
        lit(False),
    )


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    max_documents: int,
    *,
    distinct: bool = False,
) -> LabelledSample:
    """Sample up to ``max_documents`` labelled documents by id hash, without shuffling the text column.

    A label is valid if it is 0 or 1, does not conflict with another row, and its id matches exactly one document. With
    ``distinct``, documents are first deduplicated on text and label, so duplicates do not use up the sample.
    """
    label_rows = labels.select(
        document_id(),
        col(label).try_cast("double").alias("label"),
        lit(0).alias("rows"),
    )
    document_rows = documents.select(document_id(), lit(1).alias("rows"), text_hash())
    valid_df = (
        label_rows.filter("label IN (0, 1)")
        .unionByName(document_rows, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            avg("label").alias("label"),
            F.sum("rows").alias("rows"),
            F.max("text_hash").alias("text_hash"),
        )
        .filter("doc_id IS NOT NULL AND label IN (0, 1) AND rows = 1")
    )
    if distinct:
        valid_df = valid_df.groupBy("text_hash", "label").agg(
            F.min("doc_id").alias("doc_id")
        )
    valid_df = stage(
        valid_df.select(
            "doc_id", "label", (xxhash64("doc_id") / 2.0**64 + 0.5).alias("lot")
        )
    )
    # Downsample before the top-N so that each task does not return up to max_documents rows of its own.
    fraction = (2 * max_documents + 100) / max(1, valid_df.count())
    sampled = (
        valid_df.filter(col("lot") <= fraction)
        .orderBy("lot", "doc_id")
        .limit(max_documents)
        .toArrow()
    )
    examples = create_local_dataframe(
        documents.sparkSession,
        enumerate(sampled["doc_id"].to_pylist()),
        "example int, doc_id bigint",
    )
    texts = documents.select(document_id(), "text").join(broadcast(examples), "doc_id")
    return LabelledSample(
        texts.select("example", document_text()), sampled["label"].to_numpy() == 1
    )


class Adam:
    """Adam optimiser: gradient descent with per-parameter adaptive learning rates (Kingma and Ba, 2015)."""

    def __init__(self, weights: Mapping[str, np.ndarray]) -> None:
        self._weights = weights
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}
        self._steps = 0

    def step(self, gradients: Mapping[str, np.ndarray], learning_rate: float) -> None:
        """Apply one optimisation step, updating the weights in place."""
        self._steps += 1
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            mean = self._means[name] / (1 - 0.9**self._steps)
            rms = np.sqrt(self._squares[name] / (1 - 0.99**self._steps))
            self._weights[name][...] -= learning_rate * mean / (rms + 1e-8)
