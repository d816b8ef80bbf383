import random

import numpy as np
import pyarrow as pa
import pytest

from tabwright.llm.attention import AttentionNetwork
from tabwright.llm.passages import MAX_PASSAGE_WORDS, extract_passage_features
from tabwright.llm.quality import drop_low_quality, fit_quality, score_quality
from tabwright.llm.ragged import Ragged
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import rows_of


def generate_corrupted_text(rng, n_passages, corrupt_index):
    """Generate prose with the passage at `corrupt_index` deliberately replaced by spam."""
    words = generate_text(rng, n_passages * MAX_PASSAGE_WORDS).split()
    words[
        corrupt_index * MAX_PASSAGE_WORDS : (corrupt_index + 1) * MAX_PASSAGE_WORDS
    ] = ["BUY!!", "$$$"] * (MAX_PASSAGE_WORDS // 2)
    return " ".join(words)


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(0)
    texts = [
        (
            generate_text(rng, rng.randint(5, 400))
            if n % 2
            else generate_corrupted_text(rng, 7, n % 7)
        )
        for n in range(300)
    ]
    return documents(spark, enumerate(texts)), spark.range(300).selectExpr(
        "id AS doc_id", "id % 2 AS quality"
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_quality(*examples)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    bags = Ragged.from_rows([rng.normal(size=(n, 5)) for n in (1, 4, 3)])
    labels = np.array([1, 0, 1])
    network = AttentionNetwork.random(5, rng)

    def loss(name, delta):
        scores = (
            AttentionNetwork({**network.weights, name: network.weights[name] + delta})
            .forward(bags)
            .scores
        )
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in network.gradients(bags, labels).items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        assert loss(name, delta) - loss(name, -delta) == pytest.approx(
            2 * (gradient * delta).sum(), rel=1e-4
        )


def test_passages_cover_each_text_and_are_independent_of_batching():
    texts = [" one", "", "a " * MAX_PASSAGE_WORDS, "a b 1! " * 100, " "]
    batch_features = extract_passage_features(pa.array(texts))
    assert batch_features.lengths.tolist() == [1, 0, 1, 7, 0]
    for text, features in zip(texts, batch_features):
        np.testing.assert_array_equal(
            features, extract_passage_features(pa.array([text])).values
        )


def test_attention_locates_corrupted_passage_in_unseen_documents(model):
    rng = random.Random(5)
    corrupt_indices = [0, 3, 9, 14]
    texts = [
        *(generate_corrupted_text(rng, 15, index) for index in corrupt_indices),
        *(generate_text(rng, n) for n in (8, 100, 5000)),
    ]
    scores, _, key_passages = model.judge(pa.array(texts))
    assert (scores >= 0.7).tolist() == [False] * 4 + [True] * 3
    assert key_passages.to_pylist()[:4] == corrupt_indices


def test_fit_uses_whole_documents_up_to_max_passages(examples, monkeypatch):
    captured = []
    monkeypatch.setattr(
        AttentionNetwork,
        "fit",
        lambda bags, labels, seed: captured.extend([bags.lengths, labels]),
    )
    fit_quality(*examples, max_passages=100)
    lengths, labels = captured
    assert 90 < lengths.sum() <= 100
    assert set(lengths[~labels]) == {7}


def test_all_edge_case_rows_are_scored(spark, model):
    scored = score_quality(documents(spark, EDGE_CASE_ROWS), model)
    assert scored.filter("score BETWEEN 0 AND 1").count() == len(EDGE_CASE_ROWS)
    assert rows_of(scored.filter("n_passages = 0")) == [
        (doc_id, 0, 0, None) for doc_id in (-3, -2, -1)
    ]


def test_untrained_model_drops_only_blank_texts(spark):
    df = documents(spark, EDGE_CASE_ROWS)
    untrained_model = fit_quality(df, df.selectExpr("doc_id", "int(NULL) AS quality"))
    assert rows_of(drop_low_quality(df, untrained_model)) == rows_of(
        documents(spark, EDGE_CASE_ROWS[3:])
    )
