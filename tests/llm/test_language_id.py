import random

import pyarrow as pa
import pytest

from tabwright.llm import language_id
from tabwright.llm.language_id import fit_languages, identify_languages
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import rows_of

# Syllables for three synthetic languages. The first two partially overlap.
SYLLABLES = {
    "aa": "ba de fi go ku la me ni",
    "bb": "sch ei ung ver la me tz ö",
    "cc": "да не ко ст ро жи",
}


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(0)
    rows = [
        (generate_text(rng, 60, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(40)
    ]
    return spark.createDataFrame(
        [*rows, (None, "aa"), ("no label", None), ("123", "dd")],
        "text string, lang string",
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_languages(examples)


@pytest.mark.parametrize(
    "n_words",
    [
        {"aa": 6},
        {"bb": 3000},
        {"aa": 700, "bb": 300},
        {"cc": 500, "aa": 300, "bb": 200},
    ],
    ids=str,
)
def test_detects_languages_and_their_proportions(model, n_words):
    text = " ".join(
        generate_text(random.Random(1), count, SYLLABLES[lang])
        for lang, count in reversed(n_words.items())
    )
    languages, scores, mixtures = model.judge(pa.array([text]))
    shares = {
        component["lang"]: component["share"] for component in mixtures[0].as_py()
    }
    assert list(shares) == list(n_words)
    assert shares == pytest.approx(
        {lang: count / sum(n_words.values()) for lang, count in n_words.items()},
        abs=0.04,
    )
    assert scores[0] == pytest.approx(shares[languages[0].as_py()], abs=0.01)


def test_single_foreign_word_does_not_add_second_language(model):
    _, _, mixtures = model.judge(
        pa.array([generate_text(random.Random(2), 50, SYLLABLES["aa"]) + " дане"])
    )
    assert mixtures.to_pylist() == [[{"lang": "aa", "share": 1}]]


def test_fit_uses_only_labeled_alphabetic_text_and_is_partition_invariant(
    examples, model
):
    assert model.languages == tuple(SYLLABLES)
    assert (
        fit_languages(examples.repartition(3)).log_probabilities
        == model.log_probabilities
    ).all()


def test_texts_without_letters_are_undetermined(spark, model):
    result_df = identify_languages(
        documents(spark, [*EDGE_CASE_ROWS, (0, "́ ½")]), model
    )
    assert result_df.filter("score BETWEEN 0 AND 1").count() == len(EDGE_CASE_ROWS) + 1
    assert rows_of(result_df.filter("lang = 'und'")) == [
        (doc_id, "und", 0, []) for doc_id in (-4, -3, -2, -1, 0)
    ]


def test_ties_are_broken_alphabetically(spark):
    tied_model = fit_languages(
        spark.createDataFrame(
            [("same", "y"), ("same", "x")], "text string, lang string"
        )
    )
    languages, scores, _ = tied_model.judge(pa.array(["same"]))
    assert (languages.to_pylist(), scores.tolist()) == (["x"], [0.5])


def test_empty_model_returns_undetermined(examples):
    assert fit_languages(examples.limit(0)).judge(pa.array(["words"]))[
        0
    ].to_pylist() == ["und"]


def test_fit_rejects_too_many_languages(examples, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        fit_languages(examples)
