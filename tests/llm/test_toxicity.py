"""Tests for toxicity scoring. All insults and threats in this file are synthetic test data."""

import random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from tabwright.llm import toxicity
from tabwright.llm.abuse_grammar import (
    DEFAULT_RULE_FACTORS,
    Symbol,
    build_cascade,
    grammar,
)
from tabwright.llm.ragged import Ragged
from tabwright.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tabwright.llm.training import sample_labelled_documents
from tests.llm.support import EDGE_CASE_ROWS, documents, mutate_text, generate_text
from tests.support import assert_same_rows, rows_of


def scores(*texts, model=ToxicityModel()):
    return model.judge(pa.array(texts))[0].tolist()


def generate_random_words(rng, count):
    return ["".join(rng.choices("chjqvwxyz", k=14)) for _ in range(count)]


def fit_on_examples(spark, examples, **options):
    labels = spark.createDataFrame(
        [(n, toxic) for n, (_, toxic) in enumerate(examples)], "doc_id long, toxic int"
    )
    return fit_toxicity(
        documents(spark, enumerate(text for text, _ in examples)), labels, **options
    )


def test_composed_transducer_matches_cascade():
    rng = np.random.default_rng(0)
    inputs = Ragged.from_rows(
        [rng.integers(Symbol.THREAT, size=rng.integers(25)) for _ in range(3000)]
    )
    symbols, applied_rules = inputs, 0
    for transducer in build_cascade():
        outputs, rules = transducer.run(symbols)
        symbols = symbols.with_values(outputs)
        applied_rules = applied_rules | rules
    np.testing.assert_array_equal(
        grammar().run(inputs), [symbols.values, applied_rules]
    )
    assert set(applied_rules) == set(range(16))


@pytest.mark.parametrize(
    ("text", "toxic"),
    [
        ("You are an idiot.", True),
        ("YOU'RE SUCH A MORON!!!", True),
        ("No, you idiot", True),
        ("Tu es un imbécile", True),
        ("I will kill you", True),
        ("Ich werde dich töten.", True),
        ("Ich werde dich morgen umbringen", True),
        ("Je vais te tuer", True),
        ("Te voy a matar", True),
        ("Just go kill yourself", True),
        ('He said "fine" and you are an idiot', True),
        ("It is not fair. You are an idiot", True),
        ("Du bist ein Trottel", True),
        ("What an idiot you are", True),
        ("Was für ein Trottel du bist!", True),
        ("Imbécile que tu es", True),
        ("Quel abruti vous êtes", True),
        ("¡Qué idiota eres!", True),
        ("I said you are an idiot", True),
        ('"Fine." Go kill yourself', True),
        ('"Fine." You are an idiot. "Fine."', True),
        ('"A quote that is never closed. You are an idiot.', True),
        ('The note read "Leave. You are an idiot. Stay away." and was unsigned', False),
        ("« Pars. Tu es un imbécile. »", False),
        ("The idiot you met has left", False),
        ("Idiots are rare", False),
        ("She said what an idiot you are", False),
        ("Du bist kein Trottel", False),
        ("The Idiot is a novel.", False),
        ("You are not an idiot.", False),
        ("You aren't stupid", False),
        ("She said you are an idiot.", False),
        ("The sign read “you idiot” in red", False),
        ("Will you beat the eggs?", False),
        ("Should they burn the toast, start again", False),
        ("Beat them until they are stiff", False),
        ("Careful, you might hurt yourself", False),
        ("Please don't burn yourself", False),
        ("No te voy a matar", False),
        ("I will never hurt you", False),
        ("I won't ever ever hurt you", False),
        ("This will kill the background process for you", False),
        ("Thank you\nidiot is a five-letter word", False),
    ],
)
def test_toxicity_depends_on_clause_context(text, toxic):
    assert (scores(text)[0] >= 0.5) == toxic


def test_context_does_not_leak_between_texts():
    texts = (
        "you are",
        "idiot",
        "you are",
        "I will kill",
        "you",
        "not",
        '"so',
        "well. you idiot",
        'then"',
    )
    assert scores(*texts) == [scores(text)[0] for text in texts]


def test_long_text_is_scored_in_full_and_worst_clause_is_returned():
    text = "A fool. " + "word " * 100_000 + ". You stupid idiot! The end"
    score, n_clauses, worst_clause = ToxicityModel().judge(pa.array([text]))
    assert (score[0] > 0.9, n_clauses[0], worst_clause) == (
        True,
        1,
        ["you stupid idiot ."],
    )


def test_fit_learns_words_stems_and_rule_factors_from_labels(spark):
    rng = random.Random(1)
    endings = {
        0: "Blarg.",
        1: "Zorx{}.",
        2: "Not blarg.",
        3: "They said blarg.",
        4: "You jerk.",
    }
    texts = [
        f"{generate_text(rng, 40)} {endings.get(n % 10, '').format(chr(97 + n % 23))}"
        for n in range(900)
    ]
    labels = spark.createDataFrame(
        [(n, int(n % 10 in (0, 1, 3))) for n in range(600)], "doc_id long, toxic int"
    )
    model = fit_toxicity(documents(spark, enumerate(texts)), labels)
    holdout_scores = np.array(scores(*texts[600:], model=model))
    assert (holdout_scores >= 0.5).tolist() == [
        n % 10 in (0, 1, 3) for n in range(600, 900)
    ]
    assert {"blarg", "zorx*"} <= set(model.lexicon)
    assert (
        scores("Zorxunseen", model=model)[0]
        > 0.5
        > scores("Blargest zorro", model=model)[0]
    )
    assert (
        model.factors[2] < DEFAULT_RULE_FACTORS[2]
        and model.factors[3] > DEFAULT_RULE_FACTORS[3]
    )


@pytest.mark.parametrize("n_changes", [0, 3], ids=["exact", "near"])
def test_duplicates_of_long_toxic_text_do_not_displace_insult_terms(spark, n_changes):
    rng = random.Random(2)
    insults = generate_random_words(rng, 10)
    benign_text = " ".join(generate_random_words(rng, 800))
    examples = [(generate_text(rng, 40), 0) for _ in range(500)]
    examples += [(f"{generate_text(rng, 40)} {insult}.", 1) for insult in insults * 10]
    examples += [
        (f"{mutate_text(rng, benign_text, n_changes)}. {insults[0]}.", 1)
        for _ in range(300)
    ]
    model = fit_on_examples(spark, examples)
    assert min(scores(*insults, model=model)) > 0.5
    assert max(scores(benign_text, generate_text(rng, 400), model=model)) < 0.1


def test_all_discriminative_terms_are_passed_to_fit(spark):
    rng = random.Random(3)
    insults = generate_random_words(rng, 6000)
    occurrences = [word for _ in range(4) for word in rng.sample(insults, len(insults))]
    examples = [
        (". ".join(occurrences[start : start + 500]), 1)
        for start in range(0, len(occurrences), 500)
    ]
    with mock.patch.object(
        toxicity, "_fit_weights", wraps=toxicity._fit_weights
    ) as fit_spy:
        fit_on_examples(
            spark, examples + [(generate_text(rng, 20), 0) for _ in range(400)]
        )
    assert len(set(insults) - set(fit_spy.call_args.args[0])) == 0


def test_fit_learns_terms_that_distinguish_near_duplicates(spark):
    rng = random.Random(4)
    page = generate_text(rng, 400)
    model = fit_on_examples(
        spark,
        [(f"{page} Post {n}. {'Blarg.' * (n < 30)}", int(n < 30)) for n in range(150)],
    )
    assert scores(f"{page} Blarg.", model=model)[0] > 0.5 > scores(page, model=model)[0]


def test_duplicates_do_not_count_toward_distinct_sample_size(spark):
    df = documents(spark, [(n, f"text {min(n, 8)}") for n in range(300)])
    sample = sample_labelled_documents(
        df, df.selectExpr("doc_id", "doc_id % 2 AS y"), "y", 10, distinct=True
    )
    sampled_rows = sorted(
        (row.text, sample.labels[row.example]) for row in sample.texts.collect()
    )
    assert sampled_rows == [(f"text {min(n, 8)}", n % 2) for n in range(10)]


def test_sample_is_bounded_and_excludes_invalid_labels(spark):
    df = documents(
        spark, [*((n, "text") for n in range(300)), (0, "again"), (None, "no id")]
    )
    label_rows = [
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (3, 7),
        (4, 1),
        (4, 1),
        (5, 0),
        (None, 1),
        (999, 1),
    ]
    sample = sample_labelled_documents(
        df, spark.createDataFrame(label_rows, "doc_id long, y int"), "y", 10
    )
    assert (sorted(sample.labels), sample.texts.count()) == ([False, True], 2)
    assert (
        sample_labelled_documents(
            df, df.selectExpr("doc_id", "1 AS y"), "y", 10
        ).texts.count()
        == 10
    )


def test_edge_case_rows_get_background_score_and_are_kept(spark):
    df = documents(spark, [*EDGE_CASE_ROWS, (1, "you idiot")])
    model = fit_toxicity(df, df.selectExpr("doc_id", "int(NULL) AS toxic"))
    assert model == ToxicityModel()
    expected = [
        (doc_id, -np.expm1(-model.background).item(), 0, None)
        for doc_id, _ in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        score_toxicity(df, model).filter("score < 0.5").collect(), expected
    )
    assert rows_of(drop_toxic(df, model)) == rows_of(documents(spark, EDGE_CASE_ROWS))


def test_scoring_tolerates_invalid_utf8(spark):
    # The trailing bytes are deliberately invalid UTF-8.
    malformed_df = spark.sql(
        "SELECT 1 AS doc_id, concat('you idiot ', string(unhex('FFC3'))) AS text"
    )
    assert score_toxicity(malformed_df, ToxicityModel()).first().score > 0.5
