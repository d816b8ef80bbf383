"""Toxicity scoring based on clause-level matches of a weighted finite-state grammar.

Each match contributes evidence: the weight of its insult or threat term times the weight of the grammar arc. A clause
with evidence ``e`` is toxic with probability ``1 - exp(-e)``, and a document is toxic if any of its clauses is.
Training learns which words and word stems are insults, their weights, and the grammar's rule factors from labels.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, expr, greatest, lit, log

from tabwright.llm.abuse_grammar import (
    DEFAULT_RULE_FACTORS,
    Matches,
    Rule,
    Symbol,
    classify_words,
    find_matches,
    tokenize,
)
from tabwright.llm.columns import document_id
from tabwright.llm.near_dedup import find_near_duplicates
from tabwright.llm.ragged import Ragged
from tabwright.llm.tasks import Columns, map_chunks, apply_text_udf
from tabwright.llm.training import Adam, LabelledSample, sample_labelled_documents
from tabwright.llm.transducers import compute_arc_weights
from tabwright.llm.words import Words
from tabwright.sources.scratch import create_local_dataframe

# A term is a word, a stem such as "idiot*" that matches all longer words with that prefix, or the threat placeholder.
THREAT_TERM = "<threat>"
STEM_LENGTHS = range(3, 13)

# Common insults in English, German, French and Spanish. At their prior weight, they need a target to score as toxic.
COMMON_INSULTS = """
    asshole bastard bitch cretin dumbass fool idiot idiots imbecile jerk loser losers moron morons scumbag stupid
    arschloch dummkopf trottel  abruti connard crétin imbécile  estúpido gilipollas idiota imbécil"""
PRIOR_LEXICON = {THREAT_TERM: 2.0, **dict.fromkeys(COMMON_INSULTS.split(), 0.4)}
PRIOR_BASE_SCORE = 0.01

# Minimum lift in the odds of a toxic label, and minimum log-likelihood ratio, for a term to become a candidate.
MIN_LIFT = 4.0
MIN_SIGNIFICANCE = 6.0
# Prior strength in pseudo-observations, so that a single unexplained toxic document cannot make a term toxic.
PRIOR_STRENGTH = 2.0
MIN_WEIGHT = 0.02
TRAINING_STEPS = 400

# Cluster id for examples that have no near-duplicates.
NO_CLUSTER = -1

SCORE_SCHEMA = "score double, toxic_clauses int, worst_clause string"


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity model parameters: term weights, grammar rule factors, and the baseline evidence for every text.

    The defaults give a usable model without any training.
    """

    lexicon: Mapping[str, float] = field(default_factory=PRIOR_LEXICON.copy)
    factors: tuple[float, ...] = DEFAULT_RULE_FACTORS
    background: float = PRIOR_BASE_SCORE

    def judge(self, texts: pa.Array) -> Columns:
        """Return each text's score, its number of individually toxic clauses, and its highest-scoring clause."""
        words = tokenize(texts)
        matches, term_ids = _match_terms(words, list(self.lexicon))
        weights = np.array(list(self.lexicon.values()))[term_ids.values]
        weights *= term_ids.spread(
            compute_arc_weights(matches.rules, np.array(self.factors))
        )
        evidence = np.bincount(
            term_ids.spread(matches.clause), weights, len(matches.clauses)
        )
        worst_ids = {
            matches.clause_texts[clause]: clause
            for clause in evidence.argsort(stable=True)
            if evidence[clause]
        }
        excerpts = {
            row: " ".join(words.vocabulary.take(matches.clauses[idx]).to_pylist())
            for row, idx in worst_ids.items()
        }
        return (
            -np.expm1(
                -self.background
                - np.bincount(matches.clause_texts, evidence, len(texts))
            ),
            np.bincount(
                matches.clause_texts[evidence >= np.log(2)], minlength=len(texts)
            ),
            [excerpts.get(row) for row in range(len(texts))],
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    *,
    max_documents: int = 50_000,
) -> ToxicityModel:
    """Fit a model on at most ``max_documents`` distinct, untruncated texts labelled 0 or 1 in ``labels``.

    The first pass counts every word and stem by label and selects the predictive ones as candidates. The second runs
    the grammar with those candidates, and the weights are fitted to its matches, so memory scales with the sample size.
    Near-duplicates are all processed, but their shared content counts once. Returns the default model if there are no
    valid labels.
    """
    sample = sample_labelled_documents(
        documents, labels, label, max_documents, distinct=True
    )
    if not len(sample.labels):
        return ToxicityModel()
    cluster_ids = _cluster_near_duplicates(sample)
    sample_weights = _compute_sample_weights(cluster_ids, sample.labels)
    terms = list(
        dict.fromkeys(
            [
                *PRIOR_LEXICON,
                *_select_candidate_terms(sample, cluster_ids, sample_weights),
            ]
        )
    )

    def extract_matches(chunk: pa.RecordBatch) -> Columns:
        matches, term_ids = _match_terms(tokenize(chunk["text"]), terms)
        example_ids = chunk["example"].to_numpy()[matches.clause_texts[matches.clause]]
        return (
            term_ids.spread(example_ids),
            term_ids.values,
            term_ids.spread(matches.rules),
        )

    match_df = map_chunks(
        sample.texts, extract_matches, "example int, term int, rules int"
    )
    counts = (
        match_df.groupBy(*match_df.columns)
        .count()
        .toArrow()
        .sort_by([(name, "ascending") for name in match_df.columns])
    )
    return _fit_weights(terms, counts, sample.labels, sample_weights)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score``, ``toxic_clauses`` and ``worst_clause`` for every row, without a shuffle.

    Texts are not truncated. A text with no matches, such as a null or empty one, gets the model's background score
    and a null clause. Rows with a null or duplicate id are scored normally.
    """
    return documents.select(
        document_id(), _score_column(documents, model).alias("verdict")
    ).select("doc_id", "verdict.*")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below the threshold, preserving all columns."""
    return documents.filter(_score_column(documents, model)["score"] < threshold)


def _score_column(documents: DataFrame, model: ToxicityModel) -> Column:
    return apply_text_udf(documents.sparkSession, model.judge, SCORE_SCHEMA)


def _extract_terms(
    vocabulary: pa.Array, stem_lengths: Iterable[int]
) -> tuple[np.ndarray, pa.Array]:
    """Return parallel arrays of word codes and terms, with one entry for each word and each of its stems."""
    lengths = pc.utf8_length(vocabulary).to_numpy()
    codes = [np.arange(len(vocabulary))]
    terms = [vocabulary]
    for length in stem_lengths:
        codes.append(np.flatnonzero(lengths > length))
        terms.append(
            pc.utf8_replace_slice(
                vocabulary.take(codes[-1]), length, np.iinfo(np.int32).max, "*"
            )
        )
    return np.concatenate(codes), pa.concat_arrays(terms)


def _match_terms(words: Words, terms: list[str]) -> tuple[Matches, Ragged]:
    """Run the grammar with ``terms`` as insults. Return the matches and, for each match, its indices into ``terms``."""
    codes, vocab_terms = _extract_terms(
        words.vocabulary,
        sorted({len(term) - 1 for term in terms if term.endswith("*")}),
    )
    threat_code = len(words.vocabulary)
    term_ids = pc.index_in(
        pa.concat_arrays([vocab_terms, pa.array([THREAT_TERM])]),
        pa.array(terms, pa.string()),
    )
    codes = np.append(codes, threat_code)[
        term_ids.is_valid().to_numpy(zero_copy_only=False)
    ]
    order = codes.argsort(stable=True)
    terms_by_code = Ragged(
        term_ids.drop_null().to_numpy()[order],
        np.searchsorted(codes[order], np.arange(threat_code + 2)),
    )
    matches = find_matches(words, terms_by_code.lengths[:-1] > 0)
    return matches, terms_by_code.take(
        np.where(matches.is_threat, threat_code, matches.word)
    )


def _cluster_near_duplicates(sample: LabelledSample) -> np.ndarray:
    """Return each example's near-duplicate cluster id (the lowest example id in the cluster), or ``NO_CLUSTER``."""
    components = find_near_duplicates(
        sample.texts.withColumnRenamed("example", "doc_id")
    )
    members = (
        components.filter("component_size > 1")
        .select("doc_id", "component_id")
        .toArrow()
    )
    cluster_ids = np.full(len(sample.labels), NO_CLUSTER, np.int64)
    cluster_ids[members["doc_id"].to_numpy()] = members["component_id"].to_numpy()
    return cluster_ids


def _compute_sample_weights(cluster_ids: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return a sample weight for each example, down-weighting near-duplicates.

    A cluster with a single label has a total weight of 1. In a cluster with conflicting labels the differences between
    members are informative, so each label's total weight is its member count, capped at that of the opposite label.
    """
    _, cluster_index = np.unique(cluster_ids, return_inverse=True)
    group_ids = 2 * cluster_index + labels
    sizes = np.bincount(group_ids, minlength=2 * len(labels))
    return np.where(
        cluster_ids == NO_CLUSTER,
        1.0,
        np.clip(sizes[group_ids ^ 1], 1, sizes[group_ids]) / sizes[group_ids],
    )


def _count_terms(sample: LabelledSample, cluster_ids: np.ndarray) -> DataFrame:
    """Return each ``term`` with its ``toxic`` and ``clean`` occurrence counts.

    A term that occurs in most members of a cluster, for each label in that cluster, is counted as if it came from one
    text per label. Any other term distinguishes some members from the rest, so it is counted for each of them.
    """
    labels = sample.labels

    def count_occurrences(chunk: pa.RecordBatch) -> Columns:
        words = tokenize(chunk["text"])
        distinct_codes, _ = words.codes.where(
            (classify_words(words.vocabulary) == Symbol.WORD)[words.codes.values]
        ).tally()
        example_ids = distinct_codes.spread(chunk["example"].to_numpy())
        keys, inverse = np.unique(
            cluster_ids[example_ids] << 32 | distinct_codes.values, return_inverse=True
        )
        codes, terms = _extract_terms(
            words.vocabulary.take(keys & 0xFFFFFFFF), STEM_LENGTHS
        )
        label_counts = (
            np.bincount(inverse[labels[example_ids] == label], minlength=len(keys))[
                codes
            ]
            for label in (True, False)
        )
        return terms, keys[codes] >> 32, *label_counts

    label_cols = ("toxic", "clean")
    sums = [F.sum(col).alias(col) for col in label_cols]
    counts = map_chunks(
        sample.texts,
        count_occurrences,
        "term string, family bigint, toxic bigint, clean bigint",
    )
    member_counts = Counter(zip(cluster_ids.tolist(), labels.tolist()))
    sizes = [
        (cid, member_counts[cid, True], member_counts[cid, False])
        for cid in set(cluster_ids.tolist()) - {NO_CLUSTER}
    ]
    sizes = create_local_dataframe(
        counts.sparkSession, sizes, "family bigint, n_toxic bigint, n_clean bigint"
    )
    counts = (
        counts.groupBy("term", "family")
        .agg(*sums)
        .join(broadcast(sizes), "family", "left")
    )
    is_shared = " AND ".join(
        f"(n_{col} = 0 OR 2 * {col} > n_{col})" for col in label_cols
    )
    deduplicated = {
        col: expr(
            f"if({is_shared}, bigint(round({col} / greatest(n_{col}, 1))), {col})"
        )
        for col in label_cols
    }
    return counts.withColumns(deduplicated).groupBy("term").agg(*sums)


def _select_candidate_terms(
    sample: LabelledSample, cluster_ids: np.ndarray, shares: np.ndarray
) -> list[str]:
    labels = sample.labels
    if labels.all() or not labels.any():
        return []
    term_counts = _count_terms(sample, cluster_ids)
    base_rate = float(np.average(labels, weights=shares))
    toxic = F.col("toxic")
    clean = F.col("clean")
    total = greatest(toxic + clean, lit(1))
    significance = toxic * log(toxic / total / base_rate) + coalesce(
        clean * log(clean / total / (1 - base_rate)), lit(0)
    )
    candidates = term_counts.filter(
        (toxic * (1 - base_rate) > MIN_LIFT * base_rate * clean)
        & (significance >= MIN_SIGNIFICANCE)
    )
    return _prune_redundant_stems(
        dict(sorted(candidates.select("term", "toxic").collect()))
    )


def _prune_redundant_stems(toxic_counts: Mapping[str, int]) -> list[str]:
    """Drop stems whose toxic occurrences nearly all come from one longer term, e.g. "tra*" from "traitor"."""
    redundant_stems = set()
    for term, count in toxic_counts.items():
        stems = (
            f"{term[:length]}*"
            for length in STEM_LENGTHS
            if length < len(term.rstrip("*"))
        )
        redundant_stems.update(
            stem for stem in stems if count >= 0.8 * toxic_counts.get(stem, 0)
        )
    return [term for term in toxic_counts if term not in redundant_stems]


def _fit_weights(
    terms: list[str], matches: pa.Table, labels: np.ndarray, shares: np.ndarray
) -> ToxicityModel:
    """Maximise the label likelihood under gamma priors, which shrink the weights of uninformative terms to zero.

    ``shares`` holds the sample weight of each example.
    """
    example_ids, term_ids, rules, counts = (
        matches[name].to_numpy() for name in ("example", "term", "rules", "count")
    )
    priors = {
        "lexicon": np.array([PRIOR_LEXICON.get(term, 0.0) for term in terms]),
        "factors": np.array(DEFAULT_RULE_FACTORS),
        "background": np.array([PRIOR_BASE_SCORE]),
    }
    scales = {
        "lexicon": 1.0,
        "factors": priors["factors"],
        "background": priors["background"],
    }
    log_weights = {
        name: np.log(np.maximum(prior, 0.01)) for name, prior in priors.items()
    }
    optimiser = Adam(log_weights)
    indices_by_rule = [np.flatnonzero(rules & rule) for rule in Rule]
    for step in range(TRAINING_STEPS):
        weights = {name: np.exp(value) for name, value in log_weights.items()}
        evidence = (
            counts
            * weights["lexicon"][term_ids]
            * compute_arc_weights(rules, weights["factors"])
        )
        total_evidence = weights["background"] + np.bincount(
            example_ids, evidence, len(labels)
        )
        example_grads = shares * np.where(
            labels, np.exp(-total_evidence) / np.expm1(-total_evidence), 1.0
        )
        match_grads = evidence * example_grads[example_ids]
        gradients = {
            "lexicon": np.bincount(term_ids, match_grads, len(terms)),
            "factors": np.array(
                [match_grads[indices].sum() for indices in indices_by_rule]
            ),
            "background": weights["background"] * example_grads.sum(),
        }
        prior_grads = {
            name: PRIOR_STRENGTH * (weights[name] - priors[name]) / scales[name]
            for name in priors
        }
        optimiser.step(
            {name: gradients[name] + prior_grads[name] for name in priors},
            0.3 * (1 - step / TRAINING_STEPS),
        )
    lexicon = {
        term: weight
        for term, weight in zip(terms, np.exp(log_weights["lexicon"]).tolist())
        if weight >= MIN_WEIGHT
    }
    return ToxicityModel(
        lexicon,
        tuple(np.exp(log_weights["factors"]).tolist()),
        float(np.exp(log_weights["background"][0])),
    )
