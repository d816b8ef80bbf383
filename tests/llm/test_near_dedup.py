import random

import numpy as np
import pyarrow as pa
import pytest

from tabwright.llm.chosen_path import Forest
from tabwright.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tabwright.llm.shingles import (
    compute_minhash_signatures,
    count_pairwise_intersections,
    build_shingle_sets,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    brute_force_components,
    documents,
    min_non_null_id,
    mutate_text,
    generate_text,
    shingles_of,
)
from tests.support import assert_same_rows, rows_of


def make_numbered_words(prefix, count):
    return " ".join(f"{prefix}_{number}" for number in range(count))


def brute_force_dedup(rows, percent):
    shingle_sets = [shingles_of(text) for _, text in rows]

    def is_similar(left, right):
        intersection_size = len(left & right)
        return intersection_size > 0 and 100 * intersection_size >= percent * (
            len(left) + len(right) - intersection_size
        )

    components, _ = brute_force_components(shingle_sets, is_similar)
    component_ids = [
        min_non_null_id(rows[index][0] for index in component)
        for component in components
    ]
    return [
        (doc_id, len(shingles), component_id, doc_id == component_id, len(component))
        for (doc_id, _), shingles, component_id, component in zip(
            rows, shingle_sets, component_ids, components
        )
    ]


@pytest.fixture(scope="module")
def rows():
    """A large near-duplicate cluster, a chain of edits, shared boilerplate, and pairs at and just below 85% Jaccard."""
    rng = random.Random(3)
    base = generate_text(rng, 150)
    boilerplate = generate_text(rng, 60)
    chain = [generate_text(rng, 120)]
    for _ in range(25):
        chain.append(mutate_text(rng, chain[-1], 1))
    texts = [
        *(mutate_text(rng, base, rng.randrange(6)) for _ in range(200)),
        *chain,
        *(
            f"{generate_text(rng, rng.randint(3, 40))} {boilerplate}"
            for _ in range(150)
        ),
        *(
            make_numbered_words(prefix, count)
            for prefix, count in [
                ("at", 104),
                ("at", 89),
                ("under", 104),
                ("under", 88),
            ]
        ),
        *("Three Short words", "three\tshort  WORDS", "three short", "É", "é"),
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (None, base),
        (5000, mutate_text(rng, EDGE_CASE_ROWS[-1][1], 50)),
    ]


@pytest.mark.parametrize(("percent", "leaf_load"), [(85, 256), (85, 12), (60, 40)])
def test_components_match_brute_force(
    spark, rows, percent, leaf_load, nothing_is_small
):
    result_df = find_near_duplicates(
        documents(spark, rows), percent / 100, leaf_load=leaf_load
    )
    actual_df = result_df.select(
        "doc_id", "n_shingles", "component_id", "kept", "component_size"
    )
    assert_same_rows(actual_df.collect(), brute_force_dedup(rows, percent))


def test_drop_near_duplicates_keeps_one_row_per_component_with_all_columns(spark, rows):
    df = documents(spark, rows)
    deduped_df = drop_near_duplicates(df)
    expected = {
        row for row, result in zip(rows, brute_force_dedup(rows, 80)) if result[3]
    }
    assert rows_of(deduped_df) == rows_of(documents(spark, expected))


def test_meets_target_recall_at_similarity_threshold(spark):
    rows = [
        (2 * pair + side, make_numbered_words(pair, 24 - 4 * side))
        for pair in range(1500)
        for side in (0, 1)
    ]
    assert Forest.for_recall(0.8, 0.9).trees < Forest.for_recall(0.8, 0.999).trees
    assert (
        find_near_duplicates(documents(spark, rows), 0.8, recall=0.9)
        .filter("NOT kept")
        .count()
        >= 0.9 * 1500
    )


def test_intersections_are_exact_and_minhash_approximates_jaccard():
    rng = random.Random(0)
    base = generate_text(rng, 6000)
    texts = [
        base,
        *(mutate_text(rng, base, n_changes) for n_changes in (20, 150, 500, 3000)),
    ]
    shingle_sets = build_shingle_sets(pa.array(texts), 5)
    reference_sets = list(map(shingles_of, texts))
    assert count_pairwise_intersections(shingle_sets)[0, 1:].tolist() == [
        len(reference_sets[0] & other) for other in reference_sets[1:]
    ]
    signatures = compute_minhash_signatures(shingle_sets, seed=0)
    similarities = [
        len(reference_sets[0] & other) / len(reference_sets[0] | other)
        for other in reference_sets
    ]
    np.testing.assert_allclose(
        (signatures == signatures[0]).mean(axis=1), similarities, atol=0.12
    )


@pytest.mark.parametrize(("threshold", "recall"), [(0, 0.9), (0.8, 1), (0.01, 0.999)])
def test_rejects_unachievable_recall_targets(threshold, recall):
    with pytest.raises(ValueError, match="recall"):
        Forest.for_recall(threshold, recall)
