import pandas as pd
import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_ROWS,
    brute_force_components,
    documents,
    shingles_of,
)

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


@pytest.fixture(scope="module")
def results(spark, corpus, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("pipeline")
    corpus_pipeline.run(spark, corpus, str(output_dir))
    return {
        "raw": pd.read_parquet(f"{corpus}/documents.parquet"),
        **{n: pd.read_parquet(output_dir / n) for n in STAGE_NAMES},
    }


def test_each_filter_stage_outputs_a_strict_subset_of_its_input(results):
    for before, after in zip(["raw", *STAGE_NAMES], STAGE_NAMES[:-1]):
        assert list(results[after].columns) == list(results["raw"].columns)
        assert (
            len(results[after].merge(results[before]))
            == len(results[after])
            < len(results[before])
        )


@pytest.mark.parametrize(
    ("before", "after", "bad"),
    [("raw", "quality", "quality == 0"), ("quality", "toxicity", "toxic == 1")],
)
def test_classifiers_drop_documents_labelled_bad_and_keep_the_rest(
    corpus, results, before, after, bad
):
    labelled = (
        results[before].merge(pd.read_parquet(f"{corpus}/labels.parquet")).dropna()
    )
    retention_rate = (
        labelled.doc_id.isin(results[after].doc_id).groupby(labelled.eval(bad)).mean()
    )
    assert retention_rate[True] <= 0.15 and retention_rate[False] >= 0.98


def test_deduplication_keeps_one_document_per_duplicate_group(results):
    normalized_texts = results["toxicity"].text.str.replace(
        r"[\x20\x09-\x0D]", "", regex=True
    )
    assert len(results["exact_dedup"]) == normalized_texts.nunique()
    distinct = results["exact_dedup"].sort_values("doc_id")
    shingle_sets = [set(map(hash, shingles_of(text))) for text in distinct.text]
    components, _ = brute_force_components(
        shingle_sets, lambda a, b: 9 * len(a & b) >= 4 * (len(a) + len(b))
    )
    assert set(results["near_dedup"].doc_id) == set(
        distinct.doc_id.iloc[list(map(min, components))]
    )


def test_all_retained_documents_are_packed(results):
    assert set(results["packing"].doc_id) == set(results["near_dedup"].doc_id)


def test_stages_handle_edge_case_rows_and_preserve_extra_columns(spark, corpus):
    df = documents(spark, EDGE_CASE_ROWS)
    stages = dict(corpus_pipeline.STAGES)
    outputs = {name: stages[name](spark, df, corpus).toPandas() for name in STAGE_NAMES}
    assert all(list(outputs[name].columns) == df.columns for name in STAGE_NAMES[:-1])
    assert outputs["quality"].text.str.strip().fillna("").all()
    assert [len(EDGE_CASE_ROWS) - len(outputs[name]) for name in STAGE_NAMES[1:-1]] == [
        0,
        3,
        1,
    ]
    assert (outputs["packing"].piece_start == 0).sum() == len(EDGE_CASE_ROWS)


def test_empty_corpus_returns_empty_result(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
