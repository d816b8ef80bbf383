import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tabwright.llm import tasks
from tabwright.llm.words import WordCache, Words
from tests.support import rows_of

TEXTS = st.lists(st.text("ab é \t\n\x0b\x1c", max_size=12), max_size=6)


@settings(max_examples=200)
@given(TEXTS)
def test_splits_only_on_ascii_whitespace(texts):
    words = Words.split(pa.array(["left out", *texts]).slice(1))
    actual = [words.vocabulary.take(codes).to_pylist() for codes in words.codes]
    assert actual == [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]


@settings(max_examples=50)
@given(st.lists(TEXTS, max_size=5), st.sampled_from([0, 60, 10**6]))
def test_cache_returns_same_ids_regardless_of_eviction(chunks, capacity):
    cache = WordCache(lambda words: [list(word.encode()) for word in words], capacity)
    for texts in chunks:
        ids = cache.encode(Words.split(pa.array(texts, pa.string())))
        assert [bytes(row.tolist()) for row in ids] == [
            b"".join(text.encode().split()) for text in texts
        ]


def test_cache_encodes_each_word_once():
    encoded_words = []
    cache = WordCache(lambda words: encoded_words.extend(words) or [[1]] * len(words))
    for text in ("a b a", "b c"):
        cache.encode(Words.split(pa.array([text])))
    assert encoded_words == ["a", "b", "c"]


def test_map_groups_does_not_split_groups_larger_than_a_chunk(spark, monkeypatch):
    monkeypatch.setattr(tasks, "CHUNK_BYTES", 200)
    df = spark.range(400).selectExpr("bigint(sqrt(id)) AS key", "id")

    def count_group_rows(chunk, offsets):
        return chunk["key"].take(offsets[:-1]), np.diff(offsets)

    group_sizes = tasks.map_groups(
        df, ["key"], count_group_rows, "key bigint, n bigint"
    )
    assert rows_of(group_sizes) == [(key, 2 * key + 1) for key in range(20)]
