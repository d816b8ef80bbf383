import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabwright.llm.jobs import load_word_encoder
from tabwright.llm.packing import (
    pack_best_fit,
    build_sequences,
    pack_sequences,
    compute_training_costs,
)
from tabwright.llm.tokenization import count_tokens, tokenize
from tests.llm.support import documents
from tests.support import rows_of

# Cost by sequence length. Length 8 has the lowest cost per token.
COSTS = {4: 6.0, 8: 9.0, 16: 20.0}


def reference_best_fit(sizes, costs):
    bins = []
    for piece in sorted(range(len(sizes)), key=lambda piece: -sizes[piece]):
        size = sizes[piece]
        if not any(bin_["room"] >= size for bin_ in bins):
            capacity = min(
                (length for length in sorted(costs) if length >= size),
                key=lambda length: costs[length] / length,
            )
            bins.append({"room": capacity, "pieces": []})
        best_bin = min(
            (bin_ for bin_ in bins if bin_["room"] >= size),
            key=lambda bin_: bin_["room"],
        )
        best_bin["room"] -= size
        best_bin["pieces"].append(piece)
    return [bin_["pieces"] for bin_ in bins]


def test_best_fit_matches_worked_example():
    sequence, offset, capacity = pack_best_fit(np.array([3, 11, 6, 5, 2]), COSTS)
    assert list(zip(sequence, offset, capacity)) == [
        (2, 0, 4),
        (0, 0, 16),
        (1, 0, 8),
        (0, 11, 16),
        (1, 6, 8),
    ]


@settings(max_examples=300)
@given(
    st.lists(st.integers(1, 16), min_size=1, max_size=30),
    st.tuples(*[st.integers(1, 30)] * 3),
)
def test_best_fit_matches_linear_scan_reference(sizes, cost_values):
    costs = dict(zip(COSTS, cost_values))
    packing = pack_best_fit(np.array(sizes), costs)
    for sequence_id, pieces in enumerate(reference_best_fit(sizes, costs)):
        *offsets, n_tokens = np.cumsum([0, *(sizes[piece] for piece in pieces)])
        cheapest_length = min(
            (length for length in costs if length >= n_tokens), key=costs.get
        )
        assert np.transpose(packing)[pieces].tolist() == [
            [sequence_id, offset, cheapest_length] for offset in offsets
        ]


def test_each_token_is_packed_once_regardless_of_partitioning(
    spark, separate_partitions
):
    lengths = 1 + np.random.default_rng(0).lognormal(5.5, 1.2, 4000).astype(int)
    df = spark.createDataFrame(
        pd.DataFrame(
            {"doc_id": range(4000), "n_tokens": lengths, "pool": 0, "length": 0}
        )
    )
    costs = compute_training_costs([256, 1024, 4096])
    packed = pack_sequences(df, costs, pool_size=500)
    assert rows_of(packed) == rows_of(
        pack_sequences(df.repartition(3), costs, pool_size=500)
    )
    pieces = packed.toPandas()
    for group_col, offset_col in (("doc_id", "piece_start"), ("sequence_id", "offset")):
        ordered = pieces.sort_values([group_col, offset_col])
        assert (
            ordered.groupby(group_col).n_tokens.cumsum()
            == ordered[offset_col] + ordered.n_tokens
        ).all()
    assert pieces.groupby("doc_id").n_tokens.sum().tolist() == lengths.tolist()
    assert len(pieces) == (-(-lengths // 4096)).sum()
    assert (pieces.offset + pieces.n_tokens <= pieces.capacity).all()
    assert lengths.sum() / pieces.groupby("sequence_id").capacity.first().sum() > 0.99


def test_packing_preserves_edge_case_rows(spark):
    rows = [(1, None), (2, 0), (3, -4), (None, 16), (5, 33), *[(6, 8)] * 100]
    packed = pack_sequences(
        spark.createDataFrame(rows, "doc_id long, n_tokens long"), COSTS, pool_size=10
    )
    assert rows_of(
        packed.filter("sequence_id IS NULL").select("doc_id", "n_tokens")
    ) == [(1, 0), (2, 0), (3, 0)]
    assert rows_of(packed.filter("n_tokens > 0").groupBy("doc_id").sum("n_tokens")) == [
        (5, 33),
        (6, 800),
        (None, 16),
    ]
    assert (
        packed.filter("doc_id = 6")
        .selectExpr("shiftright(sequence_id, 32)")
        .distinct()
        .count()
        > 5
    )
    with pytest.raises(ValueError, match="sequence length"):
        pack_sequences(packed, {})


def test_sequences_contain_piece_tokens_and_padding(spark):
    df = documents(spark, enumerate([None, "a b c", "one two " * 10, "x"]))
    encoder = load_word_encoder(spark)
    tokens = tokenize(df, encoder)
    placements = pack_sequences(count_tokens(df, encoder), COSTS)
    ids = dict(tokens.select("doc_id", "ids").collect())
    expected = {}
    for doc_id, start, count, sequence_id, offset, capacity in placements.drop(
        "text_hash"
    ).collect():
        expected.setdefault(sequence_id, [0] * capacity)[offset : offset + count] = ids[
            doc_id
        ][start : start + count]
    assert (
        dict(
            build_sequences(placements, tokens, pad_id=0)
            .select("sequence_id", "ids")
            .collect()
        )
        == expected
    )


def test_rows_with_null_or_duplicate_ids_keep_their_own_tokens(spark, any_size):
    rows = [
        (None, "no id"),
        (None, "nor here " * 20),
        (1, "red cat"),
        (1, "big dog"),
        *[(2, "a b c")] * 40,
    ]
    df = documents(spark, rows)
    encoder = load_word_encoder(spark)
    tokens = tokenize(df, encoder)
    placements = pack_sequences(count_tokens(df, encoder), COSTS)
    pieces = []
    for _, ids, offsets in build_sequences(placements, tokens, pad_id=-1).collect():
        assert len(ids) in COSTS
        pieces += [
            piece[piece >= 0].tolist() for piece in np.split(np.array(ids), offsets[1:])
        ]
    expected = [
        row.ids[start : start + 16]
        for row in tokens.collect()
        for start in range(0, len(row.ids), 16)
    ]
    assert sorted(pieces) == sorted(expected)
