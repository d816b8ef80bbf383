import pickle

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc
from tokenizers import Tokenizer

from tabwright.llm.bit_packing import required_bits, pack, unpack
from tabwright.llm.token_files import TokenFile, TokenStore
from tabwright.llm.tokenization import LETTERS, PUNCTUATION, TextEncoder
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import rows_of

FRAGMENTS = [
    *"aZ.,'! \t\n  ́\x1c\x85Σİ7<≠",
    "'s",
    "'LL",
    "the",
    "The",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=12).map(
        "".join
    ),
    max_size=5,
)


@pytest.fixture(scope="module")
def word_encoder(spark, tokenizer_folder):
    return TextEncoder.load(
        spark, str(tokenizer_folder / "word_bpe_49k.json"), 1, word_by_word=True
    )


@pytest.fixture(scope="module")
def library(tokenizer_folder):
    return Tokenizer.from_file(str(tokenizer_folder / "word_bpe_49k.json"))


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_is_contiguous_and_little_endian(bits):
    values = np.append(
        np.random.default_rng(bits).integers(2**bits, size=20), 2**bits - 1
    )
    packed = pack(values, bits)
    expected_int = sum(int(value) << index * bits for index, value in enumerate(values))
    assert packed == expected_int.to_bytes(3 * bits, "little")
    assert unpack(packed, bits).tolist() == [*values, 0, 0, 0]
    with pytest.raises(ValueError, match="do not fit"):
        pack(values + 1, bits)


def test_required_bits_is_minimal_for_vocabulary_size():
    assert [required_bits(n_ids) for n_ids in (1, 2, 3, 32_000, 65_536, 65_537)] == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]


@settings(max_examples=500)
@given(texts=TEXTS)
def test_word_by_word_encoding_matches_full_text_encoding(word_encoder, library, texts):
    expected = [
        [*library.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]
    assert [
        row.tolist() for row in word_encoder.encode(pa.array(texts, pa.string()))
    ] == expected


def test_all_letter_and_punctuation_pairs_match_reference_tokenizer(
    word_encoder, library
):
    texts = [
        " ".join(
            f"{first}{second} Te{first}{second}" for second in LETTERS + PUNCTUATION
        )
        for first in LETTERS + PUNCTUATION
    ]
    expected = [
        [*library.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]
    assert [row.tolist() for row in word_encoder.encode(pa.array(texts))] == expected


def test_pickled_encoder_excludes_caches(word_encoder):
    encoder = TextEncoder(word_encoder.definition, 1, word_by_word=True)
    texts = pa.array(["Some words, and 1 digit!"])
    pickled_before_use = pickle.dumps(encoder)
    ids = encoder.encode(texts)
    assert pickle.dumps(encoder) == pickled_before_use
    assert (
        pickle.loads(pickled_before_use).encode(texts).values.tolist()
        == ids.values.tolist()
    )


def test_whitespace_preserving_tokenizer_requires_full_text_encoding(
    spark, tokenizer_folder
):
    path = str(tokenizer_folder / "byte_bpe_50k.json")
    text = "two  words\n"
    with pytest.raises(ValueError, match="word by word"):
        TextEncoder.load(spark, path, 0, word_by_word=True)
    ids = TextEncoder.load(spark, path, 0).encode(pa.array([text]))
    assert ids.values.tolist() == [*Tokenizer.from_file(path).encode(text).ids, 0]


@pytest.mark.parametrize(("end_id", "bits"), [(1, 16), (300_000, 19)])
def test_token_files_support_full_and_partial_reads(
    spark, tmp_path, word_encoder, library, separate_partitions, end_id, bits
):
    rows = [
        *((doc_id, text and text[:100_000]) for doc_id, text in EDGE_CASE_ROWS),
        *((n, f"No. {n}") for n in range(99)),
    ]
    store = TokenStore(spark, str(tmp_path / "with space"))
    encoder = TextEncoder(word_encoder.definition, end_id, word_by_word=True)
    store.write(documents(spark, reversed(rows)), encoder)
    # Simulate a partial file left behind by a lost executor.
    (tmp_path / "with space" / "tokens" / "000000-lost.bin").write_bytes(b"TWT")

    expected, start = [], 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1])
    ):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, end_id]
        expected.append((doc_id, start, len(ids), ids))
        start += len(ids)
    assert sorted(store.read().collect(), key=lambda row: row.start) == expected
    assert rows_of(store.read(col("doc_id").isin(7, 9, 90))) == [
        row for row in expected if row[0] in (7, 9, 90)
    ]

    last = store.index().orderBy(desc("start")).first()
    with pa.memory_map(str(tmp_path / "with space" / "tokens" / last.file)) as stream:
        token_file = TokenFile(stream)
        assert (
            token_file.bits,
            token_file.read(last.block_offset, last.position + 501, 6).tolist(),
        ) == (bits, ids[501:507])
        with pytest.raises(EOFError):
            token_file.read(last.block_offset, last.position, last.n_tokens + 8)
    with pytest.raises(FileExistsError):
        store.write(documents(spark, rows), encoder)


def test_token_file_supports_multiple_blocks(
    spark, tmp_path, word_encoder, monkeypatch
):
    monkeypatch.setattr("tabwright.llm.tasks.CHUNK_BYTES", 200)
    texts = [f"text number {n} " * (n % 5) for n in range(60)]
    store = TokenStore(spark, str(tmp_path))
    store.write(documents(spark, enumerate(texts)), word_encoder)
    assert store.index().select("block_offset").distinct().count() > 5
    assert [row[3] for row in rows_of(store.read())] == [
        ids.tolist() for ids in word_encoder.encode(pa.array(texts))
    ]


@pytest.mark.parametrize("text", ["'one repeated row'", "concat('text ', id)"])
def test_skewed_doc_id_is_written_by_multiple_tasks(
    spark, tmp_path, word_encoder, separate_partitions, text
):
    store = TokenStore(spark, str(tmp_path))
    store.write(
        spark.range(0, 1200, 1, 12).selectExpr(
            "bigint(NULL) AS doc_id", f"{text} AS text"
        ),
        word_encoder,
    )
    index = store.index().toPandas().sort_values("start")
    assert len(index) == 1200 and index.groupby("file").size().max() <= 600
    assert (index.n_tokens.cumsum() == index.start + index.n_tokens).all()
