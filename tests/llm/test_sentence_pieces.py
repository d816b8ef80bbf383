from functools import cache
from importlib.resources import files

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tabwright.llm.piece_model import (
    TRAINER_SPEC,
    PieceModel,
    _encode_bytes_field,
    _parse_fields,
)
from tabwright.llm.sentence_pieces import (
    PieceCodec,
    decode_pieces,
    encode_pieces,
    load_piece_model,
)
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows, rows_of

# User-defined symbols that normalization would change. Two share a prefix and two overlap.
SYMBOLS = ["<MASK>", "<MASK>Z", "Zﬁ", "ﬁＡ", "𝔘"]
# Characters that normalization expands, composes, deletes or maps to spaces, plus out-of-vocabulary characters.
FRAGMENTS = [*"aeZ .\t\n 　̣́\x01\x00▁ﬁ½Ａ¨ｶﾞ각ﷺ😀𝔘", "  ", "the", "<s>", *SYMBOLS]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=10).map(
        "".join
    ),
    max_size=5,
)

# Trainer settings as serialized protobuf fields.
NO_BYTE_FALLBACK = b"\x98\x02\x00"
UNIGRAM = b"\x18\x01"
SPACE_AS_SUFFIX = b"\xc0\x01\x01"


@pytest.fixture(scope="module")
def model(spark, tokenizer_folder):
    return load_piece_model(spark, str(tokenizer_folder / "piece_bpe_32k.model"))


def mapped(model, dummy_prefix=True, remove_extra=True):
    charsmap = (
        files("sentencepiece").joinpath("package_data", "nmt_nfkc_cf.bin").read_bytes()
    )
    return model.with_normalizer(charsmap, dummy_prefix, remove_extra)


def without_byte_pieces(model):
    retained_fields = (
        _encode_bytes_field(number, value)
        for number, value in _parse_fields(model.content)
        if value[2:5] != b"<0x"
    )
    return PieceModel(
        b"".join(retained_fields) + _encode_bytes_field(TRAINER_SPEC, NO_BYTE_FALLBACK)
    )


def with_symbols(model):
    user_defined_type = b"\x18\x04"
    pieces = (
        _encode_bytes_field(
            1, _encode_bytes_field(1, symbol.encode()) + user_defined_type
        )
        for symbol in SYMBOLS
    )
    return PieceModel(model.content + b"".join(pieces))


MODEL_VARIANTS = {
    "as it is": lambda model: model,
    "character map": mapped,
    "all spaces kept": lambda model: mapped(model, remove_extra=False),
    "no dummy prefix": lambda model: mapped(model, dummy_prefix=False),
    "own symbols": with_symbols,
    "own symbols and a map": lambda model: mapped(with_symbols(model)),
    "unknown pieces": without_byte_pieces,
    "unigram": lambda model: PieceModel(
        model.content + _encode_bytes_field(TRAINER_SPEC, UNIGRAM)
    ),
}


@cache
def codec_and_library(model, variant):
    variant_model = MODEL_VARIANTS[variant](model)
    return PieceCodec(variant_model), SentencePieceProcessor(
        model_proto=variant_model.content
    )


@pytest.mark.parametrize("variant", MODEL_VARIANTS)
@settings(max_examples=400)
@given(texts=TEXTS)
def test_ids_spans_and_decoding_match_sentencepiece(model, variant, texts):
    codec, reference = codec_and_library(model, variant)
    pieces = codec.encode(pa.array(texts, pa.string()))
    for text, decoded, ids, begins, ends in zip(
        texts, codec.decode(pieces.ids), *pieces, strict=True
    ):
        expected = reference.encode_as_offset_mapping(text)
        assert (ids.tolist(), decoded) == (
            expected["ids"],
            reference.decode(expected["ids"]),
        )
        byte_spans = [
            tuple(len(text[:offset].encode()) for offset in span)
            for span in expected["offsets"]
        ]
        assert list(zip(begins, ends)) == byte_spans


def test_spans_refer_to_unnormalized_text(model):
    text = "  ＴＨＥ   ﬁrst "
    pieces = PieceCodec(mapped(model)).encode(pa.array([text]))
    spans = zip(pieces.begins[0], pieces.ends[0])
    assert [text.encode()[begin:end].decode() for begin, end in spans] == [
        "ＴＨＥ",
        "   ﬁrst",
    ]


def test_edge_case_rows_are_covered_by_spans_and_round_trip(spark, model):
    encoded = encode_pieces(documents(spark, EDGE_CASE_ROWS), model)
    end_offsets = encoded.selectExpr("doc_id", "coalesce(try_element_at(ends, -1), 0)")
    assert_same_rows(
        end_offsets.collect(),
        [(doc_id, len((text or "").encode())) for doc_id, text in EDGE_CASE_ROWS],
    )
    expected = [
        (doc_id, (text or "").replace("▁", " ")) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(decode_pieces(encoded, model).collect(), expected)


def test_null_ids_decode_to_empty_string(spark, model):
    encoded = spark.createDataFrame(
        [(1, None), (2, [None])], "doc_id long, ids array<int>"
    )
    assert rows_of(decode_pieces(encoded, model)) == [(1, ""), (2, "")]


def test_rejects_model_with_whitespace_as_suffix(model):
    with pytest.raises(ValueError, match="start of a piece"):
        PieceModel(
            model.content + _encode_bytes_field(TRAINER_SPEC, SPACE_AS_SUFFIX)
        ).normalizer()
