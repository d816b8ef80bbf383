"""Access SentencePiece model settings that the ``sentencepiece`` library does not expose."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Any

from tabwright.llm.normalization import CharacterMap, Normalizer

# Protobuf field numbers, one line per message: the model, a piece, the trainer spec and the normalizer spec.
PIECE, TRAINER_SPEC, NORMALIZER_SPEC = 1, 2, 3
SPELLING, PIECE_TYPE = 1, 3
MODEL_TYPE, WHITESPACE_AS_SUFFIX = 3, 24
CHARACTER_MAP = 2
ADD_DUMMY_PREFIX = 3
REMOVE_EXTRA_WHITESPACES = 4
ESCAPE_WHITESPACES = 5
BPE_MODEL_TYPE = 2
USER_DEFINED_PIECE_TYPE = 4

# Protobuf wire types: varint, length-delimited, and the fixed-width types with their sizes in bytes.
NUMBER, BYTES = 0, 2
WIRE_TYPE_SIZES = {1: 8, 5: 4}


@dataclass(frozen=True)
class PieceModel:
    """A serialised SentencePiece model."""

    content: bytes = field(repr=False)

    def normalizer(self) -> Normalizer:
        """Return the model's normaliser. Models with suffix or unescaped whitespace, both rare, are rejected."""
        trainer_spec = self._spec(TRAINER_SPEC)
        normalizer_spec = self._spec(NORMALIZER_SPEC)
        if trainer_spec.get(WHITESPACE_AS_SUFFIX) or not normalizer_spec.get(
            ESCAPE_WHITESPACES, True
        ):
            raise ValueError(
                "Only models that mark spaces at the start of a piece are supported"
            )
        character_map = normalizer_spec.get(CHARACTER_MAP, b"")
        flags = (
            bool(normalizer_spec.get(field_number, True))
            for field_number in (ADD_DUMMY_PREFIX, REMOVE_EXTRA_WHITESPACES)
        )
        return Normalizer(
            CharacterMap(
                character_map, self._user_defined_symbols() if character_map else ()
            ),
            *flags,
        )

    def merges_pairs(self) -> bool:
        """Return whether this is a byte-pair encoding (BPE) model."""
        return self._spec(TRAINER_SPEC).get(MODEL_TYPE) == BPE_MODEL_TYPE

    def with_normalizer(
        self,
        character_map: bytes,
        add_dummy_prefix: bool,
        remove_extra_whitespaces: bool,
    ) -> PieceModel:
        """Return a copy with new normaliser settings. Fields appended to a protobuf message override earlier ones."""
        flags = bytes(
            [
                ADD_DUMMY_PREFIX << 3,
                add_dummy_prefix,
                REMOVE_EXTRA_WHITESPACES << 3,
                remove_extra_whitespaces,
            ]
        )
        normalizer_spec = _encode_bytes_field(CHARACTER_MAP, character_map) + flags
        return PieceModel(
            self.content + _encode_bytes_field(NORMALIZER_SPEC, normalizer_spec)
        )

    def _user_defined_symbols(self) -> list[bytes]:
        pieces = (
            dict(_parse_fields(value))
            for field_number, value in _parse_fields(self.content)
            if field_number == PIECE
        )
        return [
            piece[SPELLING]
            for piece in pieces
            if piece.get(PIECE_TYPE) == USER_DEFINED_PIECE_TYPE
        ]

    def _spec(self, field_number: int) -> dict[int, Any]:
        return dict(
            _parse_fields(
                b"".join(
                    value
                    for number, value in _parse_fields(self.content)
                    if number == field_number
                )
            )
        )


def _parse_fields(message: bytes) -> list[tuple[int, Any]]:
    fields, offset = [], 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == NUMBER:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == BYTES
                else (WIRE_TYPE_SIZES[tag & 7], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        fields.append((tag >> 3, value))
    return fields


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1


def _encode_bytes_field(field_number: int, value: bytes) -> bytes:
    header = [field_number << 3 | BYTES]
    size = len(value)
    while size >= 0x80:
        header.append(size & 0x7F | 0x80)
        size >>= 7
    return bytes([*header, size]) + value
