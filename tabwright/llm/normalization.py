"""Vectorised SentencePiece text normalisation that tracks the source offset of every byte."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

from tabwright.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

SPACE = ord(" ")
# The character that represents a space in SentencePiece tokens. It is also treated as a space in input text.
SPACE_MARK = "▁"


@dataclass(frozen=True)
class AlignedText:
    """Normalised bytes, one row per text, with the source offset of each byte.

    ``begins`` and ``ends`` hold the start offset (after leading spaces) and end offset of each source text. All
    offsets are relative to the start of the first text in the chunk.
    """

    text: Ragged
    origins: np.ndarray
    begins: np.ndarray
    ends: np.ndarray

    def without(self, drop_mask: np.ndarray) -> AlignedText:
        """Return a copy with the masked bytes removed."""
        return replace(
            self, text=self.text.where(~drop_mask), origins=self.origins[~drop_mask]
        )


class CharacterMap:
    """A compiled character map: a double-array trie of source strings, and the strings that replace them.

    The model's own ``symbols``, such as sentinels, come before the map and are copied as they are.
    """

    def __init__(self, compiled: bytes, symbols: Sequence[bytes] = ()) -> None:
        self._symbols = re.compile(
            b"|".join(map(re.escape, sorted(symbols, key=len, reverse=True)))
        )
        self._begins_symbol = np.isin(np.arange(256), [symbol[0] for symbol in symbols])
        trie_end = 4 + int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4:trie_end], "<u4").astype(np.int64)
        # Unpack the bit fields of each trie unit: label, child offset, end-of-key flag and leaf value.
        self._labels = units & 0x800000FF
        self._jumps = units >> 10 << ((units & 0x200) >> 6)
        self._ends_key = units & 0x100 > 0
        self._values = units & 0x7FFFFFFF
        self._replacements = np.frombuffer(compiled[trie_end:], np.uint8)
        self._terminators = np.flatnonzero(self._replacements == 0)

    def apply(self, source: Ragged) -> AlignedText:
        """Scan each text left to right, replacing the longest matching prefix or else copying one character."""
        data = source.values
        end = np.int32(len(source.values))
        starts = np.flatnonzero(data & 0xC0 != 0x80).astype(np.int32)
        sizes = np.diff(starts, append=end)
        is_space = data[starts] == SPACE
        if len(self._labels):
            data, starts, sizes, is_space = self._rewrite(source, starts, sizes)
        origins = np.repeat(starts, sizes)
        non_space_starts = np.append(starts[~is_space], end)
        row_offsets = source.offsets.astype(np.int32)
        text = Ragged(data, np.searchsorted(origins, row_offsets))
        return AlignedText(
            text,
            origins,
            non_space_starts[np.searchsorted(non_space_starts, row_offsets[:-1])],
            row_offsets[1:],
        )

    def _rewrite(
        self, source: Ragged, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the output bytes and, per consumed prefix, its start, output size and whether it became a space."""
        row_ends = source.offsets[np.searchsorted(source.offsets, starts, "right")]
        match_sizes, replacement_offsets = self._longest_matches(
            source, starts, row_ends
        )
        symbol_sizes = self._longest_symbols(source, starts, row_ends)
        match_sizes = np.where(symbol_sizes > 0, symbol_sizes, match_sizes)
        is_prefix_start = np.ones(len(starts), bool)
        for index in np.flatnonzero(match_sizes > sizes):
            if is_prefix_start[index]:
                is_prefix_start[
                    index + 1 : starts.searchsorted(starts[index] + match_sizes[index])
                ] = False
        is_replaced = match_sizes > symbol_sizes
        read_offsets = starts.astype(np.int64)
        sizes = np.maximum(sizes, symbol_sizes)
        read_offsets[is_replaced] = (
            len(source.values) + replacement_offsets[is_replaced]
        )
        sizes[is_replaced] = (
            self._terminators[
                np.searchsorted(self._terminators, replacement_offsets[is_replaced])
            ]
            - replacement_offsets[is_replaced]
        )
        buffer = np.concatenate([source.values, self._replacements])
        read_offsets = read_offsets[is_prefix_start]
        sizes = sizes[is_prefix_start]
        return (
            buffer[concat_ranges(read_offsets, sizes)],
            starts[is_prefix_start],
            sizes,
            (sizes == 1) & (buffer[read_offsets] == SPACE),
        )

    def _longest_symbols(
        self, source: Ragged, starts: np.ndarray, row_ends: np.ndarray
    ) -> np.ndarray:
        """Return the byte length of the longest symbol starting at each character, or zero if there is none."""
        sizes = np.zeros(len(starts), np.int32)
        for index in np.flatnonzero(self._begins_symbol[source.values[starts]]):
            if match := self._symbols.match(
                source.values.data, starts[index], row_ends[index]
            ):
                sizes[index] = match.end() - match.start()
        return sizes

    def _longest_matches(
        self, source: Ragged, starts: np.ndarray, row_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Traverse the trie from all characters at once. Return each longest match's size and replacement offset."""
        match_sizes, replacement_offsets = np.zeros((2, len(starts)), np.int32)
        active = np.arange(len(starts))
        nodes = np.full(len(starts), self._jumps[0])
        depth = 0
        while len(active):
            next_bytes = source.values[starts[active] + depth]
            children = nodes ^ next_bytes
            has_child = self._labels[children] == next_bytes
            active = active[has_child]
            children = children[has_child]
            depth = depth + 1
            nodes = children ^ self._jumps[children]
            is_terminal = self._ends_key[children]
            (
                match_sizes[active[is_terminal]],
                replacement_offsets[active[is_terminal]],
            ) = (depth, self._values[nodes[is_terminal]])
            in_bounds = starts[active] + depth < row_ends[active]
            active = active[in_bounds]
            nodes = nodes[in_bounds]
        return match_sizes, replacement_offsets


@dataclass(frozen=True)
class Normalizer:
    """A model's character map and its two rules for spaces. Spaces stay spaces and are not turned into marks."""

    characters: CharacterMap
    add_dummy_prefix: bool
    remove_extra_whitespaces: bool

    def apply(self, source: Ragged) -> AlignedText:
        """Normalise rows of UTF-8 bytes."""
        aligned = self.characters.apply(source)
        if self.remove_extra_whitespaces:
            aligned = _strip_trailing_spaces(
                _replace_space_marks(_collapse_spaces(aligned))
            )
            needs_prefix = aligned.text.lengths > 0
            prefix_origins = aligned.begins[needs_prefix]
        else:
            aligned = _replace_space_marks(aligned)
            needs_prefix = source.lengths > 0
            prefix_origins = source.starts[needs_prefix]
        if not self.add_dummy_prefix:
            return aligned
        insert_positions = aligned.text.starts[needs_prefix]
        text = Ragged(
            np.insert(aligned.text.values, insert_positions, SPACE),
            aligned.text.offsets + lengths_to_offsets(needs_prefix),
        )
        return replace(
            aligned,
            text=text,
            origins=np.insert(aligned.origins, insert_positions, prefix_origins),
        )


def _replace_space_marks(aligned: AlignedText) -> AlignedText:
    data = aligned.text.values
    first, second, third = SPACE_MARK.encode()
    mark_starts = np.flatnonzero(data == first)
    mark_starts = mark_starts[
        (data[mark_starts + 1] == second) & (data[mark_starts + 2] == third)
    ]
    if not len(mark_starts):
        return aligned
    data, drop_mask = data.copy(), np.zeros(len(data), bool)
    data[mark_starts], drop_mask[mark_starts + 1], drop_mask[mark_starts + 2] = (
        SPACE,
        True,
        True,
    )
    return replace(aligned, text=aligned.text.with_values(data)).without(drop_mask)


def _find_space_run_starts(text: Ragged) -> np.ndarray:
    """For each space, return the start of its run within its text; for any other byte, return the next position."""
    lower_bounds = np.where(
        text.values == SPACE,
        text.spread(text.starts),
        np.arange(1, len(text.values) + 1),
    )
    return np.maximum.accumulate(lower_bounds)


def _collapse_spaces(aligned: AlignedText) -> AlignedText:
    """Drop leading spaces and spaces that extend a run started by an earlier source character."""
    text = aligned.text
    space_positions = np.flatnonzero(text.values == SPACE)
    run_starts = _find_space_run_starts(text)[space_positions]
    drop_mask = np.zeros(len(text.values), bool)
    drop_mask[space_positions] = np.isin(run_starts, text.starts) | (
        aligned.origins[run_starts] != aligned.origins[space_positions]
    )
    return aligned.without(drop_mask)


def _strip_trailing_spaces(aligned: AlignedText) -> AlignedText:
    text = aligned.text
    stops = text.offsets[1:].copy()
    non_empty = text.lengths > 0
    stops[non_empty] = _find_space_run_starts(text)[stops[non_empty] - 1]
    ends = aligned.ends.copy()
    is_trimmed = stops < text.offsets[1:]
    ends[is_trimmed] = aligned.origins[stops[is_trimmed]]
    return replace(aligned, ends=ends).without(
        np.arange(len(text.values)) >= text.spread(stops)
    )
