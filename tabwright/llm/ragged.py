"""Ragged arrays: variable-length rows in one flat array, for vectorised NumPy operations across documents."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_rows(cls, rows: Sequence[np.ndarray]) -> Ragged:
        """Build a ragged array by concatenating one or more rows."""
        return cls(np.concatenate(rows), lengths_to_offsets([len(row) for row in rows]))

    @classmethod
    def from_arrow(cls, list_array: pa.Array) -> Ragged:
        """Return a view of a numeric Arrow list array. Null lists become empty rows."""
        lengths = pc.list_value_length(list_array).fill_null(0).to_numpy()
        return cls(
            list_array.flatten().to_numpy(zero_copy_only=False),
            lengths_to_offsets(lengths),
        )

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> Ragged:
        """Return a byte view of an Arrow string or binary array, which must not contain nulls."""
        strings = strings.cast(pa.large_binary())
        if not len(strings):
            return cls(np.zeros(0, np.uint8), lengths_to_offsets([]))
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each row."""
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return self.offsets[1:] - self.offsets[:-1]

    def spread(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each entry of ``row_values`` by the length of its row, aligning the result with ``values``."""
        return np.repeat(row_values, self.lengths, axis=0)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return self.spread(np.arange(len(self)))

    def places(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return np.arange(len(self.values)) - self.spread(self.starts)

    def with_values(self, values: np.ndarray) -> Ragged:
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def slice(self, start: int, stop: int) -> Ragged:
        """Return a view of the rows in ``[start, stop)``."""
        offsets = self.offsets[start : stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def take(self, indices: np.ndarray) -> Ragged:
        """Return the rows at the given indices, which may repeat."""
        lengths = self.lengths[indices]
        return Ragged(
            self.values[concat_ranges(self.starts[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter the values of every row by a flat boolean mask."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def expand(self, lookup_table: Ragged) -> Ragged:
        """Replace each value with the contents of the lookup table row at that index."""
        gathered = lookup_table.take(self.values)
        return Ragged(gathered.values, gathered.offsets[self.offsets])

    def padded(self, value: int, count: int = 1) -> Ragged:
        """Append ``count`` copies of ``value`` to every row."""
        values = np.insert(self.values, np.repeat(self.offsets[1:], count), value)
        return Ragged(values, self.offsets + count * np.arange(len(self.offsets)))

    def tally(self) -> tuple[Ragged, np.ndarray]:
        """Return the distinct values of each row and their counts. Values must be less than ``2**32``."""
        keys, counts = np.unique(
            self.row_numbers() << 32 | self.values, return_counts=True
        )
        return (
            Ragged(
                keys & 0xFFFFFFFF,
                np.searchsorted(keys, np.arange(len(self.offsets)) << 32),
            ),
            counts,
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def to_strings(self) -> pa.StringArray:
        """Convert rows of UTF-8 bytes to an Arrow string array."""
        offsets = pa.array(self.offsets, pa.int32()).buffers()[1]
        return pa.StringArray.from_buffers(
            len(self), offsets, pa.py_buffer(self.values)
        )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices
