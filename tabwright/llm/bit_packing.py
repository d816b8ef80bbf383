"""Bit packing of fixed-width integers, least significant bit first, with no padding between values.

Eight values of ``bit_width`` bits fill exactly ``bit_width`` bytes. This frame is the unit of packing and of random
access. Operations are vectorized across all frames and process one of the eight lanes at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

FRAME_SIZE = 8
MAX_BITS = 32


def required_bits(n_ids: int) -> int:
    """Return the minimum bit width needed to represent ``n_ids`` distinct IDs."""
    return max(1, (n_ids - 1).bit_length())


def pack(values: np.ndarray, bit_width: int) -> bytes:
    """Pack integers into complete frames, zero-padding the last frame."""
    if (
        not 1 <= bit_width <= MAX_BITS
        or values.min(initial=0) < 0
        or int(values.max(initial=0)) >> bit_width
    ):
        raise ValueError(f"The numbers do not fit into {bit_width} bits")
    lanes = np.pad(values, (0, -len(values) % FRAME_SIZE)).reshape(-1, FRAME_SIZE)
    frames = np.zeros((len(lanes), bit_width), np.uint8)
    for lane, shift, byte_indices in _iter_lanes(bit_width):
        shifted = lanes[:, lane].astype(_working_dtype(bit_width)) << shift
        for offset, byte_index in enumerate(byte_indices):
            frames[:, byte_index] |= (shifted >> 8 * offset).astype(np.uint8)
    return frames.tobytes()


def unpack(data: bytes, bit_width: int) -> np.ndarray:
    """Unpack complete frames into unsigned little-endian 32-bit integers."""
    frames = np.frombuffer(data, np.uint8).reshape(-1, bit_width)
    lanes = np.empty((len(frames), FRAME_SIZE), "<u4")
    for lane, shift, byte_indices in _iter_lanes(bit_width):
        combined = sum(
            frames[:, byte_index].astype(_working_dtype(bit_width)) << 8 * offset
            for offset, byte_index in enumerate(byte_indices)
        )
        lanes[:, lane] = combined >> shift & (1 << bit_width) - 1
    return lanes.ravel()


def _iter_lanes(bit_width: int) -> Iterator[tuple[int, int, range]]:
    """Yield each lane's index, its bit offset within its first byte, and the range of bytes it spans."""
    for lane in range(FRAME_SIZE):
        yield lane, lane * bit_width % 8, range(
            lane * bit_width // 8, -(-(lane + 1) * bit_width // 8)
        )


def _working_dtype(bit_width: int) -> type:
    return np.uint32 if bit_width + 7 <= 32 else np.uint64
