"""Varint (LEB128) encoding of integer lists: 7 bits per byte, least significant first, plus a continuation bit."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BYTE_LENGTH_THRESHOLDS = np.array([2**bits for bits in range(7, 64, 7)], np.uint64)


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each slice of `values` between consecutive `offsets` as a byte string. Negative values take ten bytes."""
    unsigned = values.astype(np.int64).view(np.uint64)
    byte_lengths = 1 + np.searchsorted(_BYTE_LENGTH_THRESHOLDS, unsigned, side="right")
    byte_offsets = np.concatenate([[0], np.cumsum(byte_lengths)])
    shifts = 7 * (
        np.arange(byte_offsets[-1]) - np.repeat(byte_offsets[:-1], byte_lengths)
    )
    data = (np.repeat(unsigned, byte_lengths) >> shifts.astype(np.uint64)).astype(
        np.uint8
    ) | 128
    data[byte_offsets[1:] - 1] &= 127
    buffers = [None, pa.py_buffer(byte_offsets[offsets]), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def decode_varints(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `encode_varints` back into values and offsets."""
    encoded = encoded.cast(pa.large_binary())
    _, byte_offsets, data = encoded.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(encoded) + 1, 8 * encoded.offset
    )
    data = np.frombuffer(data or b"", np.uint8)[byte_offsets[0] : byte_offsets[-1]]
    end_positions = np.flatnonzero(data < 128)
    values = data[end_positions].astype(np.int64)
    # Varints are decoded backwards. For the first one, index -1 wraps to the last byte, which is also a terminator.
    pending = np.flatnonzero(data[end_positions - 1] >= 128)
    positions = end_positions[pending] - 1
    while pending.size:
        values[pending] = values[pending] << 7 | data[positions] & 127
        remaining = np.flatnonzero(data[positions - 1] >= 128)
        pending = pending[remaining]
        positions = positions[remaining] - 1
    return values, np.searchsorted(end_positions, byte_offsets - byte_offsets[0])
