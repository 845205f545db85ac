"""Wu-Manber (1994) multi-pattern search for equal-length patterns in an integer sequence."""

from __future__ import annotations

import numpy as np

from larder.llm.blocks import concat_ranges

_BLOCK_SIZE = 2
# The scan is vectorized by splitting the sequence into lanes of this length, each with its own cursor.
_LANE_LENGTH = 256
_MAX_TABLE_BITS = 26
# Odd multiplier for Fibonacci hashing (2^64 divided by the golden ratio). Mixes the input into the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WuManberMatcher:
    """Multi-pattern matcher that searches a sequence for the rows of the `patterns` matrix.

    A shift table maps the block of symbols ending at a cursor to the distance the cursor can advance without
    missing a match. When the shift is zero, the block's hash selects a bucket of candidate patterns, which
    are filtered by prefix hash and then verified symbol by symbol.
    """

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        self.length = patterns.shape[1]
        self._block = min(_BLOCK_SIZE, self.length)
        table_bits = min(_MAX_TABLE_BITS, (64 * len(patterns)).bit_length())
        self._prefix_bits = np.uint64(64 - table_bits)

        symbols = patterns.ravel()
        ends = np.arange(1, len(patterns) + 1) * self.length
        max_shift = self.length - self._block + 1
        self._shifts = np.full(2**table_bits, max_shift, np.min_scalar_type(max_shift))
        for shift in reversed(range(max_shift)):
            self._shifts[self._slots(symbols, ends - shift)] = shift
        keys = self._bucket_keys(symbols, ends)
        self._bucketed = np.argsort(keys)
        self._keys = keys[self._bucketed]

    def find(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern row index of every match, including overlapping matches."""
        ends = self.possible_ends(symbols)
        keys = self._bucket_keys(symbols, ends)
        left = np.searchsorted(self._keys, keys)
        right = np.searchsorted(self._keys, keys, side="right")
        starts = np.repeat(ends - self.length, right - left)
        rows = self._bucketed[concat_ranges(left, right - left)]
        for offset in range(self.length):
            is_match = symbols[starts + offset] == self.patterns[rows, offset]
            starts, rows = starts[is_match], rows[is_match]
        return starts, rows

    def possible_ends(self, symbols: np.ndarray) -> np.ndarray:
        """Return the candidate match end positions that the shift table cannot rule out."""
        cursors = np.arange(self.length, len(symbols) + 1, _LANE_LENGTH)
        limits = np.minimum(cursors + _LANE_LENGTH, len(symbols) + 1)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(symbols, cursors)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_lane = cursors < limits
            cursors = cursors[in_lane]
            limits = limits[in_lane]
        return np.concatenate(candidates)

    def _slots(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _hash(symbols, ends, self._block) >> self._prefix_bits

    def _bucket_keys(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        prefix_hashes = _hash(symbols, ends - self._block, self.length - self._block)
        return self._slots(symbols, ends) << self._prefix_bits | prefix_hashes >> (
            np.uint64(64) - self._prefix_bits
        )


def _hash(symbols: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Hash the `length` symbols preceding each position in `ends`."""
    hashes = np.zeros(len(ends), np.uint64)
    for offset in range(1, length + 1):
        hashes = (hashes + symbols[ends - offset].astype(np.uint64)) * _HASH_MULTIPLIER
    return hashes
