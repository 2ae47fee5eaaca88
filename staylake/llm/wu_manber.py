"""Vectorized multi-pattern search over integer sequences, scanning many segments in lockstep.

Based on Wu and Manber, "A fast algorithm for multi-pattern searching" (1994).
"""

from __future__ import annotations

import numpy as np

from staylake.llm.words import expand_ranges

BLOCK_SIZE = 2
# Number of positions per text segment. Each segment has its own cursor.
LANE_SIZE = 256

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WuManber:
    """Shift table and suffix buckets for matching equal-length patterns, given as matrix rows."""

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        self.length = patterns.shape[1]
        self._block = min(BLOCK_SIZE, self.length)
        self._slot_bits = (16 * patterns.size).bit_length()

        # Map a window's last block to the smallest shift that aligns it with a pattern's block.
        self._shifts = np.full(
            1 << self._slot_bits, self.length - self._block + 1, np.int16
        )
        for stop in range(self._block, self.length + 1):
            self._shifts[self._slots(patterns[:, stop - self._block : stop])] = (
                self.length - stop
            )

        keys = self._bucket_keys(patterns)
        self._by_key = keys.argsort()
        self._keys = keys[self._by_key]

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match, including overlapping ones."""
        if len(text) < self.length:
            return np.zeros(0, int), np.zeros(0, int)
        windows = np.lib.stride_tricks.sliding_window_view(text, self.length)
        starts = self._unskipped(windows)
        keys = self._bucket_keys(windows[starts])
        bounds = self._keys.searchsorted(keys), self._keys.searchsorted(keys, "right")
        candidate_indices, key_indices = expand_ranges(*bounds)
        starts = starts[candidate_indices]
        pattern_indices = self._by_key[key_indices]
        is_match = (windows[starts] == self.patterns[pattern_indices]).all(axis=1)
        return starts[is_match], pattern_indices[is_match]

    def _unskipped(self, windows: np.ndarray) -> np.ndarray:
        """Scan with the shift table and return the offsets of candidate (zero-shift) windows."""
        cursors = np.arange(0, len(windows), LANE_SIZE)
        limits = (cursors + LANE_SIZE).clip(max=len(windows))
        candidates = []
        while len(cursors):
            shifts = self._shifts[self._slots(windows[cursors, -self._block :])]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + shifts.clip(1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidates)

    def _slots(self, blocks: np.ndarray) -> np.ndarray:
        return _hash_rows(blocks) >> 64 - self._slot_bits

    def _bucket_keys(self, windows: np.ndarray) -> np.ndarray:
        """Combine the suffix slot with a prefix hash to split the buckets of common suffixes."""
        prefixes = windows[:, : -self._block]
        suffixes = windows[:, -self._block :]
        return self._slots(suffixes) << 32 | _hash_rows(prefixes) >> 32


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        hashes = (hashes + column.astype(np.uint64)) * _ODD_MULTIPLIER
    return hashes
