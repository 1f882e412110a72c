"""Finding many 64-bit codes in a fixed, sorted set of them at once."""

from __future__ import annotations

import numpy as np

_U = np.uint64


class CodeTable:
    """Positions of codes in ``keys`` (ascending, distinct), -1 for those not there.

    Each code is first compared with the one key remembered for its hash, which settles most
    of them in constant time; a binary search settles the others.
    """

    def __init__(self, keys: np.ndarray):
        self.keys = keys.astype(_U)
        bits = max(8, int(4 * len(keys)).bit_length())
        self.shift = _U(64 - bits)
        self.slots = np.full(1 << bits, -1, np.int32)
        self.crowded = np.zeros(1 << bits, bool)
        at = self._slot(self.keys)
        self.slots[at] = np.arange(len(keys))
        self.crowded[at[self.slots[at] != np.arange(len(keys))]] = True

    def _slot(self, codes: np.ndarray) -> np.ndarray:
        return ((codes ^ (codes >> _U(29))) * _U(0x9E3779B97F4A7C15)) >> self.shift

    def find(self, codes: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(codes), -1, np.int64)
        at = self._slot(codes)
        found = self.slots[at].astype(np.int64)
        wrong = np.flatnonzero((found >= 0) & (self.keys[found] != codes))
        if len(wrong):
            found[wrong] = -1
            search = wrong[self.crowded[at[wrong]]]
            near = np.minimum(np.searchsorted(self.keys, codes[search]), len(self.keys) - 1)
            found[search] = np.where(self.keys[near] == codes[search], near, -1)
        return found
