"""Minimal perfect hashing of integer keys, with fingerprints that reject foreign keys.

Keys are hashed to a bit array somewhat larger than their number. Keys alone on their bit
are placed; the rest go to the next, smaller array, until all are placed. A key's slot is the
number of set bits before its own, so n keys fill exactly the slots 0 .. n-1 and a look-up
takes a constant number of steps on average.
"""

from __future__ import annotations

import numpy as np

_ROOM = 1.5  # bits per key still to place
_MARK = 1 << 20  # the level number that fingerprints are hashed with


def _scramble(keys: np.ndarray, level: int) -> np.ndarray:
    """A 64-bit permutation of the keys, another one for each level."""
    x = keys.astype(np.int64).view(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Maps each of the keys it was built from to its own slot."""

    def __init__(self, levels: list[np.ndarray], fingerprints: np.ndarray):
        self.levels, self.fingerprints = levels, fingerprints
        ones = [np.bitwise_count(words).astype(np.int64) for words in levels]
        ends = np.cumsum([0, *(int(c.sum()) for c in ones)])
        self.before = [start + np.cumsum(c) - c for start, c in zip(ends, ones)]

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """``keys`` are distinct integers."""
        levels, left = [], keys
        while len(left):
            n_words = max(1, int(np.ceil(len(left) * _ROOM / 64)))
            at = _scramble(left, len(levels)) % np.uint64(64 * n_words)
            alone = np.bincount(at.astype(np.int64), minlength=64 * n_words) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            left = left[~alone[at.astype(np.int64)]]
        table = cls(levels, np.zeros(len(keys), "<u4"))
        table.fingerprints[table._slots(keys)] = cls._fingerprint(keys)
        return table

    @staticmethod
    def _fingerprint(keys: np.ndarray) -> np.ndarray:
        return (_scramble(keys, _MARK) >> np.uint64(32)).astype("<u4")

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), -1, np.int64)
        open_ = np.arange(len(keys))
        for level, (words, before) in enumerate(zip(self.levels, self.before)):
            at = _scramble(keys[open_], level) % np.uint64(64 * len(words))
            word, bit = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            hit = (words[word] >> bit) & np.uint64(1) == 1
            below = words[word] & ((np.uint64(1) << bit) - np.uint64(1))
            slots[open_[hit]] = (before[word] + np.bitwise_count(below))[hit]
            open_ = open_[~hit]
        return slots

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; -1 for keys it was not built from (but for one in four billion)."""
        slots = self._slots(keys)
        known = slots >= 0
        known[known] = self.fingerprints[slots[known]] == self._fingerprint(keys[known])
        return np.where(known, slots, -1)
