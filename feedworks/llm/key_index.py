"""Minimal perfect hash over 64-bit key hashes, with fingerprints.

Each level is a bit table; a key owns the first level where no other remaining
key shares its bit, and its slot is the number of bits set before its own. A
lookup reads one bit per level, so its cost does not grow with the keys.
"""

from __future__ import annotations

import numpy as np

#: Bits per remaining key on each level.
ROOM = 2


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Well-spread 64-bit values of integer keys, different for each seed."""
    x = keys.astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return mixed(keys, 1 << 20).astype(np.uint32)


class KeyIndex:
    """Maps each of n distinct keys to its own slot in 0..n-1."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self._before = [np.cumsum(bits) - bits for bits in levels]
        self._first = np.cumsum([0, *(int(bits.sum()) for bits in levels)])

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyIndex:
        if len(np.unique(keys)) != len(keys):
            raise ValueError("keys repeat")
        levels = []
        while len(keys):
            at = mixed(keys, len(levels)) % np.uint64(ROOM * len(keys))
            count = np.bincount(at.astype(np.int64), minlength=ROOM * len(keys))
            levels.append(count == 1)
            keys = keys[count[at.astype(np.int64)] > 1]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key. Keys outside the index get some slot or -1;
        the fingerprints stored by slot tell them apart."""
        slot = np.full(len(keys), -1, np.int64)
        for k, bits in enumerate(self.levels):
            open_ = np.flatnonzero(slot < 0)
            at = (mixed(keys[open_], k) % np.uint64(len(bits))).astype(np.int64)
            slot[open_[bits[at]]] = self._first[k] + self._before[k][at[bits[at]]]
        return slot
