"""Token ids of the distinct words a worker has met, held in flat arrays."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain, repeat

import numpy as np
import pyarrow as pa

#: Distinct words a worker keeps; the store starts afresh beyond them.
MOST_WORDS = 250_000


class WordStore:
    """Encodes every distinct word once and puts texts together from the results.

    ``encode`` maps a list of words to the flat ids of all of them and the
    number of ids of each.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most: int = MOST_WORDS):
        self._encode, self._most = encode, most
        self._clear()

    def _clear(self) -> None:
        self._index: dict[str, int] = {}
        self._ids = np.empty(0, np.int32)
        self._ends = np.zeros(1, np.int64)

    def _codes(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self._index.get, words, repeat(-1)), np.int64, len(words))

    def encode(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of texts given as words, and where each text ends in them."""
        met = pa.array(list(chain.from_iterable(texts)), pa.string()).dictionary_encode()
        words = met.dictionary.to_numpy(zero_copy_only=False).tolist()
        codes = self._codes(words)
        new = np.flatnonzero(codes < 0)
        if len(new) and len(self._index) > self._most:
            self._clear()
            new = np.arange(len(words))
        if len(new):
            fresh = [words[i] for i in new]
            ids, counts = self._encode(fresh)
            codes[new] = np.arange(len(self._index), len(self._index) + len(fresh))
            self._index.update(zip(fresh, codes[new].tolist()))
            self._ids = np.concatenate([self._ids, ids])
            self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(counts)])
        codes = codes[met.indices.to_numpy()]
        starts = self._ends[codes]
        counts = self._ends[codes + 1] - starts
        last = np.cumsum([len(t) for t in texts])
        return gathered(self._ids, starts, counts), np.concatenate([[0], np.cumsum(counts)])[last]


def gathered(flat: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The runs of ``flat`` with these starts and lengths, one after another."""
    ends = np.cumsum(counts)
    return flat[np.repeat(starts - ends + counts, counts) + np.arange(counts.sum())]
