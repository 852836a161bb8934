"""Token ids of texts, found once for each distinct word.

Both tokenizers here never join text across a word's start, so a text's ids are
those of its words one after another.  Words repeat a lot; this cache encodes
each new word once and puts texts together with array operations.  Words are
told apart by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from vendora.llm.words import span_hashes

#: Distinct words kept in a worker's memory; the cache starts anew beyond it.
CACHED_WORDS = 500_000


class WordIds:
    """``encode`` takes new words and returns all their ids and each word's count of ids."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self._clear()

    def _clear(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts = self.counts = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def __call__(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words at ``starts`` to ``ends`` of ``data``, in order, and each word's count.

        With ``fold_case`` words that differ in the case of A-Z only count as equal.
        """
        hashes = span_hashes(data, starts, ends, fold_case)
        distinct, first, word = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) + len(distinct) > CACHED_WORDS:
            self._clear()
        at = np.searchsorted(self.hashes, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != distinct[inside]
        if new.any():
            raw = data.tobytes()
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)
            ids, counts = self.encode([raw[a:b].decode() for a, b in spans])
            begins = len(self.ids) + np.cumsum(counts) - counts
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
            self.hashes = np.insert(self.hashes, at[new], distinct[new])
            self.starts = np.insert(self.starts, at[new], begins)
            self.counts = np.insert(self.counts, at[new], counts)
            at = np.searchsorted(self.hashes, distinct)
        counts = self.counts[at][word]
        return self.ids[spread(self.starts[at][word], counts)], counts


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indexes start, start + 1, ... (count of them) for each pair, one after another."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))
