"""Approximate word lookup in an FM-index of a vocabulary.

The index holds words of one length, each closed by a delimiter. Its rows are
all suffixes in sorted order, and a search keeps the range of rows that start
with what it has read, one character at a time from the end of a word.
"""

from __future__ import annotations

import numpy as np

END = 0


class WordIndex:
    """FM-index of the rows of ``words``, a matrix of characters above :data:`END`."""

    def __init__(self, words: np.ndarray):
        count, length = words.shape
        self.order = np.lexsort(words.T[::-1])
        text = np.full((count, length + 1), END, np.uint8)
        text[:, :-1] = words[self.order]
        rank = np.unique(text, return_inverse=True)[1].reshape(text.shape).astype(np.int64)
        step = 1
        while step <= length:
            # Equal suffixes differ no more once doubled past the delimiter; they stay in order of their words.
            later = np.zeros_like(rank)
            later[:, :-step] = rank[:, step:]
            rank = np.unique(rank * (rank.max() + 1) + later, return_inverse=True)[1].reshape(text.shape)
            step *= 2
        before = np.empty_like(text)
        before[:, 0], before[:, 1:] = END, text[:, :-1]
        self.last = before.ravel()[np.argsort(rank.ravel(), kind="stable")]
        self.size = len(self.last) + 1
        # Where each character stands in ``last``: one search gives both its rank and its first row.
        self.places = np.sort(self.last * np.int64(self.size) + np.arange(self.size - 1))
        self.letters = np.unique(words)
        self.count = count

    def _extend(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """The rows that start with ``letter`` and then what each range of rows starts with."""
        base = np.int64(self.size) * letter
        return np.searchsorted(self.places, base + low), np.searchsorted(self.places, base + high)

    def _branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(range, letter) for the letters that may stand before each range: read off short ranges, all for long ones."""
        size = high - low
        short, long = np.flatnonzero(size <= len(self.letters)), np.flatnonzero(size > len(self.letters))
        which = np.repeat(short, size[short])
        rows = np.arange(len(which)) - np.repeat(np.cumsum(size[short]) - size[short], size[short]) + low[which]
        pairs = np.unique(which * 256 + self.last[rows])
        pairs = np.concatenate([pairs[pairs % 256 != END], (long[:, None] * 256 + self.letters).ravel()])
        return pairs >> 8, pairs & 255

    def one_error(self, queries: np.ndarray, exact: int, inserted: bool) -> np.ndarray:
        """(query, word) pairs where the word equals the query but for one letter before the last ``exact`` ones.

        That letter is replaced, or, if ``inserted``, the word has one more.
        """
        rest = queries.shape[1] - exact
        live = np.arange(len(queries))
        low, high = np.zeros(len(live), np.int64), np.full(len(live), self.count)
        for i in range(queries.shape[1] - 1, rest - 1, -1):
            low, high, live = self._read(low, high, live, queries[live, i])
        out = [np.zeros((0, 2), np.int64)]
        for i in range(rest - 1, -2 if inserted else -1, -1):
            which, letter = self._branches(low, high)
            if not inserted:
                other = letter != queries[live[which], i]
                which, letter = which[other], letter[other]
            lo, hi, own = self._read(low[which], high[which], live[which], letter)
            for j in range(i if inserted else i - 1, -1, -1):
                lo, hi, own = self._read(lo, hi, own, queries[own, j])
            lo, hi, own = self._read(lo, hi, own, END)
            out.append(np.stack([own, self.order[lo]], 1))
            if i >= 0:
                low, high, live = self._read(low, high, live, queries[live, i])
        return np.concatenate(out)

    def _read(self, low, high, live, letter):
        low, high = self._extend(low, high, letter)
        found = low < high
        return low[found], high[found], live[found]


def near_words(words: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Distinct (query, word) pairs that differ in one letter, or where the word has one more.

    One half of the query always stands unchanged in the word. Each half is
    matched exactly in turn, and the other is read on with one error allowed:
    towards the start in an index of the words, towards the end in one of the
    reversed words.
    """
    inserted = words.shape[1] > queries.shape[1]
    half = queries.shape[1] // 2
    found = np.concatenate([WordIndex(words).one_error(queries, queries.shape[1] - half, inserted),
                            WordIndex(words[:, ::-1]).one_error(queries[:, ::-1], half, inserted)])
    return np.unique(found, axis=0)
