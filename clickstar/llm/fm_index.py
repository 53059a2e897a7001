"""FM-index of integer sequences: backward search through wavelet ranks, vectorised over phrases."""

from __future__ import annotations

import numpy as np

#: Every so many positions of a text are kept for locating occurrences.
SAMPLE = 16


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffix array of runs that zeros end; a run's end differs from every other, so no comparison
    passes it. Ranks double in depth until all differ."""
    ends = text == 0
    rank = text.astype(np.int64) + int(ends.sum())
    rank[ends] = np.arange(int(ends.sum()))
    step = 0
    while True:
        key = rank if step == 0 else rank * (len(text) + 1)
        if step:
            key[:-step] += rank[step:] + 1
        order = np.argsort(key)
        ordered = key[order]
        fresh = np.ones(len(text), dtype=np.int64)
        fresh[1:] = ordered[1:] != ordered[:-1]
        rank = np.empty_like(key)
        rank[order] = np.cumsum(fresh) - 1
        if fresh.all():
            return order
        step = max(1, 2 * step)


class FMIndex:
    """Index of ``text``: symbols from 1 to ``symbols``, each run of them ended by a 0."""

    def __init__(self, text: np.ndarray, symbols: int, sample: int = SAMPLE):
        order = suffix_order(text)
        self.last = text[order - 1]  # the Burrows-Wheeler transform
        symbols += 1
        self.first = np.zeros(symbols + 1, np.int64)
        np.cumsum(np.bincount(text, minlength=symbols), out=self.first[1:])
        self.levels, part = [], self.last
        for shift in range(max(1, (symbols - 1).bit_length()) - 1, -1, -1):
            bit = (part >> shift) & 1
            ones = np.zeros(len(part) + 1, np.int32)
            np.cumsum(bit, out=ones[1:])
            self.levels.append((shift, ones, len(part) - int(ones[-1])))
            part = np.concatenate([part[bit == 0], part[bit == 1]])
        self.base = np.zeros(symbols, np.int64)
        self.base = self._descend(np.arange(symbols), self.base)
        kept = (order % sample == 0) | (self.last == 0)  # run starts too: a walk never leaves its run
        self.kept, self.nth, self.places = kept, np.cumsum(kept) - 1, order[kept]

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, ones, zeros in self.levels:
            before = ones[at]
            at = np.where((symbol >> shift) & 1 == 1, zeros + before, at - before)
        return at

    def step(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rows of the suffixes that start with ``symbol`` and continue as the first ``at`` rows do."""
        return self.first[symbol] + self._descend(symbol, at) - self.base[symbol]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row interval of each phrase. Phrases stand backwards in the rows of a matrix."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        for k in range(phrases.shape[1]):
            live = np.flatnonzero((lengths > k) & (low < high))
            symbol = phrases[live, k]
            low[live], high[live] = self.step(symbol, low[live]), self.step(symbol, high[live])
        return low, high

    def locate(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, text position) of every occurrence in the row intervals."""
        counts = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(low)), counts)
        row = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + low[phrase]
        walked, walking = np.zeros(len(row), np.int64), np.flatnonzero(~self.kept[row])
        while len(walking):
            row[walking] = self.step(self.last[row[walking]], row[walking])
            walked[walking] += 1
            walking = walking[~self.kept[row[walking]]]
        return phrase, self.places[self.nth[row]] + walked
