"""A searchable index of a sequence of small numbers: which patterns occur in it, and where."""

from __future__ import annotations

import numpy as np

#: Every so many positions one is kept; the others are found by walking back to it.
SAMPLE = 16


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes in sorted order. Each 0 ends a run and differs from all others."""
    stops = text == 0
    rank = np.where(stops, np.cumsum(stops) - 1, text + int(stops.sum())).astype(np.int64)
    width = 1
    while True:
        after = np.zeros_like(rank)
        after[:-width] = rank[width:] + 1
        key = rank * (int(rank.max()) + 2) + after
        order = np.argsort(key, kind="stable")
        new = np.diff(key[order], prepend=-1) != 0
        rank[order] = np.cumsum(new) - 1
        if new.all():
            return order
        width *= 2


class FMIndex:
    """Over a text of numbers below ``size`` whose last is 0; patterns have no 0."""

    def __init__(self, text: np.ndarray, size: int):
        order = suffix_order(text)
        self.before = text[order - 1]
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=size))))
        # Known are sampled positions and all that follow a 0, so that no walk crosses one.
        self.position = np.where((order % SAMPLE == 0) | (self.before == 0), order, -1)
        # A wavelet tree by levels: each sorts the numbers by one more bit, zeros first.
        self.levels, row = [], self.before
        for bit in reversed(range(int(size).bit_length())):
            ones = (row >> bit) & 1
            self.levels.append((bit, np.concatenate(([0], np.cumsum(ones))), len(row) - int(ones.sum())))
            row = np.concatenate((row[ones == 0], row[ones == 1]))

    def rank(self, number: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each number stands among the first ``end`` of the numbers before suffixes."""
        start = np.zeros_like(end)
        for bit, ones, zeros in self.levels:
            up = (number >> bit) & 1 == 1
            start = np.where(up, zeros + ones[start], start - ones[start])
            end = np.where(up, zeros + ones[end], end - ones[end])
        return end - start

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Patterns of one length, a row each, searched from the last number to the first:
        (row, position) of every occurrence."""
        rows = np.arange(len(patterns))
        low, high = self.first[patterns[:, -1]], self.first[patterns[:, -1] + 1]
        for column in reversed(range(patterns.shape[1])):
            if column < patterns.shape[1] - 1:
                number = patterns[rows, column]
                low = self.first[number] + self.rank(number, low)
                high = self.first[number] + self.rank(number, high)
            found = high > low
            rows, low, high = rows[found], low[found], high[found]
        n = high - low
        at = np.repeat(low - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(int(n.sum()))
        return np.repeat(rows, n), self.locate(at)

    def locate(self, at: np.ndarray) -> np.ndarray:
        """Positions of suffixes given by their place in the sorted order."""
        found, steps, open_ = self.position[at], 0, np.flatnonzero(self.position[at] < 0)
        at = at[open_]
        while open_.size:
            number = self.before[at]
            at, steps = self.first[number] + self.rank(number, at), steps + 1
            known = self.position[at] >= 0
            found[open_[known]] = self.position[at[known]] + steps
            open_, at = open_[~known], at[~known]
        return found
