"""Full-text index of a shard of texts, given as sequences of word numbers."""

from __future__ import annotations

import numpy as np

#: Every such suffix position is stored; others are found by walking back to one.
SAMPLE = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order.

    Ranks by the first symbol are doubled to two, four, eight... symbols until
    all suffixes differ.
    """
    ranks, reach = np.unique(symbols, return_inverse=True)[1].astype(np.int64), 1
    while True:
        ahead = np.full(len(ranks), 0, np.int64)
        ahead[:-reach or None] = ranks[reach:] + 1
        keys = ranks * (len(ranks) + 1) + ahead
        order = np.argsort(keys, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(keys[order]) != 0)])
        ranks[order] = new
        if new[-1] == len(ranks) - 1:
            return order
        reach *= 2


class WaveletTree:
    """Counts of any symbol in any prefix of a sequence, in one step for each bit of the symbols.

    Each level holds the running count of ones of one bit, and orders the
    sequence for the next level: zeros first, then ones.
    """

    def __init__(self, symbols: np.ndarray, largest: int) -> None:
        self.levels = []
        for bit in reversed(range(max(1, int(largest).bit_length()))):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones, dtype=np.int64)]), len(ones) - ones.sum()))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before the position given with it."""
        starts = np.zeros_like(ends)
        for bit, ones, zeros in self.levels:
            one = (symbols >> bit & 1).astype(bool)
            starts, ends = (np.where(one, zeros + ones[at], at - ones[at]) for at in (starts, ends))
        return ends - starts


class FmIndex:
    """Finds all places of word phrases in a sequence by backward search.

    ``symbols`` are positive numbers; zeros separate stretches, and no phrase
    reaches across one.  The sequence begins and ends with a zero.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        gaps = symbols == 0
        # Each gap sorts as a symbol of its own, so equal stretches differ where they end.
        distinct = np.where(gaps, np.cumsum(gaps) - 1, symbols + gaps.sum())
        order = suffix_order(distinct)
        largest = int(symbols.max())
        self.first = np.searchsorted(symbols[order], np.arange(largest + 2))
        self.before = symbols[order - 1]
        self.tree = WaveletTree(self.before, largest)
        # A walk back never crosses a gap: positions right after one are sampled too.
        sampled = (order % SAMPLE == 0) | (self.before == 0)
        self.sampled = np.concatenate([[0], np.cumsum(sampled)])
        self.positions = order[sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of ``phrases``, the range of sorted suffixes that begin with it."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.before), np.int64)
        alive = np.flatnonzero((phrases < len(self.first) - 1).all(axis=1))
        high[np.setdiff1d(np.arange(len(phrases)), alive, assume_unique=True)] = 0
        for column in reversed(range(phrases.shape[1])):
            symbols = phrases[alive, column]
            low[alive], high[alive] = (self.first[symbols] + self.tree.rank(symbols, ends[alive])
                                       for ends in (low, high))
            alive = alive[low[alive] < high[alive]]
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of sorted suffixes, each found by walking back to a sampled one."""
        found, steps = np.empty(len(rows), np.int64), np.zeros(len(rows), np.int64)
        open_ = np.arange(len(rows))
        at = rows.copy()
        while len(open_):
            here = at[open_]
            done = self.sampled[here + 1] > self.sampled[here]
            found[open_[done]] = self.positions[self.sampled[here[done]]] + steps[open_[done]]
            open_ = open_[~done]
            here = at[open_]
            symbols = self.before[here]
            at[open_] = self.first[symbols] + self.tree.rank(symbols, here)
            steps[open_] += 1
        return found
