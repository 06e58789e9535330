"""A compressed FM-index over integer sequences, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """A wavelet tree stored level by level, as packed bits with a running count per 64 bits."""

    def __init__(self, sequence: np.ndarray, levels: int):
        self.levels = []
        for level in reversed(range(levels)):
            bits = (sequence >> level) & 1 == 1
            packed = np.zeros(len(bits) // 64 + 1, dtype=np.uint64)
            packed.view(np.uint8)[:(len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
            before = np.r_[0, np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]]
            self.levels.append((level, packed, before, len(bits) - int(bits.sum())))
            sequence = np.concatenate([sequence[~bits], sequence[bits]])

    def place(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Follows positions down the levels by the bits of a symbol; differences are counts of the symbol."""
        for level, packed, before, zeros in self.levels:
            word = at >> 6
            ones = before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
            at = np.where((symbol >> level) & 1 == 1, zeros + ones, at - ones)
        return at


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes sorted by their first ``depth`` or more symbols, by doubling the compared length."""
    n, rank, compared = len(text), text.astype(np.int64), 1
    while True:
        after = np.zeros(n, dtype=np.int64)
        if compared < n:
            after[:n - compared] = rank[compared:] + 1
        key = rank * (n + int(text.max(initial=0)) + 2) + after
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.cumsum(np.r_[0, key[1:] != key[:-1]])
        compared *= 2
        if compared >= depth:
            return order


class FMIndex:
    """Counts occurrences of patterns of up to ``depth`` symbols by backward search."""

    def __init__(self, text: np.ndarray, depth: int):
        self.text = text.astype(np.min_scalar_type(int(text.max(initial=0))))
        order = suffix_order(text, depth)
        symbols = int(text.max(initial=0)) + 1
        self.tree = WaveletMatrix(text[order - 1], max(1, symbols.bit_length()))
        every = np.arange(symbols)
        first = np.r_[0, np.cumsum(np.bincount(text, minlength=symbols))[:-1]]
        self.shift = first - self.tree.place(every, np.zeros(symbols, dtype=np.int64))

    def reach(self, end: np.ndarray, stop: np.ndarray, least: int = 2) -> np.ndarray:
        """Matching statistics: for each ``end`` the first position, not before ``stop``, from which the text
        up to and with ``end`` occurs at least ``least`` times; ``end`` + 1 if there is none."""
        found = end + 1
        low, high = np.zeros(len(end), dtype=np.int64), np.full(len(end), len(self.text))
        active = np.arange(len(end))
        while len(active):
            symbol = self.text[found[active] - 1].astype(np.int64)
            both = self.tree.place(np.r_[symbol, symbol], np.r_[low, high]) + self.shift[np.r_[symbol, symbol]]
            low, high = both[:len(active)], both[len(active):]
            more = high - low >= least
            active, low, high = active[more], low[more], high[more]
            found[active] -= 1
            more = found[active] > stop[active]
            active, low, high = active[more], low[more], high[more]
        return found


def repeated_windows(index: FMIndex, begin: np.ndarray, count: np.ndarray, size: int) -> np.ndarray:
    """Marks the positions where a window of ``size`` symbols starts that occurs more than once.

    Looks at ``count`` windows from each ``begin``. A search from the last open
    window settles all windows that it covers; one from the first open window
    rules out all windows that hold the same unrepeated stretch.
    """
    marks = np.zeros(len(index.text) + 1, dtype=np.int64)
    low, high = begin.copy(), begin + count - 1
    while len(low):
        reach = index.reach(high + size - 1, low)
        some = reach <= high
        np.add.at(marks, reach[some], 1)
        np.add.at(marks, high[some] + 1, -1)
        high = np.minimum(high, reach - 1)
        low, high = low[low <= high], high[low <= high]
        reach = index.reach(low + size - 1, low)
        whole = reach <= low
        np.add.at(marks, low[whole], 1)
        np.add.at(marks, low[whole] + 1, -1)
        low = np.where(whole, low + 1, reach)
        low, high = low[low <= high], high[low <= high]
    return np.cumsum(marks)[:-1] > 0
