"""A bidirectional FM-index over a vocabulary, searched for words that differ in one letter."""

from __future__ import annotations

import numpy as np

from ledgerflow.llm.fm_index import WaveletMatrix, suffix_order

LEFT, RIGHT = 0, 1


def _ones(packed: np.ndarray, before: np.ndarray, at: np.ndarray) -> np.ndarray:
    word = at >> 6
    return before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))


class VocabularyIndex:
    """Words between delimiters, indexed for extension of a pattern to the left and to the right.

    A pattern is an interval of suffix ranks. There is one interval in the text
    and one of equal size in the mirrored text; extending the pattern on one
    side narrows both, so the direction can change at any time. Each side holds
    a wavelet tree of the letters before the suffixes, the first rank of each
    letter, and the suffix order that turns ranks into places.
    """

    def __init__(self, letters: np.ndarray, sizes: np.ndarray):
        """``letters`` are the words' letters as numbers from 1, one word after the other; ``sizes`` their lengths."""
        self.starts = 1 + np.r_[0, np.cumsum(sizes + 1)[:-1]].astype(np.int64)
        self.ends = self.starts + sizes
        self.text = np.zeros(int(sizes.sum()) + len(sizes) + 1, dtype=np.int64)
        self.text[np.arange(len(letters)) + np.repeat(np.arange(1, len(sizes) + 1), sizes)] = letters
        symbols = int(letters.max(initial=0)) + 1
        first = np.r_[0, np.cumsum(np.bincount(self.text, minlength=symbols))[:-1]]
        self.sides = []
        for text in (self.text, self.text[::-1]):
            order = suffix_order(text, int(sizes.max(initial=0)) + 2)
            tree = WaveletMatrix(text[order - 1], max(1, (symbols - 1).bit_length()))
            shift = first - tree.place(np.arange(symbols), np.zeros(symbols, dtype=np.int64))
            self.sides.append((tree, shift, order))

    def extend(self, side: int, letter: np.ndarray, low: np.ndarray, mirrored: np.ndarray, size: np.ndarray):
        """The intervals after adding a letter on a side; ``mirrored`` is the lower end on the other side."""
        tree, shift, _ = self.sides[side]
        a, b = low, low + size
        for level, packed, before, zeros in tree.levels:
            ones_a, ones_b = _ones(packed, before, a), _ones(packed, before, b)
            one = (letter >> level) & 1 == 1
            mirrored = mirrored + np.where(one, (b - a) - (ones_b - ones_a), 0)
            a, b = np.where(one, zeros + ones_a, a - ones_a), np.where(one, zeros + ones_b, b - ones_b)
        return a + shift[letter], mirrored, b - a

    def follow(self, side: int, letter: np.ndarray, low: np.ndarray, size: np.ndarray):
        """``extend`` for one side only."""
        tree, shift, _ = self.sides[side]
        both = tree.place(np.r_[letter, letter], np.r_[low, low + size])
        a, b = both[:len(low)], both[len(low):]
        return a + shift[letter], b - a

    def branches(self, side: int, low: np.ndarray, size: np.ndarray):
        """(interval number, letter, low, size) for every letter that continues an interval on a side."""
        tree, shift, _ = self.sides[side]
        origin, letter, a, b = np.arange(len(low)), np.zeros(len(low), dtype=np.int64), low, low + size
        for level, packed, before, zeros in tree.levels:
            ones_a, ones_b = _ones(packed, before, a), _ones(packed, before, b)
            origin, letter = np.r_[origin, origin], np.r_[letter, letter + (1 << level)]
            a, b = np.r_[a - ones_a, zeros + ones_a], np.r_[b - ones_b, zeros + ones_b]
            some = b > a
            origin, letter, a, b = origin[some], letter[some], a[some], b[some]
        return origin, letter, a + shift[letter], b - a

    def near_words(self, word: np.ndarray, exact: np.ndarray, errors: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (word, other) where one letter changes ``word`` into ``other`` on its ``errors`` side.

        The first (errors on the right) or last ``exact`` letters must match
        exactly. They are matched from the middle outwards, then the search turns and
        runs over the other half. Only inserted letters and replacements by
        a later letter are tried: the other pairs are found from the other word.
        """
        step = 1 if errors == RIGHT else -1
        middle = self.starts[word] + exact if errors == RIGHT else self.ends[word] - exact - 1
        at = middle - step
        low, mirrored = np.zeros(len(word), dtype=np.int64), np.zeros(len(word), dtype=np.int64)
        size = np.full(len(word), len(self.text))
        active = np.arange(len(word))
        while len(active):
            letter = self.text[at[active]]
            low[active], mirrored[active], size[active] = self.extend(1 - errors, letter, low[active], mirrored[active], size[active])
            at[active] -= step
            active = active[letter != 0]

        origin, at, low, found = np.arange(len(word)), middle, mirrored, []
        open_ = [origin, at, low, size]
        done = [np.zeros(0, dtype=np.int64)] * 4  # searches that have used their error
        while len(open_[0]) or len(done[0]):
            origin, at, low, size = done
            letter = self.text[at]
            low, size = self.follow(errors, letter, low, size)
            whole = (size > 0) & (letter == 0)
            found.append((origin[whole], low[whole]))
            some = (size > 0) & (letter != 0)
            done = [origin[some], at[some] + step, low[some], size[some]]

            origin, at, low, size = (column[open_[3] > 1] for column in open_)
            branch, other, low, size = self.branches(errors, low, size)
            origin, at = origin[branch], at[branch]
            letter = self.text[at]
            same = (other == letter) & (letter != 0)
            open_ = [origin[same], at[same] + step, low[same], size[same]]
            added = (other != letter) & (other != 0)
            changed = (other > letter) & (letter != 0)
            done = [np.concatenate(columns) for columns in zip(
                done, (origin[added], at[added], low[added], size[added]),
                (origin[changed], at[changed] + step, low[changed], size[changed]))]
        origin, rank = (np.concatenate(columns) for columns in zip(*found))
        place = self.sides[errors][2][rank]  # of the delimiter where the word begins, or ends in the mirrored text
        place = len(self.text) - 1 - place if errors == RIGHT else place + 1
        return word[origin], np.searchsorted(self.starts, place, side="right") - 1
