"""An FM-index over a sequence of small whole numbers, which finds all occurrences of given phrases.

Symbol 0 ends a run: it matches nothing, and no phrase reaches over it. The index keeps the
last column of the sorted suffixes in a wavelet tree, whose bit ranks count a symbol before any place, and the position
of some suffixes. A phrase is searched from its last symbol to its first; a found suffix is located by
stepping back to one whose position is kept. All phrases take each step together.
"""

from __future__ import annotations

import numpy as np

# Every so many positions one is kept.
SAMPLE = 8


class Ranks:
    """Numbers of set bits before any place of a bit sequence."""

    def __init__(self, bits: np.ndarray):
        words = np.zeros(len(bits) // 64 + 1, np.uint64)
        packed = np.packbits(bits, bitorder="little")
        words.view(np.uint8)[: len(packed)] = packed
        self.words = words
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words))[:-1]]).astype(np.int64)

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


class WaveletTree:
    """Symbols by their bits, highest first; at each level zeros move before ones."""

    def __init__(self, symbols: np.ndarray, most: int):
        self.levels, self.zeros = [], []
        for shift in reversed(range(max(1, int(most).bit_length()))):
            bits = (symbols >> shift & 1).astype(bool)
            self.levels.append((shift, Ranks(bits)))
            self.zeros.append(int(len(bits) - bits.sum()))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` lies before its place ``at``."""
        first = np.zeros_like(at)
        for (shift, ranks), zeros in zip(self.levels, self.zeros):
            one = (symbol >> shift & 1).astype(bool)
            a, b = ranks.ones(first), ranks.ones(at)
            first, at = np.where(one, zeros + a, first - a), np.where(one, zeros + b, at - b)
        return at - first

    def get(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol at each place, and how often it lies before."""
        symbol, first, place = np.zeros_like(at), np.zeros_like(at), at
        for (_, ranks), zeros in zip(self.levels, self.zeros):
            one = ranks.get(place)
            a, b = ranks.ones(first), ranks.ones(place)
            symbol = symbol << 1 | one
            first, place = np.where(one, zeros + a, first - a), np.where(one, zeros + b, place - b)
        return symbol, place - first


def sorted_suffixes(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order; each 0 counts as smaller than all later ones and all symbols.

    Suffixes are sorted by their first symbols, then by twice as many, and so on; only those that are still tied take part.
    """
    n = len(text)
    ends = np.flatnonzero(text == 0)
    # Names of the first symbol: the place of the first suffix that has it. Ends have names of their own.
    order = np.argsort(text, kind="stable")
    ordered = text[order]
    new = np.concatenate([[True], (ordered[1:] != ordered[:-1]) | (ordered[1:] == 0)])[:n]
    name = np.empty(n + 1, np.int64)
    name[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    name[n] = -1
    assert len(ends) == 0 or name[ends[0]] == 0
    tied = _tied(new)
    width = 1
    while len(tied):
        suffixes = order[tied]
        key = name[suffixes] * (n + 1) + name[np.minimum(suffixes + width, n)] + 1
        by_key = np.argsort(key, kind="stable")
        order[tied], key = suffixes[by_key], key[by_key]
        again = np.concatenate([[True], key[1:] != key[:-1]])
        name[order[tied]] = np.maximum.accumulate(np.where(again, tied, 0))
        tied = tied[_tied(again)]
        width *= 2
    return order


def _tied(new: np.ndarray) -> np.ndarray:
    """Places whose neighbour before or after is equal; ``new`` marks those that differ from the one before."""
    return np.flatnonzero(~(new & np.append(new[1:], True)))


class FMIndex:
    """``text`` holds symbols from 1 to ``most``, and 0 where a run ends, as at its last place."""

    def __init__(self, text: np.ndarray, most: int):
        suffixes = sorted_suffixes(text)
        last = text[suffixes - 1]
        self.tree = WaveletTree(last, most)
        self.begin = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=most + 1))])
        # Steps back stop at the latest where a run begins.
        kept = (suffixes % SAMPLE == 0) | (last == 0)
        self.kept, self.positions = Ranks(kept), suffixes[kept]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that begin with each phrase; rows of ``phrases`` are filled up with 0 at the front."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.begin[-1])
        alive = np.arange(len(phrases))
        for column in phrases.T[::-1]:
            alive = alive[(column[alive] > 0) & (low[alive] < high[alive])]
            symbol = column[alive]
            low[alive] = self.begin[symbol] + self.tree.rank(symbol, low[alive])
            high[alive] = self.begin[symbol] + self.tree.rank(symbol, high[alive])
        return low, np.maximum(low, high)

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Positions in the text of the given places among the sorted suffixes."""
        found, steps = np.empty(len(suffixes), np.int64), 0
        open_, at = np.arange(len(suffixes)), suffixes
        while len(open_):
            kept = self.kept.get(at)
            found[open_[kept]] = self.positions[self.kept.ones(at[kept])] + steps
            open_, at = open_[~kept], at[~kept]
            symbol, before = self.tree.get(at)
            at = self.begin[symbol] + before
            steps += 1
        return found
