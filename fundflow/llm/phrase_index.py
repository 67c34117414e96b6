"""An FM-index over a sequence of numbered symbols, searched for many phrases at once.

The index keeps the symbols that precede the sorted suffixes in a wavelet
tree, whose levels are bit vectors with fast rank.  Phrases are matched from
their last symbol to their first; occurrences are located by walking back to
the nearest suffix whose position was kept.
"""

from __future__ import annotations

import numpy as np

#: Every how many positions one is kept to locate occurrences by.
SAMPLED = 16


class BitVector:
    """Bits that can be counted up to any position."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros((len(bits) // 64 + 1) * 8, dtype=np.uint8)
        packed = np.packbits(bits, bitorder="little")
        padded[: len(packed)] = packed
        self.words = padded.view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, end: np.ndarray) -> np.ndarray:
        """How many of the first ``end`` bits are set."""
        word = end >> 6
        below = (np.uint64(1) << (end & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletTree:
    """Symbols that can be counted up to any position, each on its own."""

    def __init__(self, symbols: np.ndarray, kinds: int) -> None:
        self.levels: list[tuple[int, int, BitVector]] = []
        for bit in reversed(range(max(int(kinds - 1).bit_length(), 1))):
            ones = (symbols >> bit) & 1 == 1
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
            self.levels.append((bit, int(len(ones) - ones.sum()), BitVector(ones)))
        self.first = self._place(np.arange(kinds), np.zeros(kinds, dtype=np.int64))

    def _place(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where ``at`` comes to lie in the last level, following the bits of ``symbol``."""
        for bit, zeros, ones in self.levels:
            before = ones.ones(at)
            at = np.where((symbol >> bit) & 1 == 1, zeros + before, at - before)
        return at

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs among the first ``end`` ones."""
        return self._place(symbol, end) - self.first[symbol]


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order; the last symbol must be the only one of its kind.

    Suffixes are sorted by twice as many symbols in each round.  Only those
    that still tie are sorted again.
    """
    n, width = len(symbols), 1
    key, bits = symbols.astype(np.int64), int(symbols.max()).bit_length()
    while 2 * bits < 63:
        key, bits, width = key << bits | np.roll(key, -width), 2 * bits, 2 * width
    order, rank, slots = np.arange(n), np.zeros(n, dtype=np.int64), np.arange(n)
    while len(slots):
        at = order[slots]
        by = np.argsort(key)
        at, key = at[by], key[by]
        order[slots] = at
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        sizes = np.diff(np.append(starts, len(slots)))
        rank[at] = np.repeat(slots[starts], sizes)
        slots = slots[np.repeat(sizes > 1, sizes)]
        at = order[slots]
        key = rank[at] * n + rank[(at + width) % n]
        width *= 2
    return order


class FmIndex:
    """An index over ``symbols``, numbers from 1 to ``kinds`` - 1."""

    def __init__(self, symbols: np.ndarray, kinds: int) -> None:
        closed = np.append(symbols, 0)
        order = suffix_order(closed)
        self.size = len(closed)
        self.preceding = closed[order - 1]
        self.tree = WaveletTree(self.preceding, kinds)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(closed, minlength=kinds))])
        kept = order % SAMPLED == 0
        self.kept, self.positions = BitVector(kept), order[kept]

    def _extend(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        return self.smaller[symbol] + self.tree.rank(symbol, end)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, position) of every occurrence of ``phrases``, a row of equally many symbols each."""
        which = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), dtype=np.int64), np.full(len(phrases), self.size)
        for column in reversed(range(phrases.shape[1])):
            symbol = phrases[which, column]
            low, high = np.split(self._extend(np.tile(symbol, 2), np.concatenate([low, high])), 2)
            found = low < high
            which, low, high = which[found], low[found], high[found]
        counts = high - low
        # The rows from low to high of every phrase, one after another.
        rows = np.arange(counts.sum()) + np.repeat(low - (np.cumsum(counts) - counts), counts)
        return np.repeat(which, counts), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of the suffixes in ``rows`` of the sorted order."""
        found, left, steps = np.zeros(len(rows), dtype=np.int64), np.arange(len(rows)), 0
        while len(left):
            before = self.kept.ones(rows)
            here = self.kept.ones(rows + 1) > before
            found[left[here]] = self.positions[before[here]] + steps
            left, rows = left[~here], rows[~here]
            rows = self._extend(self.preceding[rows], rows)
            steps += 1
        return found
