"""FM-index over integer sequences, searched for many patterns at once.

The Burrows-Wheeler transform is kept as a wavelet matrix of packed bits with a
running count per 64 of them. A backward-search step narrows the suffix intervals of
all patterns together, so the work runs in numpy.
"""

from __future__ import annotations

import numpy as np


def sorted_rotations(symbols: np.ndarray, longest: int) -> tuple[np.ndarray, int, np.ndarray, np.ndarray]:
    """Start of every rotation, ordered by ``longest`` symbols.

    Also a shorter length, and for each start the interval of rotations that share so many
    symbols with it. Each pass joins as many ranks as fit 63 bits, so few sorts are needed.
    """
    rank, length = symbols, 1
    while True:
        bits = max(1, int(rank.max()).bit_length())
        times = min(63 // bits, -(-longest // length))
        key = rank
        for k in range(1, times):
            key = key << bits | np.roll(rank, -k * length)
        order = np.argsort(key)
        if length * times >= longest:
            break
        key = key[order]
        rank = np.empty(len(key), np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        length *= times
    ends = np.cumsum(np.bincount(rank))
    return order, length, np.concatenate([[0], ends[:-1]])[rank], ends[rank]


class BitRank:
    """Packed bits that count their ones before any position."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[: len(packed)] = packed
        self.before = np.zeros(len(self.words), np.int32)
        np.cumsum(np.bitwise_count(self.words[:-1]), out=self.before[1:])

    def ones(self, i: np.ndarray) -> np.ndarray:
        at = i >> 6
        mask = (np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at] + np.bitwise_count(self.words[at] & mask)


class FMIndex:
    """Index of one sequence of integers from 0 to ``size - 1``, whose last is 0.

    Patterns hold no 0 and have ``longest`` symbols at most. As short-read aligners do, it
    stores the intervals of shorter patterns, those of the ``seed`` symbols from each place
    on. A search begins with them.
    """

    def __init__(self, symbols: np.ndarray, size: int, longest: int) -> None:
        self.symbols = symbols
        self.suffixes, self.seed, self.low, self.high = sorted_rotations(symbols, longest)
        last = symbols[self.suffixes - 1]
        self.levels: list[tuple[int, BitRank, int]] = []
        node = np.zeros(size, np.int64)
        every = np.arange(size)
        for shift in reversed(range(max(1, int(size - 1).bit_length()))):
            bits = (last >> shift) & 1 == 1
            rank, zeros = BitRank(bits), int(len(bits) - np.count_nonzero(bits))
            self.levels.append((shift, rank, zeros))
            last = np.concatenate([last[~bits], last[bits]])
            ones = rank.ones(node)
            node = np.where((every >> shift) & 1 == 1, zeros + ones, node - ones)
        self.shift_to_first = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=size))])[:-1] - node

    def _step(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, rank, zeros in self.levels:
            ones = rank.ones(at)
            at = np.where((symbol >> shift) & 1 == 1, zeros + ones, at - ones)
        return at + self.shift_to_first[symbol]

    def search(self, places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Suffix interval ``[low, high)`` of the ``length`` symbols from each of ``places`` on.

        ``length`` lies between ``seed`` and ``longest``.
        A pattern stops where one suffix is left, so the interval of one that occurs once may
        belong to a suffix of the pattern.
        """
        seeds = places + (length - self.seed)
        low, high = self.low[seeds], self.high[seeds]
        for back in range(1, length - self.seed + 1):
            going = np.flatnonzero(high - low > 1)
            symbol = self.symbols[seeds[going] - back]
            low[going], high[going] = self._step(symbol, low[going]), self._step(symbol, high[going])
        return low, high
