"""Words of whole texts as 64-bit hashes, read straight from Arrow buffers.

A word is a maximal run of characters other than the six ASCII white-space
characters (space, tab, line feed, vertical tab, form feed, carriage return).
Those are single bytes in UTF-8 and never part of a longer character, so words
are found on bytes: no text is decoded or split in Python.

A word's hash is a polynomial over random 64-bit values of its bytes, taken from
running sums and then mixed. Two different words share a hash with a chance of
about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE_SPACE = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
#: Hashing a slice takes about 50 times its bytes, and every worker on a machine does so at once.
SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(20240229).integers(1, 2**64 - 1, 256, dtype=np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[list(WHITE_SPACE)] = True
#: White space and ASCII punctuation.
_BREAKS = _SPACE.copy()
_BREAKS[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest slice seen."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up[:n], cls.down[:n]


class RangeHashes:
    """Hashes of any byte ranges of ``data``."""

    def __init__(self, data: np.ndarray, fold: bool) -> None:
        up, self.down = _Powers.of(len(data) + 1)
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_FOLDED if fold else _BYTES)[data] * up[: len(data)], out=self.total[1:])

    def __call__(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.total[end] - self.total[begin]) * self.down[begin])


@dataclass
class WordSlice:
    """Words of consecutive rows: those of row ``k`` are ``hashes[starts[k]:starts[k + 1]]``.

    Word ``i`` is ``data[begin[i]:end[i]]``, and the texts begin at ``bounds`` in ``data``.
    """

    first_row: int
    hashes: np.ndarray
    starts: np.ndarray
    data: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    bounds: np.ndarray
    range_hashes: RangeHashes

    @property
    def rows(self) -> int:
        return len(self.starts) - 1

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), np.diff(self.starts))

    def beginnings(self, size: int) -> np.ndarray:
        """Hashes of each word's first ``size`` bytes."""
        return self.range_hashes(self.begin, np.minimum(self.begin + size, self.end))


def word_slices(texts: pa.Array, fold: bool = False, punctuation: bool = True, limit: int = SLICE_BYTES) -> Iterator[WordSlice]:
    """Words of every row, in slices of about ``limit`` bytes (one longer row makes its own slice).

    ``fold`` hashes A-Z as a-z. Without ``punctuation``, ASCII punctuation parts words as
    white space does. A null or blank text has no words.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        bounds = offsets[row : stop + 1] - offsets[row]
        part = data[offsets[row] : offsets[stop]]
        inside = np.zeros(len(part) + 2, bool)
        np.logical_not((_SPACE if punctuation else _BREAKS)[part], out=inside[1:-1])
        first = inside[1:-1] & ~inside[:-2]
        last = inside[1:-1] & ~inside[2:]
        edges = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(part))]
        first[edges] = inside[1:-1][edges]  # a text ends its last word, whatever follows in the buffer
        last[edges - 1] = inside[1:-1][edges - 1]
        begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        hashes = RangeHashes(part, fold)
        yield WordSlice(row, hashes(begin, end), np.searchsorted(begin, bounds), part, begin, end, bounds, hashes)
        row = stop


def windows(words: WordSlice, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from each word on, and whether they lie in one text."""
    n = len(words.hashes)
    out = np.zeros(n, np.uint64)
    if n >= size:
        own = out[: n - size + 1]
        for k in range(size):
            own *= np.uint64(_BASE)
            own += words.hashes[k : n - size + 1 + k]
        out[: n - size + 1] = mix(own)
    left = np.repeat(words.starts[1:], np.diff(words.starts)) - np.arange(n)
    return out, left >= size
