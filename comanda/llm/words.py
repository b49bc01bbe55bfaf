"""Words of many texts at once, as arrays of places and hashes.

A word is a run of bytes other than space and the ASCII controls tab to
carriage return.  Hashes have 64 bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from comanda.llm.arrays import text_bytes

_RANDOM = np.random.default_rng(20)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, np.uint64) | np.uint64(1)
_LOWERED = _BYTE_VALUES.copy()
_LOWERED[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_STEP = np.uint64(0x9E3779B97F4A7C15)

IN_WORD = np.ones(256, bool)
IN_WORD[[0x20, *range(0x09, 0x0E)]] = False


def mixed(values: np.ndarray) -> np.ndarray:
    """The values with their bits spread, so that any part of them can serve."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def powers(n: int) -> np.ndarray:
    """The first n powers of an odd constant, modulo 2**64."""
    return np.cumprod(np.append(np.uint64(1), np.full(max(0, n - 1), _STEP)), dtype=np.uint64)[:n]


class Words:
    """The words of a run of texts: where each starts and ends in ``data``,
    and in ``first`` the number of words before each text, with the total.
    ``in_word`` tells for each byte whether it belongs to words."""

    def __init__(self, texts: pa.LargeStringArray, in_word: np.ndarray = IN_WORD):
        self.data, self.offsets = text_bytes(texts)
        self.in_word = in_word
        inside = np.append(in_word[self.data], False)
        starts, ends = inside[:-1].copy(), inside[:-1].copy()
        breaks = self.offsets[1:-1][self.offsets[1:-1] < len(self.data)]
        starts[1:] &= ~inside[:-2]
        ends &= ~inside[1:]
        starts[breaks] = inside[breaks]
        ends[breaks[breaks > 0] - 1] = inside[breaks[breaks > 0] - 1]
        self.starts, self.ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A hash for each word; with ``lower``, A-Z count as a-z."""
        if not len(self.starts):
            return np.empty(0, np.uint64)
        lengths = self.ends - self.starts
        begins = np.cumsum(lengths) - lengths
        place = np.arange(begins[-1] + lengths[-1]) - np.repeat(begins, lengths)
        values = (_LOWERED if lower else _BYTE_VALUES)[self.data[self.in_word[self.data]]]
        return mixed(np.add.reduceat(values * powers(lengths.max())[place], begins))

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """For each word that begins ``size`` words of one text: its number
        and the hash of the words."""
        count = max(0, len(hashes) - size + 1)
        total = np.zeros(count, np.uint64)
        for i, factor in enumerate(powers(size + 1)[1:]):
            total += hashes[i:i + count] * factor
        last = np.repeat(self.first[1:], self.counts)[:count]
        at = np.flatnonzero(np.arange(count) + size <= last)
        return at, mixed(total[at])

    def text_of(self, words: np.ndarray) -> np.ndarray:
        """The number of the text each word is in."""
        return np.searchsorted(self.first, words, "right") - 1


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of values between consecutive bounds."""
    total = np.append(0, np.cumsum(values, dtype=np.int64))
    return total[bounds[1:]] - total[bounds[:-1]]
