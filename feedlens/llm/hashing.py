"""Hashes of words and word sequences, computed for a whole text at once.

The bytes of a text get a running polynomial sum modulo 2^64 over random values
per byte; the hash of any piece of the text then is a difference of two sums,
shifted back to position 0. Equal pieces have equal hashes in every process.
"""

from __future__ import annotations

import numpy as np

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=np.uint64)

#: Bytes of words: all but ASCII white space; and letters, digits and non-ASCII only.
NOT_SPACE = np.array([b not in b" \t\n\x0b\x0c\r" for b in range(256)])
LETTERS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, size: int) -> np.ndarray:
    """``base`` to the powers 0 to ``size`` modulo 2^64; kept for the next texts."""
    known = _powers.get(base)
    if known is None or len(known) <= size:
        known = np.full(1 << max(12, size.bit_length()), base & (1 << 64) - 1, np.uint64)
        known[0] = 1
        known = _powers[base] = np.multiply.accumulate(known)
    return known


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads hashes over all 64 bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


class HashedText:
    """A text in lower case (A to Z) with the start and end of each of its words."""

    def __init__(self, text: str, word_bytes: np.ndarray = NOT_SPACE):
        data = np.frombuffer(text.encode("utf-8", "replace").translate(_LOWER), np.uint8)
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = word_bytes[data]
        edges = np.diff(inside)
        self.starts = np.flatnonzero(edges == 1)
        self.ends = np.flatnonzero(edges == -1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _powers_of(_BASE, len(data))[:len(data)],
                  out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each piece of the text."""
        back = _powers_of(pow(_BASE, -1, 1 << 64), len(self.sums))
        return mixed((self.sums[ends] - self.sums[starts]) * back[starts])

    def words(self, longest: int | None = None) -> np.ndarray:
        """Hash of each word, or of its first ``longest`` bytes."""
        ends = self.ends if longest is None else np.minimum(self.ends, self.starts + longest)
        return self.hashes(self.starts, ends)


def shingles(text: str, width: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words of a text.

    A shorter text has one run, all its words; a text without words has none.
    """
    words = HashedText(text).words()
    width = min(width, len(words))
    if not width:
        return np.zeros(0, np.uint64)
    powers = _powers_of(_BASE, width)
    runs = sum(words[i:len(words) - width + 1 + i] * powers[i] for i in range(width))
    return np.unique(mixed(runs + np.uint64(width)))
