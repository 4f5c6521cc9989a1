"""Vectorised hashing of words and word shingles over UTF-8 bytes.

All functions are pure and use fixed constants, so every executor gives equal
text the same 64-bit value.
"""

from __future__ import annotations

import numpy as np

_TABLE = np.random.Generator(np.random.PCG64(20240607)).integers(1, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_MASK = 2**64 - 1
_POWERS = np.empty(0, np.uint64)
# The ASCII bytes that separate words: space and the controls tab to carriage return.
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scrambler (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    global _POWERS
    if len(_POWERS) < n:
        size = max(n, 1024)
        factors = np.full(size, _BASE, np.uint64)
        factors[0] = 1
        _POWERS = np.multiply.accumulate(factors)
    return _POWERS


def segment_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each byte segment [start, end); segments are in order, apart and not empty."""
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    total = np.cumsum(lengths)
    within = np.arange(total[-1]) - np.repeat(total - lengths, lengths)
    values = _TABLE[data[within + np.repeat(starts, lengths)]] * _powers(int(lengths.max()))[within]
    return mix(np.add.reduceat(values, total - lengths) + lengths.astype(np.uint64))


def word_hashes(text: bytes) -> np.ndarray:
    """Hashes of the words of ``text``: maximal runs without ASCII white space, A-Z lower-cased."""
    data = np.frombuffer(text.lower(), np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_IS_SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    return segment_hashes(data, edges[::2], edges[1::2])


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words.

    A text with fewer words gives its whole word sequence as the only shingle; a text
    without words (or none at all) gives an empty set.
    """
    words = word_hashes(text) if text else np.empty(0, np.uint64)
    if not len(words):
        return words
    width = min(width, len(words))
    count = len(words) - width + 1
    out = np.full(count, width, np.uint64)
    for i in range(width):
        out = out * np.uint64(_BASE) + words[i:i + count]
    return np.unique(mix(out))
