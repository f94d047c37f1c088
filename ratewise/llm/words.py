"""Hashes of a text's words and of its word windows, as numpy arrays.

Words are what stands between the white-space characters space, tab, line
feed, vertical tab, form feed and carriage return.  Windows ignore the case
of A-Z.
"""

from __future__ import annotations

import numpy as np

PLACES = 64
# A random number for each byte value at each place of a word; a word's hash is the sum over its bytes.
BYTE_AT_PLACE = np.random.default_rng(20240229).integers(1, 1 << 63, (PLACES, 256), dtype=np.uint64)
STEP = np.uint64(0x9E3779B97F4A7C15)
GAPS = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def word_hashes(data: bytes) -> np.ndarray:
    """One 64-bit hash per word of a UTF-8 text, in order."""
    codes = np.frombuffer(data, np.uint8)
    gaps = np.flatnonzero(GAPS[codes])
    starts, ends = np.concatenate([[0], gaps + 1]), np.concatenate([gaps, [len(codes)]])
    real = ends > starts
    if not real.any():
        return np.empty(0, np.uint64)
    place = np.arange(len(codes)) - np.repeat(starts, ends - starts + 1)[:len(codes)]
    values = BYTE_AT_PLACE[place % PLACES, codes]
    if (ends - starts).max() > PLACES:
        values *= (2 * (place // PLACES) + 1).astype(np.uint64)
    values[gaps] = 0
    return np.add.reduceat(values, starts[real])


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the ``size``-word windows; a shorter text is one window, an empty one none."""
    words = word_hashes((text or "").encode().lower())
    if not len(words):
        return words
    size, n = min(size, len(words)), len(words)
    mixed = np.zeros(n - size + 1, np.uint64)
    for k in range(size):
        mixed = (mixed ^ mixed >> np.uint64(29)) * STEP + words[k:n - size + 1 + k]
    mixed += np.uint64(size)
    return np.unique((mixed ^ mixed >> np.uint64(32)) * STEP)
