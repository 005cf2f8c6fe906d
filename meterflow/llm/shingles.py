"""Hashed word shingles of whole texts, computed on Arrow batches without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text hashed at a time; a longer text is hashed on its own.
SLICE_BYTES = 1_000_000

_RANDOM = np.random.default_rng(7)
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def _letters() -> np.ndarray:
    """A random number per byte; A-Z share those of a-z."""
    table = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
    table[65:91] = table[97:123]
    return table


LETTERS = _letters()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def text_slices(column: pa.StringArray, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, UTF-8 bytes and offsets of successive runs of rows of about ``size`` bytes. NULLs are empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of several texts in order, A-Z lower-cased, and where each text's words begin.

    ``between`` says for each byte value whether it separates words.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~between[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[offsets[:-1]] = inside[offsets[:-1]]
    starts = np.flatnonzero(first)
    last = np.zeros(len(data) + 1, bool)
    last[1:] = inside[:-1] & (~inside[1:] | first[1:])
    ends = np.flatnonzero(last)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(LETTERS[data] * powers(BASE, len(data)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * powers(INVERSE, len(data) + 1)[starts]
    return mix(hashes), np.searchsorted(starts, offsets)


def shingle_sets(column: pa.StringArray, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``words`` words.

    A text with fewer words has one shingle, its whole sequence; one without
    words has none.
    """
    for _, data, offsets in text_slices(column):
        hashes, begins = word_hashes(data, offsets)
        runs = np.full(max(len(hashes) - words + 1, 0), words, np.uint64)
        for k in range(words):
            runs = mix(runs * np.uint64(BASE) + hashes[k : k + len(runs)])
        for a, b in zip(begins[:-1].tolist(), begins[1:].tolist()):
            if b - a >= words:
                yield np.unique(runs[a : b - words + 1])
            elif b > a:
                h = np.full(1, b - a, np.uint64)
                for k in range(a, b):
                    h = mix(h * np.uint64(BASE) + hashes[k : k + 1])
                yield h
            else:
                yield np.zeros(0, np.uint64)
