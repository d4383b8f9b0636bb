"""Polynomial hashes of bytes, words and word sequences in numpy, modulo 2**64."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tablewright.llm.packs import Pack, spans

#: Base of the polynomials; odd, so it has an inverse.
BASE = 0x9E3779B97F4A7C15 | 5
BASE_INVERSE = pow(BASE, -1, 2**64)
SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: Bytes that are hashed at once.
SLICE = 1 << 20
AS_IS = np.arange(256, dtype=np.uint8)
ASCII_LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random value for each byte.
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class PrefixHashes:
    """Hashes of all prefixes of ``data`` (bytes or 64-bit values); any range's hash follows from two of them."""

    def __init__(self, data: np.ndarray):
        values = BYTE_VALUES[data] if data.dtype == np.uint8 else data
        self.sums = np.zeros(data.size + 1, np.uint64)
        np.cumsum(values * powers(BASE, data.size), out=self.sums[1:])
        self.back = powers(BASE_INVERSE, data.size + 1)

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.back[start]


def word_parts(data: np.ndarray, table: np.ndarray = AS_IS, blank: np.ndarray = SPACE) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Start, length and hash of the words of ``data``, about a megabyte of text at a time.

    ``table`` replaces every byte first.  Words are runs of bytes that are not
    ``blank`` then; one longer than a part is hashed in steps.
    """
    at, none = 0, np.zeros(1, np.int64)
    while at < data.size:
        part = table[data[at : at + SLICE]]
        inside = ~blank[part]
        if inside[-1] and at + part.size < data.size:  # the last word may go on
            size = part.size - int(inside[::-1].argmin())
            if inside.all():
                end, value = at, np.zeros(1, np.uint64)
                while inside.all() and part.size:
                    value = value + PrefixHashes(part).of(none, part.size) * np.uint64(pow(BASE, end - at, 2**64))
                    end += part.size
                    part = table[data[end : end + SLICE]]
                    inside = ~blank[part]
                size = int(inside.argmin()) if part.size else 0
                value = value + PrefixHashes(part[:size]).of(none, size) * np.uint64(pow(BASE, end - at, 2**64))
                length = none + end + size - at
                yield none + at, length, mixed(value + length.astype(np.uint64))
                at = end + size
                continue
            part, inside = part[:size], inside[:size]
        edge = np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8))
        start = np.flatnonzero(edge == 1)
        length = np.flatnonzero(edge == -1) - start
        yield at + start, length, mixed(PrefixHashes(part).of(start, length) + length.astype(np.uint64))
        at += part.size


class Words:
    """The words of a pack: ``start`` and ``length`` in bytes, ``hash``, and ``first``, the index of each text's first word."""

    def __init__(self, pack: Pack, table: np.ndarray = AS_IS, blank: np.ndarray = SPACE):
        parts = list(word_parts(pack.data, table, blank)) or [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
        self.start, self.length, self.hash = (np.concatenate(c) for c in zip(*parts))
        self.first = np.searchsorted(self.start, np.concatenate([[0], pack.ends]))


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``width``-word windows, and the index of the text of each.

    A text with fewer words gives its whole sequence as one; one without words gives none.
    """
    counts = np.diff(words.first)
    windows = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    at = spans(words.first[:-1], windows)
    text = np.repeat(np.arange(counts.size), windows)
    left = np.minimum(np.repeat(counts, windows), width)
    value = left.astype(np.uint64)
    padded = np.concatenate([words.hash, np.zeros(width, np.uint64)])
    for i in range(width):
        value = mixed(value * np.uint64(BASE) + np.where(i < left, padded[at + i], np.uint64(0)))
    return value, text
