"""Sort suffixes of a byte array by comparing hashes."""

from __future__ import annotations

import numpy as np

from tablewright.llm.hashing import PrefixHashes
from tablewright.llm.packs import runs


class SuffixSorter:
    """Orders suffixes of ``data`` by their first ``width`` bytes (8 at least), all of which must exist."""

    def __init__(self, data: np.ndarray, width: int):
        self.data, self.width = data, width
        self.hashes = PrefixHashes(data)

    def eight_bytes(self, at: np.ndarray) -> np.ndarray:
        """The next eight bytes as one big-endian integer."""
        out = np.zeros(at.size, np.uint64)
        for i in range(8):
            out = (out << np.uint64(8)) | self.data[at + i]
        return out

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the longest common extension, ``width`` at most, by binary search over prefix hashes."""
        found, step = np.zeros(a.size, np.int64), 1 << (self.width.bit_length() - 1)
        while step:
            more = np.minimum(found + step, self.width)
            found = np.where(self.hashes.of(a, more) == self.hashes.of(b, more), more, found)
            step >>= 1
        return found

    def before(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        """Whether suffix ``a`` comes before ``b``."""
        n = self.common(a, b)
        equal, last = n == self.width, np.minimum(n, self.width - 1)
        return np.where(equal, or_equal, self.data[a + last] < self.data[b + last])

    def sort(self, starts: np.ndarray) -> np.ndarray:
        """Merge sort of all suffixes with equal first bytes, every group and run of a level at once."""
        head = self.eight_bytes(starts)
        by_head = np.argsort(head, kind="stable")
        order, at = starts[by_head], runs(head[by_head])
        sizes = np.diff(at)
        width, groups = 1, np.flatnonzero(sizes > 1)
        while groups.size:
            first, size = np.repeat(at[groups], sizes[groups]), np.repeat(sizes[groups], sizes[groups])
            place = np.arange(first.size) - np.repeat(np.cumsum(sizes[groups]) - sizes[groups], sizes[groups])
            run = place // width
            low = (run ^ 1) * width
            own, lo, hi = order[first + place], np.minimum(low, size), np.minimum(low + width, size)
            begin = lo.copy()
            while (open_ := np.flatnonzero(lo < hi)).size:
                mid = (lo[open_] + hi[open_]) // 2
                right = self.before(order[first[open_] + mid], own[open_], run[open_] % 2 == 1)
                lo[open_] = np.where(right, mid + 1, lo[open_])
                hi[open_] = np.where(right, hi[open_], mid)
            order[first + (run & ~1) * width + place - run * width + lo - begin] = own
            width *= 2
            groups = groups[sizes[groups] > width]
        return order

    def groups(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sorted suffixes, and where runs with equal first ``width`` bytes begin.

        Neighbours that hash alike are compared byte by byte; if two differ after all,
        the bytes themselves are sorted.
        """
        order = self.sort(starts)
        same = self.common(order[1:], order[:-1]) == self.width
        offsets = [*range(0, self.width - 8, 8), self.width - 8]
        pairs = np.flatnonzero(same)
        if any((self.eight_bytes(order[pairs] + i) != self.eight_bytes(order[pairs + 1] + i)).any() for i in offsets):
            columns = [self.eight_bytes(starts + i) for i in offsets]
            by_bytes = np.lexsort(columns[::-1])
            order = starts[by_bytes]
            same = np.logical_and.reduce([c[by_bytes][1:] == c[by_bytes][:-1] for c in columns])
        return order, np.concatenate([[0], np.flatnonzero(~same) + 1, [order.size]]) if order.size else np.zeros(1, np.int64)
