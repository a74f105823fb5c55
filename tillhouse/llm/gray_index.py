"""Hamming-distance search over 64-bit fingerprints with a Gray-order hierarchical index.

Fingerprints sorted by Gray rank stand next to others that differ in few bits.  Each
node of the index covers a run of them and holds the bits that all of them share; the
bits a parent holds are left out of its children.  A search adds up the differing bits
on its way down and drops a whole run as soon as the sum passes the limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

FANOUT = 8
ALL_BITS = np.uint64(0xFFFFFFFFFFFFFFFF)
# Query-node pairs held at once during a search.
FRONTIER = 1 << 20


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Index over fingerprints that are sorted by ``(bucket, Gray rank)``.

    ``starts`` holds the first row of each bucket; searches stay inside a row's bucket.
    """

    def __init__(self, codes: np.ndarray, starts: np.ndarray) -> None:
        self.codes = codes
        self.bounds = np.append(starts, len(codes))
        # Each level: shared bits, the mask of bits new at this level, first child.
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        low, high, bounds = codes, codes, self.bounds
        masks = []
        while True:
            sizes = np.diff(bounds)
            nodes = -(-sizes // FANOUT)
            tops = np.append(0, np.cumsum(nodes))
            within = np.arange(tops[-1]) - np.repeat(tops[:-1], nodes)
            first = np.repeat(bounds[:-1], nodes) + within * FANOUT
            low, high = np.bitwise_and.reduceat(low, first), np.bitwise_or.reduceat(high, first)
            masks.append(low | ~high)
            self.levels.append((low, masks[-1], np.append(first, bounds[-1])))
            bounds = tops
            if nodes.max() <= FANOUT:
                break
        for i in range(len(self.levels) - 1):  # a child leaves out what its parent holds
            parent = np.repeat(masks[i + 1], np.diff(self.levels[i + 1][2]))
            bits, mask, first = self.levels[i]
            self.levels[i] = (bits, mask & ~parent, first)
        self.covered = np.repeat(masks[0], np.diff(self.levels[0][2]))
        self.tops = bounds

    def links(self, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of rows ``a < b`` of one bucket that differ in at most ``most`` bits, in pieces."""
        bucket = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        width = np.diff(self.tops)[bucket]
        piece = np.cumsum(width) // (FRONTIER // FANOUT**2)
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(self.codes)]
        for start, end in zip(cuts, cuts[1:]):
            rows = np.arange(start, end)
            query, node = _expand(rows, self.tops[bucket[start:end]], width[start:end])
            apart = np.zeros(len(query), np.uint8)
            for bits, mask, first in reversed(self.levels):
                apart = apart + np.bitwise_count((bits[node] ^ self.codes[query]) & mask[node])
                near = apart <= most
                query, node, apart = query[near], node[near], apart[near]
                width_here = first[node + 1] - first[node]
                apart = np.repeat(apart, width_here)
                query, node = _expand(query, first[node], width_here)
            later = node > query
            query, node, apart = query[later], node[later], apart[later]
            apart = apart + np.bitwise_count((self.codes[node] ^ self.codes[query]) & ~self.covered[node])
            near = apart <= most
            yield query[near], node[near]


def _expand(query: np.ndarray, first: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each query repeated ``width`` times beside the nodes ``first, first + 1, ...``."""
    ends = np.cumsum(width)
    step = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - width, width)
    return np.repeat(query, width), np.repeat(first, width) + step


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the classes of linked rows in place; a class is named by its smallest row."""
    while True:
        roots_a, roots_b = labels[a], labels[b]
        apart = roots_a != roots_b
        if not apart.any():
            return
        a, b, roots_a, roots_b = a[apart], b[apart], roots_a[apart], roots_b[apart]
        least = np.minimum(roots_a, roots_b)
        np.minimum.at(labels, roots_a, least)
        np.minimum.at(labels, roots_b, least)
        while True:
            up = labels[labels]
            if (up == labels).all():
                break
            labels[:] = up
