"""Search for close bit patterns in a hierarchy over their Gray order.

Sorted by Gray rank, codes that share leading bits stand together, so every
level of the hierarchy is a list of runs that share a masked pattern. A search
walks pairs of runs from the top, adds up the bits in which their patterns
differ, and drops both runs whole once the sum passes the limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BITS = 64
LEVEL_BITS = 16
# Pairs of runs held at once; bounds memory, not results.
PAIRS_AT_ONCE = 1 << 20


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _portions(sizes: np.ndarray) -> Iterator[slice]:
    """Slices whose sizes sum to about PAIRS_AT_ONCE (one item may exceed it)."""
    ends = np.cumsum(sizes)
    at = 0
    while at < len(sizes):
        before = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, before + PAIRS_AT_ONCE, side="right")))
        yield slice(at, end)
        at = end


def _children(first: np.ndarray, count: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each listed run, its child runs: (position in the list, child)."""
    sizes = count[runs]
    parent = np.repeat(np.arange(len(runs)), sizes)
    within = np.arange(len(parent)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return parent, first[runs][parent] + within


class GrayIndex:
    """The hierarchy over distinct ``codes`` within each of their ``groups``."""

    def __init__(self, codes: np.ndarray, groups: np.ndarray):
        self.order = np.lexsort((gray_rank(codes), groups))
        codes, groups = codes[self.order], groups[self.order]
        new = np.ones(len(codes), dtype=bool)
        new[1:] = groups[1:] != groups[:-1]
        starts = [np.flatnonzero(new)]
        self.patterns = [np.zeros(len(starts[0]), dtype=np.uint64)]
        for depth in range(LEVEL_BITS, BITS + 1, LEVEL_BITS):
            lead = codes >> np.uint64(BITS - depth)
            new[1:] |= lead[1:] != lead[:-1]
            starts.append(np.flatnonzero(new))
            self.patterns.append(lead[starts[-1]] & np.uint64((1 << LEVEL_BITS) - 1))
        self.first = [np.searchsorted(low, top) for top, low in zip(starts, starts[1:])]
        self.count = [
            np.diff(np.append(first, len(low))) for first, low in zip(self.first, starts[1:])
        ]

    def pairs(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions of the codes of one group at most ``radius`` bits apart."""
        top = np.arange(len(self.patterns[0]))
        yield from self._descend(0, top, top, np.zeros(len(top), dtype=np.int64), radius)

    def _descend(self, level, left, right, differing, radius):
        if level == len(self.first):
            apart = left != right
            yield self.order[left[apart]], self.order[right[apart]]
            return
        first, count, patterns = self.first[level], self.count[level], self.patterns[level + 1]
        for some in _portions(count[left]):
            row, child = _children(first, count, left[some])
            other, same = right[some][row], (left[some] == right[some])[row]
            so_far = differing[some][row]
            for part in _portions(count[other]):
                pair, partner = _children(first, count, other[part])
                node = child[part][pair]
                total = so_far[part][pair] + np.bitwise_count(patterns[node] ^ patterns[partner])
                keep = (total <= radius) & (~same[part][pair] | (node <= partner))
                if keep.any():
                    yield from self._descend(level + 1, node[keep], partner[keep], total[keep], radius)


def forest(codes: np.ndarray, groups: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what pairs within ``radius`` connect: (code, root code).

    There are fewer links than codes, however many pairs are close.
    """
    root = np.arange(len(codes))
    for left, right in GrayIndex(codes, groups).pairs(radius):
        while len(left):
            a, b = root[left], root[right]
            apart = a != b
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(up := root[root], root):
                root = up
    linked = np.flatnonzero(root != np.arange(len(codes)))
    return codes[linked], codes[root[linked]]
