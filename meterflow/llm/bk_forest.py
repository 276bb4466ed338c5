"""BK-trees over 64-bit fingerprints, many at once, built and searched with numpy.

In a BK-tree each child hangs on an edge labelled with its integer Hamming
distance to the parent. A fingerprint within ``radius`` of the query can only
lie under edges whose label is within ``radius`` of the query's own distance
to the parent, so a search follows no others.
"""

from __future__ import annotations

import numpy as np

#: Pairs of query and tree node that are in work at once.
_FRONTIER = 1 << 18


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int64)


class Forest:
    """One BK-tree for each value of ``tree`` (sorted) over ``prints``; the first of each is the root."""

    def __init__(self, tree: np.ndarray, prints: np.ndarray):
        self.prints = prints
        self.trees, self.roots = np.unique(tree, return_index=True)
        at = self.roots[np.searchsorted(self.trees, tree)]
        left = np.setdiff1d(np.arange(len(prints)), self.roots, assume_unique=True)
        edges, children = [], []
        while len(left):
            edge = at[left] * 65 + distance(prints[left], prints[at[left]])
            new, first, group = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(new)
            children.append(left[first])
            at[left] = left[first][group]
            left = np.delete(left, first)
        self.edges = np.concatenate([np.empty(0, np.int64), *edges])
        order = np.argsort(self.edges)
        self.edges = self.edges[order]
        self.children = np.concatenate([np.empty(0, np.int64), *children])[order]

    def near(self, tree: np.ndarray, prints: np.ndarray, radius: int):
        """Yield (query, node) index arrays of all pairs at most ``radius`` bits apart in the query's own tree."""
        if not len(self.trees):
            return
        spot = np.minimum(np.searchsorted(self.trees, tree), len(self.trees) - 1)
        start = np.flatnonzero(self.trees[spot] == tree)
        work = [(start, self.roots[spot[start]])]
        while work:
            query, node = work.pop()
            if len(query) > _FRONTIER // 8:
                half = len(query) // 2
                work += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            d = distance(prints[query], self.prints[node])
            hit = d <= radius
            if hit.any():
                yield query[hit], node[hit]
            # edges of a node are neighbours in the sorted array: take the run within the radius
            low = np.searchsorted(self.edges, node * 65 + np.maximum(d - radius, 0))
            high = np.searchsorted(self.edges, node * 65 + np.minimum(d + radius, 64), side="right")
            n = high - low
            if n.any():
                again = np.repeat(np.arange(len(n)), n)
                edge = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
                work.append((query[again], self.children[edge]))


def spanning_labels(n: int, pairs) -> np.ndarray:
    """For nodes 0 to n - 1 and arrays of linked pairs, the smallest node that each is connected to."""
    label = np.arange(n)

    def roots(x: np.ndarray) -> np.ndarray:
        while True:
            up = label[x]
            if np.array_equal(up, x):
                return x
            x = up

    for a, b in pairs:
        while True:
            ra, rb = roots(a), roots(b)
            apart = ra != rb
            if not apart.any():
                break
            a, b = a[apart], b[apart]
            np.minimum.at(label, np.maximum(ra[apart], rb[apart]), np.minimum(ra[apart], rb[apart]))
    return roots(np.arange(n))
