"""A robust-pruned proximity graph over unit vectors, built and searched in batches with numpy.

Every point is inserted by a greedy search from the graph's centre; the points
that the search visited are its candidate neighbours. Pruning goes through
them by distance and drops a candidate when a kept neighbour is clearly closer
to it than the new point is, so the edges that stay point in different
directions and searches need few steps.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEGREE = 32
BEAM = 48
#: How much closer a kept neighbour must be to a candidate to make its edge superfluous.
ALPHA = 1.2
_BATCH = 256


@dataclass
class Graph:
    """``edges``: neighbours of each point, filled up with -1. ``start``: where searches begin."""

    points: np.ndarray
    edges: np.ndarray
    start: int

    def search(self, queries: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Beam search for each query row.

        Returns the ids of the nearest points found and their squared
        distances, nearest first (-1 and infinity where fewer were reached),
        and all points whose edges were followed.
        """
        n = len(queries)
        ids = np.full((n, beam), -1)
        far = np.full((n, beam), np.inf, np.float32)
        done = np.ones((n, beam), bool)
        ids[:, 0], done[:, 0] = self.start, False
        far[:, 0] = 2 - 2 * queries @ self.points[self.start]
        rows, visited = np.arange(n), []
        while len(rows):
            nearest = np.argmin(np.where(done[rows], np.inf, far[rows]), axis=1)
            at = ids[rows, nearest]
            done[rows, nearest] = True
            step = np.full(n, -1)
            step[rows] = at
            visited.append(step)
            new = self.edges[at]
            known = (new < 0) | (new[:, :, None] == ids[rows][:, None, :]).any(axis=2)
            gap = 2 - 2 * np.einsum("rkd,rd->rk", self.points[new], queries[rows])
            gap = np.where(known, np.inf, gap).astype(np.float32)
            all_far = np.concatenate([far[rows], gap], axis=1)
            best = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
            far[rows] = np.take_along_axis(all_far, best, axis=1)
            ids[rows] = np.take_along_axis(np.concatenate([ids[rows], new], axis=1), best, axis=1)
            done[rows] = np.take_along_axis(np.concatenate([done[rows], known], axis=1), best, axis=1)
            rows = rows[~done[rows].all(axis=1)]
        return np.where(np.isinf(far), -1, ids), far, np.stack(visited, axis=1)


def _pruned(points: np.ndarray, at: np.ndarray, candidates: np.ndarray, degree: int, alpha: float) -> np.ndarray:
    """At most ``degree`` diverse neighbours for each point of ``at`` out of its row of candidates (-1: none)."""
    candidates = np.sort(np.where(candidates == at[:, None], -1, candidates), axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    near = points[candidates]
    gap = np.where(candidates < 0, np.inf, 2 - 2 * np.einsum("rkd,rd->rk", near, points[at]))
    between = 2 - 2 * near @ near.transpose(0, 2, 1)
    rows, out = np.arange(len(at)), np.full((len(at), degree), -1)
    for i in range(degree):
        best = np.argmin(gap, axis=1)
        open_ = np.isfinite(gap[rows, best])
        if not open_.any():
            break
        out[open_, i] = candidates[rows, best][open_]
        gap[alpha * alpha * between[rows, best] <= gap] = np.inf
        gap[rows, best] = np.inf
    return out


def build(points: np.ndarray, degree: int = DEGREE, beam: int = BEAM, alpha: float = ALPHA, seed: int = 42) -> Graph:
    """The graph over ``points``, which must be distinct unit vectors."""
    points = points.astype(np.float32)
    n = len(points)
    start = int(np.argmax(points @ points.mean(axis=0)))
    graph = Graph(points, np.full((n, degree), -1), start)
    order = np.random.default_rng(seed).permutation(n)
    order = np.concatenate([[start], order[order != start]])
    at = 1
    while at < n:
        batch = order[at : at + min(at, _BATCH)]
        at += len(batch)
        _, _, visited = graph.search(points[batch], beam)
        graph.edges[batch] = _pruned(points, batch, visited, degree, alpha)
        # the edges back: grouped by the point that they leave
        to, source = graph.edges[batch].ravel(), np.repeat(batch, degree)
        order_to = np.argsort(to, kind="stable")
        to, source = to[order_to], source[order_to]
        to, source = to[to >= 0], source[to >= 0]
        ends, first, count = np.unique(to, return_index=True, return_counts=True)
        back = np.full((len(ends), int(count.max(initial=0))), -1)
        back[np.repeat(np.arange(len(ends)), count), np.arange(len(to)) - np.repeat(first, count)] = source
        for i in range(0, len(ends), _BATCH):
            some = ends[i : i + _BATCH]
            wanted = np.concatenate([graph.edges[some], back[i : i + _BATCH]], axis=1)
            room = (wanted >= 0).sum(axis=1) <= degree
            graph.edges[some[room]] = -np.sort(-wanted[room], axis=1)[:, :degree]
            graph.edges[some[~room]] = _pruned(points, some[~room], wanted[~room], degree, alpha)
    return graph
