import time

import numpy as np

from meterflow.operators import explain


def _tree(rng, depth=6, features=11):
    """A full tree with random splits, made up for the test."""
    nodes, todo = {}, [(0, 0, 1e5)]
    while todo:
        node, level, cover = todo.pop()
        if level == depth:
            nodes[node] = (rng.random(), cover, -1, -1, -1, None)
            continue
        nodes[node] = (0.0, cover, 2 * node + 1, 2 * node + 2, int(rng.integers(features)), rng.random())
        part = cover * rng.uniform(0.2, 0.8)
        todo += [(2 * node + 1, level + 1, part), (2 * node + 2, level + 1, cover - part)]
    return nodes


def _by_rows(tables, x):
    """The same sums, looked up and added a row of contributions at a time."""
    phi = np.zeros_like(x)
    for tree in tables:
        left = {n: x[:, f] <= t for n, (f, t) in tree["thresholds"].items()}
        for features, edges, table in tree["leaves"]:
            index = np.zeros(len(x), dtype=np.int64)
            for k, feature in enumerate(features.tolist()):
                follows = [left[n] if goes_left else ~left[n] for n, f, goes_left in edges if f == feature]
                index |= np.logical_and.reduce(follows).astype(np.int64) << k
            phi[:, features] += table[index]
    return phi


def _seconds(fn, *args):
    times = []
    for _ in range(5):
        start = time.process_time()
        fn(*args)
        times.append(time.process_time() - start)
    return min(times)


def test_contributions_are_added_by_columns():
    rng = np.random.default_rng(5)
    tables = explain.build_tables([1.0] * 5, {i: _tree(rng) for i in range(5)})
    x, contributions = rng.random((10_000, 11)), explain.make_contributions()
    assert np.array_equal(contributions(tables, x), _by_rows(tables, x))
    assert _seconds(contributions, tables, x) < 0.6 * _seconds(_by_rows, tables, x)
