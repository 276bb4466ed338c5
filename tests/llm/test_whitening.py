import math

import numpy as np
import pytest

from meterflow.llm import whitening

ROWS = "vec_id long, embedding array<float>, whitened string, x int, copies int"


def _vectors(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], "w", 1, 2) for i, v in enumerate(vectors)], ROWS)


def _random(n, width=5, seed=3):
    mixed = np.random.default_rng(seed).normal(size=(n, width)) @ np.diag([3.0, 2.0, 1.0, 0.5, 0.25][:width])
    return [list(map(float, v)) for v in mixed]


@pytest.mark.parametrize("count_copies", [True, False])
def test_equals_whitening_of_the_whole_list(spark, count_copies):
    vectors = _random(60) + [[1.0, 2.0, 3.0, 4.0, 5.0]] * 40
    odd = [None, [], [math.nan] * 5, [math.inf, 0, 0, 0, 0], [None, 0, 0, 0, 0], [1.0, 2.0]]
    found = whitening.whiten(_vectors(spark, vectors + odd), components=3, count_copies=count_copies)
    got = {r.vec_id: r for r in found.rows.collect()}
    assert sorted(got) == list(range(100)) and got[0].x == 1 and got[0].copies == 2

    x = np.floor(np.float32(vectors).astype(float) * 64).astype(np.int64) + 1_000_000
    fit = x if count_copies else np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    want = (x - sums / n) @ directions[:, :3] / np.sqrt(values[:3])
    white = np.array([got[i].whitened for i in range(100)])
    assert np.allclose(white * np.sign((white * want).sum(axis=0)), want, atol=1e-6)
    assert found.n == n and np.allclose(found.explained, values[:3] / values.sum()) and found.identity_error < 1e-9
    assert [int(got[i].deviation) for i in range(100)] == [sum(int(v) ** 2 for v in row) for row in n * x - sums]


def test_tables_without_variance(spark):
    for vectors in ([], [None], [[1.0, 2.0]] * 3):
        found = whitening.whiten(_vectors(spark, vectors))
        assert found.rows.count() == 0 and found.explained == []
        assert "whitened" in found.rows.columns
    flat = whitening.whiten(_vectors(spark, [[float(i), 7.0] for i in range(9)]))
    assert {len(r.whitened) for r in flat.rows.collect()} == {1}
