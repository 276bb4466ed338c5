import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.llm import neighbours, vamana


def plain_nearest(rows, query, k):
    vectors = {i: np.array(v, float) for i, v in rows}
    q = vectors[query]
    scores = {i: float(v @ q / (np.linalg.norm(v) * np.linalg.norm(q))) for i, v in vectors.items() if i != query}
    return sorted(scores, key=lambda i: (-round(scores[i], 12), i))[:k], scores


def test_graph_recall():
    points = np.random.default_rng(1).normal(size=(3000, 24))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    found = vamana.build(points).search(points[::30].astype(np.float32), 64)[0][:, :10]
    true = np.argsort(-points[::30] @ points.T, axis=1)[:, :10]
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(found, true, strict=True)]) > 0.95


@pytest.mark.parametrize("shard_vectors", [8192, 60])
def test_nearest_equals_brute_force(spark, monkeypatch, shard_vectors):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", shard_vectors)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 7)
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.normal(size=8).astype(np.float32)]) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(20)]  # many copies of one vector
    bad = [(900, None), (910, []), (920, [0.0] * 8), (930, [None] + [1.0] * 7), (940, [float("nan")] * 8), (950, [float("inf")] + [1.0] * 7), (None, [1.0] * 8), (960, [1.0])]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows + bad], "vec_id long, embedding array<float>, shard int")
    got = neighbours.nearest(table, F.col("vec_id") % 10 == 0, 5).collect()
    by_query = {}
    for r in sorted(got):
        by_query.setdefault(r.query_id, []).append(r)
    assert set(by_query) == {i for i, _ in rows if i % 10 == 0}
    hits = []
    for query, found in by_query.items():
        want, scores = plain_nearest(rows, query, 5)
        assert [r["rank"] for r in found] == [1, 2, 3, 4, 5]
        assert all(abs(r.score - scores[r.vec_id]) < 1e-12 for r in found)
        hits.append(len(set(want) & {r.vec_id for r in found}) / 5)
    assert np.mean(hits) > 0.97


def test_few_or_no_vectors(spark):
    kind = "vec_id long, embedding array<float>"
    assert neighbours.nearest(spark.createDataFrame([], kind), F.lit(True)).count() == 0
    assert neighbours.nearest(spark.createDataFrame([(1, [1.0, 2.0])], kind), F.lit(True)).count() == 0
    got = neighbours.nearest(spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 1.0])], kind), F.lit(True)).collect()
    assert sorted((r.query_id, r.vec_id) for r in got) == [(1, 2), (2, 1)]
