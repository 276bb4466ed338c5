"""Draws of the mixing operator, against plain Poisson probabilities and for rows without an id."""

import math

from meterflow.llm import mixing

ROWS = "doc_id long, source string, text string"


def test_rows_without_an_id_are_drawn_one_by_one(spark):
    docs = spark.createDataFrame([(None, "a", f"text {i}") for i in range(4000)], ROWS)
    for seed in (1, 2):
        counts = mixing.mix_sources(docs, seed=seed).groupBy("text").count().collect()
        assert abs(sum(r["count"] for r in counts) - 4000) < 300
        assert abs(len(counts) - 4000 * (1 - math.exp(-1))) < 200


def test_draws_follow_the_poisson_distribution(spark):
    docs = spark.createDataFrame([(i, "a" if i % 4 else "b", "t") for i in range(12_000)], ROWS)
    mixed = mixing.mix_sources(docs, weights={"a": 1.0, "b": 1.0})
    for source, n, rate in (("a", 9000, 6000 / 9000), ("b", 3000, 2.0)):
        times = mixed.where(f"source = '{source}'").groupBy("doc_id").count().groupBy("count").count().toDF("k", "n").collect()
        seen = {r.k: r.n for r in times}
        seen[0] = n - sum(seen.values())
        for k in range(5):
            expected = n * math.exp(-rate) * rate**k / math.factorial(k)
            assert abs(seen.get(k, 0) - expected) < 5 * math.sqrt(expected) + 5
