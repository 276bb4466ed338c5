"""Importance weights and placements against plain computations."""

import collections
import math
import random
import re
import zlib

import numpy as np
import pytest

from meterflow.llm import importance, sharding
from tests.llm.rows import ODD_TEXTS, PROSE, documents

TOKEN = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^\s0-9A-Za-z\x80-\xff]+")


def plain_buckets(text):
    tokens = [zlib.crc32(t) for t in TOKEN.findall((text or "").encode())]
    ids = [0x5EED if i and t == tokens[i - 1] else t for i, t in enumerate(tokens)]
    spread = 0xD6E8FEB86659FD93
    pairs = [((a * 0x9E3779B97F4A7C15 + b) * spread % 2**64) >> 48 for a, b in zip(ids, ids[1:], strict=False)]
    return [(i * spread % 2**64) >> 48 for i in ids] + pairs


@pytest.mark.parametrize("block", [1, 9, 50, 1 << 20])
def test_ngrams_do_not_depend_on_blocks(monkeypatch, block):
    monkeypatch.setattr(importance, "_BLOCK", block)
    for text in [PROSE, "a a a b b, , c", "no no", "one", " ", "", "x  -- y " * 20]:
        found = [b for blocks in importance.ngram_buckets(text) for b in blocks.tolist()]
        assert sorted(found) == sorted(plain_buckets(text))


def test_weights_equal_a_plain_computation(spark):
    texts = [*ODD_TEXTS, *(f"{PROSE[i:]} {PROSE[:i]}" for i in range(0, 60, 7)), *("buy | now | " * n for n in range(1, 9))]
    good = set(range(len(ODD_TEXTS), len(texts), 2))
    raw, target = collections.Counter(), collections.Counter()
    for i, text in enumerate(texts):
        raw.update(plain_buckets(text))
        target.update(plain_buckets(text) if i in good else [])
    share = target.total() / raw.total()
    want = {}
    for i, text in enumerate(texts):
        if found := plain_buckets(text):
            ratios = [math.log((target[b] + importance.PRIOR) / (raw[b] * share + importance.PRIOR)) for b in found]
            want[i] = importance.PASSAGE * sum(ratios) / len(found)
    docs, labels = documents(spark, texts), spark.createDataFrame([(i,) for i in good], "doc_id long")
    got = importance.draw(docs, labels, keep=len(texts)).collect()
    assert {r.doc_id: r.log_weight for r in got} == pytest.approx(want)
    whole = importance.resample(docs, labels, keep=9)
    assert {r.doc_id for r in whole.collect()} == {r.doc_id for r in importance.draw(docs, labels, keep=9).collect()}


def test_documents_are_drawn_in_proportion_to_their_weights(spark):
    weights = {0: 1.0, 1: 2.0, 2: 5.0}
    rows = spark.createDataFrame([(k, math.log(w)) for k, w in weights.items()], "doc_id long, log_weight double")
    trials = spark.range(20_000).withColumnRenamed("id", "trial").crossJoin(rows)
    keyed = trials.withColumn("key", trials.log_weight + importance.gumbel(3, "trial", "doc_id"))
    won = keyed.groupBy("trial").agg({"key": "max"}).withColumnRenamed("max(key)", "key").join(keyed, ["trial", "key"])
    share = {r.doc_id: r["count"] / 20_000 for r in won.groupBy("doc_id").count().collect()}
    assert share == pytest.approx({k: w / 8 for k, w in weights.items()}, abs=0.015)


def test_equal_weights_at_the_cut_are_told_apart(spark):
    docs = documents(spark, [PROSE] * 30)
    none = spark.createDataFrame([], "doc_id long")
    assert importance.draw(docs, none, keep=11).count() == 11
    assert importance.draw(docs.unionByName(docs), none, keep=12).count() == 12  # repeated rows share a key


def plain_longest_first(sizes, shards):
    load, units, placed = [0] * shards, [0] * shards, {}
    for unit in sorted(sizes, key=lambda u: (-sizes[u], u)):
        shard = min(range(shards), key=lambda s: (load[s], units[s], s))
        placed[unit] = shard
        load[shard] += sizes[unit]
        units[shard] += 1
    return placed


def test_longest_first_equals_a_plain_search():
    rng = random.Random(8)
    for _ in range(50):
        sizes = {i: rng.choice([0, 1, 2, 3, 50]) for i in range(rng.randint(0, 60))}
        assert sharding.longest_first(sizes, 4) == plain_longest_first(sizes, 4)


def test_rows_without_size_are_spread(spark):
    rows = spark.range(3000).selectExpr("id as doc_id", "0L as size", "id as group")
    counts = [r["count"] for r in sharding.deal_to_shards(rows, 3, units_per_shard=50).groupBy("shard").count().collect()]
    assert len(counts) == 3 and sum(counts) == 3000 and np.ptp(counts) < 300
    assert sharding.deal_to_shards(rows.limit(0), 3).count() == 0
