import itertools
import random

import numpy as np
import pytest
import xxhash

from meterflow.llm import simhash
from meterflow.llm.bk_forest import Forest
from meterflow.llm.graph import components
from tests.llm.rows import DOCUMENTS, ODD_TEXTS, PROSE, documents


def plain_simhash(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").translate({c: 32 for c in range(9, 14)}).split(" ") if w]
    if not words:
        return 0
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, bits):
    """prints: {node: fingerprint}; compares all pairs."""
    label = {n: n for n in prints}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= bits and label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


@pytest.mark.parametrize("text", ODD_TEXTS[:10] + ["a b\x0bc\x1cd e", PROSE[:60]])
def test_fingerprint(text):
    assert simhash.simhash(text) == plain_simhash(text)


def test_long_texts_are_taken_in_blocks(monkeypatch):
    words = " ".join(random.Random(1).choices("red blue green tall small".split(), k=300))
    whole = simhash.simhash(words)
    monkeypatch.setattr(simhash, "_BLOCK_WORDS", 7)
    assert simhash.simhash(words) == whole == plain_simhash(words)


def near_prints(n, seed=5):
    """Clusters of fingerprints a few bits apart, as chains, among unrelated ones."""
    rng = random.Random(seed)
    prints = []
    while len(prints) < n:
        p = rng.getrandbits(64)
        for _ in range(rng.choice([1, 1, 3, 12])):
            prints.append(p)
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                p ^= 1 << bit
    return sorted(set(prints[:n]))


def test_bk_trees_find_all_pairs():
    prints = np.array(near_prints(300), np.uint64)
    tree = np.sort(np.arange(len(prints)) % 4)
    found = set()
    for q, n in Forest(tree, prints).near(tree, prints, 3):
        found |= set(zip(q.tolist(), n.tolist(), strict=True))
    want = {(a, b) for a in range(len(prints)) for b in range(len(prints)) if tree[a] == tree[b] and (int(prints[a]) ^ int(prints[b])).bit_count() <= 3}
    assert found == want


@pytest.mark.parametrize("max_tree", [8192, 5])
def test_links_connect_what_is_near(spark, max_tree):
    prints = dict(enumerate(near_prints(250)))
    rows = [(n, p - (1 << 64) if p >> 63 else p) for n, p in prints.items()]
    links = simhash.near_links(spark.createDataFrame(rows, "node long, print long"), 3, max_tree)
    got = {r.node: r.component for r in components(links).collect()}
    want = plain_components(prints, 3)
    assert {n: got.get(n, n) for n in prints} == want
    assert len(set(want.values())) < len(want)


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, 700), (700, 600), (9, 9)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(201)} | {500: 500, 600: 500, 700: 500}


def test_groups_of_odd_documents(spark):
    texts = [*ODD_TEXTS, PROSE + " Yes."]
    rows = simhash.near_duplicate_groups(documents(spark, texts)).collect()
    prints = {i: plain_simhash(t) if len(t or "") < 20_000 else simhash.simhash(t) for i, t in enumerate(texts)}
    assert {r.doc_id: int(r.fingerprint, 16) for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == plain_components(prints, 3)
    assert len(rows) == len(texts)
    kept = simhash.drop_near_duplicates(documents(spark, texts))
    assert kept.columns == documents(spark, texts).columns
    assert {r.doc_id for r in kept.collect()} == set(plain_components(prints, 3).values())


def test_one_row_of_each_group_is_kept(spark):
    a, b, c, d = PROSE, "Tin kettles hang in rows above the stove of the old ferry kitchen.", "Nine lamps were lit.", "Rain fell on the empty market."
    rows = [(7, a), (9, a), (3, b), (7, b), (5, c), (5, c), (5, d), (None, a), (None, "Only here, without a number."), (None, "Twice here."), (None, "Twice here."), (None, None)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    want = [(7, a), (3, b), (5, c), (5, d), (None, "Only here, without a number."), (None, "Twice here."), (None, None)]
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(want, key=repr)


def test_empty_table(spark):
    assert simhash.drop_near_duplicates(spark.createDataFrame([], DOCUMENTS)).count() == 0
    assert simhash.near_duplicate_groups(spark.createDataFrame([], DOCUMENTS)).count() == 0
