import io
import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterflow.llm import word_tokens
from meterflow.llm.perfect_hash import PerfectHash
from meterflow.llm.token_store import seek_documents, write_token_store
from tests.llm.rows import DOCUMENTS, ODD_TEXTS, documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
END = 2


def plain_ids(text):
    return Tokenizer.from_file(FILE).encode(text or "", add_special_tokens=False).ids


def test_perfect_hash_gives_each_key_its_own_slot():
    keys = np.unique(np.random.default_rng(1).integers(-(2**62), 2**62, 5000))
    assert sorted(PerfectHash.build(keys).slots(keys)) == list(range(len(keys)))
    assert PerfectHash.build(keys[:0]).slots(keys[:3]).tolist() == [-1] * 3


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from("abzE .,'\n\té́ßİΣ<|>3!\x1c\x85\xa0"), st.characters(exclude_categories=["Cs"])), max_size=40))
def test_word_memory_equals_the_tokenizer(text):
    memory = word_tokens.word_ids(FILE)
    want = memory.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(memory.encode(text), "<u2").tolist() == want


def test_word_memory_stays_bounded(monkeypatch):
    monkeypatch.setattr(word_tokens, "REMEMBERED_WORDS", 10)
    memory = word_tokens.WordIds(Tokenizer.from_file(FILE))
    text = " ".join(random.Random(3).choices(["stone", "Stone.", "river", "on", "3rd"] + [f"w{i}" for i in range(40)], k=500))
    assert np.frombuffer(memory.encode(text), "<u2").tolist() == plain_ids(text)
    assert len(memory) <= 11 and len(memory.older) <= 11


def test_store_round_trip(spark):
    texts = [*ODD_TEXTS, "<|endoftext|> and # more"]
    docs = documents(spark, texts).repartition(5)
    rows = write_token_store(docs, FILE, END).lookup(docs.select("doc_id")).collect()
    start = 0
    assert len(rows) == len(texts)
    for row, text in zip(sorted(rows), texts, strict=True):
        ids = plain_ids(text) + [END]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_repeated_and_missing_keys(spark):
    docs = spark.createDataFrame([(1, "one"), (1, "one"), (1, "other text"), (None, "no key"), (9, None)], "doc_id long, text string")
    store = write_token_store(docs, FILE, END)
    rows = store.lookup(spark.createDataFrame([(1,), (9,), (9,), (5,), (None,)], "doc_id long")).collect()
    assert sorted(r.doc_id for r in rows) == [1, 1, 1, 9]
    assert min(r.start for r in rows) == len(plain_ids("no key")) + 1


@pytest.mark.parametrize("keys", [0, 1])
def test_empty_store(spark, keys):
    empty = spark.createDataFrame([], DOCUMENTS)
    asked = spark.range(keys).withColumnRenamed("id", "doc_id")
    assert write_token_store(empty, FILE, END).lookup(asked).count() == 0


class Counted(io.BytesIO):
    """Counts the bytes that are read from it."""

    count = 0

    def read(self, size=-1):
        data = super().read(size)
        self.count += len(data)
        return data


@pytest.mark.parametrize("n_docs", [10, 10_000])
def test_a_lookup_reads_its_own_documents_only(n_docs):
    docs = [np.arange(i % 7 + 1, dtype="<u2") for i in range(n_docs)]
    starts = np.cumsum([0, *map(len, docs)])
    offsets, ids = Counted(starts.astype("<i8").tobytes()), Counted(np.concatenate(docs).tobytes())
    found = list(seek_documents(offsets, ids, 2, n_docs - 3, 2))
    assert found == [(starts[i], len(docs[i]), zlib.crc32(docs[i].astype("<u4").tobytes())) for i in (n_docs - 3, n_docs - 2)]
    assert offsets.count == 24 and ids.count == 2 * (len(docs[-3]) + len(docs[-2]))


def test_few_keys_of_a_large_shard(spark):
    docs = spark.createDataFrame([(i // 2, f"text {i} of the shard") for i in range(600)], "doc_id long, text string").coalesce(1)
    store = write_token_store(docs, FILE, END)
    every = {tuple(r) for r in store.lookup(docs.select("doc_id")).collect()}
    few = [tuple(r) for r in store.lookup(spark.createDataFrame([(7,), (250,)], "doc_id long")).collect()]
    assert len(every) == 600 and set(few) <= every and sorted(r[0] for r in few) == [7, 7, 250, 250]
