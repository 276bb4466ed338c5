"""Each stage from documents to tokens does its work and keeps the rest."""

import collections
import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline as pipeline
from meterflow.llm.jobs import TOKENIZER_NAME

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = "When the second train leaves the station at noon how far apart are they by three"


def invented(rng, n):
    return " ".join(rng.choice("bdfgklmprst") + rng.choice(["ane", "ore", "ithe", "und", "ilo"]) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: good ones with copies, junk, a benchmark passage, and texts without words."""
    rng = random.Random(5)
    good = [invented(rng, 90) for _ in range(60)]
    texts = good + [good[0]] * 4 + [f"{good[1]} {PASSAGE}. {good[2]}"] + ["| buy | now | " * 40] * 3 + [None, "", " \n"]
    rows = [(i, t, "en", None if i % 7 == 0 else "web", len(t or "")) for i, t in enumerate(texts)]
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1 if i < 60 else 0) for i in range(0, 68, 2)], "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def by_id(frame):
    return {r.doc_id: r for r in frame.collect()}


def test_good_text_is_selected(spark, folder, docs):
    kept = pipeline.select_quality(spark, docs, folder)
    assert kept.columns == docs.columns
    assert by_id(kept) == {i: r for i, r in by_id(docs).items() if i < 65}


def test_one_of_each_group_of_copies_stays(spark, folder, docs):
    kept = pipeline.drop_near_duplicates(spark, docs, folder)
    assert kept.columns == docs.columns
    # texts without words are one group, led by the first
    assert by_id(kept) == {i: r for i, r in by_id(docs).items() if i < 60 or i in (64, 65, 68)}


def test_benchmark_passages_are_cut(spark, folder, docs):
    before, after = by_id(docs), by_id(pipeline.remove_benchmarks(spark, docs, folder))
    assert after[64].text == before[64].text.replace(f"{PASSAGE}. ", "") and after[64].n_chars == len(after[64].text)
    assert {i: r.text for i, r in after.items() if i != 64} == {i: r.text for i, r in before.items() if i != 64}


def test_sources_are_mixed(spark, folder, docs):
    mixed = pipeline.mix_sources(spark, docs, folder)
    assert mixed.columns == docs.columns
    before, drawn = by_id(docs), mixed.collect()
    assert all(before[r.doc_id] == r for r in drawn)
    assert max(collections.Counter(r.doc_id for r in drawn).values()) > 1


def test_tokens_are_written(spark, folder, docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME))
    stored = by_id(pipeline.write_tokens(spark, docs, folder))
    lengths = {r.doc_id: len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs.collect()}
    assert {i: r.n_tokens for i, r in stored.items()} == lengths


def test_every_stage_takes_an_empty_table(spark, folder, docs):
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_whole_run(spark, folder):
    ids = set(by_id(pipeline.run(spark, folder)))
    assert ids and ids <= {*range(60), 64}
