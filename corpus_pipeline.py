"""From raw documents to training tokens: select, deduplicate, decontaminate, mix, tokenise.

Each stage takes ``(spark, docs, sf_dir)``: the documents that the stage before
kept and the folder with the tables ``labels`` and ``benchmark``. All but the
last return the columns of ``documents``. An empty table gives an empty one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import importance, mixing, simhash
from meterflow.llm.decontaminate import decontaminate
from meterflow.llm.jobs import END_ID, TOKENIZER_NAME, good_documents
from meterflow.llm.storage import new_folder
from meterflow.llm.token_store import write_token_store


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that importance resampling draws.

    Null and empty texts go. Repeated rows are kept or dropped alike.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return importance.resample(docs, good_documents(labels)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, of repeated rows as well.

    Texts without words are one group, null among them.
    """
    return simhash.drop_near_duplicates(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out and drop documents that mostly consist of them.

    All other documents keep their texts, null and empty ones too.
    """
    clean = decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat each document by its source's rate and shuffle the corpus.

    Documents without a source are a source of their own; small sources gain
    rows and large ones lose some.
    """
    return mixing.mix_sources(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token store; returns where each stored document lies and a checksum of its ids.

    Null and empty texts are stored as an end sign alone.
    """
    store = write_token_store(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME), END_ID)
    return store.lookup(docs.select("doc_id"))


STAGES = [
    ("select_quality", select_quality),
    ("drop_near_duplicates", drop_near_duplicates),
    ("remove_benchmarks", remove_benchmarks),
    ("mix_sources", mix_sources),
    ("write_tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written and read again as the next one's input."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_folder(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
