"""Languages are learned from whole texts, not from what all of them begin with."""

import os

from pyspark.sql import functions as F

from meterflow.llm import language
from tests.llm.rows import PROSE


def _accuracy(docs):
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    guess = language.fit(docs.where(~held_out)).predict(F.col("text"))["lang"]
    found = docs.where(held_out & (F.col("text") != "")).select((guess == F.col("lang")).cast("double").alias("right"))
    return found.agg(F.avg("right")).first()[0]


def test_a_header_that_all_texts_share_changes_little(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).where("lang is not null").select("doc_id", "lang", "text")
    header = (PROSE + " ") * 8
    assert len(header) > 1200
    plain, headed = _accuracy(docs), _accuracy(docs.withColumn("text", F.concat(F.lit(header), "text")))
    assert plain > 0.97 and headed >= plain - 0.02


def test_a_text_of_most_rows_teaches_once(spark):
    # Made-up texts: one English text with thousands of copies beside a few others.
    rows = [("en", PROSE)] * 3000 + [("en", f"another plain english line number {i} about boats") for i in range(50)] + [("xx", f"zu ka {i} mo ri ta lu") for i in range(50)]
    model = language.fit(spark.createDataFrame(rows, "lang string, text string"))
    assert model.dictionaries["en"].count(b"harbour master") <= 1 and model.dictionaries["en"].count(b"plain english line") == 50
    assert model.dictionaries["xx"].count(b"zu ka") == 50
