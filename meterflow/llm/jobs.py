"""Runnable jobs over a folder of corpus tables.

Each job takes a ``SparkSession`` and ``root``, a folder or bucket prefix
holding ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality), ``benchmark`` (item_id, text), ``embeddings`` (vec_id,
embedding), ``pages`` (page_id, url) and ``conversations`` (conv_id, turn,
role, text) as ``<root>/<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import decontaminate, importance, language, licenses, merkle, mixing, neighbours, sharding, simhash, url_filter, whitening
from meterflow.llm.chat import format_conversations
from meterflow.llm.chat_digest import digest_conversations
from meterflow.llm.storage import written
from meterflow.llm.token_store import write_token_store

#: The tokenizer file in the folder that TOKENIZER_DIR names, and the id that ends a document.
TOKENIZER_NAME = "word_bpe_49k.json"
END_ID = 2
SHARDS = 24
#: One document in this many is held out from learning languages.
HELD_OUT = 4
#: One document in this many is altered to show that its proof then fails.
ALTERED = 7
URL_RULES = [
    url_filter.Rule(url_filter.ALLOW, "org/"),
    url_filter.Rule(url_filter.BLOCK, "example.org/es/"),
    url_filter.Rule(url_filter.BLOCK, "example.org/en/1"),
    url_filter.Rule(url_filter.ALLOW, "com/fr/"),
    url_filter.Rule(url_filter.BLOCK, "com/de/"),
]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def good_documents(labels: DataFrame) -> DataFrame:
    """The documents labelled as good text."""
    return labels.where("quality = 1").select("doc_id")


def select_quality_text(spark: SparkSession, root: str) -> DataFrame:
    """The documents that importance resampling keeps, with weight and sampling key."""
    return importance.draw(_table(spark, root, "documents"), good_documents(_table(spark, root, "labels")))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return neighbours.nearest(_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def token_store_digest(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the corpus as a token store and digest every document's ids from its files."""
    docs = _table(spark, root, "documents")
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    store = write_token_store(docs, os.path.join(folder, TOKENIZER_NAME), END_ID)
    return store.lookup(docs.select("doc_id"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, root, "documents"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document names or contains."""
    return licenses.find_licenses(_table(spark, root, "documents")).select("doc_id", "licenses", "license_sentences")


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document lies in benchmark passages, and of which items."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = decontaminate.find_passages(docs, _table(spark, root, "benchmark"))
    hit = decontaminate.hit_words(F.col("found"))
    names = F.array_sort(F.transform("found.items", lambda i: i.cast("string")))
    return found.select(
        "doc_id", F.col("found.n_words").alias("n_words"), hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )


def balanced_shards(spark: SparkSession, root: str, shards: int = SHARDS) -> DataFrame:
    """Deal all documents over shards of near-equal bytes, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.unhex(F.sha2(text, 256)).alias("group")
    )
    dealt = sharding.deal_to_shards(written(rows, "document-sizes"), shards)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"), "slot", F.lit(None).cast("int").alias("grown_shard"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations, store the segments and digest each conversation from what was stored."""
    return digest_conversations(written(format_conversations(turns), "chat-segments"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language from dictionaries of the documents not held out."""
    docs = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT == 2
    guess = language.fit(docs.where(~held_out)).predict(F.col("text"))
    return docs.select("doc_id", held_out.alias("held_out"), guess.alias("guess")).select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), F.col("guess.margin").alias("score"), F.col("guess.rejected").alias("rejected")
    )


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """The corpus with small sources repeated and large ones thinned, in random order."""
    return mixing.mix_sources(_table(spark, root, "documents"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every vector whitened, one row for each component, with how well the whitening worked."""
    found = whitening.whiten(_table(spark, root, "embeddings").select("vec_id", "embedding"))
    share = F.array(*[F.lit(e) for e in found.explained]).cast("array<double>")
    # a deviation beyond 64 bits, from some ten million rows on, is null
    deviation = F.expr("try_cast(deviation as long)")
    entries = found.rows.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return entries.select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(found.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(share, "at").alias("explained"), F.lit(found.identity_error).alias("identity_error"),
    )


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The corpus's Merkle root, each document's proof, and whether a copy altered here and there still has it."""
    docs = _table(spark, root, "documents")

    def leaf(n_chars: Column) -> Column:
        return merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    altered = F.crc32(F.col("doc_id").cast("string")) % ALTERED == 0
    n_chars = F.col("n_chars") + F.when(altered, 1).otherwise(0)
    proved = merkle.manifest(docs.select("doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"), leaf(n_chars).alias("found_leaf")))
    folded = merkle.fold(F.col("found_leaf"), F.col("proof"))
    out = proved.select("doc_id", "leaf", "subroot", "root", F.sha2(merkle.siblings(F.col("proof")), 256).alias("proof_sha256"), folded.alias("folded_root"))
    return out.withColumn("verified", F.col("folded_root") == F.col("root"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judge(_table(spark, root, "pages").select("page_id", "url"), URL_RULES).drop("url")
