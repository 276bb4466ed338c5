"""Quality selection by importance resampling.

Two generative models over hashed n-grams, one of good text and one of the
raw corpus, give each document an importance weight: how much likelier its
n-grams are under the good text. Adding Gumbel noise to the logarithms of the
weights and keeping the k largest draws k documents without replacement in
proportion to their weights.

N-grams are single tokens and pairs of neighbouring tokens; a token is a run
of letters and digits or a run of other signs, and one that repeats its
predecessor counts as "repeated", whatever it is, so stuttering text is
recognised by that alone. Weights are taken per n-gram and scaled to a passage
of fixed length; otherwise they would say more about a text's length than
about its quality.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.selection import kth_largest
from meterflow.llm.storage import written

#: Hash buckets that n-grams share.
BUCKETS = 1 << 16
#: Expected occurrences that the data must outweigh before a bucket's ratio departs from one.
PRIOR = 10.0
#: N-grams in the passage that every document is weighed as.
PASSAGE = 100
#: By default documents count as good whose n-grams are on average this likely in good over raw text.
GOOD_RATIO = 0.5
#: Good documents that the target model is fitted on, at most.
MAX_TARGET_DOCS = 50_000

_TOKEN = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^\s0-9A-Za-z\x80-\xff]+")
_REPEATED = 0x5EED
_BLOCK = 1 << 20
#: N-grams that a task holds before it counts them.
_HELD = 1 << 20


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Buckets of all n-grams of ``text``, in blocks of bounded size.

    Each block begins with the last two tokens before it, so that n-grams
    across its edge are found like any others.
    """
    data, at = text.encode(), 0
    seen = np.empty(0, np.uint64)
    while at < len(data):
        end = at + _BLOCK
        if end < len(data):  # cut a very long text at a blank
            end = data.find(b" ", end) + 1 or len(data)
        found = _TOKEN.findall(data[at:end])
        at, new, pair = end, len(seen), max(len(seen) - 1, 0)
        tokens = np.concatenate([seen, np.fromiter(map(zlib.crc32, found), np.uint64, len(found))])
        ids, seen = tokens.copy(), tokens[-2:]
        ids[np.flatnonzero(tokens[1:] == tokens[:-1]) + 1] = _REPEATED
        pairs = (ids[pair:-1] * np.uint64(0x9E3779B97F4A7C15) + ids[pair + 1 :]) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(48)
        yield np.concatenate([ids[new:] * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(48), pairs]).astype(np.int64)


@dataclass(frozen=True)
class ImportanceModel:
    """``log_ratio``: for each bucket, log of its probability in good over raw text."""

    log_ratio: np.ndarray

    def log_weight(self, text: Column) -> Column:
        """Log importance weight of a passage like the whole text; null for texts without tokens."""
        shared = self.log_ratio

        @F.arrow_udf("double")
        def weigh(texts: pa.Array) -> pa.Array:
            out = []
            for text in texts:
                total, n = 0.0, 0
                for buckets in ngram_buckets(text.as_py() or ""):
                    total, n = total + shared[buckets].sum(), n + len(buckets)
                out.append(PASSAGE * total / n if n else None)
            return pa.array(out, pa.float64())

        return weigh(text.cast("string"))


def fit(docs: DataFrame, good: DataFrame, max_target_docs: int = MAX_TARGET_DOCS) -> ImportanceModel:
    """Fit both models in one pass over ``docs`` (doc_id, text).

    The raw model counts every document. The target model counts those named
    in ``good`` (doc_id), of which ``max_target_docs`` are drawn by hash if
    there are more. With no good documents every weight is one.
    """
    chosen = good.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id is not null").distinct()
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_target_docs)
    target = np.sort(np.array([r.doc_id for r in chosen.collect()], np.int64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        held: tuple[list[np.ndarray], list[np.ndarray]] = ([], [])
        n_held = 0

        def flush() -> None:
            for total, parts in zip(totals, held, strict=True):
                if parts:
                    total += np.bincount(np.concatenate(parts), minlength=BUCKETS)
                parts.clear()

        for batch in batches:
            ids = batch.column(0).fill_null(-1).to_numpy(zero_copy_only=False)
            wanted = np.isin(ids, target) & batch.column(0).is_valid().to_numpy(zero_copy_only=False)
            for text, good_one in zip(batch.column(1), wanted, strict=True):
                for buckets in ngram_buckets(text.as_py() or ""):
                    held[int(good_one)].append(buckets)
                    n_held += len(buckets)
                    if n_held >= _HELD:
                        flush()
                        n_held = 0
        flush()
        some = np.flatnonzero(totals.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(totals[:, some].sum(axis=0)), pa.array(totals[1, some])], names=["bucket", "raw", "target"])

    pairs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counts = pairs.mapInArrow(count, "bucket long, raw long, target long")
    raw, wanted = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for r in counts.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).collect():
        raw[r.bucket], wanted[r.bucket] = r.raw, r.target
    expected = raw * (wanted.sum() / max(raw.sum(), 1))
    return ImportanceModel(np.log((wanted + PRIOR) / (expected + PRIOR)))


def gumbel(seed: int, *keys: str) -> Column:
    """Standard Gumbel noise that depends on nothing but ``seed`` and the row's keys."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11)
    return -F.log(-F.log((bits + F.lit(0.5)) / F.lit(float(1 << 53))))


def _weighed(docs: DataFrame, good: DataFrame, seed: int) -> DataFrame:
    weighed = docs.withColumn("log_weight", fit(docs, good).log_weight(F.col("text")))
    return weighed.withColumn("sampling_key", F.col("log_weight") + gumbel(seed, "doc_id"))


def _is_drawn(keys: DataFrame, keep: int | None) -> Column:
    """Whether a row's sampling key is among the ``keep`` largest of ``keys``."""
    if keep is None:
        keep = keys.where(F.col("log_weight") >= PASSAGE * math.log(GOOD_RATIO)).count()
    least = kth_largest(keys, "sampling_key", min(keep, keys.where("sampling_key is not null").count()))
    return F.col("sampling_key") >= F.lit(least if least is not None else float("inf"))


def resample(docs: DataFrame, good: DataFrame, keep: int | None = None, seed: int = 42) -> DataFrame:
    """Draw ``keep`` documents in proportion to their importance weights.

    By default as many are kept as have n-grams that are on average at least
    ``GOOD_RATIO`` times as likely in good text as in the raw corpus. Where
    good and bad text lie far apart, these are simply all good documents; ask
    for fewer to have them drawn. Returns the columns of ``docs`` with
    ``log_weight`` and ``sampling_key`` in place of any columns of these
    names. Null and empty texts have no weight and are never drawn. Rows with
    equal keys (repeated rows) at the cut are all kept.
    """
    weighed = _weighed(docs, good, seed)
    return weighed.where(_is_drawn(written(weighed.select("log_weight", "sampling_key"), "sampling-keys"), keep))


def draw(docs: DataFrame, good: DataFrame, keep: int | None = None, seed: int = 42) -> DataFrame:
    """The documents that ``resample`` draws, without their texts: doc_id, log_weight, sampling_key.

    Every text is weighed once only.
    """
    keys = written(_weighed(docs.select("doc_id", "text"), good, seed).select("doc_id", "log_weight", "sampling_key"), "sampling-keys")
    return keys.where(_is_drawn(keys, keep))
