"""URL filters: rules for hosts and paths, and a character language model for what no rule covers.

Two variable-order Markov models over characters, one of accepted and one of
rejected URLs, tell how likely a URL is under each. A character's probability
goes by the longest context seen before and is smoothed with those of shorter
ones. The difference of the log-likelihoods, divided by the URL's length, is
held against a threshold that is calibrated on URLs kept out of the models.

The URLs that the rules decide are the examples to learn from.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters in the longest n-gram: one is predicted from at most one fewer before it.
ORDER = 5
#: Hash buckets for the n-grams of each length.
BUCKETS = 1 << 16
#: How many observations the estimate from the next shorter context counts for.
SMOOTHING = 4.0
#: One labelled URL in this many sets the threshold instead of training the models.
CALIBRATION = 5
#: Rules that a filter may hold, as every URL is compared with each.
MAX_RULES = 1000

ALLOW, BLOCK = "allow", "block"

_START, _END = b"\x02", b"\x03"
_PAD = _START * (ORDER - 1)
_NO_MARKS = bytes.maketrans(_START + _END, b"\x00\x00")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_STEPS = 100  # of the score in one unit, when the threshold is looked for
_WIDEST = 20 * _STEPS


class Rule(NamedTuple):
    """``pattern`` is a host, for itself and its subdomains, directly followed by the start of a path."""

    verdict: str
    pattern: str

    @property
    def host(self) -> str:
        return self.pattern.split("/", 1)[0]

    @property
    def path(self) -> str:
        return self.pattern[len(self.host) :]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    rest = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, rest, i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def deciding_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as a struct of verdict and pattern, or null.

    Of rules of equal length the one with the longer host wins, then blocking.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"more than {MAX_RULES} rules")
    found = F.lit(None).cast("struct<verdict: string, pattern: string>")
    for rule in sorted(rules, key=lambda r: (len(r.pattern), len(r.host), r.verdict == BLOCK)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.pattern).alias("pattern"))).otherwise(found)
    return found


def ngrams(urls: pa.Array) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """For every character of all URLs, their starts and ends included: its URL, the buckets of
    the n-grams that end with it, by length, and its place in the URL."""
    texts = [_PAD + (u.as_py() or "").encode().translate(_NO_MARKS) + _END for u in urls]
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([len(t) for t in texts], np.int64)
    owner = np.repeat(np.arange(len(texts)), lengths)
    place = np.arange(len(data)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    key, keys = data.astype(np.uint64), []
    for n in range(ORDER):
        if n:  # the n-gram one shorter that ends one earlier, and this character
            before = np.concatenate([key[:1], key[:-1]])
            key = before * _FACTOR + data + np.uint64(1)
        mixed = (key ^ (key >> np.uint64(31))) * _FACTOR
        keys.append((mixed >> np.uint64(48)).astype(np.int64))
    return owner, keys, place


@dataclass(frozen=True)
class MarkovModel:
    """``counts``: occurrences of n-grams by length - 1 and bucket."""

    counts: np.ndarray

    def log_likelihood(self, keys: Sequence[np.ndarray], at: np.ndarray) -> np.ndarray:
        """Log-probability of each character at the positions ``at``."""
        p = np.full(len(at), 1 / 256)
        seen = np.full(len(at), float(self.counts[0].sum()))
        for n, found in enumerate(keys):
            if n:
                seen = self.counts[n - 1][keys[n - 1][at - 1]]
            p = (np.minimum(self.counts[n][found[at]], seen) + SMOOTHING * p) / (seen + SMOOTHING)
        return np.log(p)


@dataclass(frozen=True)
class UrlModel:
    """Models of accepted and rejected URLs, and the score from which on a URL is accepted."""

    accepted: MarkovModel
    rejected: MarkovModel
    threshold: float = 0.0

    def score(self, url: Column) -> Column:
        """Log-likelihood as accepted less that as rejected, for each character on average.

        A null text counts as an empty one, of which only the end is judged.
        """
        accepted, rejected = self.accepted, self.rejected

        @F.arrow_udf("double")
        def compare(urls: pa.Array) -> pa.Array:
            owner, keys, place = ngrams(urls)
            at = np.flatnonzero(place >= len(_PAD))
            difference = accepted.log_likelihood(keys, at) - rejected.log_likelihood(keys, at)
            owner = owner[at]
            return pa.array(np.bincount(owner, difference, len(urls)) / np.bincount(owner, minlength=len(urls)))

        return compare(url.cast("string"))

    def verdict(self, url: Column) -> Column:
        return F.when(self.score(url) >= self.threshold, ALLOW).otherwise(BLOCK)


def _count(examples: DataFrame) -> tuple[MarkovModel, MarkovModel]:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, ORDER, BUCKETS), np.int64)
        for batch in batches:
            owner, keys, place = ngrams(batch.column(0))
            good = batch.column(1).to_numpy(zero_copy_only=False)[owner]
            for n, found in enumerate(keys):
                whole = place >= n  # others reach into the URL before
                totals[0, n] += np.bincount(found[good & whole], minlength=BUCKETS)
                totals[1, n] += np.bincount(found[~good & whole], minlength=BUCKETS)
        cells = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(totals.ravel()[cells])], names=["cell", "n"])

    cells = examples.select("url", "good").mapInArrow(add, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(2 * ORDER * BUCKETS)
    totals[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    accepted, rejected = totals.reshape(2, ORDER, BUCKETS)
    sizes = accepted[0].sum(), rejected[0].sum()
    if min(sizes) > 0:  # with more examples of a kind, what neither has seen would speak against that kind
        accepted, rejected = (part * (min(sizes) / size) for part, size in zip((accepted, rejected), sizes, strict=True))
    return MarkovModel(accepted), MarkovModel(rejected)


def best_threshold(bins: dict[int, tuple[int, int]]) -> float:
    """The score that parts accepted from rejected URLs best, both kinds weighing the same.

    ``bins`` has how many of either lie at each score in steps; ties go to the
    middle of the best range. Zero if either kind is missing.
    """
    good, bad = (sum(n[i] for n in bins.values()) for i in (0, 1))
    if not good or not bad:
        return 0.0
    cuts, right = sorted(bins), 1.0
    best, found = -1.0, [(0, 0)]
    for i, cut in enumerate(cuts):  # everything from this cut on is accepted
        if right > best + 1e-12:
            best, found = right, []
        if right > best - 1e-12:
            found.append((cuts[i - 1] if i else cut - 1, cut))
        right += bins[cut][1] / bad - bins[cut][0] / good
    below, at = found[len(found) // 2]
    return (below + 1 + at) / 2 / _STEPS


def fit(examples: DataFrame) -> UrlModel:
    """Learn from ``url`` and ``good`` (boolean); rows with a null in either teach nothing.

    All examples are counted. Which of them set the threshold depends on the
    URL alone. With examples of one kind only, or none, all URLs are accepted
    or rejected alike: accepted, unless only rejected ones are known.
    """
    known = examples.where("url is not null and good is not null")
    apart = F.pmod(F.xxhash64("url"), F.lit(CALIBRATION)) == 0
    accepted, rejected = _count(known.where(~apart))
    model = UrlModel(accepted, rejected)
    step = F.floor(F.greatest(F.least(model.score(F.col("url")) * _STEPS, F.lit(_WIDEST)), F.lit(-_WIDEST)))
    bins = known.where(apart).select(step.alias("step"), "good").groupBy("step").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    found = {r.step: (r.good, r.bad) for r in bins.collect()}
    kinds = known.agg(F.max("good").alias("good"), F.min("good").alias("bad")).first()
    if kinds.good is None or kinds.bad:  # nothing, or nothing bad, is known
        return UrlModel(accepted, rejected, -math.inf)
    return UrlModel(accepted, rejected, best_threshold(found) if kinds.good else math.inf)


def judge(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to ``pages`` with their ``url``.

    The longest fitting rule decides; the model decides about all others, null
    and empty URLs included. ``rule`` is null for these. Columns with the names
    of results are replaced.
    """
    own = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    host, path = host_and_path(F.col("url"))
    parts = pages.select(*own, host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("rule", deciding_rule(F.col("host"), F.col("path"), rules))
    text = F.concat("host", "path")
    model = fit(ruled.where("rule is not null").select(text.alias("url"), (F.col("rule.verdict") == ALLOW).alias("good")))
    verdict = F.coalesce("rule.verdict", model.verdict(text))
    return ruled.select(*own, "host", "path", F.col("rule.pattern").alias("rule"), verdict.alias("verdict"))
