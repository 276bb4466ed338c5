"""Mix sources to target weights by Poisson replication.

Each document is repeated a Poisson-distributed number of times whose mean is
its source's repetition rate. The draw inverts the distribution function at a
hash of the document, so it is the same on every run and every retry and needs
no state. High rates are the sum of several such draws, which is again a Poisson
draw. The repeated corpus is then shuffled as a whole.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A source table of up to this many rows is broadcast to the documents.
MAX_BROADCAST_SOURCES = 100_000
#: The highest mean of one draw; sources with a higher rate have several.
MAX_DRAW = 16.0


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.7,
                     max_rate: float | None = None) -> DataFrame:
    """The mean repetitions of each source: source, n_docs, rate.

    ``weights`` gives target shares by source name, and sources it leaves out
    get none. Without it a source's share is its document count to the power
    ``temperature``, which lifts small sources. Rates are such that the mix
    has about as many documents as ``docs``. With ``max_rate`` no rate exceeds
    it, and the mix is smaller by what the sources at the limit lack.
    A null source is a source of its own.
    """
    counts = docs.groupBy("source").agg(F.count("*").alias("n_docs"))
    if weights is None:
        weighted = counts.withColumn("weight", F.pow(F.col("n_docs"), F.lit(temperature)))
    else:
        given = docs.sparkSession.createDataFrame(list(weights.items()), "source string, weight double")
        weighted = counts.join(given, "source", "left").fillna(0.0, ["weight"])
    n, total = weighted.agg(F.sum("n_docs"), F.sum("weight")).first()
    scale = (n or 0) / total if total else 0.0
    rate = F.col("weight") * scale / F.col("n_docs")
    if max_rate is not None:
        rate = F.least(rate, F.lit(float(max_rate)))
    return weighted.select("source", "n_docs", rate.alias("rate"))


def _cumulative(rate: Column) -> Column:
    """P(X <= 0), P(X <= 1), ... for a Poisson variable of mean ``MAX_DRAW`` at most, up to where the rest is below 1e-15."""
    last = math.ceil(MAX_DRAW + 12 * math.sqrt(MAX_DRAW) + 20)
    start = F.struct(F.exp(-rate).alias("p"), F.array(F.exp(-rate)).alias("all"))

    def add(acc: Column, k: Column) -> Column:
        p = acc["p"] * rate / k
        return F.struct(p.alias("p"), F.concat(acc["all"], F.array(F.element_at(acc["all"], -1) + p)).alias("all"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(last)), start, add, lambda acc: acc["all"])


def _later(draw: str) -> Column:
    """What a hash takes in to tell a document's draws apart; null, which changes no hash, for the first."""
    return F.when(F.col(draw) > 1, F.col(draw))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.7,
                max_rate: float | None = None, seed: int = 42) -> DataFrame:
    """``docs`` (doc_id, source, ...) with each row repeated by its draw, in a random global order.

    Returns the same columns. Rows that repeat a doc_id share its draw. Rows
    without one are drawn by all their values, so only repeated rows among
    them share a draw. An empty table gives an empty one.
    """
    rates = repetition_rates(docs, weights, temperature, max_rate)
    draws = F.greatest(F.ceil(F.col("rate") / MAX_DRAW), F.lit(1)).cast("int")
    steps = rates.select("source", draws.alias("draws"), _cumulative(F.col("rate") / draws).alias("steps"))
    if steps.count() <= MAX_BROADCAST_SOURCES:
        steps = F.broadcast(steps)
    values = [f.name for f in docs.schema if f.name != "doc_id" and not isinstance(f.dataType, T.MapType)]
    # null, which changes no hash, where there is a doc_id
    unnamed = F.when(F.col("doc_id").isNull(), F.xxhash64(*values))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("key"), unnamed.alias("unnamed"), F.col("source").alias("from"))
    drawn = rows.join(steps, F.col("from").eqNullSafe(F.col("source"))).select("row", "key", "unnamed", "steps", F.explode(F.sequence(F.lit(1), "draws")).alias("draw"))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key", "unnamed", _later("draw")), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    copies = F.size(F.filter("steps", lambda step: step < F.col("uniform")))
    repeated = (
        drawn.withColumn("uniform", uniform)
        .select("row", "key", "unnamed", "draw", F.explode(F.sequence(F.lit(0), copies)).alias("copy"))
        .where("copy > 0")
        .select("row", F.xxhash64(F.lit(seed + 1), "key", "unnamed", "copy", _later("draw")).alias("place"))
    )
    return repeated.repartition("place").sortWithinPartitions("place").select("row.*")
