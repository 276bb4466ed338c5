"""Quotes for trips before they start, from the pickup time, the party and the two zones.

A quote is a typical total times a factor for each thing known about the trip:
its pickup zone, its destination, the route between them, the hour of the week
and the number of passengers. Factors are fitted one after another, each as the
median of what those before it leave unexplained. A factor seen on few trips
stays close to one, so rare routes lean on their zones, and a zone never seen
before changes nothing. The fitted factors are rows of one small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.schema import LABEL

#: What a quote may know of a trip.
KNOWN = ["tpep_pickup_datetime", "passenger_count", "PULocationID", "DOLocationID"]
#: Trips that no effect counts for against the effect seen.
PRIOR_TRIPS = 5
FACTOR_SCHEMA = "factor string, value string, log_factor double"

#: The factors in fitting order, with the SQL expressions whose values they belong to.
FACTORS: dict[str, list[str]] = {
    "typical_total": [],
    "pickup_zone": ["PULocationID"],
    "destination": ["DOLocationID"],
    "route": ["PULocationID", "DOLocationID"],
    "week_hour": ["weekday(tpep_pickup_datetime) * 24 + hour(tpep_pickup_datetime)"],
    "passengers": ["passenger_count"],
}


def _value(factor: str) -> Column:
    return F.concat_ws("/", F.lit(""), *[F.coalesce(F.expr(known).cast("string"), F.lit("none")) for known in FACTORS[factor]])


def _with_log_quote(trips: DataFrame, factors: DataFrame, names: list[str]) -> DataFrame:
    """``trips`` with ``__log_quote``, the sum of the named log factors.

    Each factor has one row for each value, so trips are never multiplied.
    Spark broadcasts the factors while they are small.
    """
    total = F.lit(0.0)
    for name in names:
        one = factors.where(F.col("factor") == name).select(F.col("value").alias(f"__{name}"), F.col("log_factor").alias(f"__log_{name}"))
        trips = trips.withColumn(f"__{name}", _value(name)).join(one, f"__{name}", "left")
        total = total + F.coalesce(f"__log_{name}", F.lit(0.0))
    return trips.withColumn("__log_quote", total)


def fit_factor(trips: DataFrame, fitted: DataFrame, name: str) -> DataFrame:
    """The rows of factor ``name``, given those ``fitted`` before it.

    Trips without a positive, finite total teach nothing. Medians are taken
    over counts of misses in steps of one percent, so an airport with a third of
    all trips is a few hundred counts, and the result depends on the trips
    alone, not on how they are spread over tasks.
    """
    names = list(FACTORS)
    paid = trips.where((F.col(LABEL) > 0) & (F.col(LABEL) < float("inf"))).select(*KNOWN, LABEL)
    quoted = _with_log_quote(paid, fitted, names[: names.index(name)])
    miss = F.round((F.log(LABEL) - F.col("__log_quote")) * 100).cast("long")
    counts = quoted.groupBy(_value(name).alias("value"), miss.alias("miss")).agg(F.count("*").alias("trips"))
    medians = counts.groupBy("value").agg(F.percentile("miss", 0.5, F.col("trips")).alias("median"), F.sum("trips").alias("trips"))
    trust = F.col("trips") / (F.col("trips") + (PRIOR_TRIPS if FACTORS[name] else 0))
    return medians.select(F.lit(name).alias("factor"), "value", (F.col("median") / 100 * trust).alias("log_factor"))


def quote(factors: DataFrame, trips: DataFrame) -> DataFrame:
    """``trips`` with ``quoted_total``, finite for every trip; 1 if nothing was ever learned."""
    return _with_log_quote(trips, factors, list(FACTORS)).select(*trips.columns, F.exp("__log_quote").alias("quoted_total"))
