"""Ranges for predicted trip totals that hold the actual total nine times in ten.

How far predictions miss is measured on trips that the model never saw (split
conformal prediction). Trips of similar predicted total and the same payment
type share their misses: tips make card trips harder to predict than cash
trips, and long trips harder than short ones. The measured misses are stored
beside the model, so new trips get their ranges without training anything.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators.model import HOLDOUT_PERCENT, holdout_number, predict
from meterflow.schema import LABEL, PREDICTION

COVERED = 0.9
#: Groups of predicted totals, each with as many trips.
GROUPS = 10
#: A group with fewer measured trips goes by the misses of all trips.
LEAST_TRIPS = 100

_PRECISION = 10_000


#: True for one half of the trips held out from training; the other half stays unseen.
_MEASURED = f"__number < {HOLDOUT_PERCENT // 2}"


def _numbered(trips: DataFrame) -> DataFrame:
    return trips.withColumn("__number", holdout_number(trips))


def _misses(groups: DataFrame, *keys: str) -> DataFrame:
    edges = F.percentile_approx("__miss", F.array(F.lit((1 - COVERED) / 2), F.lit((1 + COVERED) / 2)), _PRECISION)
    return groups.groupBy(*keys).agg(F.count("*").alias("trips"), edges.alias("edges"))


def _group(prediction: Column, bounds: list[float]) -> Column:
    return F.size(F.filter(F.array(*[F.lit(float(b)) for b in bounds]).cast("array<double>"), lambda b: b < prediction))


def measure_misses(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """How far the model misses, by payment type and group of predicted totals: at most a few hundred rows.

    The row without a payment type and group is for all trips.
    """
    scored = predict(model, _numbered(trips).where(_MEASURED)).withColumn("__miss", F.col(LABEL) - F.col(PREDICTION)).where("__miss is not null")
    at = [i / GROUPS for i in range(1, GROUPS)]
    bounds = scored.agg(F.percentile_approx(PREDICTION, at, _PRECISION)).first()[0] or []
    kind = F.col("payment_type").cast("string")
    grouped = scored.select("__miss", F.coalesce(kind, F.lit("")).alias("kind"), _group(F.col(PREDICTION), bounds).alias("group"))
    own = _misses(grouped, "kind", "group").where(F.col("trips") >= LEAST_TRIPS)
    rest = _misses(grouped).select(F.lit(None).cast("string").alias("kind"), F.lit(None).cast("int").alias("group"), "trips", "edges")
    return own.unionByName(rest).withColumn("bounds", F.array(*[F.lit(float(b)) for b in bounds]).cast("array<double>"))


def save_misses(misses: DataFrame, model_path: str) -> None:
    """Store the misses beside the model version that they belong to."""
    misses.coalesce(1).write.mode("overwrite").parquet(f"{model_path}-misses")


def load_misses(spark: SparkSession, model_path: str) -> DataFrame:
    return spark.read.parquet(f"{model_path}-misses")


def predict_ranges(model: PipelineModel, misses: DataFrame, trips: DataFrame) -> DataFrame:
    """``trips`` with predicted total, ``lower_total``, ``upper_total`` and ``held_out``.

    ``held_out`` marks trips used neither to train the model nor to measure
    its misses. The range contains the prediction. It depends on the model's
    features only.
    """
    known = misses.collect()
    bounds = known[0].bounds
    ends = {(r.kind, r.group): [min(r.edges[0], 0.0), max(r.edges[1], 0.0)] if r.edges else [0.0, 0.0] for r in known}
    rest = F.array(*[F.lit(e) for e in ends.pop((None, None))])
    own = F.create_map(*[x for (kind, group), edges in sorted(ends.items()) for x in (F.lit(f"{kind}/{group}"), F.array(*map(F.lit, edges)))]) if ends else None
    scored = predict(model, _numbered(trips))
    key = F.concat_ws("/", F.coalesce(F.col("payment_type").cast("string"), F.lit("")), _group(F.col(PREDICTION), bounds).cast("string"))
    edges = rest if own is None else F.coalesce(F.try_element_at(own, key), rest)
    held_out = (F.col("__number") < HOLDOUT_PERCENT) & ~F.expr(_MEASURED)
    ranged = scored.withColumn("__edges", edges)
    return ranged.select(
        *trips.columns, PREDICTION, (F.col(PREDICTION) + F.col("__edges")[0]).alias("lower_total"),
        (F.col(PREDICTION) + F.col("__edges")[1]).alias("upper_total"), held_out.alias("held_out"),
    )
