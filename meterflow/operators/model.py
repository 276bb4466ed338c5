"""The trip-total model: training, storage, scoring and evaluation.

A boosted-tree regressor predicts ``total_amount`` from eleven trip
features; zone ids and payment type enter as plain numbers. The whole
pipeline is built from Spark ML stages so it trains, saves, loads and
scores on the cluster:

1. ``SQLTransformer`` replaces NULL or NaN features with the training mean
   (0 for a feature with no value at all), so no row is dropped or fails;
2. ``VectorAssembler`` builds the feature vector;
3. ``GBTRegressor`` fits the trees.

Rows are split by a hash of their features, so the held-out fifth is
chosen independently of the label and is the same on every run. Models
are saved as new versions under a model folder and a version log records
each one; the newest version is the stored model, and older versions are
kept rather than deleted.
"""

from __future__ import annotations

import datetime as dt
import logging
import math
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from meterflow.operators.enrich import with_pickup_borough
from meterflow.schema import FEATURES, LABEL, PREDICTION, RAW_NAMES

IMPUTED_PREFIX = "__imputed_"
#: Rows in one partition of a model's input: about 10 MB.
PARTITION_ROWS = 100_000
#: Once training rows fill this many partitions, these grow fourfold before there are more.
ENOUGH_PARTITIONS = 24
HOLDOUT_PERCENT = 20
SPLIT_SEED = 20240601

log = logging.getLogger("meterflow")


@dataclass(frozen=True)
class GbtSettings:
    """Starting settings of the boosted trees.

    ``outlier_mads`` sets where training rows start to lose influence (see
    ``robust_weight``). ``min_weight_fraction_per_node`` makes every leaf
    hold that share of the total training weight, so down-weighted rows can
    never form a leaf of their own (a leaf of outliers alone would predict
    their totals whatever their weights); with at most 2^depth leaves a
    share of 0.1% constrains nothing else.
    """

    max_iter: int = 20
    max_depth: int = 6
    step_size: float = 0.3
    max_bins: int = 128
    min_instances_per_node: int = 1
    min_weight_fraction_per_node: float = 0.001
    outlier_mads: float = 25.0
    seed: int = 7


def holdout_number(df: DataFrame) -> Column:
    """A number from 0 to 99 for each row, by a hash of the feature values, not the label."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in FEATURES], F.lit(SPLIT_SEED)), F.lit(100))


def holdout_flag(df: DataFrame) -> Column:
    """True for the held-out fifth."""
    return holdout_number(df) < HOLDOUT_PERCENT


def split(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(training rows, held-out rows)."""
    flag = holdout_flag(features)
    return features.where(~flag), features.where(flag)


def _double_literal(x: float) -> str:
    return f"CAST('{float(x)!r}' AS DOUBLE)"


def imputer_for(train: DataFrame) -> SQLTransformer:
    """An imputing stage whose means come from one aggregation of ``train``."""
    means = train.agg(
        *[F.avg(F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))).alias(c) for c in FEATURES]
    ).first()
    parts = []
    for c in FEATURES:
        m = means[c] if means[c] is not None else 0.0
        v = f"CAST(`{c}` AS DOUBLE)"
        parts.append(f"CASE WHEN {v} IS NULL OR isnan({v}) THEN {_double_literal(m)} ELSE {v} END AS `{IMPUTED_PREFIX}{c}`")
    return SQLTransformer(statement="SELECT *, " + ", ".join(parts) + " FROM __THIS__")


def robust_weight(train: DataFrame, mads: float) -> Column:
    """Training weight of a row: 1 near the bulk of totals, then falling with
    the square of the distance.

    Squared loss lets a handful of absurd trips (thousands of miles, fares
    in the thousands) pull up every leaf they share with ordinary trips, and
    quantile split points cannot isolate a few rows among millions. Rows
    whose total lies more than ``mads`` median absolute deviations from the
    median keep a weight of ``(limit / distance)^2``: every row still trains
    the model, but gross outliers cannot dominate it. The median and the
    deviation come from two approximate-percentile aggregations.
    """
    y = F.col(LABEL)
    center = train.agg(F.percentile_approx(y, 0.5, 10000)).first()[0]
    spread = train.agg(F.percentile_approx(F.abs(y - F.lit(center)), 0.5, 10000)).first()[0]
    limit = mads * max(float(spread or 0.0), 0.01)
    distance = F.abs(y - F.lit(float(center)))
    return F.when(distance <= limit, F.lit(1.0)).otherwise(F.pow(F.lit(limit) / distance, 2))


def spread_rows(rows: DataFrame) -> DataFrame:
    """``rows`` in partitions of ``PARTITION_ROWS`` to four times as many, the same on any cluster.

    Neither the number of partitions nor the order within them depends on
    cores or on how the input was split, so equal rows give equal models.
    Each pass of the tree learner merges statistics of every partition, so
    large tables are learned faster from fewer, larger ones.
    """
    filled = rows.count() / PARTITION_ROWS
    parts = max(1, math.ceil(min(filled, max(ENOUGH_PARTITIONS, filled / 4))))
    return rows.repartition(parts, *rows.columns).sortWithinPartitions(*rows.columns)


def fit(train: DataFrame, settings: GbtSettings = GbtSettings()) -> PipelineModel:
    """Fit the imputing, assembling and boosted-tree stages on ``train``.

    The tree learner makes several passes per tree over its input, so the
    rows are first spread into even partitions (one shuffle of twelve numbers
    per row) and persisted. Raises ValueError if there are no rows.
    """
    spread = spread_rows(train.select(*FEATURES, LABEL)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if spread.isEmpty():
            raise ValueError("no trips to train on: the training window holds no rows")
        cached = spread.withColumn("__weight", robust_weight(spread, settings.outlier_mads))
        log.info("training rows with less weight: %d", cached.where("__weight < 1").count())
        pipeline = Pipeline(
            stages=[
                imputer_for(cached),
                VectorAssembler(inputCols=[IMPUTED_PREFIX + c for c in FEATURES], outputCol="__features"),
                GBTRegressor(
                    featuresCol="__features",
                    labelCol=LABEL,
                    weightCol="__weight",
                    predictionCol="__prediction",
                    maxIter=settings.max_iter,
                    maxDepth=settings.max_depth,
                    stepSize=settings.step_size,
                    maxBins=settings.max_bins,
                    minInstancesPerNode=settings.min_instances_per_node,
                    minWeightFractionPerNode=settings.min_weight_fraction_per_node,
                    seed=settings.seed,
                ),
            ]
        )
        return pipeline.fit(cached)
    finally:
        spread.unpersist()


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df``'s columns unchanged plus ``predicted_total_amount``."""
    cols = df.columns
    scored = model.transform(df)
    return scored.select(*[F.col(f"`{c}`") for c in cols], F.col("__prediction").alias(PREDICTION))


# ---------------------------------------------------------------- storage

_VERSION_SCHEMA = "version string, path string, saved_at timestamp_ntz, training_rows long"


def _version_log(model_dir: str) -> str:
    return f"{model_dir.rstrip('/')}/_versions"


def save_model(spark: SparkSession, model: PipelineModel, model_dir: str, training_rows: int | None = None) -> str:
    """Save ``model`` as a new version under ``model_dir``; it becomes the
    stored model. ``training_rows`` notes how many rows there were to learn
    from. Returns the version's path."""
    stamp = dt.datetime.now()
    version = f"{stamp:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    path = f"{model_dir.rstrip('/')}/v={version}"
    model.write().save(path)
    spark.createDataFrame([(version, path, stamp, training_rows)], _VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(_version_log(model_dir))
    return path


def _latest_version(spark: SparkSession, model_dir: str) -> Row | None:
    try:
        log = spark.read.schema(_VERSION_SCHEMA).parquet(_version_log(model_dir))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return log.orderBy(F.desc("saved_at"), F.desc("version")).first()


def latest_model_path(spark: SparkSession, model_dir: str) -> str | None:
    """Path of the newest saved version, or None if none was saved."""
    row = _latest_version(spark, model_dir)
    return None if row is None else row.path


def latest_training_rows(spark: SparkSession, model_dir: str) -> int | None:
    """Rows that the newest saved version had to learn from, or None if that was not noted."""
    row = _latest_version(spark, model_dir)
    return None if row is None else row.training_rows


def load_model(spark: SparkSession, model_dir: str) -> PipelineModel:
    """The stored (newest) model under ``model_dir``."""
    path = latest_model_path(spark, model_dir)
    if path is None:
        raise FileNotFoundError(f"no model saved under {model_dir}")
    return PipelineModel.load(path)


def train_model(spark: SparkSession, features: DataFrame, model_dir: str,
                settings: GbtSettings = GbtSettings()) -> PipelineModel:
    """Fit on the training split of ``features`` and save as the stored model."""
    train, _ = split(features)
    model = fit(train, settings)
    save_model(spark, model, model_dir, features.count())
    return model


# ------------------------------------------------------------- evaluation

def regression_metrics(scored: DataFrame, label: str = LABEL, prediction: str = PREDICTION) -> DataFrame:
    """One row: mae, mse, rmse, r2 and explained_variance, in one aggregation.

    r2 = 1 - sum(e^2) / sum((y - mean y)^2) = 1 - mse / var_pop(y);
    explained_variance = 1 - var_pop(e) / var_pop(y).
    """
    e = F.col(label) - F.col(prediction)
    agg = scored.agg(
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"),
        F.var_pop(e).alias("__var_e"),
        F.var_pop(F.col(label)).alias("__var_y"),
    )
    return agg.select(
        "mae",
        "mse",
        F.sqrt("mse").alias("rmse"),
        (F.lit(1.0) - F.col("mse") / F.col("__var_y")).alias("r2"),
        (F.lit(1.0) - F.col("__var_e") / F.col("__var_y")).alias("explained_variance"),
    )


def evaluate(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Metrics of ``model`` on the held-out rows of ``features``."""
    _, holdout = split(features)
    return regression_metrics(predict(model, holdout))


def prediction_errors(model: PipelineModel, ml: DataFrame, n: int = 100) -> DataFrame:
    """Score ``n`` ML rows, the same on every run, largest absolute error first.

    Rows are picked by the order of a hash of the whole row before scoring
    (a top-n per task, then one merge), so these are not the n worst errors.
    """
    key = F.xxhash64(*[F.col(c) for c in RAW_NAMES])
    sample = ml.orderBy(key, *[F.col(c).asc_nulls_first() for c in RAW_NAMES]).limit(n)
    scored = predict(model, sample)
    diff = F.abs(F.col(LABEL) - F.col(PREDICTION))
    return scored.select(
        F.col(LABEL).alias("actual_total"),
        F.col(PREDICTION).alias("predicted_total"),
        F.round(diff, 2).alias("absolute_error"),
    ).orderBy(F.desc("absolute_error"), F.desc("actual_total"))


def model_error_by_hour(predicted: DataFrame) -> DataFrame:
    """Trips scored and mean absolute prediction error per pickup hour, by hour."""
    err = F.abs(F.col(LABEL) - F.col(PREDICTION))
    return (
        predicted.groupBy(F.hour("tpep_pickup_datetime").cast("long").alias("pickup_hour"))
        .agg(F.count(F.lit(1)).alias("total_trips"), F.avg(err).alias("mae"))
        .orderBy("pickup_hour")
    )


def model_error_by_borough(predicted_with_borough: DataFrame) -> DataFrame:
    """Trips scored and mean absolute prediction error per pickup borough."""
    err = F.abs(F.col(LABEL) - F.col(PREDICTION))
    return predicted_with_borough.groupBy("pickup_borough").agg(
        F.count(F.lit(1)).alias("total_trips"), F.avg(err).alias("mae")
    )


def simulate_fare_change(model: PipelineModel, ml: DataFrame, zones: DataFrame, change_pct: float = 10.0) -> DataFrame:
    """Predicted revenue per pickup borough at today's metered fares and at fares ``change_pct`` percent higher.

    Every trip is scored twice by the same model; the number of trips does
    not react to the price.
    """
    today = predict(model, ml).withColumnRenamed(PREDICTION, "__today")
    changed = today.withColumn("fare_amount", F.col("fare_amount") * F.lit(1 + change_pct / 100))
    return with_pickup_borough(predict(model, changed), zones).groupBy("pickup_borough").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("__today").alias("predicted_revenue"),
        F.sum(PREDICTION).alias("simulated_revenue"),
    )
