"""Retraining after a load: the trip-total model is replaced only by a better one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import model
from meterflow.operators.clean import clean_trips, ml_dataset, ml_features
from meterflow.plans.load import load_new_files
from meterflow.plans.refresh import TripStore
from meterflow.schema import LABEL, PREDICTION


def promote_better_model(
    spark: SparkSession, trips: DataFrame, model_dir: str, since: dt.datetime, settings: model.GbtSettings = model.GbtSettings()
) -> DataFrame:
    """Train on ``trips`` picked up before ``since`` and compare with the stored model on those from then on.

    Returns a row for each model: the trips there were to learn from, the test
    trips, its mean absolute error on them, and whether it serves from now on.
    The stored model stays, untouched, on a tie and without test trips. Both
    models must have learned from earlier trips only.
    """
    begins = F.lit(since).cast("timestamp_ntz")
    past, newest = (ml_features(trips.where(kept)) for kept in (F.col("tpep_pickup_datetime") < begins, F.col("tpep_pickup_datetime") >= begins))
    stored, stored_rows = model.load_model(spark, model_dir), model.latest_training_rows(spark, model_dir)
    retrained, rows = model.fit(model.split(past)[0], settings), past.count()

    scored = model.predict(stored, newest).withColumnRenamed(PREDICTION, "__stored")
    errors = [F.avg(F.abs(F.col(LABEL) - F.col(name))) for name in ("__stored", PREDICTION)]
    tested, stored_mae, mae = model.predict(retrained, scored).agg(F.count("*"), *errors).first()
    better = tested > 0 and mae < stored_mae
    if better:
        model.save_model(spark, retrained, model_dir, rows)
    return spark.createDataFrame(
        [("stored", stored_rows, tested, stored_mae, not better), ("retrained", rows, tested, mae, better)],
        "model string, available_rows bigint, test_rows bigint, mae double, promoted boolean",
    )


def load_and_promote_model(
    spark: SparkSession, landing, store: TripStore, model_dir: str, as_of: dt.date | str, since: dt.datetime
) -> DataFrame:
    """Load pending files into the raw table, retrain on all trips before ``since`` and keep the better model."""
    load_new_files(spark, landing, store.raw, store.log)
    return promote_better_model(spark, ml_dataset(clean_trips(spark.table(store.raw)), as_of), model_dir, since)
