"""A retrained model takes over only if it predicts the newest trips better."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from meterflow import jobs
from meterflow.operators import clean, model
from meterflow.plans.retrain import promote_better_model

SINCE = dt.datetime(2025, 2, 1)
SMALL = model.GbtSettings(max_iter=5, max_depth=4)


@pytest.fixture(scope="module")
def trips(spark, data_root):
    return jobs.ml_dataset(spark, os.path.join(data_root, "sf0.01"), "2025-06-30").persist()


def test_better_model_takes_over_and_then_stays(spark, trips):
    directory = tempfile.mkdtemp(prefix="model-")
    past = trips.where("tpep_pickup_datetime < timestamp_ntz'2025-02-01'")
    model.train_model(spark, clean.ml_features(past.limit(60)), directory, SMALL)
    first = model.latest_model_path(spark, directory)

    stored, retrained = promote_better_model(spark, trips, directory, SINCE, SMALL).collect()
    assert (stored.model, retrained.model) == ("stored", "retrained")
    assert (stored.available_rows, retrained.available_rows) == (60, past.count())
    assert stored.test_rows == retrained.test_rows == trips.count() - past.count()
    assert retrained.mae < stored.mae and retrained.promoted and not stored.promoted
    second = model.latest_model_path(spark, directory)
    assert second != first
    newest = model.predict(model.load_model(spark, directory), trips.where("tpep_pickup_datetime >= timestamp_ntz'2025-02-01'"))
    assert model.regression_metrics(newest).first().mae == pytest.approx(retrained.mae)

    # the same trips again give an equal model: a tie leaves the stored one as it was
    again = promote_better_model(spark, trips, directory, SINCE, SMALL).collect()
    assert [r.promoted for r in again] == [True, False] and again[0].mae == again[1].mae
    assert model.latest_model_path(spark, directory) == second


def test_stored_model_stays_without_test_trips(spark, trips):
    directory = tempfile.mkdtemp(prefix="model-")
    past = trips.where(F.col("tpep_pickup_datetime") < F.lit(SINCE).cast("timestamp_ntz"))
    model.train_model(spark, clean.ml_features(past), directory, SMALL)
    path = model.latest_model_path(spark, directory)
    got = promote_better_model(spark, past, directory, SINCE, SMALL).collect()
    assert [(r.test_rows, r.mae, r.promoted) for r in got] == [(0, None, True), (0, None, False)]
    assert model.latest_model_path(spark, directory) == path
