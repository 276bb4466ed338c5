"""Hourly forecasts: complete, better than a constant, blind to what comes later."""

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F

from meterflow import jobs
from meterflow.operators.forecast import forecast_hourly_demand, forecast_hours
from tests.conftest import normalize

START = dt.datetime(2025, 2, 1)


def _trips(spark, data_root, folder):
    return jobs.with_pickup_borough(spark, os.path.join(data_root, folder)).select("pickup_borough", "tpep_pickup_datetime")


def test_beats_the_mean_of_the_last_weeks(spark, data_root):
    trips = _trips(spark, data_root, "sf0.01").where("tpep_pickup_datetime is not null")
    got = forecast_hourly_demand(trips, START).toPandas()
    names = [r[0] for r in trips.select("pickup_borough").distinct().collect()]
    assert len(got) == 672 * len(names) and not got.duplicated(["pickup_borough", "hour_start"]).any()
    assert got.hour_start.min() == START and got.hour_start.max() == START + dt.timedelta(days=28, hours=-1)
    inside = trips.where(F.col("tpep_pickup_datetime").between(START, START + dt.timedelta(days=28, microseconds=-1)))
    hour = inside.groupBy("pickup_borough", F.date_trunc("hour", "tpep_pickup_datetime").cast("timestamp_ntz").alias("h")).count()
    actual = {(r.pickup_borough, r.h): r["count"] for r in hour.collect()}
    rows = [(None if b != b else b, h.to_pydatetime(), n) for b, h, n in zip(got.pickup_borough, got.hour_start, got.actual_trips, strict=True)]
    assert {(b, h): n for b, h, n in rows if n} == actual
    assert (got.predicted_trips >= 0).all() and np.isfinite(got.predicted_trips).all()
    assert abs(got.predicted_trips.sum() / got.actual_trips.sum() - 1) < 0.4
    last = trips.where(F.col("tpep_pickup_datetime").between(START - dt.timedelta(days=28), START - dt.timedelta(microseconds=1)))
    means = {r.pickup_borough: r["count"] / 672 for r in last.groupBy("pickup_borough").count().collect()}
    constant = np.array([means.get(b, 0.0) for b, _, _ in rows])
    assert ((got.actual_trips - got.predicted_trips) ** 2).sum() < ((got.actual_trips - constant) ** 2).sum()


def test_later_trips_never_change_a_forecast(spark, data_root):
    trips = _trips(spark, data_root, "sf0.001")
    later = trips.where(F.col("tpep_pickup_datetime") >= START)
    columns = ["pickup_borough", "hour_start", "predicted_trips"]
    before = forecast_hourly_demand(trips, START).select(columns).collect()
    after = forecast_hourly_demand(trips.unionByName(later).unionByName(later), START).select(columns).collect()
    assert normalize(before) == normalize(after)


def test_follows_a_weekly_pattern():
    week = np.arange(168) % 24 + 10.0 * (np.arange(168) // 24 == 2)
    got = forecast_hours(np.tile(week, 104), 336)
    assert np.allclose(got, np.tile(week, 2), rtol=0.02, atol=0.05)
    assert (forecast_hours(np.zeros(168), 24) == 0).all()


def test_odd_trips(spark):
    # Made-up trips: a borough seen only later, one seen only long ago, no borough, no time.
    rows = [("later", dt.datetime(2090, 1, 1)), ("old", dt.datetime(2002, 1, 1, 5)), (None, dt.datetime(2025, 2, 1, 3, 59, 59)), ("none", None)]
    trips = spark.createDataFrame(rows, "pickup_borough string, tpep_pickup_datetime timestamp_ntz")
    got = forecast_hourly_demand(trips, START, days=1).collect()
    assert {r.pickup_borough for r in got} == {"later", "old", None} and len(got) == 72
    assert [(r.pickup_borough, r.hour_start.hour) for r in got if r.actual_trips] == [(None, 3)]
    assert all(r.predicted_trips == 0 for r in got)
    assert forecast_hourly_demand(trips.limit(0), START).count() == 0
