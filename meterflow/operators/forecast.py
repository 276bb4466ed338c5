"""Hourly demand forecasts per pickup borough.

Each borough has a seasonal model of its own, fitted in one task from its
hourly counts: a level, which follows the last weeks; a weekly profile, which
says how trips spread over the hours of a week; and the change that the same
weeks saw a year before. Where trips are few, the profile leans on the hours of
the day alone, and the yearly change on there being none.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Weeks of history that a forecast learns from: older trips say little about the next weeks.
HISTORY_WEEKS = 104
#: Days after which a trip counts half, for the level and for the profile.
LEVEL_HALF_LIFE = 21.0
PROFILE_HALF_LIFE = 180.0
#: Trips that the hours of the day count for against those of the week, and an even spread against them.
DAY_TRIPS, EVEN_TRIPS = 20.0, 5.0
#: Trips that no yearly change counts for against the change seen.
UNCHANGED_TRIPS = 1000.0

_DAY, _WEEK, _YEAR = 24, 168, 52 * 168


def _by_hour(weights: np.ndarray, cycle: int) -> np.ndarray:
    """Weighted trips at each hour of a cycle that begins with the forecast."""
    return weights.reshape(-1, cycle).sum(axis=0)


def forecast_hours(history: np.ndarray, hours: int) -> np.ndarray:
    """Trips expected in each of the ``hours`` after ``history``, whole weeks of hourly counts, newest last."""
    days_ago = np.arange(len(history), 0, -1) / _DAY
    recent = 0.5 ** (days_ago / LEVEL_HALF_LIFE)
    level = (history * recent).sum() / recent.sum()

    weighted = history * 0.5 ** (days_ago / PROFILE_HALF_LIFE)
    day = _by_hour(weighted, _DAY) + EVEN_TRIPS / _DAY
    week = _by_hour(weighted, _WEEK) + DAY_TRIPS * np.tile(day / day.sum(), 7) * 7
    profile = week / week.mean()

    change = 1.0
    if len(history) >= _YEAR + hours:
        then = len(history) - _YEAR
        after, before = history[then : then + hours].sum(), history[then - hours : then].sum()
        change = (after + UNCHANGED_TRIPS) / (before + UNCHANGED_TRIPS)
    return level * change * np.resize(profile, hours)


def forecast_hourly_demand(trips: DataFrame, start: dt.datetime, days: int = 28) -> DataFrame:
    """Forecast and recorded trips for each ``pickup_borough`` and hour of ``days`` from ``start``.

    ``trips`` have a pickup time and ``pickup_borough``; those without a time
    are left out. Every borough among them has a row for every hour. Only
    pickups before ``start`` are learned from; without any, no trips are expected.
    """
    hours = days * _DAY
    history = HISTORY_WEEKS * _WEEK
    pickup = F.col("tpep_pickup_datetime")
    since = F.datediff(F.to_date(pickup), F.lit(start.date())) * _DAY + F.hour(pickup) - start.hour
    hourly = trips.where(pickup.isNotNull()).groupBy("pickup_borough", since.alias("hour")).count()

    def forecast(borough: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(history + hours)
        near = borough[borough["hour"].between(-history, hours - 1)]
        counts[near["hour"].to_numpy() + history] = near["count"].to_numpy()
        past = counts[:history]
        first = int(np.flatnonzero(past)[0]) // _WEEK * _WEEK if past.any() else history - _WEEK
        return pd.DataFrame({
            "pickup_borough": borough["pickup_borough"].iloc[0], "hour": np.arange(hours),
            "actual_trips": counts[history:].astype("int64"), "predicted_trips": forecast_hours(past[first:], hours),
        })

    found = hourly.groupBy("pickup_borough").applyInPandas(forecast, "pickup_borough string, hour int, actual_trips long, predicted_trips double")
    hour_start = F.lit(start).cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("hour"))
    return found.select("pickup_borough", hour_start.alias("hour_start"), "actual_trips", "predicted_trips")
