"""Trips under way at once, against counting every moment; zone lookups without repeated ids."""

import datetime as dt
import os
import random

from meterflow import jobs
from meterflow.functions.rules import CLEAN_RULE_NAMES
from meterflow.operators import audits, clean, enrich
from meterflow.operators.reports import peak_trips_under_way
from tests.conftest import normalize

TIMES = "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz"


def at(text):
    return dt.datetime.fromisoformat(f"2024-03-{text}")


def peaks(spark, trips):
    return {r.trip_date.day: (r.peak_trips, r.peak_start) for r in peak_trips_under_way(spark.createDataFrame(trips, TIMES)).collect()}


def test_trips_over_midnight(spark):
    trips = [(at("09 23:50"), at("10 00:10")), (at("10 00:00"), at("10 00:05")), (at("10 00:10"), at("10 00:20"))]
    assert peaks(spark, trips) == {9: (1, at("09 23:50")), 10: (2, at("10 00:00"))}
    # Made-up odd trips: until midnight, a whole day, too long, backwards, without a time.
    odd = [(at("01 23:00"), at("02 00:00")), (at("04 00:00"), at("05 00:00")), (at("06 01:00"), at("07 01:01")), (at("08 02:00"), at("08 01:00")), (None, at("08 01:00"))]
    assert peaks(spark, odd) == {1: (1, at("01 23:00")), 4: (1, at("04 00:00"))}
    assert peaks(spark, []) == {}


def test_equals_counting_every_moment(spark):
    rng = random.Random(5)
    trips = []
    for _ in range(150):
        start = at("11 00:00") + dt.timedelta(minutes=rng.randrange(3000))
        trips.append((start, start + dt.timedelta(minutes=rng.randrange(1, 300))))
    want = {}
    for minute in range(3400):
        now = at("11 00:00") + dt.timedelta(minutes=minute)
        n = sum(a <= now < b for a, b in trips)
        if n > want.get(now.day, (0, None))[0]:
            want[now.day] = (n, now)
    assert peaks(spark, trips) == want


def test_zone_ids_become_unique(spark, data_root):
    for folder in ("sf0.001", "odd"):
        root = os.path.join(data_root, folder)
        t = jobs.TripTables(spark, root)
        kept = jobs.load_taxi_zones(spark, root)
        rejected = jobs.results_of(spark, root).open().table("rejected_zones")
        assert normalize(kept.unionByName(rejected).collect()) == normalize(t.taxi_zones.collect())
        assert kept.count() == t.taxi_zones.select("LocationID").distinct().count() and rejected.count() > 0
        cleaned = clean.clean_trips(t.raw_trips)
        gate = {r.check: r.failing_rows for r in audits.quality_gate(cleaned, kept).collect()}
        assert gate["zone_id_unique"] == 0 and len(gate) == len(CLEAN_RULE_NAMES) + 1
        assert enrich.with_pickup_borough(cleaned, kept).count() == cleaned.count()
        again, none = enrich.unique_zones(kept.orderBy("Zone"))
        assert normalize(again.collect()) == normalize(kept.collect()) and none.count() == 0
