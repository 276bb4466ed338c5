"""Properties of the reports that hold for any input."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from meterflow.jobs import TripTables
from meterflow.operators import clean, reports
from meterflow.sources.landing import read_zones
from tests.conftest import normalize


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return TripTables(spark, os.path.join(data_root, "odd"))


def _all_reports(raw, zones):
    cleaned, stg = clean.clean_trips(raw), clean.stg_trips(raw)
    return {
        "demand_over_time": reports.demand_over_time(cleaned),
        "trips_by_borough": reports.trips_by_borough(cleaned, zones),
        "trips_by_hour": reports.trips_by_hour(cleaned),
        "revenue_over_time": reports.revenue_over_time(cleaned),
        "payment_type_breakdown": reports.payment_type_breakdown(cleaned),
        "avg_fare_by_borough": reports.avg_fare_by_borough(cleaned, zones),
        "mart_trips_summary": reports.mart_trips_summary(stg, zones),
    }


def test_trip_counts_add_up(tables):
    raw, zones = tables.raw_trips, tables.taxi_zones
    cleaned = clean.clean_trips(raw).count()
    joined = reports.with_pickup_borough(clean.clean_trips(raw), zones).count()
    routed = reports.with_route_boroughs(clean.stg_trips(raw), zones).count()
    expected = {"trips_by_borough": joined, "avg_fare_by_borough": joined, "mart_trips_summary": routed}
    for name, df in _all_reports(raw, zones).items():
        assert df.agg(F.sum("total_trips")).first()[0] == expected.get(name, cleaned), name


def test_cleaning_is_idempotent_and_staging_keeps_rows(tables):
    raw = tables.raw_trips
    once = clean.clean_trips(raw)
    assert normalize(clean.clean_trips(once).collect()) == normalize(once.collect())
    assert clean.stg_trips(raw).count() == once.count()


def test_results_do_not_depend_on_partitioning(spark, tables):
    raw, zones = tables.raw_trips, tables.taxi_zones
    base = {k: normalize(v.collect()) for k, v in _all_reports(raw, zones).items()}
    shuffled = raw.repartition(13, F.rand(5))
    for name, df in _all_reports(shuffled, zones).items():
        assert normalize(df.collect()) == base[name], name


def test_results_do_not_depend_on_session_time_zone(spark, tables):
    raw, zones = tables.raw_trips, tables.taxi_zones
    base = {k: normalize(v.collect()) for k, v in _all_reports(raw, zones).items()}
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for name, df in _all_reports(raw, zones).items():
            assert normalize(df.collect()) == base[name], name
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_zones_read_from_csv(spark, tables):
    folder = tempfile.mkdtemp(prefix="zones-")
    (tables.taxi_zones.select("LocationID", "Borough").coalesce(1).write.option("header", "true")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(f"{folder}/z"))
    csv = [f for f in os.listdir(f"{folder}/z") if f.endswith(".csv")][0]
    zones = read_zones(spark, f"{folder}/z/{csv}")
    assert dict(zones.dtypes)["LocationID"] == "bigint"
    cleaned = clean.clean_trips(tables.raw_trips)
    a = reports.trips_by_borough(cleaned, zones).collect()
    b = reports.trips_by_borough(cleaned, tables.taxi_zones).collect()
    assert normalize(a) == normalize(b)
