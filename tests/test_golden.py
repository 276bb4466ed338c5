"""Twelve hand-made trips covering NULLs, the model-data cutoff, unmatched
zones and rounding; expected values are worked out by hand."""

import datetime as dt
import functools

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators import audits, clean, reports
from meterflow.functions.rules import ml_window
from meterflow.schema import RAW_SCHEMA

T = dt.datetime
D = dt.date


def _trip(pickup, passengers, distance, pu, do, payment, fare, tip, tolls, cong, airport, total):
    # Made-up trips for this test.
    return (
        1, pickup, pickup + dt.timedelta(minutes=10), passengers, float(distance), 1.0, "N", pu, do, payment,
        float(fare), 0.0, 0.5, float(tip), float(tolls), 1.0, float(total), cong, airport,
        f"yellow_tripdata_{pickup:%Y-%m}.parquet",
    )


ROWS = [
    _trip(T(2024, 10, 31, 23, 59, 59), 1.0, 2, 161, 4, 1, 10, 2, 0, 2.5, 0.0, 16),
    _trip(T(2024, 11, 1, 0, 0, 0), 2.0, 4, 161, 132, 1, 20, 4, 0, 2.5, 0.0, 28),
    _trip(T(2024, 11, 1, 0, 30, 0), 1.0, 6, 4, 132, 1, 30, 6, 0, 2.5, 0.0, 40),
    _trip(T(2024, 11, 1, 8, 0, 0), 2.5, 17, 132, 161, 2, 70, 0, 7, 0.0, 1.75, 80.25),
    _trip(T(2024, 11, 2, 8, 15, 0), 0.4, 1, 999, 999, 0, 5, 0, 0, None, None, 6.5),
    _trip(T(2098, 1, 1, 12, 0, 0), 1.0, 3, 4, 1, 2, 12, 0, 0, 0.0, 0.0, 13.5),
    _trip(T(2024, 11, 1, 9, 0, 0), 0.0, 2, 4, 4, 1, 10, 2, 0, 2.5, 0.0, 16),
    _trip(T(2024, 11, 1, 9, 0, 0), None, 2, 4, 4, 1, 10, 2, 0, 2.5, 0.0, 16),
    _trip(T(2024, 11, 1, 9, 0, 0), 1.0, 0, 4, 4, 1, 10, 2, 0, 2.5, 0.0, 16),
    _trip(T(2024, 11, 1, 9, 0, 0), 1.0, 2, 4, 4, 6, 10, 2, 0, 2.5, 0.0, 16),
    _trip(T(2024, 11, 1, 9, 0, 0), 1.0, 2, 4, 4, None, 10, 2, 0, 2.5, 0.0, 16),
    _trip(T(2024, 11, 1, 9, 0, 0), 1.0, 2, 4, 4, 1, 10, 2, 0, 2.5, 0.0, -16),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, RAW_SCHEMA)


@pytest.fixture(scope="module")
def zones(spark):
    return spark.createDataFrame([(1, "EWR"), (4, "Manhattan"), (132, "Queens"), (161, "Manhattan")],
                                 "LocationID bigint, Borough string")


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_clean_and_staging(raw):
    cleaned = clean.clean_trips(raw)
    assert cleaned.count() == 6
    assert clean.clean_trips(cleaned).count() == 6
    assert [r.passenger_count for r in clean.stg_trips(raw).orderBy("pickup_datetime").collect()] == [1, 2, 1, 3, 0, 1]


def test_ml_window(raw):
    ml = clean.ml_dataset(clean.clean_trips(raw), "2025-06-30")
    assert sorted(r.total_amount for r in ml.collect()) == [28.0, 40.0, 80.25]


def test_audits(raw):
    assert _rows(audits.clean_audit(raw)) == [(12, 6, 6, 50.0)]
    assert _rows(audits.ml_audit(clean.clean_trips(raw), ml_window("2025-06-30"))) == [(6, 3, 50.0)]


def test_demand_over_time(raw):
    assert _rows(reports.demand_over_time(clean.clean_trips(raw))) == [
        (D(2024, 10, 31), 1, 16.0, 16.0),
        (D(2024, 11, 1), 3, 49.42, 148.25),
        (D(2024, 11, 2), 1, 6.5, 6.5),
        (D(2098, 1, 1), 1, 13.5, 13.5),
    ]


def test_trips_by_borough(raw, zones):
    assert sorted(_rows(reports.trips_by_borough(clean.clean_trips(raw), zones)), key=repr) == sorted([
        ("Manhattan", D(2024, 10, 31), 1, 16.0),
        ("Manhattan", D(2024, 11, 1), 2, 34.0),
        ("Queens", D(2024, 11, 1), 1, 80.25),
        (None, D(2024, 11, 2), 1, 6.5),
        ("Manhattan", D(2098, 1, 1), 1, 13.5),
    ], key=repr)


def test_trips_by_hour(raw):
    assert _rows(reports.trips_by_hour(clean.clean_trips(raw))) == [
        (0, 2, 34.0, 5.0), (8, 2, 43.38, 9.0), (12, 1, 13.5, 3.0), (23, 1, 16.0, 2.0)
    ]


def test_revenue_over_time(raw):
    assert _rows(reports.revenue_over_time(clean.clean_trips(raw))) == [
        (D(2024, 10, 31), 10.0, 2.0, 0.0, 2.5, 0.0, 16.0, 1),
        (D(2024, 11, 1), 120.0, 10.0, 7.0, 5.0, 1.75, 148.25, 3),
        (D(2024, 11, 2), 5.0, 0.0, 0.0, None, None, 6.5, 1),
        (D(2098, 1, 1), 12.0, 0.0, 0.0, 0.0, 0.0, 13.5, 1),
    ]


def test_payment_type_breakdown(raw):
    assert _rows(reports.payment_type_breakdown(clean.clean_trips(raw))) == [
        (1, "Credit card", 3, 4.0, 84.0, 50.0),
        (2, "Cash", 2, 0.0, 93.75, 33.33),
        (0, None, 1, 0.0, 6.5, 16.67),
    ]


def test_avg_fare_by_borough(raw, zones):
    assert _rows(reports.avg_fare_by_borough(clean.clean_trips(raw), zones)) == [
        ("Queens", 1, 70.0, 0.0, 17.0, 80.25, 80.25),
        ("Manhattan", 4, 18.0, 3.0, 3.75, 24.38, 97.5),
        (None, 1, 5.0, 0.0, 1.0, 6.5, 6.5),
    ]


def test_mart(raw, zones):
    mart = reports.mart_trips_summary(clean.stg_trips(raw), zones)
    rows = _rows(mart)
    assert len(rows) == 5
    multi = [r for r in rows if r[7] > 1]
    assert multi == [(D(2024, 11, 1), 2024, 11, 0, "Manhattan", "Queens", 1, 2, 34.0, 5.0, 5.0, 68.0)]


def test_tip_rate(raw, zones):
    assert _rows(reports.tip_rate_by_borough(clean.clean_trips(raw), zones)) == [("Manhattan", 3, 4.0, 20.0, 20.0)]


def test_trip_durations(spark, raw):
    def ending_after(seconds):
        end = F.col("tpep_pickup_datetime") + F.make_dt_interval(secs=F.lit(seconds))
        return raw.limit(1).withColumn("tpep_dropoff_datetime", end.cast("timestamp_ntz"))

    trips = [ending_after(s) for s in (-60, 0, 1, 86400, 86401)] + [raw.limit(1).withColumn("tpep_dropoff_datetime", F.lit(None).cast("timestamp_ntz"))]
    assert _rows(audits.trip_duration_outliers(functools.reduce(DataFrame.unionByName, trips))) == [("yellow_tripdata_2024-10.parquet", 6, 2, 1)]


def test_rule_audits(raw, zones):
    # of the six removed rows two lack a value and four break a rule
    assert sorted(_rows(audits.filter_rule_breakdown(raw))) == [
        ("passenger_count_positive", 2, 16.67), ("payment_type_not_voided", 2, 16.67),
        ("total_amount_positive", 1, 8.33), ("trip_distance_positive", 1, 8.33),
    ]
    gate = audits.quality_gate(raw, zones.union(zones.where("LocationID = 4")))
    assert {r.check: r.failing_rows for r in gate.collect()}["zone_id_unique"] == 2
    assert not audits.gate_passed(gate)
    assert audits.gate_passed(audits.quality_gate(clean.clean_trips(raw), zones))


def test_file_audits(raw, zones):
    late = raw.limit(1).withColumn("source_file", F.lit("yellow_tripdata_2024-11.parquet"))
    rows = raw.union(late).union(raw.limit(1))
    november = {r.source_file: r for r in audits.late_rows_by_file(rows).collect()}["yellow_tripdata_2024-11.parquet"]
    assert (november.file_rows, november.off_month_rows) == (11, 1)
    assert (november.earliest_pickup, november.latest_pickup) == (T(2024, 10, 31, 23, 59, 59), T(2024, 11, 2, 8, 15))
    october = ("yellow_tripdata_2024-10.parquet", 2, 1, 1)
    assert october in _rows(audits.duplicate_trip_rows(rows))
    assert ("yellow_tripdata_2024-10.parquet", 1, 1, 0, 0.0) in _rows(audits.per_file_clean_audit(raw))
    assert _rows(audits.unmatched_zone_trips(raw, zones)) == [(999, 1, 1)]


def test_reupload_conflicts(raw):
    november = raw.where("source_file = 'yellow_tripdata_2024-11.parquet'")
    october = raw.where("source_file = 'yellow_tripdata_2024-10.parquet'")
    landing = november.limit(3).union(october)
    assert sorted(_rows(audits.reupload_conflicts(raw, landing))) == [
        ("yellow_tripdata_2024-10.parquet", 1, 1, True), ("yellow_tripdata_2024-11.parquet", 10, 3, False),
    ]


def test_reupload_conflicts_spreads_rows_before_counting_them(raw, capsys):
    audits.reupload_conflicts(raw, raw).explain()
    plan = capsys.readouterr().out  # the first step comes last
    assert plan.rfind("REBALANCE_PARTITIONS_BY_COL") > plan.rfind("HashAggregate")
