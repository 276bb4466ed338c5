"""Physical plans: broadcast zone joins, pushed filters, no Python in reports."""

import os

from meterflow.jobs import TripTables
from meterflow.operators import clean, reports


def _plan(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_zone_joins_are_broadcast(spark, data_root):
    t = TripTables(spark, os.path.join(data_root, "sf0.01"))
    plan = _plan(reports.mart_trips_summary(clean.stg_trips(t.raw_trips), t.taxi_zones))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_cleaning_filters_reach_the_scan(spark, data_root):
    t = TripTables(spark, os.path.join(data_root, "sf0.01"))
    plan = _plan(clean.clean_trips(t.raw_trips))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")][0]
    for f in ["GreaterThan(passenger_count,0.0)", "GreaterThan(trip_distance,0.0)",
              "Not(EqualTo(payment_type,6))", "GreaterThan(total_amount,0.0)"]:
        assert f in pushed


def test_reports_prune_columns_and_stay_in_the_jvm(spark, data_root):
    t = TripTables(spark, os.path.join(data_root, "sf0.01"))
    df = reports.trips_by_hour(clean.clean_trips(t.raw_trips))
    plan = _plan(df)
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert schema == ("ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,passenger_count:double,"
                      "trip_distance:double,payment_type:bigint,total_amount:double>")
    assert "Python" not in plan and "ArrowEval" not in plan


def test_ml_window_is_pushed_as_timestamp_range(spark, data_root):
    t = TripTables(spark, os.path.join(data_root, "sf0.01"))
    plan = _plan(clean.ml_dataset(clean.clean_trips(t.raw_trips), "2025-06-30"))
    assert "GreaterThanOrEqual(tpep_pickup_datetime" in plan
    assert "LessThan(tpep_pickup_datetime" in plan
