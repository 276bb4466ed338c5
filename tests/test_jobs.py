"""Jobs keep each data folder's tables apart and read time exactly."""

import json
import os
import subprocess
import sys

from pyspark.sql import functions as F

from meterflow import jobs
from meterflow.operators import audits, clean, reports
from meterflow.plans import refresh
from meterflow.schema import RAW_SCHEMA
from meterflow.sources.conform import conform_trips
from meterflow.sources.tables import checkpoint_root


def test_folders_do_not_share_tables(spark, data_root):
    small, odd = (os.path.join(data_root, f) for f in ("sf0.001", "odd"))
    first = jobs.clean_trips(spark, small)
    n = first.count()
    assert jobs.clean_trips(spark, odd).count() != n
    assert first.count() == n == jobs.clean_trips(spark, small).count()


def test_both_hours_of_an_autumn_clock_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([(s,) for s in (1604208600, 1604212200)], "s long")
        others = [F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA if f.name != "tpep_pickup_datetime"]
        trips = rows.select(F.timestamp_seconds("s").alias("tpep_pickup_datetime"), *others)
        got = [r[0] for r in conform_trips(trips).select(F.col("tpep_pickup_datetime").cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(got) == ["2020-11-01 05:30:00", "2020-11-01 06:30:00"]


def test_names_without_a_real_month_are_left_out(spark):
    columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA if f.name != "source_file"]
    names = spark.createDataFrame([("yellow_tripdata_2024-13.parquet",), ("yellow_tripdata_9999-12.parquet",)], "source_file string")
    got = audits.late_rows_by_file(names.select(*columns, "source_file")).collect()
    assert [r.source_file for r in got] == ["yellow_tripdata_9999-12.parquet"]


READ_RESULTS = """
import json, sys
from pyspark.sql import SparkSession
from meterflow import jobs
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", sys.argv[1]).getOrCreate()
counts = {r.object_name: r.row_count for r in jobs.reopen_stored_results(spark, sys.argv[2]).collect()}
counts["by SQL"] = spark.sql("select sum(total_trips) from demand_over_time").first()[0]
print(json.dumps(counts))
"""


def _files(folder):
    return sorted(os.path.join(at, name) for at, _, names in os.walk(folder) for name in names)


def test_another_application_opens_all_results(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    jobs.store_results(spark, root, "2025-06-30")
    shared = checkpoint_root(spark)
    stored = _files(shared.removeprefix("file://"))
    out = subprocess.run([sys.executable, "-c", READ_RESULTS, shared, root], capture_output=True, text=True, check=True).stdout
    got = json.loads(out.splitlines()[-1])
    t = jobs.TripTables(spark, root)
    cleaned = clean.clean_trips(t.raw_trips)
    ml = clean.ml_dataset(cleaned, "2025-06-30").count()
    want = {name: view(cleaned, t.taxi_zones).count() for name, view in refresh.VIEWS.items()}
    want |= {"clean_trips": cleaned.count(), "by SQL": cleaned.count(), "ml_dataset": ml, "trip_total_model": ml}
    want["mart_trips_summary"] = reports.mart_trips_summary(clean.stg_trips(t.raw_trips), t.taxi_zones).count()
    assert got == want
    assert _files(shared.removeprefix("file://")) == stored  # nothing was built anew


def test_views_follow_the_stored_table_of_their_own_folder(spark, data_root):
    small, odd = (os.path.join(data_root, f) for f in ("sf0.001", "odd"))
    jobs.publish_dashboard_views(spark, small)
    days = jobs.stored_results(spark, small)["demand_over_time"].count()
    jobs.demand_over_time(spark, odd)
    assert jobs.stored_results(spark, small)["demand_over_time"].count() == days
    results = jobs.results_of(spark, small)
    few = jobs.TripTables(spark, small).raw_trips.where("tpep_pickup_datetime < '2021-02-01'")
    results.publish({refresh.CLEANED: refresh.write_cleaned(results, few)})
    assert 0 < jobs.stored_results(spark, small)["demand_over_time"].count() < days
