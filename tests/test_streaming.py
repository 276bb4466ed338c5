"""Streaming jobs end equal to their batch counterparts, across restarts."""

import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from meterflow.jobs import TripTables
from meterflow.operators import clean, reports
from meterflow.plans.load import log_table_for
from meterflow.schema import RAW_NAMES, RAW_SCHEMA
from meterflow.sources.tables import Warehouse, append_raw, ensure_raw_table, partition_files
from meterflow.streaming import trips
from tests.conftest import normalize


def _two_waves(spark, t, source):
    raw = t.raw_trips
    first = raw.where(F.col("source_file") < "yellow_tripdata_2023")
    second = raw.where(~(F.col("source_file") < "yellow_tripdata_2023") | F.col("source_file").isNull())
    return first, second


def _run(start, source, waves):
    for wave in waves:
        wave.repartition(3, "source_file").write.mode("append").parquet(source)
        start().awaitTermination()


def test_streaming_clean_and_demand(spark, data_root):
    t = TripTables(spark, os.path.join(data_root, "sf0.001"))
    base = tempfile.mkdtemp(prefix="stream-")
    source = f"{base}/raw"
    waves = _two_waves(spark, t, source)
    out, c1 = f"{base}/clean", f"{base}/c1"
    wh = Warehouse.fresh(spark).ensure(spark)
    table = wh.table("demand")
    for wave in waves:
        wave.repartition(3, "source_file").write.mode("append").parquet(source)
        trips.start_clean_trips(trips.read_raw_stream(spark, source, 1), out, c1).awaitTermination()
        trips.start_demand_over_time(trips.read_raw_stream(spark, source, 1), table, f"{base}/c2").awaitTermination()
    expected_clean = clean.clean_trips(t.raw_trips)
    assert normalize(spark.read.parquet(out).select(*RAW_NAMES).collect()) == normalize(expected_clean.collect())
    expected = reports.demand_over_time(expected_clean)
    assert normalize(spark.table(table).collect()) == normalize(expected.collect())
    # A restart with no new files changes nothing.
    trips.start_clean_trips(trips.read_raw_stream(spark, source, 1), out, c1).awaitTermination()
    assert spark.read.parquet(out).count() == expected_clean.count()


def test_streaming_mart(spark, data_root):
    t = TripTables(spark, os.path.join(data_root, "sf0.001"))
    base = tempfile.mkdtemp(prefix="stream-")
    source = f"{base}/raw"
    wh = Warehouse.fresh(spark).ensure(spark)
    table = wh.table("mart")
    zones = t.taxi_zones
    _run(lambda: trips.start_mart_trips_summary(trips.read_raw_stream(spark, source, 2), zones, table, f"{base}/c"),
         source, _two_waves(spark, t, source))
    cols = reports.MART_KEYS + [m.name for m in reports.MART_MEASURES]
    expected = reports.mart_trips_summary(clean.stg_trips(t.raw_trips), zones)
    assert normalize(spark.table(table).select(*cols).collect()) == normalize(expected.collect())


def _landing(spark, files):
    """Rows of made-up monthly files: (source_file, number of rows)."""
    raw = spark.createDataFrame([], RAW_SCHEMA)
    rows = [tuple(i if f.name == "VendorID" else name if f.name == "source_file" else None for f in raw.schema) for name, n in files for i in range(n)]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_month_over_several_files_and_batches(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    raw = Warehouse.fresh(spark).ensure(spark).table("trips")
    held, new, later = (f"yellow_tripdata_2021-0{m}.parquet" for m in (1, 2, 3))
    ensure_raw_table(spark, raw)
    append_raw(_landing(spark, [(held, 4)]), raw)

    def start(**more):
        stream = spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{base}/in")
        poor = spark.readStream.schema("VendorID long, source_file string").parquet(f"{base}/poor")
        return trips.start_trip_load([stream, poor], raw, log_table_for(raw), f"{base}/c", **more)

    def counts():
        spark.catalog.refreshTable(raw)
        return {r[0]: r[1] for r in spark.table(raw).groupBy("source_file").count().collect()}

    spark.createDataFrame([(1, "poor.parquet")], "VendorID long, source_file string").write.parquet(f"{base}/poor")
    _landing(spark, [(held, 9), (new, 50)]).repartition(3).write.parquet(f"{base}/in")
    start().awaitTermination()
    assert counts() == {held: 4, new: 50}
    first_files = partition_files(spark, raw)
    failed = spark.table(log_table_for(raw)).where("event = 'failed'").collect()
    assert [r.source_file for r in failed] == ["poor.parquet"] and "total_amount" in failed[0].error
    # More of the same month and a new one arrive while the stream keeps running.
    query = start(trigger={"processingTime": "1 second"})
    try:
        _landing(spark, [(new, 7), (later, 5)]).repartition(2).write.mode("append").parquet(f"{base}/in")
        for _ in range(60):
            query.processAllAvailable()
            if counts().get(later) == 5 and counts()[new] == 57:
                break
    finally:
        query.stop()
    assert counts() == {held: 4, new: 57, later: 5}
    files = partition_files(spark, raw)
    assert all(set(names) <= set(files[month]) for month, names in first_files.items())  # nothing is rewritten
    # The last micro-batches were written, but the stream stopped before it noted the last one as done.
    last = max(int(n) for n in os.listdir(f"{base}/c/commits") if n.isdigit())
    os.remove(f"{base}/c/commits/{last}")
    os.remove(f"{base}/c/commits/.{last}.crc")
    start().awaitTermination()
    assert partition_files(spark, raw) == files


def test_a_batch_that_stopped_half_way_is_completed(spark, monkeypatch):
    base = tempfile.mkdtemp(prefix="stream-")
    raw = Warehouse.fresh(spark).ensure(spark).table("trips")
    one, two = (f"yellow_tripdata_2021-0{m}.parquet" for m in (1, 2))
    _landing(spark, [(one, 30), (two, 20)]).coalesce(1).write.parquet(f"{base}/in")

    def start():
        return trips.start_trip_load([spark.readStream.schema(RAW_SCHEMA).parquet(f"{base}/in")], raw, log_table_for(raw), f"{base}/c")

    def only_one(rows, table):
        append_raw(rows.where(F.col("source_file") == one), table)
        raise RuntimeError("stopped by the test")

    monkeypatch.setattr(trips, "append_raw", only_one)
    with pytest.raises(StreamingQueryException):
        start().awaitTermination()
    monkeypatch.undo()
    files = partition_files(spark, raw)
    assert set(files) == {one}
    start().awaitTermination()
    assert partition_files(spark, raw)[one] == files[one]
    assert dict(spark.table(raw).groupBy("source_file").count().collect()) == {one: 30, two: 20}


def test_streaming_directory_load(spark):
    import pyarrow.parquet as pq

    from tests.test_loading import _file_table

    folder = tempfile.mkdtemp(prefix="landing-stream-")
    pq.write_table(_file_table(5, 1), f"{folder}/yellow_tripdata_2020-01.parquet")
    pq.write_table(_file_table(3, 3, fee_name="Airport_fee", extra=True), f"{folder}/yellow_tripdata_2020-03.parquet")
    pq.write_table(_file_table(2, 6, drop="total_amount"), f"{folder}/yellow_tripdata_2020-06.parquet")
    wh = Warehouse.fresh(spark).ensure(spark)
    raw, log = wh.table("trips"), wh.table("trips_load_log")
    ckpt = tempfile.mkdtemp(prefix="ckpt-")
    trips.start_directory_load(spark, folder, raw, log, ckpt).awaitTermination()
    assert dict(spark.table(raw).groupBy("source_file").count().collect()) == {
        "yellow_tripdata_2020-01.parquet": 5, "yellow_tripdata_2020-03.parquet": 3}
    failed = spark.table(log).where(F.col("event") == "failed").select("source_file").collect()
    assert [r[0] for r in failed] == ["yellow_tripdata_2020-06.parquet"]
    # A new month arrives in a subfolder with the older integer layout; restart.
    os.makedirs(f"{folder}/2020")
    pq.write_table(_file_table(4, 2), f"{folder}/2020/yellow_tripdata_2020-02.parquet")
    trips.start_directory_load(spark, folder, raw, log, ckpt).awaitTermination()
    counts = dict(spark.table(raw).groupBy("source_file").count().collect())
    assert counts["yellow_tripdata_2020-02.parquet"] == 4 and sum(counts.values()) == 12
    assert spark.table(raw).columns == RAW_NAMES
