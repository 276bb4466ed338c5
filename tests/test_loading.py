"""Loading monthly files: schema drift, bad files, reruns and interrupted loads."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meterflow.jobs import TripTables
from meterflow.plans.load import load_new_files, pending_names, write_log, ensure_log
from meterflow.schema import FILE_COLUMNS, RAW_NAMES
from meterflow.sources.landing import missing_months
from meterflow.sources.landing_area import DirectoryLanding, file_schemas
from meterflow.sources.tables import Warehouse, append_raw, ensure_raw_table
from tests.conftest import normalize


def _file_table(n, month, *, passenger_type=pa.int64(), fee_name="airport_fee", fee_type=pa.float64(),
                id_type=pa.int64(), extra=False, drop=None):
    # Made-up trips for this test.
    cols = {}
    types = {
        "VendorID": id_type, "tpep_pickup_datetime": pa.timestamp("us"), "tpep_dropoff_datetime": pa.timestamp("us"),
        "passenger_count": passenger_type, "RatecodeID": pa.float64(), "store_and_fwd_flag": pa.string(),
        "PULocationID": id_type, "DOLocationID": id_type, "payment_type": pa.int64(),
    }
    for name, _ in FILE_COLUMNS:
        if name == drop:
            continue
        typ = types.get(name, pa.float64())
        if name in ("tpep_pickup_datetime", "tpep_dropoff_datetime"):
            values = [dt.datetime(2020, month, 1 + i % 28, i % 24) for i in range(n)]
        elif name == "store_and_fwd_flag":
            values = ["N"] * n
        elif name == "airport_fee":
            name, typ = fee_name, fee_type
            values = [None] * n if fee_type == pa.null() else [0.0] * n
        else:
            values = [i % 5 + 1 for i in range(n)]
            if typ == pa.float64():
                values = [float(v) for v in values]
        cols[name] = pa.array(values, type=typ)
    if extra:
        cols["unused_column"] = pa.array(["x"] * n)
    return pa.table(cols)


@pytest.fixture()
def landing_dir():
    d = tempfile.mkdtemp(prefix="landing-")
    pq.write_table(_file_table(5, 1), f"{d}/yellow_tripdata_2020-01.parquet")
    pq.write_table(_file_table(4, 2, passenger_type=pa.float64(), fee_type=pa.null()),
                   f"{d}/yellow_tripdata_2020-02.parquet")
    pq.write_table(_file_table(3, 3, fee_name="Airport_fee", id_type=pa.int32(), extra=True),
                   f"{d}/yellow_tripdata_2020-03.parquet")
    with open(f"{d}/yellow_tripdata_2020-05.parquet", "wb") as f:
        f.write(b"this is not parquet")  # deliberately corrupt file, made up for the test
    pq.write_table(_file_table(2, 6, drop="total_amount"), f"{d}/yellow_tripdata_2020-06.parquet")
    pq.write_table(_file_table(0, 7), f"{d}/yellow_tripdata_2020-07.parquet")
    with open(f"{d}/notes.txt", "w") as f:
        f.write("not a trip file")
    return d


def test_directory_load_and_rerun(spark, landing_dir):
    wh = Warehouse.fresh(spark).ensure(spark)
    raw = wh.table("trips")
    report = {r.source_file: r for r in load_new_files(spark, DirectoryLanding(spark, landing_dir), raw).collect()}
    assert {n: r.status for n, r in report.items()} == {
        "yellow_tripdata_2020-01.parquet": "loaded",
        "yellow_tripdata_2020-02.parquet": "loaded",
        "yellow_tripdata_2020-03.parquet": "loaded",
        "yellow_tripdata_2020-05.parquet": "failed",
        "yellow_tripdata_2020-06.parquet": "failed",
        "yellow_tripdata_2020-07.parquet": "empty",
    }
    assert "total_amount" in report["yellow_tripdata_2020-06.parquet"].error
    table = spark.table(raw)
    assert table.columns == RAW_NAMES
    assert dict(table.groupBy("source_file").count().collect()) == {
        "yellow_tripdata_2020-01.parquet": 5, "yellow_tripdata_2020-02.parquet": 4, "yellow_tripdata_2020-03.parquet": 3,
    }
    assert dict(table.schema.simpleString() and [(f.name, f.dataType.simpleString()) for f in table.schema.fields])[
        "passenger_count"] == "double"
    assert table.where(F.col("airport_fee").isNotNull() & (F.col("source_file") == "yellow_tripdata_2020-02.parquet")).count() == 0
    # A second run retries the failed and empty files and adds nothing.
    again = {r.source_file: r.status for r in load_new_files(spark, DirectoryLanding(spark, landing_dir), raw).collect()}
    assert set(again) == {"yellow_tripdata_2020-05.parquet", "yellow_tripdata_2020-06.parquet",
                          "yellow_tripdata_2020-07.parquet"}
    assert spark.table(raw).count() == 12
    gaps = sorted(r[0] for r in missing_months(spark.table(raw), "2020-06-30").collect())
    assert gaps == [f"yellow_tripdata_2020-{m:02d}.parquet" for m in range(4, 13)]


def test_rewritten_file_is_not_reloaded(spark, landing_dir):
    wh = Warehouse.fresh(spark).ensure(spark)
    raw = wh.table("trips")
    load_new_files(spark, DirectoryLanding(spark, landing_dir), raw)
    pq.write_table(_file_table(9, 1), f"{landing_dir}/yellow_tripdata_2020-01.parquet")
    load_new_files(spark, DirectoryLanding(spark, landing_dir), raw)
    assert spark.table(raw).where(F.col("source_file") == "yellow_tripdata_2020-01.parquet").count() == 5


def _expected_after_load(t):
    names = {r[0] for r in t.raw_trips.select("source_file").distinct().collect()}
    from meterflow.sources.conform import conform_all

    new = conform_all(t.layouts).where(~F.col("source_file").isin([n for n in names if n]))
    listed = {r[0] for r in t.landing().objects().select(F.substring_index("object_name", "/", -1)).collect()}
    return t.raw_trips.unionByName(new.where(F.col("source_file").isin(sorted(listed))))


def test_interrupted_load_resumes(spark, data_root):
    t = TripTables(spark, os.path.join(data_root, "sf0.001"))
    wh = Warehouse.fresh(spark).ensure(spark)
    raw, log = wh.table("trips"), wh.table("trips_load_log")
    ensure_raw_table(spark, raw)
    append_raw(t.raw_trips, raw)
    ensure_log(spark, log)
    landing = t.landing()
    pending = pending_names(spark, landing.objects(), raw)
    read = landing.read(pending)
    loadable = [n for n in pending if read.counts.get(n, 0) > 0]
    # Simulate a stop: one file written but not logged, the next half written.
    whole, partial = loadable[0], loadable[1]
    write_log(spark, log, [(whole, "started", read.counts[whole], None)])
    append_raw(read.rows.where(F.col("source_file") == whole), raw)
    write_log(spark, log, [(partial, "started", read.counts[partial], None)])
    append_raw(read.rows.where(F.col("source_file") == partial).limit(read.counts[partial] // 2), raw)
    report = load_new_files(spark, landing, raw, log)
    assert whole not in {r.source_file for r in report.collect()}
    assert normalize(spark.table(raw).select(*RAW_NAMES).collect()) == normalize(_expected_after_load(t).collect())
    # A rerun adds nothing; only the zero-row files are still pending.
    before = spark.table(raw).count()
    assert {r.status for r in load_new_files(spark, landing, raw, log).collect()} <= {"empty"}
    assert spark.table(raw).count() == before


def test_schemas_are_read_by_tasks_as_spark_reads_them(spark, landing_dir):
    paths = [r.object_name for r in DirectoryLanding(spark, landing_dir).objects().collect() if r.object_name.endswith(".parquet")]
    found = file_schemas(spark, paths)
    assert len(found) >= 2
    for path, schema in found.items():
        assert schema.simpleString() == spark.read.parquet(path).schema.simpleString()
