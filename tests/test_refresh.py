"""Incremental refreshes equal full rebuilds, also after a stop; the weekly run is idempotent."""

import os

import pytest
from pyspark.sql import functions as F

from meterflow.jobs import TripTables
from meterflow.operators import clean, reports
from meterflow.plans import refresh
from meterflow.plans.load import load_new_files
from meterflow.schema import RAW_NAMES
from meterflow.sources import landing_sql
from meterflow.sources.conform import conform_all
from meterflow.sources.results import Results
from meterflow.sources.tables import Warehouse, append_raw, ensure_raw_table, files_by_month
from tests.conftest import assert_same, duck_for, normalize


@pytest.fixture()
def staged(spark, data_root):
    t = TripTables(spark, os.path.join(data_root, "sf0.001"))
    store = refresh.TripStore.in_warehouse(spark, Warehouse.fresh(spark).ensure(spark))
    ensure_raw_table(spark, store.raw)
    append_raw(t.raw_trips, store.raw, rebalance=True)
    return t, store


def build(spark, t, store):
    """Store everything that a dashboard reads over the raw table as it is."""
    new = refresh.write_dashboard(store.results, spark.table(store.raw), t.taxi_zones, files_by_month(spark, store.raw))
    return store.results.publish(new)


def rebuilt_mart(spark, t, store):
    return normalize(reports.mart_trips_summary(clean.stg_trips(spark.table(store.raw)), t.taxi_zones).collect())


class Stop(Exception):
    """Stands for a lost driver."""


def test_cleaned_append_equals_rebuild(spark, staged):
    t, store = staged
    stored = set(build(spark, t, store).table(refresh.CLEANED).inputFiles())
    after = refresh.load_and_append_cleaned(spark, t.landing(), store)
    assert normalize(after.collect()) == normalize(clean.clean_trips(spark.table(store.raw)).collect())
    assert stored < set(after.inputFiles())  # rows that were there are not rewritten
    again = refresh.load_and_append_cleaned(spark, t.landing(), store)
    assert again.inputFiles() == after.inputFiles()


def test_mart_upsert_equals_rebuild(spark, staged):
    t, store = staged
    before = {tuple(r) for r in build(spark, t, store).table(refresh.MART).collect()}
    after = refresh.load_and_upsert_mart(spark, t.landing(), t.taxi_zones, store)
    assert normalize(after.collect()) == rebuilt_mart(spark, t, store)
    # Groups in years no new row touched keep their stored rows.
    new_years = {r[0] for r in spark.table(store.raw).where(F.col("source_file") >= "yellow_tripdata_2025-03")
                 .select(F.year("tpep_pickup_datetime")).distinct().collect()}
    old_rows = {r for r in before if r[1] not in new_years}
    assert old_rows and old_rows <= {tuple(r) for r in after.collect()}


def test_a_month_that_grows_reaches_all_results(spark, staged):
    t, store = staged
    build(spark, t, store)
    month = "yellow_tripdata_2025-06.parquet"
    rows = conform_all(t.layouts).where(F.col("source_file") == month)
    for part in (0, 1):
        append_raw(rows.where(F.pmod(F.xxhash64("total_amount", "tpep_pickup_datetime"), F.lit(2)) == part), store.raw)
        now = store.results.publish({**refresh.update_cleaned(spark, store), **refresh.update_mart(spark, store, t.taxi_zones)})
        cleaned = clean.clean_trips(spark.table(store.raw))
        assert normalize(now.table(refresh.CLEANED).collect()) == normalize(cleaned.collect())
        assert normalize(now.table(refresh.MART).collect()) == rebuilt_mart(spark, t, store)
    assert cleaned.where(F.col("source_file") == month).count() > 1


@pytest.mark.parametrize("stop", [refresh.MART_STATE, refresh.MART])
def test_mart_refresh_after_a_stop(spark, staged, monkeypatch, stop):
    t, store = staged
    before = normalize(build(spark, t, store).table(refresh.MART).collect())
    write = Results.write

    def stopped(self, name, *args, **more):
        stored = write(self, name, *args, **more)
        if name == stop:
            raise Stop
        return stored

    monkeypatch.setattr(Results, "write", stopped)
    with pytest.raises(Stop):
        refresh.load_and_upsert_mart(spark, t.landing(), t.taxi_zones, store)
    monkeypatch.undo()
    assert normalize(store.results.open().table(refresh.MART).collect()) == before
    after = refresh.load_and_upsert_mart(spark, t.landing(), t.taxi_zones, store)
    assert normalize(after.collect()) == rebuilt_mart(spark, t, store)


@pytest.mark.parametrize("stop", [None, "raw", "results"])
def test_replaced_months(spark, staged, monkeypatch, data_root, stop):
    t, store = staged
    build(spark, t, store)
    exported = conform_all(t.layouts)
    files = dict(files_by_month(spark, store.raw))
    if stop:
        at = {"raw": (refresh, "overwrite_partitions"), "results": (Results, "publish")}[stop]

        def stopped(*args):
            raise Stop

        monkeypatch.setattr(*at, stopped)
        with pytest.raises(Stop):
            refresh.replace_reuploaded_files(spark, exported, t.taxi_zones, store)
        monkeypatch.undo()
    mart = refresh.replace_reuploaded_files(spark, exported, t.taxi_zones, store)
    con = duck_for(os.path.join(data_root, "sf0.001"))
    assert_same(mart, con, landing_sql.MART_AFTER_REPLACEMENT_SQL)
    assert_same(spark.table(store.raw).select(*RAW_NAMES), con, landing_sql.RAW_AFTER_REPLACEMENT_SQL)
    cleaned = store.results.open().table(refresh.CLEANED)
    assert normalize(cleaned.collect()) == normalize(clean.clean_trips(spark.table(store.raw)).collect())
    now = files_by_month(spark, store.raw)
    assert {m for m in files if files[m] != now[m]} == {"yellow_tripdata_2025-02.parquet"}
    version = store.results.open().version
    refresh.replace_reuploaded_files(spark, exported, t.taxi_zones, store)
    assert store.results.open().version == version and files_by_month(spark, store.raw) == now


def test_a_month_that_loses_all_its_groups(spark, staged):
    t, store = staged
    raw = spark.table(store.raw)
    month = "yellow_tripdata_2021-01.parquet"
    append_raw(raw.where(F.col("source_file") == month).limit(1).withColumns(
        {"source_file": F.lit("later.parquet"), "tpep_pickup_datetime": F.lit("1999-05-05 01:00:00").cast("timestamp_ntz"),
         "passenger_count": F.lit(1.0), "trip_distance": F.lit(1.0), "total_amount": F.lit(9.0), "payment_type": F.lit(1)}), store.raw)
    assert build(spark, t, store).table(refresh.MART).where("year = 1999").count() == 1
    voided = spark.table(store.raw).where("source_file = 'later.parquet'").withColumn("payment_type", F.lit(6).cast("long")).collect()
    refresh.replace_reuploaded_files(spark, spark.createDataFrame(voided, raw.schema), t.taxi_zones, store)
    assert store.results.open().table(refresh.MART).where("year = 1999").count() == 0
    assert store.results.open().table(refresh.CLEANED).where("source_file = 'later.parquet'").count() == 0


def test_dashboard_is_replaced_at_one_moment(spark, staged):
    t, store = staged
    old = build(spark, t, store)
    rows = {r.object_name: r for r in refresh.replace_dashboard(spark, t.landing(), t.taxi_zones, store).collect()}
    assert list(rows) == refresh.DASHBOARD
    raw = spark.table(store.raw)
    for name, row in rows.items():
        assert row.rows_before == row.rows_during == refresh.read_result(old, name).count()
    assert rows["clean_trips"].rows_after == rows["stg_trips"].rows_after == clean.clean_trips(raw).count() > rows["clean_trips"].rows_before
    assert rows["demand_over_time"].rows_after == reports.demand_over_time(clean.clean_trips(raw)).count()


def test_weekly_refresh_is_idempotent_and_gated(spark, staged):
    t, store = staged
    unique_zones = t.taxi_zones.dropDuplicates(["LocationID"])

    def run(zones):
        found = refresh.weekly_refresh(spark, t.landing(), zones, store, "2025-06-30")
        return found.steps, found.summary.first()

    steps, first = run(t.taxi_zones)
    assert first.files_loaded > 0 and first.raw_count == spark.table(store.raw).count()
    assert first.gate_passed is False and first.ml_count is None and first.kept_pct is None
    assert refresh.ML not in store.results.open().results and steps[refresh.ML] == "blocked"
    version = store.results.open().version
    steps, second = run(t.taxi_zones)
    assert set(steps.values()) == {"skipped", "blocked"} and store.results.open().version == version
    assert second == first.__class__(**{**first.asDict(), "files_loaded": 0})
    steps, third = run(unique_zones)
    assert third.gate_passed is True and steps[refresh.CLEANED] == "skipped" and steps[refresh.ML] == "done"
    ml = store.results.open().table(refresh.ML)
    assert third.ml_count == ml.count() > 0 and ml.columns == RAW_NAMES
    # A gate that fails again leaves the ML table as it was.
    run(t.taxi_zones)
    assert store.results.open().table(refresh.ML).inputFiles() == ml.inputFiles()


def test_weekly_refresh_takes_up_a_stopped_run(spark, staged, monkeypatch):
    t, store = staged
    build(spark, t, store)
    before = store.results.open().table(refresh.CLEANED).count()
    write = Results.write
    monkeypatch.setattr(Results, "write", lambda self, name, *a, **b: (_ for _ in ()).throw(Stop) if name == refresh.MART else write(self, name, *a, **b))
    with pytest.raises(Stop):
        refresh.weekly_refresh(spark, t.landing(), t.taxi_zones, store, "2025-06-30")
    monkeypatch.undo()
    assert store.results.open().table(refresh.CLEANED).count() == before  # nothing of the stopped run is seen
    second = refresh.weekly_refresh(spark, t.landing(), t.taxi_zones, store, "2025-06-30")
    assert second.steps == {"load": "skipped", "clean_trips": "skipped", "mart_trips_summary": "done", "quality_gate": "done", "ml_dataset": "blocked"}
    now = store.results.open()
    assert normalize(now.table(refresh.MART).collect()) == rebuilt_mart(spark, t, store)
    assert now.table(refresh.CLEANED).count() == clean.clean_trips(spark.table(store.raw)).count() > before


def test_finding_pending_files_reads_no_trips(spark, staged):
    t, store = staged
    load_new_files(spark, t.landing(), store.raw, store.log)
    names = {r[0] or "" for r in spark.table(store.raw).select("source_file").distinct().collect()}
    assert set(files_by_month(spark, store.raw)) == names
