"""How tasks write tables that are partitioned by monthly file."""

from pyspark.sql import DataFrameWriter

from meterflow.schema import RAW_DDL
from meterflow.sources.results import Results
from meterflow.sources.tables import Warehouse, append_raw, ensure_raw_table

SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def test_months_are_written_without_sorting(spark, tmp_path, monkeypatch):
    plain, seen = DataFrameWriter.parquet, []

    def parquet(self, *args, **more):
        seen.append(int(spark.conf.get(SETTING)))
        plain(self, *args, **more)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    before = spark.conf.get(SETTING)
    rows = spark.range(0, 600, 1, 1).selectExpr("id", "concat('m', id % 100) AS month")  # more months than a task keeps open
    results = Results(spark, str(tmp_path))
    stored = results.publish({"rows": results.write("rows", rows, ["month"], "month")}).table("rows")
    assert seen[0] > 0 and spark.conf.get(SETTING) == before
    assert sorted(map(tuple, stored.collect())) == [(i, f"m{i % 100}") for i in range(600)]


def test_loaded_months_are_appended_without_sorting(spark, monkeypatch):
    plain, seen = DataFrameWriter.insertInto, []

    def insert_into(self, *args, **more):
        seen.append(int(spark.conf.get(SETTING)))
        plain(self, *args, **more)

    monkeypatch.setattr(DataFrameWriter, "insertInto", insert_into)
    before = spark.conf.get(SETTING)
    wh = Warehouse.fresh(spark).ensure(spark)
    ensure_raw_table(spark, wh.table("trips"))
    months = [f"m{i % 3}" for i in range(9)]  # made up for this test, and mixed in one task
    names = spark.table(wh.table("trips")).columns
    rows = spark.createDataFrame([tuple(m if n == "source_file" else None for n in names) for m in months], RAW_DDL).coalesce(1)
    append_raw(rows, wh.table("trips"))
    assert seen[0] > 0 and spark.conf.get(SETTING) == before
    assert sorted(r.source_file for r in spark.table(wh.table("trips")).collect()) == sorted(months)
