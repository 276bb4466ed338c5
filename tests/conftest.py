import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["raw_trips", "taxi_zones", "landing_objects", "landing_trips", "legacy_trips"]


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("meterflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="meterflow-tests-"))
    yield session


def duck_for(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def normalize(rows):
    import math

    def norm(v):
        if isinstance(v, float):
            return "NaN" if math.isnan(v) else round(v, 9)
        if isinstance(v, list):
            return tuple(v)
        return v

    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def assert_same(df, con, sql):
    rel = con.sql(sql)
    assert df.columns == rel.columns
    assert normalize(df.collect()) == normalize(rel.fetchall())
