import datetime as dt
"""Every deterministic report, audit and enrichment equals its reference SQL."""

import os

import pytest

from meterflow import jobs


def test_default_as_of_is_today(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    last = f"yellow_tripdata_{dt.date.today().year}-12.parquet"
    assert last in {r[0] for r in jobs.missing_landing_months(spark, root).collect()}
