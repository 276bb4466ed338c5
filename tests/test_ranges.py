"""Ranges of predicted totals hold nine in ten unseen trips and are stored with the model."""

import os

from pyspark.sql import functions as F

from meterflow import jobs
from meterflow.schema import FEATURES, RAW_NAMES


def test_ranges_cover_unseen_trips(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    got = jobs.predict_trip_total_ranges(spark, root, "2025-06-30").persist()
    assert got.columns == [*RAW_NAMES, "predicted_total_amount", "lower_total", "upper_total", "held_out"]
    covered = F.avg(F.col("total_amount").between(F.col("lower_total"), F.col("upper_total")).cast("double"))
    all_rows = got.agg(F.count("*").alias("n"), covered.alias("share"), F.avg(F.col("upper_total") - F.col("lower_total")).alias("width"),
                       F.percentile("total_amount", [0.05, 0.95]).alias("q"),
                       F.bool_and(F.col("predicted_total_amount").between(F.col("lower_total"), F.col("upper_total"))).alias("inside")).first()
    held_out = got.where("held_out").agg(F.count("*").alias("n"), covered.alias("share")).first()
    assert all_rows.inside and all_rows.share >= 0.8 and all_rows.width < (all_rows.q[1] - all_rows.q[0]) / 2
    assert held_out.n >= all_rows.n / 20 and 0.85 <= held_out.share <= 0.95
    assert got.groupBy(*FEATURES).agg(F.count_distinct("lower_total", "upper_total", "held_out").alias("n")).where("n > 1").count() == 0
    assert all_rows.n == jobs.predict_trip_totals(spark, root, "2025-06-30").count()
