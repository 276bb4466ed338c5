"""Exact selection of the largest values of a distributed column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BINS = 2048


def kth_largest(values: DataFrame, column: str, k: int) -> float | None:
    """The ``k``-th largest non-null value of ``column``; None if there are fewer or ``k`` < 1.

    Each pass counts the values in equal bins of the range still in question
    and goes on with the bin that holds the answer, so only bin counts reach
    the driver.
    """
    left = values.select(F.col(column).cast("double").alias("v")).where("v is not null")
    low, high, n = left.agg(F.min("v"), F.max("v"), F.count("v")).first()
    if not 1 <= k <= n:
        return None
    while low < high:
        width = (high - low) / _BINS
        bin_ = F.least(F.floor((F.col("v") - low) / width), F.lit(_BINS - 1)) if width else (F.col("v") > low).cast("long")
        bins = left.where(F.col("v").between(low, high)).groupBy(bin_.alias("bin"))
        found = bins.agg(F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high")).collect()
        for b in sorted(found, key=lambda b: -b.bin):
            if k <= b.n:
                break
            k -= b.n
        low, high = b.low, b.high
    return low
