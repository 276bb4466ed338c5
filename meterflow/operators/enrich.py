"""Zone enrichment: pickup and dropoff boroughs.

The zone lookup is a small dimension. It is broadcast only after its row
count is checked against ``max_broadcast_rows``; a larger lookup falls back
to a shuffle join, which adaptive execution can split when one zone (an
airport, say) holds a large share of the trips. Nothing makes LocationID
unique, so a repeated id multiplies the trips that match it; unmatched or
NULL ids keep their trip with a NULL borough.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Row bound under which the zone lookup is broadcast to every task.
MAX_BROADCAST_ROWS = 1_000_000


def zone_boroughs(zones: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``LocationID`` (bigint) and ``Borough`` of the zone lookup, broadcast
    when it has at most ``max_broadcast_rows`` rows."""
    lookup = zones.select(F.col("LocationID").cast("long").alias("LocationID"), F.col("Borough"))
    small = lookup.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows
    return F.broadcast(lookup) if small else lookup


def _left_borough(trips: DataFrame, lookup: DataFrame, key: str, out: str) -> DataFrame:
    z = lookup.select(F.col("LocationID").alias(f"__{out}_id"), F.col("Borough").alias(out))
    joined = trips.join(z, trips[key] == z[f"__{out}_id"], "left")
    return joined.drop(f"__{out}_id")


def with_pickup_borough(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Cleaned trips plus ``pickup_borough`` (Borough exactly as stored)."""
    return _left_borough(clean, zone_boroughs(zones), "PULocationID", "pickup_borough")


def with_route_boroughs(stg: DataFrame, zones: DataFrame) -> DataFrame:
    """Staged trips plus ``pickup_borough`` and ``dropoff_borough``.

    Both joins probe the same broadcast lookup, so Spark reuses one
    broadcast exchange and neither join shuffles the trips.
    """
    lookup = zone_boroughs(zones)
    out = _left_borough(stg, lookup, "pickup_location_id", "pickup_borough")
    return _left_borough(out, lookup, "dropoff_location_id", "dropoff_borough")


def unique_zones(zones: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The zone lookup with one row for each LocationID, and the rows not kept.

    Of a repeated id the row with the fewest missing values is kept, then the
    first by its values, so the order of the rows doesn't matter. Rows are kept
    whole and unchanged.
    """
    others = [c for c in zones.columns if c != "LocationID"]
    missing = functools.reduce(lambda a, b: a + b, [F.col(c).isNull().cast("int") for c in others], F.lit(0))
    numbered = zones.withColumn("__nth", F.row_number().over(Window.partitionBy("LocationID").orderBy(missing, *others)))
    return numbered.where("__nth = 1").drop("__nth"), numbered.where("__nth > 1").drop("__nth")
