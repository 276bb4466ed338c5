"""Dashboard reports and the hourly summary mart.

Every report groups cleaned (or staged) trips once: Spark aggregates each
task's rows into exact partial states, shuffles only those states and
finishes with one rounding. Zone joins are broadcast and run inside the
same scan stage, so a skewed pickup zone never becomes a skewed shuffle
partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions import measures as M
from meterflow.operators.enrich import with_pickup_borough, with_route_boroughs
from meterflow.schema import PAYMENT_LABELS

MART_KEYS = ["trip_date", "year", "month", "pickup_hour", "pickup_borough", "dropoff_borough", "payment_type"]
MART_MEASURES = [
    M.count("total_trips"),
    M.money_avg("avg_total_amount", "total_amount"),
    M.money_avg("avg_trip_distance", "trip_distance"),
    M.money_avg("avg_tip_amount", "tip_amount"),
    M.money_sum("total_revenue", "total_amount"),
]


def _trip_date(col: str = "tpep_pickup_datetime") -> F.Column:
    return F.to_date(F.col(col)).alias("trip_date")


def _hour(col: str = "tpep_pickup_datetime") -> F.Column:
    return F.hour(F.col(col)).cast("long").alias("pickup_hour")


def demand_over_time(clean: DataFrame) -> DataFrame:
    """Trips, average total charged and revenue per pickup date, by date."""
    out = M.aggregate(
        clean,
        [_trip_date()],
        [M.count(), M.money_avg("avg_fare", "total_amount"), M.money_sum("total_revenue", "total_amount")],
    )
    return out.orderBy("trip_date")


def trips_by_borough(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and average total charged per pickup borough and date, by date."""
    joined = with_pickup_borough(clean, zones)
    out = M.aggregate(
        joined,
        [F.col("pickup_borough"), _trip_date()],
        [M.count(), M.money_avg("avg_fare", "total_amount")],
    )
    return out.orderBy("trip_date", "pickup_borough")


def trips_by_hour(clean: DataFrame) -> DataFrame:
    """Trips, average total charged and average distance per pickup hour."""
    out = M.aggregate(
        clean,
        [_hour()],
        [M.count(), M.money_avg("avg_fare", "total_amount"), M.money_avg("avg_distance", "trip_distance")],
    )
    return out.orderBy("pickup_hour")


def revenue_over_time(clean: DataFrame) -> DataFrame:
    """Daily revenue split into fare, tips, tolls, congestion and airport fees."""
    out = M.aggregate(
        clean,
        [_trip_date()],
        [
            M.money_sum("total_fare", "fare_amount"),
            M.money_sum("total_tips", "tip_amount"),
            M.money_sum("total_tolls", "tolls_amount"),
            M.money_sum("total_congestion", "congestion_surcharge"),
            M.money_sum("total_airport_fee", "airport_fee"),
            M.money_sum("total_revenue", "total_amount"),
            M.count(),
        ],
    )
    return out.orderBy("trip_date")


def payment_label(col: str = "payment_type") -> F.Column:
    """Readable payment label; codes without one give NULL."""
    expr = None
    for code, label in PAYMENT_LABELS.items():
        expr = (F.when if expr is None else expr.when)(F.col(col) == code, F.lit(label))
    return expr


def payment_type_breakdown(clean: DataFrame) -> DataFrame:
    """Trips, average tip, revenue and share of all trips per payment type.

    The share is taken after aggregation over the handful of payment-type
    rows, so the global window has a single tiny partition.
    """
    grouped = clean.groupBy("payment_type").agg(
        *M.partial_aggs([M.count(), M.money_avg("avg_tip", "tip_amount"), M.money_sum("total_revenue", "total_amount")])
    )
    with_total = grouped.withColumn("__all", F.sum("total_trips").over(Window.partitionBy()))
    out = with_total.select(
        "payment_type",
        payment_label().alias("payment_label"),
        *M.finish([M.count(), M.money_avg("avg_tip", "tip_amount"), M.money_sum("total_revenue", "total_amount")]),
        M.pct_half_away_expr("total_trips", "__all").alias("pct_of_trips"),
    )
    return out.orderBy(F.desc("total_trips"), F.asc("payment_type"))


def avg_fare_by_borough(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pickup borough: trips, average fare, tip, distance and total, revenue."""
    joined = with_pickup_borough(clean, zones)
    out = M.aggregate(
        joined,
        [F.col("pickup_borough")],
        [
            M.count(),
            M.money_avg("avg_fare", "fare_amount"),
            M.money_avg("avg_tip", "tip_amount"),
            M.money_avg("avg_distance", "trip_distance"),
            M.money_avg("avg_total_amount", "total_amount"),
            M.money_sum("total_revenue", "total_amount"),
        ],
    )
    return out.orderBy(F.desc("avg_fare"), F.asc("pickup_borough"))


def mart_keys(routed: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """Staged trips with both boroughs, projected to the mart's grouping keys,
    the measured columns and ``more``."""
    ts = F.col("pickup_datetime")
    return routed.select(
        F.to_date(ts).alias("trip_date"),
        F.year(ts).cast("long").alias("year"),
        F.month(ts).cast("long").alias("month"),
        F.hour(ts).cast("long").alias("pickup_hour"),
        "pickup_borough",
        "dropoff_borough",
        "payment_type",
        "total_amount",
        "trip_distance",
        "tip_amount",
        *more,
    )


def mart_states(stg: DataFrame, zones: DataFrame, more_keys: Sequence[str] = ()) -> DataFrame:
    """Exact, mergeable mart states (sums and counts) per mart group and ``more_keys``."""
    keyed = mart_keys(with_route_boroughs(stg, zones), more_keys)
    return keyed.groupBy(*MART_KEYS, *more_keys).agg(*M.partial_aggs(MART_MEASURES))


def finish_mart(states: DataFrame) -> DataFrame:
    """Mart rows from exact states."""
    return states.select(*MART_KEYS, *M.finish(MART_MEASURES))


def mart_trips_summary(stg: DataFrame, zones: DataFrame) -> DataFrame:
    """Hourly summary mart by date, pickup and dropoff borough and payment type."""
    return finish_mart(mart_states(stg, zones))


def route_demand(stg: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, average total and revenue between each pickup and dropoff borough."""
    routed = with_route_boroughs(stg, zones)
    return M.aggregate(
        routed,
        ["pickup_borough", "dropoff_borough"],
        [M.count(), M.money_avg("avg_total_amount", "total_amount"), M.money_sum("total_revenue", "total_amount")],
    )


def hourly_demand_by_borough(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, average total and average distance per pickup borough and hour."""
    joined = with_pickup_borough(clean, zones)
    return M.aggregate(
        joined,
        [F.col("pickup_borough"), _hour()],
        [M.count(), M.money_avg("avg_fare", "total_amount"), M.money_avg("avg_distance", "trip_distance")],
    )


# The six dashboard views, by view name, over the cleaned table and zones.
DASHBOARD_VIEWS = {
    "demand_over_time": lambda clean, zones: demand_over_time(clean),
    "trips_by_borough": trips_by_borough,
    "trips_by_hour": lambda clean, zones: trips_by_hour(clean),
    "revenue_over_time": lambda clean, zones: revenue_over_time(clean),
    "payment_type_breakdown": lambda clean, zones: payment_type_breakdown(clean),
    "avg_fare_by_borough": avg_fare_by_borough,
}


def tip_rate_by_borough(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pickup borough: card trips, average tip and fare, and tips as a share of the fares.

    Only card trips count, as tips in cash are not recorded. Trips without a
    tip or a fare amount are left out; the share is of the summed fares, so
    long trips weigh more than short ones.
    """
    card = clean.where((F.col("payment_type") == 1) & M.has_money("tip_amount") & M.has_money("fare_amount"))
    measures = [M.count("card_trips"), M.money_avg("avg_tip", "tip_amount"), M.money_avg("avg_fare", "fare_amount")]
    grouped = with_pickup_borough(card, zones).groupBy("pickup_borough").agg(*M.partial_aggs(measures))
    return grouped.select("pickup_borough", *M.finish(measures), M.rounded_ratio_pct_expr("avg_tip", "avg_fare").alias("tip_pct"))


def peak_trips_under_way(clean: DataFrame) -> DataFrame:
    """Per day, the most trips under way at one moment and the earliest such moment.

    A trip is under way from its pickup until just before its dropoff, also
    past midnight. Trips that end before they begin, or last over 24 hours,
    and trips without a time are left out. Starts and ends are first added up
    by moment, so a day's share of the work is bounded by its seconds.
    """
    start, end = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    trips = clean.where((end > start) & (end <= start + F.expr("INTERVAL 24 HOURS")))
    midnight = F.date_add(F.to_date(start), 1).cast("timestamp_ntz")

    def change(at: Column, n: int, when: Column | None = None) -> Column:
        found = F.struct(at.alias("at"), F.lit(n).alias("change"))
        return found if when is None else F.when(when, found)

    # a trip over midnight begins anew there, and its first day simply ends
    changes = F.array(change(start, 1), change(end, -1, end != midnight), change(midnight, 1, end > midnight))
    moments = trips.select(F.explode(changes).alias("c")).where("c is not null").groupBy("c.at").agg(F.sum("c.change").alias("change"))
    day = Window.partitionBy("trip_date")
    running = moments.withColumn("trip_date", F.to_date("at")).withColumn("trips", F.sum("change").over(day.orderBy("at")))
    peaks = running.withColumn("peak", F.max("trips").over(day)).where("trips = peak and peak > 0")
    return peaks.groupBy("trip_date").agg(F.max("peak").alias("peak_trips"), F.min("at").alias("peak_start"))
