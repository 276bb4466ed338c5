"""Audits and data-quality reports over the raw and cleaned trip tables.

Each audit is a single aggregation pass: counts for several rules are
conditional counts in one ``agg`` rather than one job per number.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions import measures as M
from meterflow.functions.rules import CLEAN_RULE_NAMES, clean_rules, passes_cleaning, rule_passes
from meterflow.schema import MONTHLY_FILE_PATTERN, RAW_NAMES


def clean_audit(raw: DataFrame, kept: int | None = None) -> DataFrame:
    """One row: raw rows, rows kept by cleaning, rows removed, removed share.

    Both counts come from one scan of the raw table. Where the cleaned table
    has been written, pass its row count as ``kept``: the raw rows are then
    counted without reading a column.
    """
    counts = raw.agg(
        F.count(F.lit(1)).alias("raw_count"),
        (F.count_if(passes_cleaning()) if kept is None else F.lit(kept).cast("long")).alias("transformed_count"),
    ).withColumn("filtered_out", F.col("raw_count") - F.col("transformed_count"))
    return counts.select(
        "raw_count", "transformed_count", "filtered_out",
        M.pct_half_even_expr("filtered_out", "raw_count").alias("filter_pct"),
    )


def ml_audit(clean: DataFrame, ml_condition: F.Column) -> DataFrame:
    """One row: cleaned rows, rows kept for the model, kept share."""
    counts = clean.agg(
        F.count(F.lit(1)).alias("source_count"),
        F.count_if(rule_passes(ml_condition)).alias("ml_count"),
    )
    return counts.select(
        "source_count", "ml_count", M.pct_half_even_expr("ml_count", "source_count").alias("kept_pct")
    )


def table_row_count(raw: DataFrame) -> DataFrame:
    """One row: the table's total row count."""
    return raw.agg(F.count(F.lit(1)).alias("total_rows"))


def per_file_clean_audit(raw: DataFrame) -> DataFrame:
    """Cleaning audit per source file (NULL a group of its own)."""
    counts = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("raw_count"),
        F.count_if(passes_cleaning()).alias("transformed_count"),
    ).withColumn("filtered_out", F.col("raw_count") - F.col("transformed_count"))
    return counts.select(
        "source_file", "raw_count", "transformed_count", "filtered_out",
        M.pct_half_even_expr("filtered_out", "raw_count").alias("filter_pct"),
    )


def _rule_failures(df: DataFrame) -> DataFrame:
    """One row with ``rows`` and a failing count per cleaning rule."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(~rule_passes(rule)).alias(name) for name, rule in clean_rules()],
    )


def _unpivot_rules(wide: DataFrame, label: str) -> DataFrame:
    names = list(CLEAN_RULE_NAMES)
    return wide.unpivot("rows", names, label, "failing_rows")


def filter_rule_breakdown(raw: DataFrame) -> DataFrame:
    """Raw rows failing each cleaning rule; a row failing several counts under each."""
    long = _unpivot_rules(_rule_failures(raw), "rule")
    return long.select(
        "rule", F.col("failing_rows").cast("long").alias("failing_rows"),
        M.pct_half_even_expr("failing_rows", "rows").alias("failing_pct"),
    )


def quality_gate(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Checks run before the model refresh: rule breaks among cleaned rows and
    zone rows whose LocationID is repeated. The gate passes when every
    ``failing_rows`` is 0."""
    rules = _unpivot_rules(_rule_failures(clean), "check").select(
        "check", F.col("failing_rows").cast("long").alias("failing_rows")
    )
    repeated = (
        zones.groupBy("LocationID").agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long").alias("failing_rows"))
        .select(F.lit("zone_id_unique").alias("check"), "failing_rows")
    )
    return rules.unionByName(repeated)


def gate_passed(gate: DataFrame) -> bool:
    """True when no check of ``quality_gate`` has failing rows."""
    return gate.where(F.col("failing_rows") > 0).limit(1).count() == 0


def late_rows_by_file(raw: DataFrame) -> DataFrame:
    """Per monthly file: rows, rows picked up outside the file's month, pickup range."""
    named = raw.where(F.col("source_file").rlike(MONTHLY_FILE_PATTERN))
    month_start = F.make_date(
        F.regexp_extract("source_file", MONTHLY_FILE_PATTERN, 1).cast("int"),
        F.regexp_extract("source_file", MONTHLY_FILE_PATTERN, 2).cast("int"),
        F.lit(1),
    )
    ts = F.col("tpep_pickup_datetime")
    start = F.col("__start").cast("timestamp_ntz")
    end = F.add_months(F.col("__start"), 1).cast("timestamp_ntz")
    return (
        named.withColumn("__start", month_start)
        .groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("file_rows"),
            F.count_if((ts < start) | (ts >= end)).alias("off_month_rows"),
            F.min(ts).alias("earliest_pickup"),
            F.max(ts).alias("latest_pickup"),
        )
    )


def trip_duration_outliers(clean: DataFrame) -> DataFrame:
    """Per source file: cleaned rows, those that end no later than they start, and those of over 24 hours.

    Meters left running or set to a wrong time show up here. Files without
    such rows are listed with zeros.
    """
    start, end = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    return clean.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("transformed_count"),
        F.count_if(end <= start).alias("not_after_pickup"),
        F.count_if(end > start + F.expr("INTERVAL '24' HOUR")).alias("over_a_day"),
    )


def duplicate_trip_rows(raw: DataFrame) -> DataFrame:
    """Per source file: rows, distinct rows over all 20 columns, and repeats.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN. The
    first aggregation collapses repeats where they sit (map-side), so even a
    file that holds a third of all rows spreads over every reducer by the
    hash of the whole row.
    """
    per_row = raw.groupBy(*RAW_NAMES).agg(F.count(F.lit(1)).alias("__n"))
    return per_row.groupBy("source_file").agg(
        F.sum("__n").cast("long").alias("file_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).withColumn("repeated_rows", F.col("file_rows") - F.col("distinct_rows"))


def unmatched_zone_trips(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Zone ids used by trips that have no zone row, with pickup and dropoff counts.

    Both ends are counted in one scan: each trip emits its two ids, partial
    aggregation collapses them to one row per id and task, and only then
    are ids without a zone row kept.
    """
    ends = raw.select(
        F.explode(
            F.array(
                F.struct(F.col("PULocationID").alias("location_id"), F.lit(1).alias("p"), F.lit(0).alias("d")),
                F.struct(F.col("DOLocationID").alias("location_id"), F.lit(0).alias("p"), F.lit(1).alias("d")),
            )
        ).alias("e")
    ).select("e.*").where(F.col("location_id").isNotNull())
    counts = ends.groupBy("location_id").agg(
        F.sum("p").cast("long").alias("pickup_trips"), F.sum("d").cast("long").alias("dropoff_trips")
    )
    known = zones.select(F.col("LocationID").cast("long").alias("location_id")).where(
        F.col("location_id").isNotNull()
    ).distinct()
    return counts.join(known, "location_id", "left_anti")


def reupload_conflicts(raw: DataFrame, landing_rows: DataFrame) -> DataFrame:
    """Files loaded under a name whose landing copy holds different rows.

    ``landing_rows`` are landing rows conformed to the raw columns. Only
    names present on both sides are compared. Each row of a side adds +1
    (raw) or -1 (landing) to its whole-row group; the two sides hold equal
    bags exactly when every group of the file sums to zero. Groups of whole
    rows take several times their size on disk, so rows are first spread over
    tasks of even size: what a task counts then doesn't grow with its share of
    a scan. A small per-file aggregation follows. The shared names, one for
    each re-exported month, become a filter that the scans apply.
    """
    shared = raw.select("source_file").distinct().join(landing_rows.select("source_file").distinct(), "source_file")
    is_shared = F.col("source_file").isin([r.source_file for r in shared.collect()])
    left = raw.where(is_shared).select(*RAW_NAMES, F.lit(1).alias("__side"))
    right = landing_rows.where(is_shared).select(*RAW_NAMES, F.lit(-1).alias("__side"))
    spread = left.unionByName(right).withColumn("__spread", F.xxhash64(*RAW_NAMES)).hint("rebalance", "__spread")
    per_row = spread.groupBy(*RAW_NAMES).agg(
        F.sum(F.when(F.col("__side") > 0, 1).otherwise(0)).alias("__raw"),
        F.sum(F.when(F.col("__side") < 0, 1).otherwise(0)).alias("__landing"),
    )
    return per_row.groupBy("source_file").agg(
        F.sum("__raw").cast("long").alias("loaded_rows"),
        F.sum("__landing").cast("long").alias("landing_rows"),
        F.bool_and(F.col("__raw") == F.col("__landing")).alias("same_content"),
    )


#: The charges that a trip's total is listed as.
ITEMS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "congestion_surcharge", "airport_fee",
]


def unexplained_revenue_by_file(trips: DataFrame) -> DataFrame:
    """Per monthly file: revenue, the sum of its listed charges, and what they leave unexplained.

    A charge that is null or NaN counts as nothing. Amounts are added exactly
    at six decimals and rounded at the end. ``unexplained_trips`` counts trips
    whose total is half a cent or more off their charges.
    """
    def exact(column: str) -> Column:
        return F.coalesce(F.col(column).try_cast(M.MONEY), F.lit(0).cast(M.MONEY))

    charges = functools.reduce(lambda a, b: (a + b).cast(M.MONEY), map(exact, ITEMS))
    rows = trips.select("source_file", exact("total_amount").alias("total"), charges.alias("items"))
    found = rows.groupBy("source_file").agg(
        F.count("*").alias("total_trips"), F.sum("total").alias("total"), F.sum("items").alias("items"),
        F.count_if(F.abs(F.col("total") - F.col("items")) >= F.lit("0.005").cast(M.MONEY)).alias("unexplained_trips"),
    )
    cents = {"total_revenue": F.col("total"), "itemised_revenue": F.col("items"), "unexplained_revenue": F.col("total") - F.col("items")}
    return found.select("source_file", "total_trips", *[F.round(v, 2).cast("double").alias(n) for n, v in cents.items()], "unexplained_trips")
