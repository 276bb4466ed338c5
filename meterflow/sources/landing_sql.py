"""Reference SQL (DuckDB dialect) for the landing-area and loading queries.

Tables are named ``raw_trips``, ``taxi_zones``, ``landing_objects``,
``landing_trips`` and ``legacy_trips``. Loading queries are stated as the
table the load must end with: the raw rows plus the conformed rows of every
pending file, each once.
"""

from __future__ import annotations

from meterflow.operators import reports_sql

_BASENAME = "regexp_extract(object_name, '[^/]*$', 0)"

LANDING_FILES_SQL = f"""
SELECT DISTINCT {_BASENAME} AS source_file FROM landing_objects
WHERE ends_with({_BASENAME}, '.parquet')
"""

LOADED_FILES_SQL = "SELECT DISTINCT source_file FROM raw_trips WHERE source_file IS NOT NULL"

PENDING_FILES_SQL = f"""
SELECT source_file FROM ({LANDING_FILES_SQL})
WHERE source_file NOT IN ({LOADED_FILES_SQL})
"""

_CONFORMED_COLUMNS = """
CAST(VendorID AS BIGINT) AS VendorID, CAST(tpep_pickup_datetime AS TIMESTAMP) AS tpep_pickup_datetime,
CAST(tpep_dropoff_datetime AS TIMESTAMP) AS tpep_dropoff_datetime, CAST(passenger_count AS DOUBLE) AS passenger_count,
CAST(trip_distance AS DOUBLE) AS trip_distance, CAST(RatecodeID AS DOUBLE) AS RatecodeID,
CAST(store_and_fwd_flag AS VARCHAR) AS store_and_fwd_flag, CAST(PULocationID AS BIGINT) AS PULocationID,
CAST(DOLocationID AS BIGINT) AS DOLocationID, CAST(payment_type AS BIGINT) AS payment_type,
CAST(fare_amount AS DOUBLE) AS fare_amount, CAST(extra AS DOUBLE) AS extra, CAST(mta_tax AS DOUBLE) AS mta_tax,
CAST(tip_amount AS DOUBLE) AS tip_amount, CAST(tolls_amount AS DOUBLE) AS tolls_amount,
CAST(improvement_surcharge AS DOUBLE) AS improvement_surcharge, CAST(total_amount AS DOUBLE) AS total_amount,
CAST(congestion_surcharge AS DOUBLE) AS congestion_surcharge, CAST(airport_fee AS DOUBLE) AS airport_fee,
CAST(source_file AS VARCHAR) AS source_file
"""

# DuckDB matches column names ignoring case, so legacy ``Airport_fee`` feeds airport_fee.
CONFORM_TRIPS_SQL = f"""
SELECT {_CONFORMED_COLUMNS} FROM landing_trips
UNION ALL
SELECT {_CONFORMED_COLUMNS} FROM legacy_trips
"""

_ALL = (
    "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, "
    "store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, "
    "tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, source_file"
)

# Rows of pending landing files (listed in the landing area, not yet loaded).
_NEW_ROWS = f"""
SELECT * FROM ({CONFORM_TRIPS_SQL}) WHERE source_file IN ({PENDING_FILES_SQL})
"""

RAW_AFTER_LOAD_SQL = f"""
SELECT {_ALL} FROM raw_trips
UNION ALL
SELECT {_ALL} FROM ({_NEW_ROWS})
"""

# Rows of landing files whose names are not loaded yet, as a file stream delivers them.
STREAMED_RAW_AFTER_LOAD_SQL = f"""
SELECT {_ALL} FROM raw_trips
UNION ALL
SELECT {_ALL} FROM ({CONFORM_TRIPS_SQL}) WHERE source_file NOT IN ({LOADED_FILES_SQL})
"""

LOAD_REPORT_SQL = f"""
SELECT p.source_file,
       CASE WHEN COUNT(n.source_file) > 0 THEN 'loaded' ELSE 'empty' END AS status,
       COUNT(n.source_file) AS rows, CAST(NULL AS VARCHAR) AS error
FROM ({PENDING_FILES_SQL}) p LEFT JOIN ({_NEW_ROWS}) n ON p.source_file = n.source_file
GROUP BY p.source_file
"""


def _over(sql: str, base: str) -> str:
    """``sql`` (written over ``raw_trips``) evaluated over another relation."""
    return f"WITH raw_after AS ({base}) SELECT * FROM ({sql.replace('raw_trips', 'raw_after')})"


CLEANED_AFTER_LOAD_SQL = _over(reports_sql.CLEAN_TRIPS_SQL, RAW_AFTER_LOAD_SQL)

MART_AFTER_LOAD_SQL = _over(reports_sql.MART_TRIPS_SUMMARY_SQL, RAW_AFTER_LOAD_SQL)

_EXPECTED_2020_2025 = """
SELECT 'yellow_tripdata_' || strftime(m, '%Y-%m') || '.parquet' AS source_file
FROM range(TIMESTAMP '2020-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH) t(m)
"""

MISSING_MONTHS_2025_SQL = f"""
SELECT source_file FROM ({_EXPECTED_2020_2025}) WHERE source_file NOT IN ({LOADED_FILES_SQL})
"""

MISSING_LANDING_MONTHS_2025_SQL = f"""
SELECT source_file FROM ({_EXPECTED_2020_2025})
WHERE source_file NOT IN (SELECT {_BASENAME} FROM landing_objects)
"""

LOAD_STATUS_BY_MONTH_2025_SQL = f"""
WITH e AS ({_EXPECTED_2020_2025}),
     p AS (SELECT DISTINCT {_BASENAME} AS source_file FROM landing_objects),
     r AS (SELECT source_file, COUNT(*) AS n FROM raw_trips WHERE source_file IS NOT NULL GROUP BY 1)
SELECT e.source_file, p.source_file IS NOT NULL AS in_landing, coalesce(r.n, 0) > 0 AS loaded,
       CAST(coalesce(r.n, 0) AS BIGINT) AS loaded_rows
FROM e LEFT JOIN p ON e.source_file = p.source_file LEFT JOIN r ON e.source_file = r.source_file
"""

REUPLOAD_CONFLICTS_SQL = f"""
WITH l AS ({CONFORM_TRIPS_SQL}),
     names AS (SELECT DISTINCT source_file FROM raw_trips WHERE source_file IS NOT NULL
               INTERSECT SELECT DISTINCT source_file FROM l),
     both_sides AS (
       SELECT {_ALL}, 1 AS side FROM raw_trips WHERE source_file IN (SELECT source_file FROM names)
       UNION ALL
       SELECT {_ALL}, -1 AS side FROM l WHERE source_file IN (SELECT source_file FROM names)
     ),
     per_row AS (
       SELECT {_ALL}, COUNT(*) FILTER (WHERE side = 1) AS a, COUNT(*) FILTER (WHERE side = -1) AS b
       FROM both_sides GROUP BY {_ALL}
     )
SELECT source_file, CAST(SUM(a) AS BIGINT) AS loaded_rows, CAST(SUM(b) AS BIGINT) AS landing_rows,
       bool_and(a = b) AS same_content
FROM per_row GROUP BY source_file
"""

_REPLACED = f"SELECT source_file FROM ({REUPLOAD_CONFLICTS_SQL}) WHERE NOT same_content"

# The raw table once months that were exported again with other content are replaced.
RAW_AFTER_REPLACEMENT_SQL = f"""
SELECT {_ALL} FROM raw_trips WHERE source_file IS NULL OR source_file NOT IN ({_REPLACED})
UNION ALL
SELECT {_ALL} FROM ({CONFORM_TRIPS_SQL}) WHERE source_file IN ({_REPLACED})
"""

MART_AFTER_REPLACEMENT_SQL = _over(reports_sql.MART_TRIPS_SUMMARY_SQL, RAW_AFTER_REPLACEMENT_SQL)

# Loaded rows and those of landing files that are not loaded yet.
_RAW_AND_PENDING = STREAMED_RAW_AFTER_LOAD_SQL

_ITEMS = " + ".join(
    f"CASE WHEN {c} IS NULL OR CAST({c} AS VARCHAR) = 'nan' THEN 0 ELSE CAST({c} AS DECIMAL(28,6)) END"
    for c in ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "congestion_surcharge", "airport_fee")
)

UNEXPLAINED_REVENUE_BY_FILE_SQL = f"""
SELECT source_file, COUNT(*) AS total_trips, CAST(round(SUM(total), 2) AS DOUBLE) AS total_revenue,
       CAST(round(SUM(items), 2) AS DOUBLE) AS itemised_revenue, CAST(round(SUM(total - items), 2) AS DOUBLE) AS unexplained_revenue,
       COUNT(*) FILTER (WHERE abs(total - items) >= 0.005) AS unexplained_trips
FROM (SELECT source_file, CAST(total_amount AS DECIMAL(28,6)) AS total, {_ITEMS} AS items
      FROM ({_RAW_AND_PENDING}) WHERE {reports_sql._PASS})
GROUP BY source_file
"""

# The weekly run for an as-of date in 2025 over the raw rows after the load.
WEEKLY_REFRESH_2025_SQL = f"""
WITH raw_after AS ({RAW_AFTER_LOAD_SQL}),
     loaded AS (SELECT COUNT(*) AS n FROM ({LOAD_REPORT_SQL}) WHERE status = 'loaded'),
     counts AS (
       SELECT COUNT(*) AS raw_count,
              COUNT(*) FILTER (WHERE {reports_sql._PASS}) AS transformed_count
       FROM raw_after
     ),
     gate AS (
       SELECT coalesce(SUM(n) FILTER (WHERE n > 1), 0) = 0 AS passed
       FROM (SELECT LocationID, COUNT(*) AS n FROM taxi_zones GROUP BY 1)
     ),
     ml AS (
       SELECT COUNT(*) AS n FROM raw_after WHERE {reports_sql._PASS}
         AND tpep_pickup_datetime >= TIMESTAMP '2024-11-01 00:00:00'
         AND tpep_pickup_datetime < TIMESTAMP '2026-01-01 00:00:00' AND payment_type IN (1, 2)
     )
SELECT loaded.n AS files_loaded, raw_count, transformed_count, raw_count - transformed_count AS filtered_out,
       {reports_sql._pct_even('raw_count - transformed_count', 'raw_count', 'filter_pct')},
       gate.passed AS gate_passed,
       CASE WHEN gate.passed THEN ml.n END AS ml_count,
       CASE WHEN gate.passed THEN {reports_sql._pct_even('ml.n', 'transformed_count', 'x').replace(' AS x', '')} END
         AS kept_pct
FROM loaded, counts, gate, ml
"""

LANDING_BYTES_PER_ROW_SQL = f"""
WITH sizes AS (
  SELECT {_BASENAME} AS source_file, MAX(size_bytes) AS size_bytes FROM landing_objects
  WHERE ends_with({_BASENAME}, '.parquet') GROUP BY 1
), r AS (
  SELECT source_file, COUNT(*) AS loaded_rows FROM raw_trips WHERE source_file IS NOT NULL GROUP BY 1
)
SELECT s.source_file, s.size_bytes, r.loaded_rows,
       CAST((s.size_bytes * 20 + r.loaded_rows) // (2 * r.loaded_rows) AS DOUBLE) / 10 AS bytes_per_row
FROM sizes s JOIN r ON s.source_file = r.source_file
"""

# The 19 required file columns with their DuckDB types, in the raw table's order.
_REQUIRED = [
    ("VendorID", "BIGINT"), ("tpep_pickup_datetime", "TIMESTAMP"), ("tpep_dropoff_datetime", "TIMESTAMP"),
    ("passenger_count", "DOUBLE"), ("trip_distance", "DOUBLE"), ("RatecodeID", "DOUBLE"),
    ("store_and_fwd_flag", "VARCHAR"), ("PULocationID", "BIGINT"), ("DOLocationID", "BIGINT"),
    ("payment_type", "BIGINT"), ("fare_amount", "DOUBLE"), ("extra", "DOUBLE"), ("mta_tax", "DOUBLE"),
    ("tip_amount", "DOUBLE"), ("tolls_amount", "DOUBLE"), ("improvement_surcharge", "DOUBLE"),
    ("total_amount", "DOUBLE"), ("congestion_surcharge", "DOUBLE"), ("airport_fee", "DOUBLE"),
]

_REQUIRED_VALUES = ", ".join(f"('{n}', '{t}')" for n, t in _REQUIRED)


def _layout_report(table: str) -> str:
    return f"""
SELECT f.source_file,
       coalesce((SELECT list_sort(list(r.name)) FROM req r WHERE NOT EXISTS (
                   SELECT 1 FROM (DESCRIBE {table}) d WHERE lower(d.column_name) = lower(r.name))),
                []::VARCHAR[]) AS missing_columns,
       coalesce((SELECT list_sort(list(d.column_name)) FROM (DESCRIBE {table}) d
                 WHERE lower(d.column_name) <> 'source_file'
                   AND NOT EXISTS (SELECT 1 FROM req r WHERE lower(r.name) = lower(d.column_name))),
                []::VARCHAR[]) AS extra_columns,
       coalesce((SELECT list_sort(list(r.name)) FROM req r JOIN (DESCRIBE {table}) d
                   ON lower(d.column_name) = lower(r.name) WHERE d.column_type <> r.typ),
                []::VARCHAR[]) AS cast_columns
FROM (SELECT DISTINCT source_file FROM {table}) f
"""


LANDING_SCHEMA_REPORT_SQL = f"""
WITH req(name, typ) AS (VALUES {_REQUIRED_VALUES}),
     reports AS ({_layout_report('landing_trips')} UNION ALL {_layout_report('legacy_trips')})
SELECT source_file, missing_columns, extra_columns, cast_columns, len(missing_columns) = 0 AS loadable
FROM reports
"""
