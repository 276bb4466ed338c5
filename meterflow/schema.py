"""Column layouts of the trip tables.

The raw trip table keeps the 19 columns of a monthly trip file plus the
basename of the file each row was loaded from. Every column is nullable and
the table has no key; repeated rows are kept.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The raw trip table, in stored order: (column, Spark type).
RAW_COLUMNS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.LongType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.DoubleType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.DoubleType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.LongType()),
    ("DOLocationID", T.LongType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("airport_fee", T.DoubleType()),
    ("source_file", T.StringType()),
]

RAW_NAMES: list[str] = [name for name, _ in RAW_COLUMNS]

# The 19 columns a monthly file must provide; source_file is added on load.
FILE_COLUMNS: list[tuple[str, T.DataType]] = RAW_COLUMNS[:-1]

RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_COLUMNS])

RAW_DDL = ", ".join(f"`{n}` {t.simpleString()}" for n, t in RAW_COLUMNS)

# Staging names for the six renamed raw columns.
STAGING_RENAMES: dict[str, str] = {
    "VendorID": "vendor_id",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "RatecodeID": "rate_code_id",
    "PULocationID": "pickup_location_id",
    "DOLocationID": "dropoff_location_id",
}

# Model inputs, in order, and the label they predict.
FEATURES: list[str] = [
    "passenger_count",
    "trip_distance",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tolls_amount",
    "congestion_surcharge",
    "airport_fee",
]
LABEL = "total_amount"
PREDICTION = "predicted_total_amount"

# Readable names of the payment codes; any other code has no label.
PAYMENT_LABELS: dict[int, str] = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
}

# Monthly files are named after the month of trips they publish.
MONTHLY_FILE_PREFIX = "yellow_tripdata_"
MONTHLY_FILE_SUFFIX = ".parquet"
MONTHLY_FILE_PATTERN = r"^yellow_tripdata_(\d{4})-(0[1-9]|1[0-2])\.parquet$"
