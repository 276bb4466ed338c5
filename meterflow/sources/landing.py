"""The landing area and the raw table's load ledger.

A monthly file is identified by its basename alone. The raw table is its
own ledger: a name is loaded when some raw row carries it in
``source_file``. Only file names and per-file counts are ever brought to
the driver; trip rows stay on the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.names import basename, expected_months, is_parquet_name


def list_objects(spark: SparkSession, path: str) -> DataFrame:
    """Listing of every object under ``path``, recursively, without reading content.

    Columns match a landing listing: object_name (full path), size_bytes,
    updated_at, content_type (NULL: a file system declares none).
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "length", "modificationTime")
    )
    return files.select(
        F.col("path").alias("object_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("updated_at"),
        F.lit(None).cast("string").alias("content_type"),
    )


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """The zone lookup from Parquet or from a CSV file with a header.

    Only ``LocationID`` (bigint) and ``Borough`` (string) are used; other
    columns are kept as read. Text is kept exactly, blanks included, since
    boroughs are grouped as stored.
    """
    if path.lower().endswith(".csv"):
        zones = (
            spark.read.option("header", "true")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(path)
        )
    else:
        zones = spark.read.parquet(path)
    return zones.withColumn("LocationID", F.col("LocationID").cast("long")).withColumn(
        "Borough", F.col("Borough").cast("string")
    )


def landing_files(objects: DataFrame) -> DataFrame:
    """Distinct basenames of listed objects that end in '.parquet' exactly."""
    names = objects.select(basename("object_name").alias("source_file"))
    return names.where(is_parquet_name("source_file")).distinct()


def loaded_files(raw: DataFrame) -> DataFrame:
    """Distinct non-NULL ``source_file`` values of the raw table."""
    return raw.select("source_file").where(F.col("source_file").isNotNull()).distinct()


def pending_files(landing: DataFrame, loaded: DataFrame) -> DataFrame:
    """Landing names not yet loaded, by exact text. A loaded name stays out
    even if its landing copy changed."""
    return landing.join(loaded, "source_file", "left_anti")


def missing_months(raw: DataFrame, as_of: dt.date | str, start_year: int = 2020) -> DataFrame:
    """Expected monthly names through December of ``as_of``'s year not loaded."""
    expected = expected_months(raw.sparkSession, as_of, start_year).select("source_file")
    return expected.join(loaded_files(raw), "source_file", "left_anti")


def missing_landing_months(objects: DataFrame, as_of: dt.date | str, start_year: int = 2020) -> DataFrame:
    """Expected monthly names through December of ``as_of``'s year absent from
    the landing area under any prefix (zero-byte objects count as present)."""
    spark = objects.sparkSession
    present = objects.select(basename("object_name").alias("source_file")).distinct()
    expected = expected_months(spark, as_of, start_year).select("source_file")
    return expected.join(present, "source_file", "left_anti")


def load_status_by_month(
    raw: DataFrame, objects: DataFrame, as_of: dt.date | str, start_year: int = 2020
) -> DataFrame:
    """Per expected month: in the landing area, loaded, and raw rows held."""
    spark = raw.sparkSession
    expected = expected_months(spark, as_of, start_year).select("source_file")
    present = objects.select(basename("object_name").alias("source_file")).distinct().withColumn(
        "__present", F.lit(True)
    )
    rows = raw.where(F.col("source_file").isNotNull()).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("loaded_rows")
    )
    joined = expected.join(present, "source_file", "left").join(rows, "source_file", "left")
    return joined.select(
        "source_file",
        F.coalesce(F.col("__present"), F.lit(False)).alias("in_landing"),
        (F.coalesce(F.col("loaded_rows"), F.lit(0)) > 0).alias("loaded"),
        F.coalesce(F.col("loaded_rows"), F.lit(0)).cast("long").alias("loaded_rows"),
    )


def landing_bytes_per_row(raw: DataFrame, objects: DataFrame) -> DataFrame:
    """Per loaded monthly file: its landing size, raw rows and bytes per row.

    A landing copy much smaller or larger per row than its neighbours points
    at a truncated upload or a re-export. Files listed under several
    prefixes use the largest copy; files without raw rows are left out.
    """
    sizes = (
        objects.select(basename("object_name").alias("source_file"), "size_bytes")
        .where(is_parquet_name("source_file"))
        .groupBy("source_file")
        .agg(F.max("size_bytes").alias("size_bytes"))
    )
    rows = raw.where(F.col("source_file").isNotNull()).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("loaded_rows")
    )
    joined = sizes.join(rows, "source_file", "inner")
    # Rounded half up to one decimal in integer arithmetic.
    tenths = F.expr("(CAST(size_bytes AS BIGINT) * 20 + loaded_rows) div (2 * loaded_rows)")
    return joined.select(
        "source_file", "size_bytes", "loaded_rows", (tenths.cast("double") / 10).alias("bytes_per_row")
    )
