"""Monthly file names and object paths."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.schema import MONTHLY_FILE_PREFIX, MONTHLY_FILE_SUFFIX


def basename(path: str | Column) -> Column:
    """Text after the last '/' of an object path (the whole text if none)."""
    c = F.col(path) if isinstance(path, str) else path
    return F.substring_index(c, "/", -1)


def is_parquet_name(name: str | Column) -> Column:
    """Ends in '.parquet' exactly; '.PARQUET' and '.parquet.part' do not qualify."""
    c = F.col(name) if isinstance(name, str) else name
    return c.endswith(MONTHLY_FILE_SUFFIX)


def monthly_name(month_start: Column) -> Column:
    """'yellow_tripdata_YYYY-MM.parquet' for the month of a date column."""
    return F.concat(
        F.lit(MONTHLY_FILE_PREFIX), F.date_format(month_start, "yyyy-MM"), F.lit(MONTHLY_FILE_SUFFIX)
    )


def as_of_year(as_of: dt.date | str) -> int:
    return as_of.year if isinstance(as_of, dt.date) else int(str(as_of)[:4])


def expected_months(spark: SparkSession, as_of: dt.date | str, start_year: int = 2020) -> DataFrame:
    """One row per expected monthly file name, January of ``start_year``
    through December of ``as_of``'s year, future months included.

    Columns: source_file, month_start (date).
    """
    end_year = as_of_year(as_of)
    months = F.sequence(
        F.make_date(F.lit(start_year), F.lit(1), F.lit(1)),
        F.make_date(F.lit(end_year), F.lit(12), F.lit(1)),
        F.expr("INTERVAL 1 MONTH"),
    )
    return (
        spark.range(1)
        .select(F.explode(months).alias("month_start"))
        .select(monthly_name(F.col("month_start")).alias("source_file"), "month_start")
    )
