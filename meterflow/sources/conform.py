"""Conforming landing rows of differing layouts to the raw table's columns.

Monthly files drift: ids stored as int, passenger_count as bigint, the fee
column spelt ``Airport_fee``, new columns added. Each layout is read with
its own schema and mapped column by column (names matched ignoring case)
to the raw table's 20 columns and types; extra columns are dropped. Files of
different layouts are then combined with ``unionByName``, because a single
scan cannot read a column that is int64 in one file and double in another.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.schema import FILE_COLUMNS, RAW_COLUMNS


class MissingColumns(ValueError):
    """A layout lacks required trip columns."""

    def __init__(self, missing: list[str]):
        super().__init__("missing required columns: " + ", ".join(missing))
        self.missing = missing


def _by_lower_name(schema: T.StructType) -> dict[str, T.StructField]:
    out: dict[str, T.StructField] = {}
    for field in schema.fields:
        out.setdefault(field.name.lower(), field)
    return out


def _convert(field: T.StructField, target: T.DataType, session_tz: str) -> Column:
    col = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.TimestampType) and isinstance(target, T.TimestampNTZType):
        # An instant becomes its UTC wall-clock time, counted from the epoch: going
        # through local time would merge the two hours of an autumn clock change.
        seconds = (F.unix_micros(col).cast("decimal(24,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
        return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    if field.dataType == target:
        return col
    return col.cast(target)


def layout_report(schema: T.StructType) -> tuple[list[str], list[str], list[str]]:
    """Missing, extra and retyped columns of a layout against the raw table.

    Required columns are the 19 file columns; names match ignoring case.
    Missing and retyped names use the raw table's spelling, extra names the
    file's. Each list is sorted by code point.
    """
    fields = _by_lower_name(schema)
    required = {name.lower() for name, _ in FILE_COLUMNS}
    missing, cast = [], []
    for name, target in FILE_COLUMNS:
        f = fields.get(name.lower())
        if f is None:
            missing.append(name)
        elif f.dataType != target:
            cast.append(name)
    extra = [f.name for f in schema.fields if f.name.lower() not in required and f.name.lower() != "source_file"]
    return sorted(missing), sorted(extra), sorted(cast)


def conform_trips(df: DataFrame, source_file: Column | None = None) -> DataFrame:
    """Rows of one layout as the raw table's 20 columns and types.

    ``source_file`` defaults to the layout's own ``source_file`` column;
    pass a column (such as the scanned file's basename) for files that do
    not carry one. Values are cast, never filtered, trimmed or rounded.
    Raises ``MissingColumns`` when a required column is absent.
    """
    fields = _by_lower_name(df.schema)
    missing = [name for name, _ in FILE_COLUMNS if name.lower() not in fields]
    if missing:
        raise MissingColumns(missing)
    tz = df.sparkSession.conf.get("spark.sql.session.timeZone")
    cols = []
    for name, target in RAW_COLUMNS:
        if name == "source_file" and source_file is not None:
            cols.append(source_file.cast("string").alias(name))
            continue
        f = fields.get(name.lower())
        if f is None:
            cols.append(F.lit(None).cast(target).alias(name))
        else:
            cols.append(_convert(f, target, tz).alias(name))
    return df.select(*cols)


def conform_all(layouts: Iterable[DataFrame]) -> DataFrame:
    """Conform several layouts and combine them by name."""
    out = None
    for df in layouts:
        c = conform_trips(df)
        out = c if out is None else out.unionByName(c)
    if out is None:
        raise ValueError("no layouts given")
    return out


def _names(xs: list[str]) -> Column:
    return F.array(*[F.lit(x) for x in xs]).cast("array<string>")


def landing_schema_report(layouts: Iterable[DataFrame]) -> DataFrame:
    """One row per distinct source_file of each layout with its layout checks.

    Columns: source_file, missing_columns, extra_columns, cast_columns
    (arrays, empty when nothing applies) and loadable (no column missing).
    The checks are computed once per layout from its schema; the per-file
    rows come from a distinct scan of each layout's ``source_file``.
    """
    out = None
    for df in layouts:
        missing, extra, cast = layout_report(df.schema)
        rows = df.select("source_file").distinct().select(
            "source_file",
            _names(missing).alias("missing_columns"),
            _names(extra).alias("extra_columns"),
            _names(cast).alias("cast_columns"),
            F.lit(not missing).alias("loadable"),
        )
        out = rows if out is None else out.unionByName(rows)
    if out is None:
        raise ValueError("no layouts given")
    return out
