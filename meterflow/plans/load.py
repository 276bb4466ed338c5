"""Incremental, resumable loading of monthly files into the raw table.

A pending file is a landing basename with no row in the raw table. Pending
files are appended in name order, in batches, with plain appends to the
raw table's ``source_file`` partitions; nothing is ever overwritten.

A file must land wholly or not at all, because any row of it marks it
loaded. Parquet tables have no transactions, so every append is bracketed
by a load log: a ``started`` entry with the file's row count before the
write, a ``loaded`` entry after it. A later run first repairs files that
were started but never logged as loaded: if the file's partition holds
exactly its row count the write did complete, otherwise the partly
written partition is dropped and the file is pending again. Files loaded
before the stop are never touched, and no file is appended twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.sources.landing import landing_files
from meterflow.sources.landing_area import FileRows
from meterflow.sources.tables import append_raw, drop_file_partition, ensure_raw_table, partition_files

LOG_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("error", T.StringType()),
        T.StructField("logged_at", T.TimestampNTZType()),
        T.StructField("batch", T.StringType()),
    ]
)

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)


def log_table_for(raw_table: str) -> str:
    """The load log kept beside a raw table."""
    if raw_table.endswith("`"):
        return raw_table[:-1] + "_load_log`"
    return raw_table + "_load_log"


def ensure_log(spark: SparkSession, log_table: str) -> None:
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in LOG_SCHEMA.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {log_table} ({ddl}) USING parquet")


def write_log(spark: SparkSession, log_table: str, entries: Sequence[tuple], batch: str | None = None) -> None:
    """Append load-log entries ``(source_file, event, rows, error)``, and the stream's batch that they belong to."""
    if not entries:
        return
    now = dt.datetime.now()
    rows = [(e[0], e[1], e[2], e[3], now, batch) for e in entries]
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.insertInto(log_table)


def file_counts(spark: SparkSession, table: str, names: Sequence[str]) -> dict[str, int]:
    """Rows per source_file among ``names``; pruned to their partitions."""
    if not names:
        return {}
    df = spark.table(table).where(F.col("source_file").isin(list(names)))
    return {r[0]: r[1] for r in df.groupBy("source_file").count().collect()}


def unfinished_files(spark: SparkSession, log_table: str, event: str = "started") -> dict[str, int]:
    """Files whose last entry is ``event``, as nothing was logged after it, with
    the row count the write was expected to leave."""
    log = spark.table(log_table).where(F.col("source_file").isNotNull())
    last = log.groupBy("source_file").agg(
        F.max_by(F.struct("event", "rows"), F.struct("logged_at", F.col("event") != event)).alias("e")
    )
    started = last.where(F.col("e.event") == event).select("source_file", "e.rows")
    return {r[0]: r[1] for r in started.collect()}


def repair_partial_loads(spark: SparkSession, raw_table: str, log_table: str) -> list[str]:
    """Settle files whose load was interrupted; returns the names rolled back."""
    unfinished = unfinished_files(spark, log_table)
    if not unfinished:
        return []
    present = file_counts(spark, raw_table, list(unfinished))
    done, rolled = [], []
    for name, expected in sorted(unfinished.items()):
        have = present.get(name, 0)
        if have == expected and have > 0:
            done.append((name, "loaded", have, None))
        else:
            if have:
                drop_file_partition(spark, raw_table, name)
            rolled.append((name, "rolled_back", have, None))
    write_log(spark, log_table, done + rolled)
    return [r[0] for r in rolled]


def pending_names(spark: SparkSession, objects: DataFrame, raw_table: str) -> list[str]:
    """Pending landing basenames in name order.

    The raw table's partitions say what is loaded, so none of its rows is read.
    """
    return sorted({r[0] for r in landing_files(objects).collect()} - set(partition_files(spark, raw_table)))


def _append_files(spark: SparkSession, raw_table: str, log_table: str, read: FileRows, names: list[str]) -> dict[str, str]:
    """Append the rows of ``names``; returns failures by name."""
    write_log(spark, log_table, [(n, "started", read.counts[n], None) for n in names])
    rows = read.rows.where(F.col("source_file").isin(names))
    try:
        append_raw(rows, raw_table)
        write_log(spark, log_table, [(n, "loaded", read.counts[n], None) for n in names])
        return {}
    except Exception as exc:
        if len(names) == 1:
            repair_partial_loads(spark, raw_table, log_table)
            return {names[0]: f"{type(exc).__name__}: {exc}"}
    # A failed batch left no committed rows or will be repaired; retry singly.
    repair_partial_loads(spark, raw_table, log_table)
    failures: dict[str, str] = {}
    for n in names:
        failures.update(_append_files(spark, raw_table, log_table, read, [n]))
    return failures


def load_new_files(
    spark: SparkSession,
    landing,
    raw_table: str,
    log_table: str | None = None,
    batch_files: int = 8,
) -> DataFrame:
    """Append every pending landing file to the raw table exactly once.

    Creates the raw table (and its load log) if absent, repairs interrupted
    loads, then appends pending files in name order, ``batch_files`` files
    per write job. Returns one row per pending file: ``source_file``,
    ``status`` ('loaded', 'empty' or 'failed'), ``rows`` appended and
    ``error``. A failed or empty file adds nothing and stays pending; with
    nothing pending the result is empty and the table unchanged. The raw
    table's row count after the load is recorded in the log.
    """
    log_table = log_table or log_table_for(raw_table)
    ensure_raw_table(spark, raw_table)
    ensure_log(spark, log_table)
    repair_partial_loads(spark, raw_table, log_table)
    names = pending_names(spark, landing.objects(), raw_table)
    report: list[tuple] = []
    if names:
        read = landing.read(names)
        loadable = [n for n in names if read.counts.get(n, 0) > 0 and n not in read.failures]
        failures: dict[str, str] = dict(read.failures)
        for i in range(0, len(loadable), batch_files):
            failures.update(_append_files(spark, raw_table, log_table, read, loadable[i : i + batch_files]))
        for n in names:
            if n in failures:
                report.append((n, "failed", 0, failures[n]))
            elif read.counts.get(n, 0) > 0:
                report.append((n, "loaded", int(read.counts[n]), None))
            else:
                report.append((n, "empty", 0, None))
        total = spark.table(raw_table).count()
        write_log(spark, log_table, [(None, "table_rows", total, None)])
    return spark.createDataFrame(report, REPORT_SCHEMA)
