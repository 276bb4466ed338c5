"""Streaming jobs over arriving trip rows and landing files.

All jobs keep their progress in a checkpoint folder, so a stopped query
restarts where it left off: the file source remembers which files it has
read, the state store keeps exact aggregation states, and each sink either
is exactly-once by itself (the Parquet file sink's commit log) or writes
idempotently per micro-batch (``foreachBatch`` replacing whole groups or
skipping already loaded files). No watermark is set: a late or far-year
pickup still updates its own group, and nothing is dropped for lateness.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterflow.functions import measures as M
from meterflow.operators.clean import clean_trips, stg_trips
from meterflow.operators.enrich import with_route_boroughs
from meterflow.operators.reports import MART_KEYS, MART_MEASURES, mart_keys
from meterflow.plans.load import ensure_log, file_counts, repair_partial_loads, write_log
from meterflow.schema import RAW_NAMES, RAW_SCHEMA
from meterflow.sources.conform import MissingColumns, conform_trips
from meterflow.sources.landing_area import read_parquet_files
from meterflow.sources.tables import (
    append_raw,
    ensure_raw_table,
    overwrite_partitions_staged,
    replace_table,
    table_exists,
)

DEMAND_MEASURES = [M.count(), M.money_avg("avg_fare", "total_amount"), M.money_sum("total_revenue", "total_amount")]
MART_PARTITIONS = ["year"]
#: The default trigger: take in what has arrived, then stop. Pass ``{"processingTime": "1 minute"}`` to keep running.
ONCE = {"availableNow": True}


def read_raw_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw trip rows arriving as Parquet files under ``path``."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def start_clean_trips(raw_stream: DataFrame, output_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append cleaned rows to a Parquet table at ``output_path``, by source_file.

    The file sink commits each micro-batch to its log once, so a restart
    neither loses nor repeats rows; readers of the path see committed
    batches only.
    """
    return (
        clean_trips(raw_stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("source_file")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or ONCE))
        .start(output_path)
    )


def start_demand_over_time(raw_stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the daily demand report in ``table`` current.

    The state store holds one exact state per pickup date; each micro-batch
    rewrites the small report (one row per date) from all states.
    """
    states = clean_trips(raw_stream).groupBy(F.to_date("tpep_pickup_datetime").alias("trip_date")).agg(
        *M.partial_aggs(DEMAND_MEASURES)
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch.select("trip_date", *M.finish(DEMAND_MEASURES)), table)

    return (
        states.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or ONCE))
        .start()
    )


def touched_years(delta: DataFrame) -> list:
    """Distinct pickup years of ``delta``: at most one per calendar year a
    timestamp can hold, so the list brought to the driver is small."""
    return [r[0] for r in delta.select("year").distinct().collect()]


def in_years(df: DataFrame, years: list) -> DataFrame:
    """Rows of ``df`` in the given years (NULL included if listed); on a
    table partitioned by year this prunes the scan to those partitions."""
    known = [y for y in years if y is not None]
    cond = F.col("year").isin(known) if known else F.lit(False)
    if any(y is None for y in years):
        cond = cond | F.col("year").isNull()
    return df.where(cond)


def _mart_columns() -> list[str]:
    return [c for c in MART_KEYS if c not in MART_PARTITIONS] + [m.name for m in MART_MEASURES] + MART_PARTITIONS


def start_mart_trips_summary(raw_stream: DataFrame, zones: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the hourly summary mart in ``table`` current as raw rows stream in.

    Staged rows join the static zone lookup (broadcast) and are aggregated
    into exact states per mart group. In update mode each micro-batch
    carries the full state of every group it changed; those groups replace
    their rows in the mart, and only the year partitions holding
    them are rewritten. Replaying a batch after a failure writes the same
    rows again.
    """
    spark = raw_stream.sparkSession
    keyed = mart_keys(with_route_boroughs(stg_trips(raw_stream), zones))
    states = keyed.groupBy(*MART_KEYS).agg(*M.partial_aggs(MART_MEASURES))
    cols = _mart_columns()
    staging = table[:-1] + "_staging`" if table.endswith("`") else table + "_staging"
    if not table_exists(spark, table):
        empty = spark.createDataFrame([], states.select(*MART_KEYS, *M.finish(MART_MEASURES)).schema)
        replace_table(empty.select(*cols), table, partition_by=MART_PARTITIONS)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(*MART_KEYS, *M.finish(MART_MEASURES)).persist()
        try:
            in_parts = in_years(batch.sparkSession.table(table), touched_years(changed))
            kept = in_parts.alias("m").join(changed.alias("c"), _null_safe("m", "c", MART_KEYS), "left_anti")
            merged = kept.select(*cols).unionByName(changed.select(*cols))
            overwrite_partitions_staged(merged, table, staging)
        finally:
            changed.unpersist()

    return (
        states.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or ONCE))
        .start()
    )


def _null_safe(left: str, right: str, cols: Sequence[str]):
    cond = None
    for c in cols:
        e = F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
        cond = e if cond is None else cond & e
    return cond


def start_trip_load(
    layout_streams: Sequence[DataFrame], raw_table: str, log_table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Load landing rows as they arrive, each monthly file whole and once.

    ``layout_streams`` are streams of landing rows, one per file layout, that
    name their monthly file in ``source_file``. A month may be spread over
    many stream files and micro-batches; each micro-batch appends its rows of
    a month to the raw table as one data file, so they arrive wholly or not at
    all, and nothing stored is ever rewritten. The load log says which months
    of a micro-batch are in, so one that is repeated after a stop adds only
    what is missing. Months that the raw table held before the stream brought
    them are skipped whole. A layout without the required columns adds
    nothing, and its files are logged as ``failed``.
    """
    spark = layout_streams[0].sparkSession
    parts = []
    for stream in layout_streams:
        try:
            parts.append(conform_trips(stream).select(*RAW_NAMES, F.lit(None).cast("string").alias("__rejected")))
        except MissingColumns as exc:
            name = F.col("source_file") if "source_file" in stream.columns else F.col("_metadata.file_name")
            empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA if f.name != "source_file"]
            parts.append(stream.select(*empty, name.alias("source_file"), F.lit(str(exc)).alias("__rejected")))
    arriving = functools.reduce(DataFrame.unionByName, parts)
    ensure_raw_table(spark, raw_table)
    ensure_log(spark, log_table)
    stream_mark = f"{checkpoint.rstrip('/')}#"

    def load(batch: DataFrame, batch_id: int) -> None:
        s, mark = batch.sparkSession, f"{stream_mark}{batch_id}"
        named = batch.where(F.col("source_file").isNotNull())
        found = named.groupBy("source_file").agg(F.count_if(F.col("__rejected").isNull()).alias("rows"), F.max("__rejected").alias("error")).collect()
        write_log(s, log_table, [(r.source_file, "failed", 0, r.error) for r in found if r.error])
        arrived = {r.source_file: r.rows for r in found if r.rows}
        repair_partial_loads(s, raw_table, log_table)
        own = s.table(log_table).where(F.col("batch").startswith(stream_mark))
        mine = {r[0] for r in own.select("source_file").distinct().collect()}
        logged = {(r.source_file, r.event): r.rows for r in own.where(F.col("batch") == mark).collect()}
        s.catalog.refreshTable(raw_table)
        held = file_counts(s, raw_table, list(arrived))
        arrived = {n: c for n, c in arrived.items() if (n in mine or n not in held) and (n, "loaded") not in logged}
        # a month that already has as many rows as this batch was to leave was written before a stop
        missing = [n for n in sorted(arrived) if logged.get((n, "arriving")) != held.get(n, 0)]
        write_log(s, log_table, [(n, "arriving", held.get(n, 0) + arrived[n], None) for n in missing if (n, "arriving") not in logged], mark)
        if missing:
            rows = named.where(F.col("__rejected").isNull() & F.col("source_file").isin(missing))
            append_raw(rows.repartition("source_file"), raw_table)
        write_log(s, log_table, [(n, "loaded", c, None) for n, c in sorted(arrived.items())], mark)

    return (
        arriving.writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or ONCE))
        .start()
    )


def start_directory_load(
    spark: SparkSession,
    landing_path: str,
    raw_table: str,
    log_table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Load monthly Parquet files as they land under ``landing_path``.

    The stream reads the folder's listing only (paths, never file content);
    in each micro-batch the new files whose basename the raw table does not
    hold yet are read each with its own schema, conformed and appended under
    the load log, so drifting layouts in one folder are handled and a
    restart neither skips nor repeats a file. Files that cannot be read or
    lack required columns add nothing and are logged as ``failed``; files
    without rows are logged as ``empty``.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    listing = reader.load(landing_path).select("path")
    ensure_raw_table(spark, raw_table)
    ensure_log(spark, log_table)

    def load(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        repair_partial_loads(s, raw_table, log_table)
        paths: dict[str, str] = {}
        for (path,) in batch.collect():
            name = path.rsplit("/", 1)[-1]
            if name not in paths or (path.count("/"), path) < (paths[name].count("/"), paths[name]):
                paths[name] = path
        if not paths:
            return
        present = s.table(raw_table).where(F.col("source_file").isin(list(paths))).select("source_file").distinct()
        loaded = {r[0] for r in present.collect()}
        read = read_parquet_files(s, {n: p for n, p in paths.items() if n not in loaded})
        write_log(s, log_table, [(n, "failed", 0, e) for n, e in sorted(read.failures.items())])
        new = sorted(n for n, c in read.counts.items() if c > 0)
        write_log(s, log_table, [(n, "empty", 0, None) for n, c in sorted(read.counts.items()) if c == 0])
        if not new:
            return
        write_log(s, log_table, [(n, "started", read.counts[n], None) for n in new])
        append_raw(read.rows.where(F.col("source_file").isin(new)), raw_table)
        write_log(s, log_table, [(n, "loaded", read.counts[n], None) for n in new])

    return (
        listing.writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or ONCE))
        .start()
    )
