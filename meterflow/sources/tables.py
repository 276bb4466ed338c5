"""Catalog tables: the warehouse, the raw table, full and partial refreshes.

Tables are Parquet tables in Spark's catalog. The raw and cleaned tables are
partitioned by ``source_file`` so each monthly file's rows sit together:
audits and reloads of one file prune to its partition, and a partly
written file can be dropped as a unit.
"""

from __future__ import annotations

import contextlib
import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from meterflow.schema import RAW_DDL, RAW_NAMES

#: The folder name that Spark gives to the partition of null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
#: Files that one task keeps open while it writes a partitioned table. A scan
#: gives a task 32 files at most, so months that lie together need no sorting.
OPEN_FILES = 64


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write scratch tables, models and streaming progress only under it,
    never to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    root = root.rstrip("/")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


@dataclass(frozen=True)
class Warehouse:
    """A catalog database whose tables live under ``location``.

    ``fresh`` makes a new, uniquely named database under the checkpoint
    folder, for a self-contained run.
    """

    database: str
    location: str

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str = "meterflow") -> Warehouse:
        name = f"{prefix}_{uuid.uuid4().hex[:12]}"
        return cls(name, f"{checkpoint_root(spark)}/{name}.db")

    def table(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def ensure(self, spark: SparkSession) -> Warehouse:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.location}'")
        return self


def ensure_raw_table(spark: SparkSession, table: str) -> None:
    """Create the empty 20-column raw table, partitioned by source_file, if absent."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({RAW_DDL}) USING parquet PARTITIONED BY (source_file)")


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table.replace("`", ""))


def spark_table_columns(spark: SparkSession, table: str) -> list[str]:
    return spark.table(table).columns


def append_raw(df: DataFrame, table: str, rebalance: bool = False) -> None:
    """Append conformed trip rows to the raw table; never overwrites.

    Rows read from monthly files arrive split by file, so each task writes
    into one ``source_file`` partition and no shuffle is needed. Pass
    ``rebalance`` when the rows of many files are mixed in every task.
    """
    rows = df.select(*RAW_NAMES)
    if rebalance:
        rows = rows.hint("rebalance", "source_file")
    with files_side_by_side(df.sparkSession):
        rows.write.insertInto(table)


def replace_table(df: DataFrame, table: str, partition_by: list[str] | None = None, rebalance: bool = False) -> None:
    """Full refresh of ``table`` from ``df``.

    With ``partition_by`` and ``rebalance``, rows are first rebalanced on
    the partition columns: adaptive execution then cuts the shuffle into
    evenly sized tasks, splitting a partition that holds a large share of
    the rows and merging small ones, so each table partition gets a few
    well-sized files instead of one small file per task. It costs a shuffle,
    so use it for large inputs whose tasks mix many partitions; leave it off
    when ``df`` already arrives grouped by the partition columns or is small.
    ``df`` must not read ``table`` itself; checkpoint it first if it does.
    """
    if partition_by and rebalance:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)


@contextlib.contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Give a session setting another value for a while."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def files_side_by_side(spark: SparkSession) -> contextlib.AbstractContextManager[None]:
    """Let each task write to the files of all its partitions at once.

    Otherwise a task first sorts its rows by partition, which takes several
    times their size in memory. It still does with more than ``OPEN_FILES``
    partitions, and may then write two files into one of them.
    """
    return session_setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES))


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replace only the partitions of ``table`` that ``df`` has rows for.

    Uses the session's dynamic partition-overwrite mode for this one write;
    the per-write option of the same name replaces every partition of a
    catalog table, so it is not used. ``df`` must not read ``table``.
    """
    cols = spark_table_columns(df.sparkSession, table)
    with session_setting(df.sparkSession, "spark.sql.sources.partitionOverwriteMode", "dynamic"), files_side_by_side(df.sparkSession):
        df.select(*[f"`{c}`" for c in cols]).write.insertInto(table, overwrite=True)


def overwrite_partitions_staged(df: DataFrame, table: str, staging_table: str) -> None:
    """``overwrite_partitions`` for a ``df`` that reads ``table`` itself.

    The rows are first written to ``staging_table`` (a scratch table this
    job owns, replaced on every call), which cuts the lineage to ``table``
    with a plain Parquet write, then the touched partitions are replaced
    from it.
    """
    replace_table(df, staging_table)
    overwrite_partitions(df.sparkSession.table(staging_table), table)


def drop_file_partition(spark: SparkSession, table: str, source_file: str) -> None:
    """Drop one file's partition from a table partitioned by source_file."""
    quoted = source_file.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (source_file = '{quoted}')")


def partition_files(spark: SparkSession, table: str) -> dict[str, list[str]]:
    """Data files of a table partitioned by source_file, by partition, from the table's listing alone.

    Rows without a source_file are under an empty text. No row is read.
    """
    spark.catalog.refreshTable(table)
    found: dict[str, list[str]] = {}
    for path in spark.table(table).inputFiles():
        folder, name = path.rsplit("/", 2)[1:]
        month = unquote(unquote(folder.split("=", 1)[1]))
        found.setdefault("" if month == _NULL_PARTITION else month, []).append(name)
    return found


def files_by_month(spark: SparkSession, table: str) -> dict[str, str]:
    """For each monthly file of the raw table, a mark that changes with its rows: a digest of its data files' names."""
    return {month: hashlib.sha256("/".join(sorted(names)).encode()).hexdigest() for month, names in partition_files(spark, table).items()}
