"""Where pending monthly files are read from.

A landing area lists its objects and reads the rows of named files,
conformed to the raw table's columns. Two kinds exist:

* ``DirectoryLanding``: Parquet files under a folder or bucket prefix. The
  listing reads file metadata only; files are grouped by their own schema
  and each group is read in one scan, then conformed and combined.
* ``TableLanding``: files already staged as rows of layout tables, each row
  naming its file in ``source_file`` (one table per file layout).

Both report per-file row counts and failures, so a loader can load the
good files and report the bad ones.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import pandas as pd
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from meterflow.functions.names import basename, is_parquet_name
from meterflow.schema import RAW_NAMES
from meterflow.sources.conform import MissingColumns, conform_trips
from meterflow.sources.landing import list_objects


#: Parquet footers that one task reads.
FOOTERS_PER_TASK = 50


@dataclass
class FileRows:
    """Rows of some pending files and what went wrong with the others."""

    rows: DataFrame | None
    counts: dict[str, int] = field(default_factory=dict)
    failures: dict[str, str] = field(default_factory=dict)


class TableLanding:
    """Landing files staged as rows of one table per file layout."""

    def __init__(self, objects: DataFrame, layouts: Sequence[DataFrame]):
        self._objects = objects
        self._layouts = list(layouts)

    def objects(self) -> DataFrame:
        return self._objects

    def layouts(self) -> list[DataFrame]:
        return list(self._layouts)

    def read(self, names: Sequence[str]) -> FileRows:
        names = list(names)
        out = FileRows(None)
        if not names:
            return out
        for layout in self._layouts:
            selected = layout.where(F.col("source_file").isin(names))
            counts = {r[0]: r[1] for r in selected.groupBy("source_file").count().collect()}
            if not counts:
                continue
            try:
                conformed = conform_trips(selected)
            except MissingColumns as exc:
                out.failures.update({n: str(exc) for n in counts})
                continue
            for n, c in counts.items():
                out.counts[n] = out.counts.get(n, 0) + c
            out.rows = conformed if out.rows is None else out.rows.unionByName(conformed)
        return out


class DirectoryLanding:
    """Monthly Parquet files under ``path`` (any Hadoop-compatible file system)."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def objects(self) -> DataFrame:
        return list_objects(self._spark, self._path)

    def paths(self, names: Sequence[str]) -> dict[str, str]:
        """One object path per basename: the shallowest, then the first by text."""
        wanted = self.objects().select("object_name", basename("object_name").alias("source_file"))
        wanted = wanted.where(is_parquet_name("source_file") & F.col("source_file").isin(list(names)))
        best: dict[str, str] = {}
        for r in wanted.collect():
            key = (r.object_name.count("/"), r.object_name)
            if r.source_file not in best or key < (best[r.source_file].count("/"), best[r.source_file]):
                best[r.source_file] = r.object_name
        return best

    def read(self, names: Sequence[str]) -> FileRows:
        return read_parquet_files(self._spark, self.paths(names))


def file_schemas(spark: SparkSession, paths: Sequence[str]) -> dict[str, T.StructType]:
    """Schemas of Parquet files by path, their footers read by parallel tasks in one job.

    Left out are files that a task can't open or whose types only Spark's own
    reader can tell, such as timestamps of the oldest kind.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for path in batch["path"]:
                try:
                    store, inner = fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
                    with store.open_input_file(inner) as source:
                        footer = pq.ParquetFile(source)
                        columns = [footer.schema.column(i) for i in range(len(footer.schema))]
                        schema = from_arrow_schema(footer.schema_arrow, prefer_timestamp_ntz=True)
                except Exception:
                    continue
                plain = all(c.physical_type != "INT96" for c in columns) and not any(isinstance(f.dataType, T.NullType) for f in schema)
                if plain:
                    found.append((path, schema.json()))
            yield pd.DataFrame(found, columns=["path", "schema"])

    listed = spark.createDataFrame([(p,) for p in paths], "path string").repartition(max(1, len(paths) // FOOTERS_PER_TASK))
    rows = listed.mapInPandas(read, "path string, schema string").collect()
    return {r.path: T.StructType.fromJson(json.loads(r.schema)) for r in rows}


def _unreadable(exc: Exception) -> str:
    return f"unreadable: {type(exc).__name__}: {exc}"


def read_parquet_files(spark: SparkSession, paths: dict[str, str]) -> FileRows:
    """Rows of Parquet files (basename -> path) conformed to the raw columns.

    Files are grouped by their own schema and each group is read in one
    scan, with the file's basename as ``source_file``. Unreadable files and
    layouts missing required columns are reported as failures; if a group's
    scan fails, its files are counted one by one to find the bad ones.
    """
    out = FileRows(None)
    groups: dict[str, tuple[T.StructType, list[str]]] = {}
    known = file_schemas(spark, list(paths.values())) if len(paths) > 1 else {}
    for name, path in sorted(paths.items()):
        try:
            schema = known.get(path) or spark.read.parquet(path).schema
        except Exception as exc:
            out.failures[name] = _unreadable(exc)
            continue
        groups.setdefault(schema.json(), (schema, []))[1].append(path)
    file_name = F.col("_metadata.file_name")
    for schema, group_paths in groups.values():
        try:
            conformed = conform_trips(spark.read.schema(schema).parquet(*group_paths), source_file=file_name)
        except MissingColumns as exc:
            out.failures.update({p.rsplit("/", 1)[-1]: str(exc) for p in group_paths})
            continue
        try:
            counts = {r[0]: r[1] for r in conformed.groupBy("source_file").count().collect()}
            readable = group_paths
        except Exception:
            counts, readable = {}, []
            for p in group_paths:
                try:
                    single = conform_trips(spark.read.schema(schema).parquet(p), source_file=file_name)
                    counts[p.rsplit("/", 1)[-1]] = single.count()
                    readable.append(p)
                except Exception as exc:
                    out.failures[p.rsplit("/", 1)[-1]] = _unreadable(exc)
            if not readable:
                continue
            conformed = conform_trips(spark.read.schema(schema).parquet(*readable), source_file=file_name)
        for p in readable:
            out.counts[p.rsplit("/", 1)[-1]] = counts.get(p.rsplit("/", 1)[-1], 0)
        conformed = conformed.select(*RAW_NAMES)
        out.rows = conformed if out.rows is None else out.rows.unionByName(conformed)
    return out
