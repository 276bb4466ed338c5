"""Intermediate tables and files in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from meterflow.sources.tables import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path of its own for this run under ``spark.checkpoint.dir``; nothing exists there yet."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:16]}"


def written(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written to the shared folder and read back.

    Later jobs start from the files, so lost executors cost no recomputation
    of what came before.
    """
    path = new_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and the path within it, for use inside tasks."""
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def write_file(path: str, *parts: bytes) -> None:
    store, inner = file_system(path)
    with store.open_output_stream(inner) as out:
        for part in parts:
            out.write(part)


def read_file(path: str) -> bytes:
    store, inner = file_system(path)
    with store.open_input_file(inner) as source:
        return source.read()


def make_folder(path: str) -> None:
    store, inner = file_system(path)
    store.create_dir(inner, recursive=True)
