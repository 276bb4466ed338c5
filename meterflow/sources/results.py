"""Stored results that outlast the session that wrote them and change all at once.

The results of one data folder are tables, views and a model, each under a
name. A table's rows are written to a folder of their own, where no reader
looks yet. Publishing then appends one small file that names the current
folders of all results. A reader takes the newest such file and keeps to it,
so it sees either everything as it was before a publication or everything as
it is after, and a writer that stops early changes nothing.

A table can be corrected without being rewritten: a further layer holds some
values of its key column (monthly files, years) anew, and takes their place
from all layers below.
"""

from __future__ import annotations

import functools
import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.sources.tables import files_side_by_side

TABLE, VIEW, MODEL = "table", "view", "model"


@dataclass(frozen=True)
class Layer:
    """A folder of rows, and the key values that it holds wholly, each with a mark of what it was made from."""

    path: str
    holds: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Stored:
    """One result: its layers from the lowest up. ``source`` tells what it was made from."""

    kind: str
    layers: list[Layer] = field(default_factory=list)
    schema: str = ""
    key: str = ""
    source: str = ""

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> Stored:
        values = json.loads(text)
        return cls(**values | {"layers": [Layer(**layer) for layer in values["layers"]]})

    def holds(self) -> dict[str, str]:
        """Key values and marks over all layers, the topmost counting."""
        return functools.reduce(lambda held, layer: held | layer.holds, self.layers, {})

    def with_layer(self, above: Stored) -> Stored:
        return Stored(self.kind, [*self.layers, *above.layers], self.schema, self.key, above.source)


def key_text(column: str) -> Column:
    """A key column's value as the text that layers name it by; null is an empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


class Snapshot:
    """All results as one publication left them."""

    def __init__(self, spark: SparkSession, version: int, results: Mapping[str, Stored]):
        self.spark, self.version, self.results = spark, version, dict(results)

    def table(self, name: str) -> DataFrame:
        stored = self.results[name]
        schema = T.StructType.fromJson(json.loads(stored.schema))
        parts, replaced = [], set()
        for layer in reversed(stored.layers):
            rows = self.spark.read.schema(schema).parquet(layer.path).select(*schema.names)
            if replaced:
                rows = rows.where(~key_text(stored.key).isin(sorted(replaced)))
            parts.append(rows)
            replaced |= set(layer.holds)
        return functools.reduce(DataFrame.unionByName, parts)


class Results:
    """The results kept under ``location``, a folder that the whole cluster shares.

    One writer at a time: of two publications at the same moment, the later
    one in the log's order hides the other.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location.rstrip("/")
        self._log = f"{self.location}/_published"

    def open(self) -> Snapshot:
        """The results as last published; none if nothing was."""
        try:
            log = self.spark.read.schema("version long, results map<string,string>").parquet(self._log)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return Snapshot(self.spark, 0, {})
        last = log.orderBy(F.desc("version"), F.desc(F.input_file_name())).first()
        if last is None:
            return Snapshot(self.spark, 0, {})
        return Snapshot(self.spark, last.version, {name: Stored.from_json(text) for name, text in last.results.items()})

    def write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = (), key: str = "", holds: Mapping[str, str] | None = None, source: str = ""
    ) -> Stored:
        """Write ``rows`` to a new folder; nobody sees them before they are published."""
        path = f"{self.location}/{name}/{uuid.uuid4().hex}"
        schema = T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema])
        with files_side_by_side(rows.sparkSession):
            rows.write.partitionBy(*partition_by).parquet(path)
        return Stored(TABLE, [Layer(path, dict(holds or {}))], schema.json(), key, source)

    def publish(self, changed: Mapping[str, Stored]) -> Snapshot:
        """Make ``changed`` current, all at one moment; all other results stay."""
        before = self.open()
        now = {**before.results, **changed}
        if now != before.results:
            row = (before.version + 1, {name: stored.to_json() for name, stored in now.items()})
            one = self.spark.createDataFrame([row], "version long, results map<string,string>")
            one.coalesce(1).write.mode("append").parquet(self._log)
            return Snapshot(self.spark, before.version + 1, now)
        return before
