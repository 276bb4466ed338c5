"""Whitening of embeddings by weighted multiplicity covariance.

Vectors are put on a grid of whole numbers, where copies and near copies meet.
Each distinct grid vector is stored once with its number of copies. The
covariance is summed over the distinct vectors, centred first, with that number
(or one) as weight; each distinct vector is whitened once; and the results are
joined back to the rows. Work on vectors thus grows with the distinct ones,
and a vector that a third of all rows share costs as much as any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.storage import written

#: Grid steps in one unit of an entry, and what is added so that grid numbers are positive.
STEPS = 64
OFFSET = 1_000_000
#: Vectors with an entry beyond this take no part: sums over their grid numbers could overflow.
MAX_ENTRY = float(1 << 30)
COMPONENTS = 32
#: A vector with at least one in this many rows is sent to all tasks; there are no more than this many such.
HOT_VECTORS = 1000

_NO_VARIANCE = 1e-12


@dataclass(frozen=True)
class Whitened:
    """``rows``: the rows that took part, with ``whitened`` (array<double>, one entry for each
    component, by falling variance) and ``deviation`` (decimal: the sum over dimensions of
    (n*x - S)^2, x being the grid vector and S the sums of the fit list).

    ``n`` is the length of the fit list, ``explained`` each component's share
    of the variance, and ``identity_error`` the largest entry of the whitened
    vectors' covariance minus the identity.
    """

    rows: DataFrame
    n: int
    explained: list[float]
    identity_error: float


def grid(vector: Column) -> Column:
    """``vector`` on the grid; null if it is null or empty or has a null, non-finite or huge entry."""
    usable = (F.size(vector) > 0) & F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) <= MAX_ENTRY, F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS) + OFFSET))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _cells(totals: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.arange(totals.size)), pa.array(totals.ravel())], names=["cell", "value"])


def _added(parts: DataFrame, shape: tuple[int, ...], kind: type) -> np.ndarray:
    """The tasks' partial totals added up: one number for each cell reaches the driver."""
    out = np.zeros(int(np.prod(shape)), kind)
    for r in parts.groupBy("cell").agg(F.sum("value").alias("value")).collect():
        out[r.cell] = r.value
    return out.reshape(shape)


def _sums(vectors: DataFrame, width: int) -> np.ndarray:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.int64)
        for batch in batches:
            total += batch.column(1).to_numpy() @ _matrix(batch.column(0), width)
        yield _cells(total)

    return _added(vectors.select("x", "weight").mapInArrow(add, "cell long, value long"), (width,), np.int64)


def _covariance(vectors: DataFrame, column: str, width: int, n: int, sums: np.ndarray) -> np.ndarray:
    """Weighted covariance of ``column``, whose entries are centred before they are multiplied."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            centred = (n * _matrix(batch.column(0), width) - sums) / n
            total += (centred * batch.column(1).to_numpy()[:, None]).T @ centred
        yield _cells(total)

    return _added(vectors.select(column, "weight").mapInArrow(multiply, "cell long, value double"), (width, width), np.float64) / n


def _whiten_distinct(vectors: DataFrame, width: int, n: int, sums: np.ndarray, projection: np.ndarray) -> DataFrame:
    components = projection.shape[1]

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scaled = n * _matrix(batch.column(0), width) - sums
            white = scaled / n @ projection
            offsets = pa.array(np.arange(0, white.size + 1, components, dtype=np.int32))
            # whole numbers without a size limit, as squares outgrow 64 bits beyond some ten million rows
            deviation = pa.array([sum(v * v for v in row) for row in scaled.tolist()], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(white.ravel())), deviation], names=["x", "copies", "weight", "whitened", "deviation"])

    return vectors.mapInArrow(whiten, "x array<long>, copies long, weight long, whitened array<double>, deviation decimal(38,0)")


def whiten(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS, count_copies: bool = True) -> Whitened:
    """Whiten the vectors in ``column``, keeping the ``components`` directions of largest variance.

    With ``count_copies`` every row counts in the fit; without, each distinct
    grid vector counts once. Rows whose vector is null, empty, of another
    length than most, or holds a null, non-finite or huge entry are left out.
    Repeated rows stay repeated. Directions without variance cannot be whitened
    and are left out, so equal vectors alone, or no rows, give no components.
    Columns named ``whitened`` or ``deviation`` are replaced.
    """
    own = [c for c in vectors.columns if c.lower() not in (column.lower(), "whitened", "deviation")]
    rows = vectors.select(F.struct(*own).alias("row"), grid(F.col(column)).alias("x")).where("x is not null")
    weight = F.col("copies") if count_copies else F.lit(1).cast("long")
    distinct = written(rows.groupBy("x").agg(F.count("*").alias("copies")).withColumn("weight", weight), "distinct-vectors")
    common = distinct.groupBy(F.size("x").alias("width")).agg(F.sum("copies").alias("copies"), F.sum("weight").alias("n"))
    most = common.orderBy(F.desc("copies"), "width").first()
    width, n, copies = (most.width, most.n, most.copies) if most else (0, 0, 0)
    distinct = distinct.where(F.size("x") == width)

    sums = _sums(distinct, width) if n else np.zeros(0, np.int64)
    variances, directions = np.linalg.eigh(_covariance(distinct, "x", width, n, sums)) if n else (np.zeros(0), np.zeros((0, 0)))
    largest = np.argsort(-variances, kind="stable")[:components]
    largest = largest[variances[largest] > _NO_VARIANCE * max(variances.max(initial=0.0), _NO_VARIANCE)]
    if not len(largest):
        empty = rows.limit(0).select("row.*", F.lit(None).cast("array<double>").alias("whitened"), F.lit(None).cast("decimal(38,0)").alias("deviation"))
        return Whitened(empty, n, [], 0.0)
    projection = directions[:, largest] / np.sqrt(variances[largest])

    white = written(_whiten_distinct(distinct, width, n, sums, projection), "whitened-vectors")
    # the whitened vectors' own mean is zero, since x was centred by its exact sums
    error = np.abs(_covariance(white, "whitened", len(largest), n, np.zeros(len(largest))) - np.eye(len(largest))).max()

    is_hot = F.col("copies") * HOT_VECTORS >= copies
    results = white.select(F.col("x").alias("key"), "copies", "whitened", "deviation")
    hot = F.broadcast(results.where(is_hot))
    same = F.col("x") == F.col("key")
    joined = rows.join(hot, same).unionByName(rows.join(hot, same, "left_anti").join(results.where(~is_hot), same))
    explained = (variances[largest] / variances.sum()).tolist()
    return Whitened(joined.select("row.*", "whitened", "deviation"), n, explained, float(error))
