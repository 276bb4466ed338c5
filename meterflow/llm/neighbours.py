"""Approximate nearest neighbours by cosine over sharded proximity graphs.

Distinct vectors are dealt over shards by hash, each with a robust-pruned
graph that is stored as a table. Queries go to every shard in blocks of
bounded size, and the nearest of all shards' findings are kept.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm import vamana
from meterflow.llm.storage import written

#: Distinct vectors in one graph, on average.
SHARD_VECTORS = 8192
#: Queries that search one copy of a graph.
QUERY_BLOCK = 4096
SEARCH_BEAM = 64


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """The rows of ``vectors`` (vec_id, embedding) that have a direction, as arrays of double.

    Left out are null ids, vectors that are null, empty or zero or hold null
    or non-finite components, and those of another length than most.
    """
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = (
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
        .where(F.col("vec_id").isNotNull() & F.col("v").isNotNull() & finite & F.exists("v", lambda x: x != 0))
    )
    lengths = good.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("v") == (lengths.n if lengths else 0))


def build_index(vectors: DataFrame, same: int, shard_vectors: int = SHARD_VECTORS) -> tuple[DataFrame, int]:
    """Graphs over the distinct vectors of ``vectors`` (vec_id, v), as a stored table, and the number of shards.

    One row for each distinct vector: shard, node, v, vec_ids (the ``same``
    smallest ids that have it), edges (its neighbours' nodes) and start (the
    node where searches begin).
    """
    nth = F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))
    distinct = (
        vectors.withColumn("nth", nth).where(F.col("nth") <= same)
        .groupBy("v").agg(F.sort_array(F.collect_list("vec_id")).alias("vec_ids"))
    )
    distinct = written(distinct, "distinct-vectors")
    shards = max(1, math.ceil(distinct.count() / shard_vectors))

    def build(rows: pa.Table) -> pa.Table:
        points = _matrix(rows["v"])
        graph = vamana.build(points / np.linalg.norm(points, axis=1, keepdims=True))
        n, degree = graph.edges.shape
        edges = pa.FixedSizeListArray.from_arrays(pa.array(graph.edges.ravel(), pa.int32()), degree).cast(pa.list_(pa.int32()))
        return rows.append_column("node", pa.array(range(n), pa.int32())).append_column("edges", edges).append_column("start", pa.array([graph.start] * n, pa.int32()))

    dealt = distinct.withColumn("shard", F.pmod(F.xxhash64("v"), F.lit(shards)).cast("int"))
    index = dealt.groupBy("shard").applyInArrow(build, "v array<double>, vec_ids array<long>, shard int, node int, edges array<int>, start int")
    return written(index, "vector-index"), shards


def _matrix(lists: pa.ChunkedArray) -> np.ndarray:
    flat = lists.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(lists), -1)


def nearest(vectors: DataFrame, is_query, k: int = 5, beam: int = SEARCH_BEAM) -> DataFrame:
    """The ``k`` nearest other rows of each row of ``vectors`` for which ``is_query`` holds.

    Returns query_id, rank (from 1), vec_id and score, the cosine in double
    precision; ties go to the smaller vec_id. Repeated vectors share one node
    of the graph, and each stands for its own rows. See ``usable_vectors`` for
    the rows that take no part.
    """
    usable = usable_vectors(vectors)
    index, shards = build_index(usable, k + 1)
    queries = usable.where(is_query).select(F.col("vec_id").alias("query_id"), F.col("v").alias("q"))
    blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    copies = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(graph_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        names = ["query_id", "vec_ids", "score"]
        kinds = pa.schema([("query_id", pa.int64()), ("vec_ids", pa.list_(pa.int64())), ("score", pa.float64())])
        if not len(graph_rows) or not len(query_rows):
            return kinds.empty_table()
        graph_rows = graph_rows.sort_by("node")
        points = _matrix(graph_rows["v"])
        size = np.linalg.norm(points, axis=1)
        edges = _matrix(graph_rows["edges"])
        graph = vamana.Graph((points / size[:, None]).astype(np.float32), edges, graph_rows["start"][0].as_py())
        asked, ids = _matrix(query_rows["q"]), query_rows["query_id"].to_numpy()
        length = np.linalg.norm(asked, axis=1)
        out = []
        for i in range(0, len(asked), 256):
            some = slice(i, i + 256)
            found = graph.search((asked[some] / length[some, None]).astype(np.float32), beam)[0][:, : k + 3]
            row, place = np.nonzero(found >= 0)
            node = found[row, place]
            score = np.einsum("nd,nd->n", points[node], asked[some][row]) / (size[node] * length[some][row])
            members = graph_rows["vec_ids"].combine_chunks().take(pa.array(node))
            out.append(pa.Table.from_arrays([pa.array(ids[some][row]), members, pa.array(score)], names=names).cast(kinds))
        return pa.concat_tables(out)

    found = copies.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(search, "query_id long, vec_ids array<long>, score double")
    others = found.select("query_id", "score", F.explode("vec_ids").alias("vec_id")).where("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return others.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
