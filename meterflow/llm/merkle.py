"""A Merkle manifest of a corpus: one root digest, and for every row a proof that it belongs to it.

Rows are the leaves of one tree for each group, ordered within it; the groups'
roots are the leaves of a top tree. Two neighbouring nodes have the digest of
both as their parent; a last node without a neighbour is digested alone.

Every node is labelled with the interval of leaf ranks it covers. Levels are
taken in bands: nodes are bucketed by the interval that their ancestor at the
band's top covers, which attaches that ancestor to all of them by one equality
join for a whole band. Within a bucket a node's sibling is what remains of its
parent's interval without its own. So a billion rows take three joins, and no
task holds more than one bucket.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.llm.storage import written

#: Levels of the tree in one band: a bucket holds up to two to this power of nodes.
BAND = 10

_LEFT, _RIGHT, _ALONE = "<", ">", ""


class Node(NamedTuple):
    """A digest and the first and last leaf rank below it."""

    low: int
    high: int
    digest: str


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_digest(*columns: Column) -> Column:
    """SHA-256 over the columns' values: ``-`` for null, else the UTF-8 length, a colon and the value."""
    parts = []
    for column in columns:
        text = column.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def parents(nodes: Sequence[Node]) -> list[Node]:
    pairs = [nodes[i : i + 2] for i in range(0, len(nodes), 2)]
    return [Node(pair[0].low, pair[-1].high, digest(*(n.digest for n in pair))) for pair in pairs]


def proof_step(node: Node, parent: Node, by_low: dict[int, Node]) -> str:
    """The sibling's digest behind a sign for its side: it covers what the parent covers and the node doesn't."""
    if node.low > parent.low:
        return _LEFT + by_low[parent.low].digest
    if node.high < parent.high:
        return _RIGHT + by_low[node.high + 1].digest
    return _ALONE


def proofs(levels: Sequence[Sequence[Node]], above: list[str]) -> list[list[str]]:
    """A proof for each node of the lowest level, going on with ``above`` from the single top node."""
    found = [above]
    for nodes, over in zip(reversed(levels[:-1]), reversed(levels[1:]), strict=True):
        by_low = {n.low: n for n in nodes}
        found = [[proof_step(n, over[i // 2], by_low), *found[i // 2]] for i, n in enumerate(nodes)]
    return found


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and a proof."""
    def step(node: Column, sibling: Column) -> Column:
        other = F.substring(sibling, 2, 64)
        return F.sha2(F.when(sibling.startswith(_LEFT), F.concat(other, node)).otherwise(F.concat(node, other)), 256)

    return F.aggregate(proof, leaf, step)


def siblings(proof: Column) -> Column:
    """The sibling digests of a proof, joined from the leaf upwards."""
    return F.array_join(F.transform(proof, lambda s: F.substring(s, 2, 64)), "")


def _ranked(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add the rank from 0 within ``tree`` as ``nth``, ``low`` and ``high``, and the tree's ``size``.

    Rows are sorted over all partitions, so a tree with most of the rows is
    spread like any other; only one count for each tree and partition is added up.
    """
    key = ["tree", *order]
    sorted_rows = rows.repartitionByRange(*key).sortWithinPartitions(*key).withColumn("at", F.monotonically_increasing_id())
    placed = written(sorted_rows.withColumn("part", F.spark_partition_id()), "merkle-ranks")
    counts = placed.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    rank = F.col("at") + F.col("shift")
    ranked = placed.join(starts, ["tree", "part"]).withColumns({"nth": rank, "low": rank, "high": rank})
    return written(ranked.drop("at", "part", "shift"), "merkle-leaves")


def _bucketed(nodes: DataFrame, band: int) -> DataFrame:
    return nodes.withColumn("bucket", F.shiftright("nth", band))


def _levels(nodes: pa.Table, size: int, band: int) -> list[list[Node]]:
    """The levels above the nodes of one bucket, up to the band's top or the root of a tree with ``size`` nodes."""
    levels = [[Node(*n) for n in zip(*(nodes[c].to_pylist() for c in ("low", "high", "digest")), strict=True)]]
    while len(levels) <= band and size > 1:
        levels.append(parents(levels[-1]))
        size = (size + 1) // 2
    return levels


def _next_band(nodes: DataFrame, band: int) -> DataFrame:
    """The nodes at the top of a band, from those at its foot."""

    def climb(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("nth")
        size = bucket["size"][0].as_py()
        top = _levels(bucket, size, band)[-1][0]
        above = -(-size // (1 << band))
        return pa.Table.from_pylist([{"tree": bucket["tree"][0].as_py(), "nth": bucket["bucket"][0].as_py(), "size": above, **top._asdict()}], _NODE)

    return _bucketed(nodes, band).groupBy("tree", "bucket").applyInArrow(climb, "tree string, nth long, size long, low long, high long, digest string")


_NODE = pa.schema([("tree", pa.string()), ("nth", pa.int64()), ("size", pa.int64()), ("low", pa.int64()), ("high", pa.int64()), ("digest", pa.string())])


def _bands(leaves: DataFrame, band: int) -> list[DataFrame]:
    """The leaves, then the nodes at the top of each band, up to one root for each tree."""
    bands = [leaves]
    while not bands[-1].where("size > 1").isEmpty():
        bands.append(written(_next_band(bands[-1].select(*_NODE.names), band), "merkle-nodes"))
    return bands


def _with_proofs(nodes: DataFrame, over: DataFrame, band: int) -> DataFrame:
    """Add ``proof`` and ``subroot`` to the nodes at a band's foot, given ``over``: those at its top with theirs."""

    def attach(bucket: pa.Table, top: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("nth")
        found = proofs(_levels(bucket, bucket["size"][0].as_py(), band), top["proof"][0].as_py())
        subroot = pa.array([top["subroot"][0].as_py()] * len(bucket), pa.string())
        return bucket.append_column("proof", pa.array(found, pa.list_(pa.string()))).append_column("subroot", subroot)

    below = _bucketed(nodes, band)
    above = over.select("tree", F.col("nth").alias("bucket"), "proof", "subroot")
    schema = T.StructType([*below.schema.fields, *above.schema.fields[2:]])
    return below.groupBy("tree", "bucket").cogroup(above.groupBy("tree", "bucket")).applyInArrow(attach, schema).drop("bucket")


def _proved(bands: list[DataFrame], roots: DataFrame, band: int) -> DataFrame:
    """The nodes of the lowest band with proofs, given the trees' ``roots`` with theirs."""
    for nodes in reversed(bands[:-1]):
        roots = _with_proofs(nodes, roots, band)
    return roots


def manifest(leaves: DataFrame, group: str = "lang", order: str = "doc_id", band: int = BAND) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to ``leaves``, which hold each row's digest in ``leaf``.

    Each value of ``group`` (null is one, and comes first) has a tree of its
    own, whose leaves ascend by ``order`` (null first), then by digest.
    ``proof`` lists, from the leaf up to the root, each sibling's digest behind
    ``<`` or ``>`` for its side, or an empty text where there is none. Repeated
    rows are leaves of their own. A single row is its own root with an empty
    proof; no rows give no rows. Columns with the names of results are replaced.
    """
    own = [c for c in leaves.columns if c.lower() not in ("subroot", "root", "proof")]
    key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = leaves.select(F.struct(*own).alias("row"), key.alias("tree"), F.col(order).alias("order"), F.col("leaf").alias("digest"))
    # the number tells repeated rows apart, so that many of them can lie in several partitions
    rows = written(rows.withColumn("copy", F.monotonically_increasing_id()), "merkle-rows")
    bands = _bands(_ranked(rows, ["order", "digest", "copy"]).drop("order", "copy"), band)

    tops = _bands(_ranked(bands[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), ["group"]), band)
    root = tops[-1].select("digest").first()
    no_proof, unknown = F.array().cast("array<string>").alias("proof"), F.lit(None).cast("string").alias("subroot")
    proved = _proved(tops, tops[-1].select("*", no_proof, unknown), band)
    subroots = proved.select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "proof")
    found = _proved(bands, bands[-1].join(subroots, "tree"), band)
    return found.select("row.*", "subroot", F.lit(root.digest if root else None).alias("root"), "proof")
