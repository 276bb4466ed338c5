"""Near-duplicate groups by SimHash fingerprints and BK-trees.

A document's 64-bit fingerprint has a bit set where over half of its shingles'
hashes have it set, so documents that share most shingles differ in few bits.
Fingerprints at most ``max_bits`` apart are linked, and linked documents form
groups.

All fingerprints of a corpus are too many to send to every executor. They are
cut into shards such that any two within the distance meet in at least one:
with the 64 bits split into more blocks than ``max_bits``, two near
fingerprints agree on at least (blocks - max_bits) of them, so each choice of
that many blocks, with the bits found there, names a shard. Every shard gets a
BK-tree where its rows land, and is searched with its own fingerprints.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.bk_forest import Forest, spanning_labels
from meterflow.llm.graph import components
from meterflow.llm.storage import written

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Fingerprints in one tree; a shard with more is split into several trees.
MAX_TREE = 8192
#: Rows whose trees a task builds together.
_TOGETHER = 200_000

_SEED = 42
_BLOCK_WORDS = 1 << 16
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned fingerprint of a text; zero if it has no words.

    Words are runs of anything but ASCII white space, A-Z in lower case. A
    text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    n, ones = len(words) - width + 1, np.zeros(64, np.int64)
    for at in range(0, n, _BLOCK_WORDS):
        block = words[at : at + _BLOCK_WORDS + width - 1]
        shingles = map(b" ".join, zip(*(block[i:] for i in range(width)), strict=False))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_SEED)), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column, as the signed long of the same bits."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t.as_py(), shingle_words) for t in texts], np.uint64).view(np.int64))

    return prints(text.cast("string"))


def _block_count(n_prints: int, max_bits: int) -> int:
    """The fewest blocks whose shards hold about 64 unrelated fingerprints or fewer."""
    blocks = max_bits + 1
    while blocks < 2 * max_bits and n_prints / 2 ** (64 * (blocks - max_bits) / blocks) > 64:
        blocks += 1
    return blocks


def _shards(print_: Column, blocks: int, max_bits: int) -> Column:
    """The shards of a fingerprint: a hash of which blocks are compared and of their bits."""
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    keys = []
    for chosen in itertools.combinations(range(blocks), blocks - max_bits):
        mask = sum((1 << cuts[i + 1]) - (1 << cuts[i]) for i in chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.xxhash64(F.lit(signed), print_.bitwiseAND(F.lit(signed).cast("long"))))
    return F.array(*keys)


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, max_tree: int = MAX_TREE) -> DataFrame:
    """Links that connect all of ``prints`` (node long, print long; prints distinct) within ``max_bits``.

    Returns a, b: enough links to connect whatever is connected, at most one
    for each fingerprint and tree, not all pairs. A shard with over
    ``max_tree`` fingerprints is dealt over several trees, and each
    fingerprint also searches the trees after its own.
    """
    shards = _shards(F.col("print"), _block_count(prints.count(), max_bits), max_bits)
    keyed = prints.select("node", "print", F.explode(shards).alias("shard"))
    large = keyed.groupBy("shard").count().where(F.col("count") > max_tree)
    large = large.select("shard", F.ceil(F.col("count") / max_tree).cast("int").alias("trees"))
    dealt = keyed.join(large, "shard", "left").withColumn("trees", F.coalesce("trees", F.lit(1)))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("print"), F.col("trees")).cast("int"))
    placed = dealt.withColumn("part", F.explode(F.sequence("own", F.col("trees") - 1)))
    placed = placed.select("node", "print", F.when(F.col("trees") == 1, F.col("shard")).otherwise(F.xxhash64("shard", "part")).alias("tree"), (F.col("part") == F.col("own")).alias("member"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_trees(batches):
            tree, prints, node = (rows[c].to_numpy() for c in ("tree", "print", "node"))
            prints, member = prints.view(np.uint64), np.flatnonzero(rows["member"].to_numpy())
            pairs = Forest(tree[member], prints[member]).near(tree, prints, max_bits)
            label = spanning_labels(len(node), ((q, member[n]) for q, n in pairs))
            linked = np.flatnonzero(label != np.arange(len(label)))
            yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[label[linked]])], names=["a", "b"])

    return placed.repartition("tree").sortWithinPartitions("tree").mapInArrow(search, "a long, b long")


def _whole_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of about ``_TOGETHER`` rows, cut between trees."""
    held, n = [], 0
    for batch in batches:
        if n >= _TOGETHER:
            tree = batch.column("tree").to_numpy()
            new = np.flatnonzero(tree != held[-1].column("tree")[-1].as_py())
            cut = int(new[0]) if len(new) else len(batch)
            held.append(batch.slice(0, cut))
            batch = batch.slice(cut)
            if len(new):
                yield pa.Table.from_batches(held)
                held, n = [], 0
        if len(batch):
            held.append(batch)
            n += len(batch)
    if held:
        yield pa.Table.from_batches(held)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The near-duplicate group of every document: doc_id, fingerprint, component_id.

    ``fingerprint`` is 16 lowercase hex digits; ``component_id`` the smallest
    doc_id that links lead to, the document's own included. Null and empty
    texts and those of white space alone have fingerprint zero and are linked
    like any other. Rows with a null doc_id are left out.
    """
    prints = written(
        docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), fingerprint(F.col("text"), shingle_words).alias("print")),
        "fingerprints",
    )
    first = written(prints.groupBy("print").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    # a doc_id on several rows with different texts is one node, which links its fingerprints
    groups = components(near_links(first, max_bits))
    labelled = first.join(groups, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return prints.join(labelled, "print").select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest doc_id.

    Groups are of texts, so rows that share a doc_id but not their text are
    told apart. Rows with a null doc_id count as documents of their own and
    come last in a group; equal ids are decided by a hash of the row. Columns
    are kept as they are.
    """
    # nulls leave a hash as it is, so which columns are null is hashed too; maps have no hash
    hashed = [F.col(f"`{f.name}`") for f in docs.schema if "map<" not in f.dataType.simpleString()]
    hashed += [c.isNull() for c in hashed]
    key = [F.xxhash64(*hashed).alias("key"), F.hash(*hashed).alias("key2")]
    prints = written(docs.select(*key, "doc_id", fingerprint(F.col("text"), shingle_words).alias("print")), "fingerprints")
    rows = prints.groupBy("print", "doc_id", "key", "key2").agg(F.count("*").alias("n"))
    row = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "key", "key2", "n")
    first = written(rows.groupBy("print").agg(F.min(row).alias("row")), "distinct-fingerprints")
    groups = components(near_links(first.select(F.col("print").alias("node"), "print"), max_bits))
    labelled = first.join(groups, F.col("print") == F.col("node"), "left").select(F.coalesce("component", "print").alias("group"), "row")
    kept = written(labelled.groupBy("group").agg(F.min("row").alias("row")).select("row.key", "row.key2", "row.n"), "kept-rows")
    keyed = docs.select(*key, F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    if not kept.where("n > 1").isEmpty():
        keyed = keyed.groupBy("key", "key2").agg(F.first("row").alias("row"))  # equal rows
    return keyed.join(kept, ["key", "key2"], "left_semi").select("row.*")
