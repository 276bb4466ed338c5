"""Token ids of a corpus as raw binary shards with constant-time access by document key.

A store is a folder of three kinds of files:

``<shard>.ids``      token ids, one document after the other, as little-endian
                     unsigned 16-bit integers (32-bit for larger vocabularies)
``<shard>.offsets``  int64: where each document starts, in ids, then the total
``<bucket>.index``   a minimal perfect hash over the document keys of one hash
                     bucket; for each slot a 32-bit fingerprint of the key, the
                     shard, the first row in it and the number of rows

A lookup hashes the key to its bucket and slot, compares the fingerprint and
seeks to the ids at the stored place; no key is searched for, and the time for
one doesn't grow with the store, as an index bucket has a bounded size. Documents lie in
ascending key order over all shards.

Null texts are stored as empty documents (the end id alone). Rows that share
a key are all stored, one after the other. Rows with a null key are stored
too, ahead of the others, but no lookup finds them.
"""

from __future__ import annotations

import io
import math
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import IO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.perfect_hash import PerfectHash, mixed
from meterflow.llm.storage import file_system, make_folder, new_folder, read_file, write_file, written
from meterflow.llm.word_tokens import word_ids

#: Keys in one index bucket at most, on average: about 24 MB in a task.
BUCKET_KEYS = 1_000_000
#: A shard is read by seeking to each document asked for if it holds this many times as many, else from end to end.
SEEK_FROM = 20
#: Ids that a reader holds at once.
_READ_IDS = 1 << 20
_PRINT_SEED = 77


@dataclass(frozen=True)
class TokenStore:
    """``shards``: file stem and first id position of each shard, by shard number."""

    folder: str
    id_bytes: int
    buckets: int
    shards: dict[int, tuple[str, int]]

    def bucket_of(self, key: str):
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def lookup(self, keys: DataFrame) -> DataFrame:
        """The stored documents of ``keys.doc_id``, read from the files.

        Returns doc_id, start (ids of all documents before it), n_tokens and
        ids_crc32 (of the ids as little-endian 32-bit integers); one row for
        each stored row of each key, none for keys that are not stored.
        """
        found = (
            keys.select(F.col("doc_id").cast("long").alias("doc_id"))
            .where("doc_id is not null")
            .distinct()
            .select("doc_id", self.bucket_of("doc_id").alias("bucket"))
            .repartition("bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(_finder(self), "doc_id long, shard int, row long, n_rows long")
        )
        return (
            found.repartition("shard")
            .sortWithinPartitions("shard", "row")
            .mapInArrow(_reader(self), "doc_id long, start long, n_tokens long, ids_crc32 long")
        )


def write_token_store(docs: DataFrame, tokenizer_file: str, end_id: int) -> TokenStore:
    """Encode ``docs`` (doc_id, text) and write a store to a new folder.

    ``end_id`` is appended to every document. Texts are range-partitioned by
    key before they are encoded, so each task streams its ids to one shard.
    Shard names are unique to the task attempt, and only those of attempts
    that succeeded enter the index, so a lost executor leaves no gap and no
    double.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "token-store")
    make_folder(folder)
    rows = written(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(_shard_writer(folder, tokenizer_file, end_id), "doc_id long, shard int, stem string, row long, ids long, id_bytes int"),
        "token-store-rows",
    )
    totals = rows.groupBy("shard", "stem").agg(F.sum("ids").alias("ids"), F.count("*").alias("n"), F.max("id_bytes").alias("id_bytes"))
    shards, before, n = {}, 0, 0
    parts = sorted(totals.collect(), key=lambda r: r.shard)
    for part in parts:
        shards[part.shard] = (part.stem, before)
        before, n = before + part.ids, n + part.n
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    store = TokenStore(folder, parts[0].id_bytes if parts else 2, max(least, math.ceil(n / BUCKET_KEYS)), shards)
    (
        rows.where("doc_id is not null")
        .select("doc_id", "shard", "row", store.bucket_of("doc_id").alias("bucket"))
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_index_writer(folder), "bucket int")
        .count()
    )
    return store


def _shard_writer(folder: str, tokenizer_file: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = word_ids(tokenizer_file)
        width = 2 if memory.typecode == "H" else 4
        end = end_id.to_bytes(width, "little")
        shard = TaskContext.get().partitionId()
        stem = f"{shard:06d}-{uuid.uuid4().hex[:12]}"
        out, sizes = None, []
        for batch in batches:
            if out is None and len(batch):
                store, inner = file_system(f"{folder}/{stem}.ids")
                out = store.open_output_stream(inner, buffer_size=1 << 20)
            first = len(sizes)
            for text in batch.column(1):
                ids = memory.encode(text.as_py() or "")
                out.write(ids)
                out.write(end)
                sizes.append(len(ids) // width + 1)
            n = len(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([shard] * n, pa.int32()), pa.array([stem] * n, pa.string()),
                 pa.array(range(first, first + n), pa.int64()), pa.array(sizes[first:], pa.int64()), pa.array([width] * n, pa.int32())],
                names=["doc_id", "shard", "stem", "row", "ids", "id_bytes"],
            )
        if out is not None:
            out.close()
            write_file(f"{folder}/{stem}.offsets", np.cumsum([0, *sizes], dtype="<i8").tobytes())

    return write


def _by_number(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[int, pa.Table]]:
    """The rows of each value of a sorted integer column, also where batches cut through them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        values = batch.column(column).to_numpy()
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1), len(values)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if a == b:
                continue
            if held and held[-1].column(column)[0].as_py() != values[a]:
                yield held[-1].column(column)[0].as_py(), pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield held[-1].column(column)[0].as_py(), pa.Table.from_batches(held)


def _index_writer(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, rows in _by_number(batches, "bucket"):
            row = rows["row"].to_numpy()
            keys, at = np.unique(rows["doc_id"].to_numpy(), return_inverse=True)
            first = np.full(len(keys), np.iinfo(np.int64).max)
            np.minimum.at(first, at, row)
            shard = np.zeros(len(keys), np.int32)
            shard[at] = rows["shard"].to_numpy()
            table = PerfectHash.build(keys)
            order = np.argsort(table.slots(keys))
            body = io.BytesIO()
            np.savez(
                body, sizes=table.sizes, counts=np.array([len(x) for x in table.levels], np.int64),
                settled=np.concatenate(table.levels), prints=mixed(keys, _PRINT_SEED).astype(np.uint32)[order],
                shard=shard[order], row=first[order], n_rows=np.bincount(at)[order],
            )
            write_file(f"{folder}/{bucket:06d}.index", body.getvalue())
            yield pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32())], names=["bucket"])

    return write


def _finder(store: TokenStore):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, rows in _by_number(batches, "bucket"):
            try:
                index = np.load(io.BytesIO(read_file(f"{store.folder}/{bucket:06d}.index")))
            except FileNotFoundError:  # no stored key falls into this bucket
                continue
            index = dict(index)
            table = PerfectHash(index["sizes"], np.split(index["settled"], np.cumsum(index["counts"])[:-1]))
            keys = rows["doc_id"].to_numpy()
            slot = table.slots(keys)
            known = (slot >= 0) & (index["prints"][slot] == mixed(keys, _PRINT_SEED).astype(np.uint32))
            slot = slot[known]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[known]), pa.array(index["shard"][slot]), pa.array(index["row"][slot]), pa.array(index["n_rows"][slot].astype(np.int64))],
                names=["doc_id", "shard", "row", "n_rows"],
            )

    return find


def seek_documents(offsets: IO[bytes], ids: IO[bytes], id_bytes: int, row: int, n_rows: int) -> Iterator[tuple[int, int, int]]:
    """First id position, length and checksum of the documents in ``n_rows`` rows from ``row``.

    Only their own offsets and ids are read, however large the shard is.
    """
    offsets.seek(8 * row)
    bounds = np.frombuffer(offsets.read(8 * (n_rows + 1)), "<i8").tolist()
    ids.seek(bounds[0] * id_bytes)
    for start, end in zip(bounds, bounds[1:], strict=False):
        crc, left = 0, end - start
        while left:
            block = np.frombuffer(ids.read(min(left, _READ_IDS) * id_bytes), f"<u{id_bytes}")
            crc, left = zlib.crc32(block.astype("<u4").tobytes(), crc), left - len(block)
        yield start, end - start, crc


def _reader(store: TokenStore):
    kind = f"<u{store.id_bytes}"

    def seek(stem: str, base: int, rows: pa.Table) -> list[tuple[int, int, int, int]]:
        files, inner = file_system(f"{store.folder}/{stem}")
        with files.open_input_file(f"{inner}.offsets") as offsets, files.open_input_file(f"{inner}.ids") as ids:
            return [
                (r["doc_id"], base + start, n, crc)
                for r in rows.to_pylist() for start, n, crc in seek_documents(offsets, ids, store.id_bytes, r["row"], r["n_rows"])
            ]

    def read_through(stem: str, base: int, rows: pa.Table) -> list[tuple[int, int, int, int]]:
        offsets = np.frombuffer(read_file(f"{store.folder}/{stem}.offsets"), "<i8")
        files, inner = file_system(f"{store.folder}/{stem}.ids")
        out = []
        with files.open_input_stream(inner, buffer_size=1 << 20) as source:
            at = 0
            for key, row, n in zip(rows["doc_id"].to_pylist(), rows["row"].to_pylist(), rows["n_rows"].to_pylist(), strict=True):
                for i in range(row, row + n):
                    start, end = int(offsets[i]), int(offsets[i + 1])
                    while at < start:  # documents that nobody asked for
                        at += len(source.read(min(start - at, _READ_IDS) * store.id_bytes)) // store.id_bytes
                    crc = 0
                    while at < end:
                        ids = np.frombuffer(source.read(min(end - at, _READ_IDS) * store.id_bytes), kind)
                        crc, at = zlib.crc32(ids.astype("<u4").tobytes(), crc), at + len(ids)
                    out.append((key, base + start, end - start, crc))
        return out

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in _by_number(batches, "shard"):
            stem, base = store.shards[shard]
            files, inner = file_system(f"{store.folder}/{stem}.offsets")
            few = len(rows) * SEEK_FROM * 8 < files.get_file_info(inner).size
            out = (seek if few else read_through)(stem, base, rows)
            for i in range(0, len(out), 50_000):
                columns = zip(*out[i : i + 50_000], strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return read
