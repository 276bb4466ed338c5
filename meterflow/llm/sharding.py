"""Deal documents over shards of near-equal size by longest processing time first.

Groups that must stay together are sorted by size, and each goes to the shard
with the least so far, which a heap yields. Only large groups are placed one
by one: a group counts as large above a small fraction of a shard, so there is
a fixed number of them at most, however many documents there are. All others
are first gathered into a fixed number of bundles by hash, which are placed
like groups. The driver thus sees a bounded list of sizes.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bundles of small groups for each shard; also how many large groups fill a shard.
UNITS_PER_SHARD = 1000


def longest_first(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """The shard of each unit, given the units' sizes.

    Of equal units the smaller number comes first, and of equally loaded
    shards the one with fewer units, then the smaller number.
    """
    heap = [(0, 0, shard) for shard in range(shards)]
    placed = {}
    for unit, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        load, units, shard = heapq.heappop(heap)
        placed[unit] = shard
        heapq.heappush(heap, (load + size, units + 1, shard))
    return placed


def deal_to_shards(rows: DataFrame, shards: int, units_per_shard: int = UNITS_PER_SHARD) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard) to ``rows``.

    ``rows`` has doc_id, size (long, not null) and group; rows of equal group
    stay together, null being a group like any other. Slots follow doc_id
    within parts of a shard that are numbered apart, so no task sorts a whole
    shard. A single group larger than a shard's share makes its shard larger.
    Groups without size are spread like the rest.
    """
    spark = rows.sparkSession
    bundles = shards * units_per_shard
    groups = rows.groupBy("group").agg(F.sum("size").alias("bytes"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    key = F.xxhash64("group")
    units = groups.select(F.when((F.col("bytes") > 0) & (F.col("bytes") * bundles >= total), key).otherwise(F.pmod(key, F.lit(bundles))).alias("unit"), "bytes")
    sizes = {r.unit: r.bytes for r in units.groupBy("unit").agg(F.sum("bytes").alias("bytes")).collect()}
    placed = longest_first(sizes, shards)
    # a large group's hash names it; all other hashes are found by their bundle
    table = spark.createDataFrame(list(placed.items()), "unit long, shard int")
    large = F.broadcast(table.select(F.col("unit").alias("__key"), F.col("shard").alias("__large")))
    small = F.broadcast(table.select(F.col("unit").alias("__bundle"), F.col("shard").alias("__small")))
    dealt = (
        rows.join(large, key == F.col("__key"), "left")
        .join(small, F.pmod(key, F.lit(bundles)) == F.col("__bundle"), "left")
        .withColumn("shard", F.coalesce("__large", "__small"))
        .drop("__key", "__large", "__bundle", "__small")
    )
    return number_rows(dealt, "shard", "doc_id")


def number_rows(rows: DataFrame, within: str, order: str, parts: int | None = None) -> DataFrame:
    """Add ``slot``: a gapless number from 0 within each value of ``within``.

    Rows are dealt over ``parts`` by a hash of ``order``, numbered in each,
    and shifted by the number of rows in the parts before.
    """
    parts = parts or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("__part", F.pmod(F.xxhash64(order), F.lit(parts)).cast("int"))
    counts = rows.groupBy(within, "__part").count()
    before = F.sum("count").over(Window.partitionBy(within).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select(F.col(within).alias("__within"), F.col("__part").alias("__of"), F.coalesce(before, F.lit(0)).alias("__before"))
    slot = F.row_number().over(Window.partitionBy(within, "__part").orderBy(order)) - 1
    numbered = rows.withColumn("__slot", slot)
    joined = numbered.join(starts, (F.col(within) == F.col("__within")) & (F.col("__part") == F.col("__of")))
    return joined.withColumn("slot", F.col("__slot") + F.col("__before")).drop("__part", "__slot", "__within", "__of", "__before")
