"""Sharding: spread documents over shards of equal size without parting equal texts.

Groups of equal texts are packed best fit first, largest first.  Small groups are bundled beforehand, so
the packing itself handles a number of items that depends on the shards and not on the documents.
"""

from __future__ import annotations

import bisect
import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.llm.tables import stored, texts

#: Bundles that would fill one shard.
BUNDLES_PER_SHARD = 250
ROWS_PER_CELL = 100_000


class CapacityTree:
    """Shards by remaining capacity in a treap, a search tree that random priorities keep balanced."""

    def __init__(self):
        self.root, self.random = None, random.Random(1)

    def add(self, key: tuple[int, int]) -> None:
        low, high = self._split(self.root, key)
        self.root = self._merge(self._merge(low, [key, self.random.random(), None, None]), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the shard with the least remaining capacity that still holds ``size``."""
        low, high = self._split(self.root, (size, -1))
        if high is None:
            self.root = low
            return None
        node = high
        while node[2]:
            node = node[2]
        _, high = self._split(high, (node[0][0], node[0][1] + 1))
        self.root = self._merge(low, high)
        return node[0]

    def _split(self, node, key):
        if node is None:
            return None, None
        if node[0] < key:
            low, high = self._split(node[3], key)
            return [node[0], node[1], node[2], low], high
        low, high = self._split(node[2], key)
        return low, [node[0], node[1], high, node[3]]

    def _merge(self, low, high):
        if low is None or high is None:
            return low or high
        if low[1] < high[1]:
            return [low[0], low[1], low[2], self._merge(low[3], high)]
        return [high[0], high[1], self._merge(low, high[2]), high[3]]


def best_fit(sizes: Sequence[int], capacity: int) -> list[int]:
    """The shard of each size; ``sizes`` descend, and a new shard opens where none has room."""
    tree, shards, opened = CapacityTree(), [], 0
    for size in sizes:
        found = tree.take_tightest(size)
        if found is None:
            found, opened = (capacity, opened), opened + 1
        shards.append(found[1])
        tree.add((found[0] - size, found[1]))
    return shards


def pack_evenly(sizes: Sequence[int], n_shards: int) -> list[int]:
    """The shard of each size (descending) with the least capacity that needs no more than ``n_shards``.

    An item above the fair share of what is left gets a shard to itself.
    """
    alone, rest = 0, sum(sizes)
    while alone < min(len(sizes), n_shards - 1) and sizes[alone] * (n_shards - alone) > rest:
        rest -= sizes[alone]
        alone += 1
    others, left = sizes[alone:], n_shards - alone
    if not others:
        return list(range(alone))
    least = max(others[0], -(-rest // left))
    room = range(least, 2 * least + 1, max(1, least // 20_000))
    at = bisect.bisect_left(room, True, key=lambda c: max(best_fit(others, c)) < left)
    return [*range(alone), *(alone + s for s in best_fit(others, room[min(at, len(room) - 1)]))]


def assign_shards(docs: DataFrame, n_shards: int, row_bytes: int = 16) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of each document.

    ``size`` is the UTF-8 length of the text (none for null) plus ``row_bytes``; shards come out nearly equal
    in it.  Equal texts share a shard; if one group exceeds a shard's fair share, it has a shard for itself.
    Null texts are equal to each other and to empty ones.  Slots number a shard's rows from 0 without gaps.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(texts(docs).select(
        "doc_id", (F.octet_length(text) + F.lit(row_bytes)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.md5(text.cast("binary")).alias("group")), "document-sizes")
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    grain = max(1, total // (n_shards * BUNDLES_PER_SHARD))
    bucket = F.pmod(F.xxhash64("group"), F.lit(max(1, n_shards * BUNDLES_PER_SHARD // 16)))
    running = F.sum("size").over(Window.partitionBy("bucket").orderBy("group").rowsBetween(Window.unboundedPreceding, -1))
    small = groups.where(F.col("size") < grain).withColumn("bucket", bucket).select(
        "group", "size", "rows",
        F.concat_ws("-", "bucket", F.floor(F.coalesce(running, F.lit(0)) / grain).cast("string")).alias("item"))
    placed = stored(groups.where(F.col("size") >= grain).withColumn("item", F.col("group")).unionByName(small), "groups")
    # At most one item for each full grain, and one more for each bucket: a bound that n_shards sets.
    items = sorted(placed.groupBy("item").agg(F.sum("size"), F.sum("rows")).collect(), key=lambda r: (-r[1], r[0]))
    after = [0] * n_shards
    packed = []
    for (item, _, count), shard in zip(items, pack_evenly([r[1] for r in items], n_shards), strict=True):
        packed.append((item, shard, after[shard], -(-count // ROWS_PER_CELL)))
        after[shard] += count
    spark = docs.sparkSession
    packed = spark.createDataFrame(packed, "item string, shard int, first long, cells long")
    cell = F.pmod(F.xxhash64("doc_id"), F.col("cells"))
    members = rows.join(placed.select("group", "item"), "group").join(F.broadcast(packed), "item").withColumn("cell", cell)
    counts = members.groupBy("item", "cell").agg(F.count("*").alias("count"))
    before = F.sum("count").over(Window.partitionBy("item").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("item", "cell", F.coalesce(before, F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("item", "cell").orderBy("group", "doc_id")) - 1
    return members.withColumn("place", place).join(offsets, ["item", "cell"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("before") + F.col("place")).alias("slot"))
