"""The trie of conversation prefixes: how many conversations begin alike, and what a prefix cache would save.

Conversations are laid out in one order and cut into shards of bounded size, however long one of them or how
common a beginning is.  A node is known by a 128-bit digest of its turns, which is a sum over them, so a
conversation cut by a shard's border goes on from the sums before it.  Each shard holds the digests of its
prefixes in a minimal perfect hash table: every node has a slot in flat arrays, and counts are added up from
the deepest nodes to their parents' slots.  A node's figures enter through one of its conversations only, so
the sums of all shards add up to those of the whole trie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.llm.tables import stored
from shelfscope.llm.text_arrays import mix

TURNS_PER_SHARD = 1_000_000
#: Multipliers of the two halves of a digest, and of the steps of the hash table.
LANES = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
STEP = np.uint64(0xD6E8FEB86659FD93)
IDS_PER_PACK = 100_000
WORD = r"[^\x20\x09-\x0D]+"
LAID = "shard long, conv_id long, place long, a long, b long, pa long, pb long, words long"


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give sorted turns their place and the sums up to them, both within their conversation and shard."""
    shard, filled, last, before = TaskContext.get().partitionId() << 32, 0, None, (0, 0, 0)
    for batch in batches:
        if not batch.num_rows:
            continue
        if filled >= TURNS_PER_SHARD:
            shard, filled, last, before = shard + 1, 0, None, (0, 0, 0)
        conv = batch["conv_id"].to_numpy()
        first = np.flatnonzero(np.append(True, conv[1:] != conv[:-1]))
        begin = np.repeat(first, np.diff(np.append(first, len(conv))))
        place = np.arange(len(conv)) - begin
        goes_on = (conv == conv[0]) & (conv[0] == last)
        columns = {}
        for k, base in enumerate(LANES):
            turn = mix(batch[f"turn_{k}"].to_numpy().view(np.uint64))
            up = _powers(base, len(conv))
            sums = np.concatenate([[np.uint64(0)], np.cumsum(turn * up, dtype=np.uint64)])
            down = _powers(pow(base, -1, 1 << 64), len(conv))[begin]
            # Sums of this conversation in earlier batches, and how far its turns lie behind them.
            shift, add = np.uint64(pow(base, before[0], 1 << 64)), np.uint64(before[1 + k])
            for name, to in (("ab"[k], sums[1:]), ("p" + "ab"[k], sums[:-1])):
                here = (to - sums[begin]) * down
                columns[name] = np.where(goes_on, here * shift + add, here)
        place = np.where(goes_on, place + before[0], place)
        last, before, filled = conv[-1], (int(place[-1]) + 1, int(columns["a"][-1]), int(columns["b"][-1])), filled + len(conv)
        yield pa.RecordBatch.from_pydict({
            "shard": np.full(len(conv), shard), "conv_id": conv, "place": place,
            **{c: columns[c].view(np.int64) for c in ("a", "b", "pa", "pb")}, "words": batch["words"]})


def _join_borders(laid: DataFrame) -> tuple[DataFrame, set[int]]:
    """Depths and digests of whole conversations, and the conversations that more than one shard has.

    ``cut`` is 1 for turns of a conversation that began in an earlier shard.  One row for each shard reaches the driver: where its last conversation stands at its end.
    """
    ends = laid.groupBy("shard").agg(F.min("conv_id").alias("first"), F.max(F.struct("conv_id", "place", "a", "b")).alias("end"))
    carried, running = {}, None
    for row in sorted(ends.collect()):
        end = row.end
        if running and running[0] == row.first:
            carried[row.shard] = running
            if end.conv_id == row.first:
                _, n, *sums = running
                end = (end.conv_id, end.place + n, *((s + pow(base, n, 1 << 64) * v) % (1 << 64)
                                                     for s, v, base in zip(sums, (end.a, end.b), LANES, strict=True)))
        running = (end[0], end[1] + 1, end[2] % (1 << 64), end[3] % (1 << 64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: batch[name].to_numpy() for name in batch.schema.names} | {"cut": np.zeros(batch.num_rows, np.int64)}
            for shard in {*columns["shard"].tolist()} & {*carried}:
                conv, n, *sums = carried[shard]
                at = np.flatnonzero((columns["shard"] == shard) & (columns["conv_id"] == conv))
                for k, base in enumerate(LANES):
                    for name in ("ab"[k], "p" + "ab"[k]):
                        moved = columns[name].view(np.uint64).copy()
                        moved[at] = moved[at] * np.uint64(pow(base, n, 1 << 64)) + np.uint64(sums[k])
                        columns[name] = moved.view(np.int64)
                columns["place"] = columns["place"].copy()
                columns["place"][at] += n
                columns["cut"][at] = 1
            yield pa.RecordBatch.from_pydict(columns)

    return laid.mapInArrow(run, f"{LAID}, cut long").withColumn("depth", F.col("place") + 1), {conv for conv, *_ in carried.values()}


class PerfectHash:
    """A slot from 0 to n - 1 for each of n distinct digests, found again through a few bit tables.

    A digest that shares its place in one table is passed on to the next.  The slots hold their digests, so
    other digests are told apart from known ones.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray):
        self.tables, self.a, self.b, n = [], np.zeros(len(a), np.int64), np.zeros(len(a), np.int64), 0
        while len(a):
            place = self._place(a, b, len(self.tables), 2 * len(a) + 1)
            counts = np.bincount(place, minlength=2 * len(a) + 1)
            alone = counts == 1
            self.tables.append((alone, n + np.cumsum(alone) - 1))
            done = alone[place]
            slots = self.tables[-1][1][place[done]]
            self.a[slots], self.b[slots] = a[done], b[done]
            a, b, n = a[~done], b[~done], n + int(done.sum())

    @staticmethod
    def _place(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(a.view(np.uint64) + (b.view(np.uint64) ^ np.uint64(level)) * STEP) % np.uint64(size)).astype(np.int64)

    def slots(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for unknown ones."""
        found, left = np.full(len(a), -1), np.arange(len(a))
        for level, (alone, numbers) in enumerate(self.tables):
            place = self._place(a[left], b[left], level, len(alone))
            here = alone[place]
            found[left[here]] = numbers[place[here]]
            left = left[~here]
        known = found >= 0
        known[known] = (self.a[found[known]] == a[known]) & (self.b[found[known]] == b[known])
        return np.where(known, found, -1)


def _distinct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Where each distinct digest stands first."""
    order = np.lexsort((b, a))
    new = np.append(True, (a[order][1:] != a[order][:-1]) | (b[order][1:] != b[order][:-1]))
    return order[new[:len(order)]]


def add_up(shard: pa.Table) -> pa.Table:
    """Sums over the subtree of each node of a shard, from the figures that its rows bring in.

    A conversation that began in an earlier shard is a branch of its own here, as its first turns are missing.
    """
    a, b, pa_, pb, depth, cut = (shard[c].to_numpy() for c in ("a", "b", "pa", "pb", "depth", "cut"))
    b, pb = b ^ cut, pb ^ cut
    nodes = _distinct(a, b)
    table = PerfectHash(a[nodes], b[nodes])
    slots = table.slots(a, b)
    parent, level, apart = np.full(len(nodes), -1), np.zeros(len(nodes), np.int64), np.zeros(len(nodes), np.int64)
    at = slots[nodes]
    parent[at], level[at], apart[at] = table.slots(pa_[nodes], pb[nodes]), depth[nodes], cut[nodes]
    sums = {name: np.zeros(len(nodes), np.int64) for name in ("leaves", "saved")}
    order = np.argsort(-level, kind="stable")
    levels = np.split(order, np.flatnonzero(np.diff(level[order])) + 1)
    for name, values in sums.items():
        np.add.at(values, slots, shard[name].to_numpy())
        for at in levels:
            up = at[parent[at] >= 0]
            np.add.at(values, parent[up], values[up])
    return pa.table({"a": table.a, "b": table.b ^ apart, **sums})


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, which come in packs, in order."""
    node, digest = None, None
    for batch in batches:
        found = []
        for a, b, ids in zip(*(batch[c].to_pylist() for c in ("a", "b", "ids")), strict=True):
            if (a, b) != node:
                if node:
                    found.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield _hashes(found)
    if node:
        yield _hashes([(*node, digest.hexdigest())])


def _hashes(rows: list[tuple]) -> pa.RecordBatch:
    a, b, digests = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digests, pa.string())], ["a", "b", "ends_sha256"])


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of conversations, from the empty one on.

    ``turns`` has conv_id, turn, role and text; turns count in the order of ``turn`` (null first), equal ones by
    role and then in a fixed order.  A null role or text is empty, rows without a ``conv_id`` belong to no
    conversation, repeated rows are turns of their own, and other columns are left out.  ``conversations``
    (conv_id) may name conversations without turns, which only the root has as members.  Without any
    conversation there is no node.

    Returns conv_id (the smallest member), depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens
    (words that needn't be read again: each node's words for all its members but one, over its subtree) and
    ends_sha256 (of the comma-joined ids of the conversations that end there).
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    known = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", role.alias("role"), F.xxhash64(role, text).alias("turn_0"),
        F.xxhash64(text, F.lit(1), role).alias("turn_1"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "turn_0"]
    laid = stored(known.repartitionByRange(*order).sortWithinPartitions(*order)
                  .select("conv_id", "turn_0", "turn_1", "words").mapInArrow(_lay_out, LAID), "conversation-turns")
    paths, cut = _join_borders(laid)
    nodes = stored(paths.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *(F.first(c).alias(c) for c in ("depth", "pa", "pb", "words"))), "conversation-nodes")
    children = nodes.groupBy(F.col("pa").alias("a"), F.col("pb").alias("b")).agg(F.count("*").alias("n_children"))

    # Every node brings its figures in through its smallest member.
    own = nodes.join(children, ["a", "b"], "left").select(
        "conv_id", "depth", F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    figures = [F.coalesce(c, F.lit(0)).alias(c) for c in ("leaves", "saved")]
    node = ["a", "b", "pa", "pb", "depth", "cut"]
    rows = paths.join(own, ["conv_id", "depth"], "left").select("shard", "conv_id", *node, *figures)
    if cut:
        # What lies in later shards of a conversation is added to its last turn in each earlier one.
        rows = stored(rows, "conversation-figures")
        later = Window.partitionBy("conv_id").orderBy(F.desc("shard")).rowsBetween(Window.unboundedPreceding, -1)
        ends = rows.where(F.col("conv_id").isin(*cut)).groupBy("conv_id", "shard").agg(
            F.max_by(F.struct(*node), "depth").alias("end"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
        rows = rows.unionByName(ends.select(
            "shard", "conv_id", "end.*", *(F.coalesce(F.sum(c).over(later), F.lit(0)).alias(c) for c in ("leaves", "saved"))))
    sums = (rows.drop("conv_id").groupBy("shard").applyInArrow(lambda shard: add_up(shard), "a long, b long, leaves long, saved long")
            .groupBy("a", "b").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")))

    ids = laid.select("conv_id").unionByName((conversations or turns).where("conv_id is not null").select(F.col("conv_id").cast("long"))).distinct()
    last = paths.groupBy("conv_id").agg(F.max_by(F.struct("a", "b"), "depth").alias("end"))
    ends = ids.join(last, "conv_id", "left").select(
        "conv_id", *(F.coalesce(f"end.{c}", F.lit(0)).alias(c) for c in "ab"))
    packs = ends.groupBy("a", "b", F.floor(F.col("conv_id") / IDS_PER_PACK).alias("pack")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
    hashes = packs.repartition("a", "b").sortWithinPartitions("a", "b", "pack").select("a", "b", "ids").mapInArrow(
        _hash_lists, "a long, b long, ends_sha256 string")

    # The root has no turn, so it is in no shard.
    top = (ids.select("conv_id", F.lit(None).cast("long").alias("leaves"), F.lit(None).cast("long").alias("saved"))
           .unionByName(own.select(F.lit(None).cast("long").alias("conv_id"), "leaves", "saved"))
           .agg(F.min("conv_id").alias("conv_id"), F.count("conv_id").alias("n_convs"), F.coalesce(F.sum("leaves"), F.lit(1)).alias("n_leaves"),
                F.coalesce(F.sum("saved"), F.lit(0)).alias("saved_tokens")).where("n_convs > 0"))
    zero = F.lit(0).cast("long")
    root = top.select(zero.alias("a"), zero.alias("b"), "conv_id", zero.alias("depth"), F.lit(None).cast("long").alias("pa"),
                      F.lit(None).cast("long").alias("pb"), "n_convs", "n_leaves", "saved_tokens")
    whole = nodes.join(sums, ["a", "b"]).select(*root.columns).unionByName(root)
    parents = nodes.select(F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("conv_id").alias("parent_conv_id")).unionByName(
        top.select(zero.alias("pa"), zero.alias("pb"), F.col("conv_id").alias("parent_conv_id")))
    return (whole.join(parents, ["pa", "pb"], "left").join(children, ["a", "b"], "left").join(hashes, ["a", "b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
