"""Substring dedup: remove passages that a document with a smaller id also holds.

Fixed reference blocks, half a passage long and laid end to end through every document, are the
anchors.  Every rolling window of that length is looked up among them, so each repeated passage is
found wherever it stands.  Around each hit the passages themselves are compared by their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.llm.packed import PACKED, PACKED_HALVES, REPLIES, bucket_count, halves, pack, reply, unpack
from shelfscope.llm.tables import texts
from shelfscope.llm.text_arrays import (
    WHITE_SPACE, covered, find_words, inside_texts, join_kept, rolling_hashes, rolling_minimum, slices,
    text_bytes, word_hashes)

BLOCKS, WINDOWS, MET = 0, 1, 2
ASKED, KNOWN = 0, 1
#: Values that a task gathers before it sums them up.
GATHERED = 1 << 20


class _Windows:
    """The words of a slice of documents and their rolling hashes."""

    def __init__(self, column: pa.Array):
        self.data, self.offsets = text_bytes(column)
        self.starts, _, self.first = find_words(self.data, self.offsets, WHITE_SPACE)
        self.words = word_hashes(self.data, self.starts, WHITE_SPACE)

    def hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions whose next ``width`` words lie in one text, and these words' hashes."""
        rolled = rolling_hashes(self.words, width)
        at = np.flatnonzero(inside_texts(self.first, width)[:len(rolled)])
        return at, rolled[at]


def _hit(docs: np.ndarray, values: np.ndarray, part: pa.RecordBatch) -> np.ndarray:
    """Which (document of ``part``, value) pairs are among the document's own ``hits``."""
    lists = part["hits"]
    ends = np.cumsum(np.array(pa.compute.fill_null(pa.compute.list_value_length(lists), 0)))
    own, hits = np.repeat(np.arange(part.num_rows), np.diff(ends, prepend=0)), lists.flatten().to_numpy().view(np.uint64)
    if not len(hits):
        return np.zeros(len(values), bool)
    seed = np.uint64(0x9E3779B97F4A7C15)
    keys = np.sort(hits ^ (own.astype(np.uint64) * seed))
    wanted = values ^ (docs.astype(np.uint64) * seed)
    return keys[np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)] == wanted


def _anchors(docs: DataFrame, least: int, n_buckets: int) -> DataFrame:
    """Reference blocks and rolling windows of all documents, looked up among each other."""
    size = (least + 1) // 2

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                text = _Windows(part["text"])
                at, values = text.hashes(size)
                row = np.searchsorted(text.first, at, side="right") - 1
                place = at - text.first[row]
                long = np.diff(text.first)[row] >= least
                ids = part["doc_id"].to_numpy(zero_copy_only=False)[row]
                ids, values, fixed = ids[long], values[long], place[long] % size == 0
                yield pack(BLOCKS, *_outermost(ids[fixed], values[fixed]), n_buckets, halved=True)
                # Common passages are met within the slice.  These hits go by document, so no bucket gets them all.
                met = _met_here(ids, values, fixed)
                yield pack(WINDOWS, ids[~met], values[~met], n_buckets, halved=True)
                yield pack(MET, ids[met], values[met], n_buckets, halved=True, by=ids[met].astype(np.uint64))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, blocks, index, room = None, [], None, GATHERED
        for at, kind, ids, values in unpack(batches):
            if at != bucket:
                if index:
                    yield _owners(*index)
                bucket, blocks, index, room = at, [], None, GATHERED
            if kind == MET:
                yield reply(ids, values)
                continue
            if kind == BLOCKS:
                blocks.append((ids, values))
                room -= len(ids)
                if room < 0:
                    blocks = [_outermost(*_joined(blocks))]
                    room = max(GATHERED, len(blocks[0][0]))
                continue
            if index is None:
                index = _index(blocks)
            keys, low, high, met = index
            if len(keys):
                place = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
                hit = (keys[place] == values) & ((low[place] != ids) | (high[place] != ids))
                met[place[hit]] = True
                yield reply(ids[hit], values[hit])
        if index:
            yield _owners(*index)

    known = docs.select("doc_id", "text").where("doc_id is not null")
    return (known.mapInArrow(windows, PACKED_HALVES).repartition("bucket").sortWithinPartitions("bucket", "kind")
            .mapInArrow(look_up, REPLIES).groupBy("doc_id").agg(F.flatten(F.collect_list("hits")).alias("hits")))


def _joined(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    return (np.concatenate([np.zeros(0, np.int64), *(ids for ids, _ in parts)]),
            np.concatenate([np.zeros(0, np.uint64), *(values for _, values in parts)]))


def _outermost(ids: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each value with the smallest and the largest id that has it: enough to tell if another document has it."""
    order = np.lexsort((ids, values))
    ids, values = ids[order], values[order]
    first = np.unique(values, return_index=True)[1]
    ends = np.union1d(first, np.append(first[1:], len(ids)) - 1) if len(ids) else first
    ends = ends[np.argsort(ids[ends], kind="stable")]
    return ids[ends], values[ends]


def _met_here(ids: np.ndarray, values: np.ndarray, fixed: np.ndarray) -> np.ndarray:
    """Windows that are a reference block of one document here and stand in another one here as well."""
    order = np.argsort(values, kind="stable")
    sorted_values = values[order]
    first = np.flatnonzero(np.append(True, sorted_values[1:] != sorted_values[:-1])[:len(order)])
    met = np.zeros(len(ids), bool)
    if len(order):
        own = ids[order]
        shared = np.minimum.reduceat(own, first) != np.maximum.reduceat(own, first)
        met[order] = np.repeat(shared & np.logical_or.reduceat(fixed[order], first), np.diff(np.append(first, len(order))))
    return met


def _index(blocks: list[tuple[np.ndarray, np.ndarray]]):
    """The distinct blocks with the smallest and largest id that has each, and which were met elsewhere."""
    ids, values = _joined(blocks)
    order = np.lexsort((ids, values))
    values, ids = values[order], ids[order]
    keys, first = np.unique(values, return_index=True)
    last = np.append(first[1:], len(values)) - 1 if len(keys) else first
    return keys, ids[first], ids[last], np.zeros(len(keys), bool)


def _owners(keys: np.ndarray, low: np.ndarray, high: np.ndarray, met: np.ndarray) -> pa.RecordBatch:
    """Blocks of one document that others have too: their owner must hear of it as well."""
    told = met & (low == high)
    return reply(low[told], keys[told])


def _repeats(docs: DataFrame, least: int, n_buckets: int) -> DataFrame:
    """For each document the hashes of its passages that begin in a document with a smaller id too."""
    size = (least + 1) // 2

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hit_rows = batch.filter(pa.compute.is_valid(batch["hits"]))
            for part in slices(hit_rows):
                text = _Windows(part["text"])
                at, values = text.hashes(size)
                hits = at[_hit(np.searchsorted(text.first, at, side="right") - 1, halves(values), part)]
                at, values = text.hashes(least)
                # A passage is a candidate if it holds a whole anchor that was hit.
                near = covered(hits, 1, len(text.words) + 1)
                sums = np.concatenate([[0], np.cumsum(near)])
                near = sums[at + least - size + 1] > sums[at]
                at, values = at[near], values[near]
                ids = part["doc_id"].to_numpy(zero_copy_only=False)[np.searchsorted(text.first, at, side="right") - 1]
                # Neighbours mostly share their smallest anchor, and so travel and return together.
                anchor = rolling_minimum(rolling_hashes(text.words, size), least - size + 1)[at]
                order = np.lexsort((ids, values))
                ids, values, anchor = ids[order], values[order], anchor[order]
                new = np.ones(len(ids), bool)
                new[1:] = (values[1:] != values[:-1]) | (ids[1:] != ids[:-1])
                ids, values, anchor = ids[new], values[new], anchor[new]
                new = np.ones(len(ids), bool)
                new[1:] = values[1:] != values[:-1]
                # Each document's values together take less room.
                order = np.argsort(ids, kind="stable")
                ids, values, anchor, new = ids[order], values[order], anchor[order], new[order]
                # Only the smallest id of this slice has to ask; the others know the answer, which goes by document.
                yield pack(ASKED, ids[new], values[new], n_buckets, by=anchor[new])
                yield pack(KNOWN, ids[~new], values[~new], n_buckets, by=ids[~new].astype(np.uint64))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, asked, room = None, [], GATHERED
        for at, kind, ids, values in unpack(batches):
            if kind == KNOWN:
                yield reply(ids, values)
                continue
            if at != bucket:
                yield _later(*_joined(asked))[0]
                bucket, asked, room = at, [], GATHERED
            asked.append((ids, values))
            room -= len(ids)
            if room < 0:
                # All but the smallest id so far have their answer; only that one may still get a smaller one.
                answer, smallest = _later(*_joined(asked))
                yield answer
                asked, room = [smallest], max(GATHERED, len(smallest[0]))
        yield _later(*_joined(asked))[0]

    return (docs.mapInArrow(passages, PACKED).repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(compare, REPLIES).groupBy("doc_id").agg(F.flatten(F.collect_list("hits")).alias("hits")))


def _later(ids: np.ndarray, values: np.ndarray) -> tuple[pa.RecordBatch, tuple[np.ndarray, np.ndarray]]:
    """An answer for each id but the smallest of its value, and the smallest ids with their values."""
    order = np.lexsort((ids, values))
    values, ids = values[order], ids[order]
    keys, first, inverse = np.unique(values, return_index=True, return_inverse=True)
    later = ids > ids[first][inverse] if len(keys) else np.zeros(0, bool)
    return reply(ids[later], values[later]), (ids[first], keys)


def remove_repeated_passages(docs: DataFrame, least: int = 50, carry: Sequence[str] = ()) -> DataFrame:
    """Documents without the words of any passage that also begins in a document with a smaller id.

    A passage is ``least`` consecutive words, taken between white space as they are, and passages are
    judged on the input.  Returns ``doc_id``, the carried columns, ``text`` (a removed word goes with the
    white space after it), ``n_words`` and ``n_removed``.  ``doc_id`` is an integer.  A row without an id
    is neither compared nor changed; rows that share an id don't remove each other's passages; null
    texts stay null and have no words.
    """
    docs = texts(docs, [c for c in carry if c not in ("hits", "n_words", "n_removed")])
    n_buckets = bucket_count(docs.sparkSession)
    anchored = docs.join(_anchors(docs, least, n_buckets), "doc_id", "left")
    marked = docs.join(_repeats(anchored, least, n_buckets), "doc_id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                text = _Windows(part["text"])
                at, values = text.hashes(least)
                hits = at[_hit(np.searchsorted(text.first, at, side="right") - 1, values, part)]
                gone = covered(hits, least, len(text.words))
                steps = np.zeros(len(text.data) + 1, np.int64)
                row = np.searchsorted(text.first, np.flatnonzero(gone), side="right") - 1
                begins = text.starts[gone]
                ends = np.minimum(np.append(text.starts, len(text.data))[1:][gone], text.offsets[row + 1])
                np.add.at(steps, begins, 1)
                np.add.at(steps, ends, -1)
                kept = join_kept(text.data, np.cumsum(steps[:-1]) == 0, text.offsets).cast(pa.string())
                columns = {n: part[n] for n in part.schema.names if n != "hits"}
                columns["text"] = pa.compute.if_else(pa.compute.is_valid(part["text"]), kept, None)
                columns["n_words"] = pa.array(np.diff(text.first))
                columns["n_removed"] = pa.array(np.diff(np.concatenate([[0], np.cumsum(gone)])[text.first]))
                yield pa.RecordBatch.from_pydict(columns)

    schema = T.StructType([*marked.drop("hits").schema.fields, T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType())])
    return marked.mapInArrow(cut, schema)
