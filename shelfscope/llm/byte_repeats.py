"""Suffix-array dedup: remove every long byte string that occurs anywhere else in the corpus.

Each 200-byte window belongs to the short string in it with the smallest hash and to what stands beside that,
so equal windows meet in one task, together with little else.  A task indexes the stretches it gets by a run-compressed Burrows-Wheeler
transform: common prefixes are only measured at the ends of its runs, and one pass over the text extends
these samples to the longest match of every position.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.llm.packed import PACKED, REPLIES, bucket_count, pack, reply, unpack
from shelfscope.llm.tables import texts
from shelfscope.llm.text_arrays import (
    byte_values, covered, inside_texts, join_kept, rolling_hashes, rolling_minimum_place, slices, span_hashes,
    text_bytes, word_hashes)

#: Length of the short strings, and the bytes that a task indexes at once.
GRAM, INDEX_BYTES = 16, 1 << 20
NO_GAP = np.zeros(256, bool)
SEGMENT = "key long, home long, start long, end long, part binary"
SPANS = "home long, starts array<long>, ends array<long>"


def _segments(data: np.ndarray, offsets: np.ndarray, least: int):
    """Runs of windows around one smallest gram: their key, the text, the first window's start, the last one's end.

    A window holds at least half of what it has beside the gram on one side of it.  The gram is too common
    a key in some corpora, so the key is the gram with that half.
    """
    values, half = byte_values(data), (least - GRAM) // 2
    anchors = rolling_minimum_place(rolling_hashes(values, GRAM), least - GRAM + 1) if len(data) >= least else np.zeros(0, np.int64)
    at = np.flatnonzero(inside_texts(offsets, least)[:len(anchors)])
    anchors = anchors[at]
    left = anchors - at >= half
    # A gram inside one text is an anchor for no other, so a new text begins a new run as well.
    first = np.flatnonzero(np.diff(2 * anchors - left, prepend=-2))
    last = np.append(first[1:], len(at))[:len(first)] - 1
    text = np.searchsorted(offsets, at[first], side="right") - 1
    keys = rolling_hashes(values, GRAM + half)[anchors[first] - half * left[first]]
    return keys, text, at[first], at[last] + least


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions in the order of their next ``depth`` values (below 512); ties stay in place."""
    n = len(text)
    key, sorted_to = np.zeros(n, np.int64), 7
    for k in range(7):
        key <<= 9
        key[:max(0, n - k)] += text[k:]
    together = 63 // (n + 1).bit_length()
    while True:
        order = np.argsort(key, kind="stable")
        if sorted_to >= depth:
            return order
        rank, key = np.zeros(n + depth, np.int32), key[order]
        rank[order] = np.cumsum(np.concatenate([[True], key[1:] != key[:-1]]), dtype=np.int32)
        bits = (n + 1).bit_length()
        steps = [min(k * sorted_to, depth - sorted_to) for k in range(together)]
        key[:] = 0
        for s in steps:
            key <<= bits
            key += rank[s:s + n]
        sorted_to = min(depth, together * sorted_to)


def longest_matches(text: np.ndarray, depth: int) -> np.ndarray:
    """For each position the length of its longest match elsewhere in ``text``, up to about ``depth``."""
    n = len(text)
    order = suffix_array(text, depth)
    before = text[order - 1]
    # A run of one preceding byte; what follows a separator (0) counts as a run of its own.
    border = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == 0)) + 1
    a, b, padded = order[border - 1], order[border], np.concatenate([text, np.zeros(depth, text.dtype)])
    length, open_ = np.zeros(len(a), np.int64), np.arange(len(a))
    for k in range(depth):
        open_ = open_[(padded[a[open_] + k] == padded[b[open_] + k])]
        if not len(open_):
            break
        length[open_] = k + 1
    reach = np.zeros(n, np.int64)
    np.maximum.at(reach, a, a + length)
    np.maximum.at(reach, b, b + length)
    return np.maximum(np.maximum.accumulate(reach) - np.arange(n), 0)


def repeated_windows(keys: np.ndarray, data: np.ndarray, offsets: np.ndarray, least: int) -> np.ndarray:
    """Which bytes of the segments begin a window that occurs more than once among them."""
    sizes = np.diff(offsets)
    content = word_hashes(data, offsets[:-1], NO_GAP)
    _, first, inverse, counts = np.unique(content, return_index=True, return_inverse=True, return_counts=True)
    found = np.repeat(counts[inverse] > 1, sizes)
    # Segments whose key has no other content need no index: they match as a whole or not at all.
    distinct_keys, per_key = np.unique(keys[first], return_counts=True)
    mixed = first[per_key[np.searchsorted(distinct_keys, keys[first])] > 1]
    if len(mixed):
        lengths = sizes[mixed] + 1
        ends = np.cumsum(lengths)
        source = np.arange(ends[-1]) + np.repeat(offsets[mixed] - ends + lengths, lengths)
        text = np.where(np.arange(ends[-1]) == np.repeat(ends - 1, lengths), 0,
                        data[np.minimum(source, len(data) - 1)].astype(np.int16) + 1).astype(np.int16)
        del source
        match = longest_matches(text, 2 * least) >= least
        place = np.full(len(first), -1)
        place[np.searchsorted(np.sort(content[first]), content[mixed])] = ends - lengths
        at = place[inverse]
        known = np.repeat(at >= 0, sizes)
        inner = np.arange(len(data)) - np.repeat(offsets[:-1], sizes)
        found[known] |= match[(np.repeat(at, sizes) + inner)[known]]
    left = np.repeat(offsets[1:], sizes) - np.arange(len(data))
    return found & (left >= least)


def remove_repeated_bytes(docs: DataFrame, least: int = 200, carry: Sequence[str] = ()) -> DataFrame:
    """Documents without the bytes of any ``least``-byte string that also begins anywhere else.

    Strings are judged on the input and may overlap; matches never cross documents.  Returns ``doc_id``, the
    carried columns, ``kept`` (binary, as a cut may part a character), ``n_bytes``, ``n_removed`` and
    ``n_spans``.  Null texts are empty.  Repeated rows are copies of each other, whatever their ids are.
    """
    n_buckets = bucket_count(docs.sparkSession)
    docs = texts(docs, [c for c in carry if c not in ("home", "kept", "n_bytes", "n_removed", "n_spans")])
    docs = docs.withColumn("home", F.xxhash64("text"))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                key, text, _, _ = _segments(*text_bytes(part["text"]), least)
                yield pack(0, part["home"].to_numpy()[text], key, n_buckets)

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, rows = None, []
        for at, _, homes, values in unpack(batches):
            if at != bucket and rows:
                yield _twice(rows)
                rows = []
            bucket = at
            rows.append((homes, values))
        if rows:
            yield _twice(rows)

    def cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.filter(pa.compute.is_valid(batch["hits"]))):
                data, offsets = text_bytes(part["text"])
                key, text, start, end = _segments(data, offsets, least)
                hits = np.unique(part["hits"].flatten().to_numpy()).view(np.uint64)
                chosen = np.isin(key, hits)
                text, start, end, key = text[chosen], start[chosen], end[chosen], key[chosen]
                home, shift = part["home"].to_numpy()[text], offsets[text]
                _, one, inverse, counts = np.unique(
                    span_hashes(byte_values(data), start, end), return_index=True, return_inverse=True, return_counts=True)
                parts = [data[a:z].tobytes() for a, z in zip(start[one].tolist(), end[one].tolist(), strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "key": key[one].view(np.int64), "home": home[one], "start": (start - shift)[one],
                    "end": (end - shift)[one], "part": pa.array(parts, pa.binary())})
                # What stands here several times is sent once, and reported as repeated without its bytes.
                again = np.flatnonzero(counts[inverse] > 1)
                first = again[np.flatnonzero((np.diff(text[again], prepend=-1) != 0) | (
                    start[again] > np.append(-1, end[again][:-1])))]
                last = again[np.append(np.searchsorted(again, first[1:]), len(again))[:len(first)] - 1]
                yield pa.RecordBatch.from_pydict({
                    "key": home[first], "home": home[first], "start": (start - shift)[first], "end": (end - shift)[last],
                    "part": pa.nulls(len(first), pa.binary())})

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_keys(batches):
            sent = pa.compute.is_valid(table["part"])
            block, known = table.filter(sent), table.filter(pa.compute.invert(sent))
            data, offsets = text_bytes(block["part"].combine_chunks().cast(pa.large_binary()).view(pa.large_string()))
            keys_, homes, starts = (block[c].to_numpy() for c in ("key", "home", "start"))
            at = np.flatnonzero(repeated_windows(keys_, data, offsets, least))
            row = np.searchsorted(offsets, at, side="right") - 1
            new = np.ones(len(at), bool)
            new[1:] = (np.diff(at) != 1) | (np.diff(row) != 0)
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(at)) - 1
            shift = (starts - offsets[:-1])[row[first]]
            begin, end = at[first] + shift, (at[last] if len(at) else at) + shift + least
            # Copies of a text share its home; what they all report is told once.
            owner, begin, end = (np.concatenate([found, known[c].to_numpy()]) for found, c in (
                (homes[row[first]], "home"), (begin, "start"), (end, "end")))
            order = np.lexsort((-end, begin, owner))
            again = (np.diff(owner[order]) == 0) & (np.diff(begin[order]) == 0)
            order = order[np.concatenate([np.ones(min(1, len(order)), bool), ~again])]
            names, ends = np.unique(owner[order], return_index=True)
            ends = pa.array(np.append(ends, len(order)), pa.int32())
            yield pa.RecordBatch.from_pydict({
                "home": names, "starts": pa.ListArray.from_arrays(ends, pa.array(begin[order])),
                "ends": pa.ListArray.from_arrays(ends, pa.array(end[order]))})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, offsets = text_bytes(part["text"])
                counts = np.array(pa.compute.fill_null(pa.compute.list_value_length(part["starts"]), 0))
                shift = np.repeat(offsets[:-1], counts)
                begin, end = (part[c].flatten().to_numpy() + shift for c in ("starts", "ends"))
                gone = covered(begin, end - begin, len(data))
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                edges = offsets[:-1][np.diff(offsets) > 0]
                opens[edges] = gone[edges]
                columns = {n: part[n] for n in part.schema.names if n not in ("text", "home", "starts", "ends")}
                total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
                columns |= {"kept": join_kept(data, ~gone, offsets), "n_bytes": np.diff(offsets),
                            "n_removed": total(gone), "n_spans": total(opens)}
                yield pa.RecordBatch.from_pydict(columns)

    hits = (docs.select("text", "home").mapInArrow(keys, PACKED).repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(shared, REPLIES).groupBy("doc_id").agg(F.flatten(F.collect_list("hits")).alias("hits"))
            .withColumnRenamed("doc_id", "home"))
    spans = (docs.join(hits, "home", "left").mapInArrow(cut_segments, SEGMENT).repartition("key")
             .sortWithinPartitions("key").mapInArrow(match, SPANS).groupBy("home").agg(
                 F.flatten(F.collect_list("starts")).alias("starts"), F.flatten(F.collect_list("ends")).alias("ends")))
    marked = docs.join(spans, "home", "left")
    schema = T.StructType([*marked.drop("text", "home", "starts", "ends").schema.fields, T.StructField("kept", T.BinaryType()),
                           *(T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans"))])
    return marked.mapInArrow(cut, schema)


def _twice(rows: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Tell every text once which of its keys occur more than once."""
    homes, values = (np.concatenate(x) for x in zip(*rows, strict=True))
    order = np.lexsort((homes, values))
    homes, values = homes[order], values[order]
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    chosen = counts[inverse] > 1
    chosen[1:] &= (np.diff(homes) != 0) | (values[1:] != values[:-1])
    return reply(homes[chosen], values[chosen])


def _whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of about ``INDEX_BYTES`` that hold all segments of their keys."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch["part"].nbytes
        if size >= INDEX_BYTES:
            table = pa.Table.from_batches(held).combine_chunks()
            keys = table["key"].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield table.slice(0, cut).combine_chunks()
            held = table.slice(cut).to_batches()
            size = sum(b["part"].nbytes for b in held) if cut else 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
