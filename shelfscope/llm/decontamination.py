"""Benchmark decontamination: remove training documents that repeat benchmark passages.

Each task sorts the suffixes of its documents' words into suffix arrays, a few megabytes of text
each, and finds every stretch of every benchmark item in them by binary search.  Documents are
read where they lie and never shuffled; the benchmark goes to the tasks in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.llm.tables import stored, texts
from shelfscope.llm.text_arrays import LOWER, find_words, slices, text_bytes, word_hashes

#: Words are runs of a-z, 0-9 and everything beyond ASCII.
NOT_WORD = np.ones(256, bool)
NOT_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

MATCH = T.StructType([
    T.StructField("item_id", T.StringType()), T.StructField("item_word", T.IntegerType()),
    T.StructField("doc_word", T.IntegerType()), T.StructField("n_words", T.IntegerType())])
_ARROW_MATCH = pa.struct([("item_id", pa.string()), ("item_word", pa.int32()),
                          ("doc_word", pa.int32()), ("n_words", pa.int32())])


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(column)
    data = LOWER[data]
    starts, _, first = find_words(data, offsets, NOT_WORD)
    return word_hashes(data, starts, NOT_WORD), first


def _bisect(values: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray, right: bool) -> np.ndarray:
    """``searchsorted`` with a range of its own for each wanted value."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = np.where(open_, (low + high) >> 1, 0)
        below = values[middle] <= wanted if right else values[middle] < wanted
        low = np.where(open_ & below, middle + 1, low)
        high = np.where(open_ & ~below, middle, high)
    return low


class Passages:
    """The word windows of a block of benchmark items, ready to be searched for."""

    def __init__(self, item_ids: Sequence[str | None], item_texts: Sequence[str | None], window: int):
        words, first = _words(pa.array(item_texts, pa.string()))
        self.item_ids = np.array(["" if i is None else i for i in item_ids], object)
        self.vocabulary = np.unique(words)
        self.bits = max(1, len(self.vocabulary).bit_length())
        self.per_key = 64 // self.bits
        self.n_keys = -(-window // self.per_key)
        lengths = np.diff(first)
        item = np.repeat(np.arange(len(lengths)), lengths)
        width = np.minimum(lengths, window)[item]
        place = np.arange(len(words)) - first[:-1][item]
        fits = place + width <= lengths[item]
        self.item, self.width, self.place = item[fits], width[fits], place[fits]
        self.shortest = int(self.width.min(initial=window))
        ids = np.zeros(len(words) + 2 * self.per_key * self.n_keys, np.uint64)
        ids[:len(words)] = np.searchsorted(self.vocabulary, words) + 1
        packed, at = self.pack(ids), np.flatnonzero(fits)
        self.low, self.high = [], []
        for k in range(self.n_keys):
            used = np.clip(self.width - k * self.per_key, 0, self.per_key).astype(np.uint64)
            free = np.uint64(64) - used * np.uint64(self.bits)
            rest = np.where(used == 0, ~np.uint64(0), (np.uint64(1) << np.minimum(free, np.uint64(63))) - np.uint64(1))
            value = packed[at + k * self.per_key]
            self.low.append(value & ~rest)
            self.high.append(value | rest)

    def pack(self, ids: np.ndarray) -> np.ndarray:
        """Each position's next few word numbers in one integer that sorts as they do."""
        packed = np.zeros(len(ids), np.uint64)
        for k in range(self.per_key):
            packed[:len(ids) - k] |= ids[k:] << np.uint64(64 - self.bits * (k + 1))
        return packed

    def search(self, words: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """Longest matches with the given documents: text, word in it, item, word in it, length."""
        none = {k: np.zeros(0, np.int64) for k in ("text", "doc_word", "item", "item_word", "n_words")}
        if not len(self.item) or not len(words):
            return none
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        known = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        # One empty place after each text keeps matches inside it.
        ids = np.zeros(len(words) + len(first) + 2 * self.per_key * self.n_keys, np.uint64)
        place = np.arange(len(words)) + text
        ids[place] = np.where(self.vocabulary[known] == words, known + 1, 0)
        packed = self.pack(ids)
        # A suffix that begins with words of no item can't hold a window: the array leaves it out.
        begins = ids[place] > 0
        for k in range(1, self.shortest):
            begins &= ids[place + k] > 0
        suffixes = place[begins]
        keys = [packed[suffixes + k * self.per_key] for k in range(self.n_keys)]
        order = np.lexsort(keys[::-1])
        low, high = np.zeros(len(self.item), np.int64), np.full(len(self.item), len(order))
        for key, least, most in zip(keys, self.low, self.high, strict=True):
            key = key[order]
            low, high = _bisect(key, low, high, least, False), _bisect(key, low, high, most, True)
        counts = np.maximum(high - low, 0)
        if not counts.sum():
            return none
        window = np.repeat(np.arange(len(counts)), counts)
        rank = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + low[window]
        at = suffixes[order[rank]]
        # Windows that follow each other in both texts are one longer match.
        shift = at - self.place[window]
        order = np.lexsort((at, shift, self.item[window]))
        at, shift, window = at[order], shift[order], window[order]
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) != 1) | (np.diff(shift) != 0) | (np.diff(self.item[window]) != 0)
        begin = np.flatnonzero(new)
        length = np.diff(np.append(begin, len(at))) + self.width[window[begin]] - 1
        at, window = np.searchsorted(place, at[begin]), window[begin]
        return {"text": text[at], "doc_word": at - first[text[at]], "item": self.item[window],
                "item_word": self.place[window], "n_words": length}


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, carry: Sequence[str] = (), window: int = 13,
                      block_bytes: int = 8 << 20) -> DataFrame:
    """Every document with its longest verbatim matches with ``benchmark`` (item_id, text).

    Returns ``doc_id``, ``text``, the carried columns, ``n_words``, ``n_hit`` (words inside matches)
    and ``matches`` (item, first word in item and document, length).  A match has ``window`` words or
    more, or all words of a shorter item.  Null and empty texts have no words; an item without words
    matches nothing; a null ``item_id`` reads as an empty string; repeated rows are judged one by one.
    Carried columns named as a result are left out.
    The benchmark is searched in blocks of about ``block_bytes``.  Each further block reads the documents once
    more and stores only the matches found.
    """
    docs = texts(docs, [c for c in carry if c not in ("n_words", "n_hit", "matches")])
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + size // block_bytes
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))

    def search(documents: DataFrame, number: int) -> DataFrame:
        rows = items.where(block == number).collect()
        return _search(documents, docs.sparkSession.sparkContext.broadcast([tuple(r) for r in rows]), window)

    found = search(docs, 0)
    if n_blocks > 1:
        # Repeated rows have equal matches, so one of them speaks for all.
        parts = [stored(search(docs.select("doc_id", "text"), number).where(F.size("matches") > 0).select(
            "doc_id", F.xxhash64("text").alias("text_hash"), "matches").distinct(), "benchmark-matches")
            for number in range(1, n_blocks)]
        more = reduce(DataFrame.union, parts).groupBy("doc_id", "text_hash").agg(
            F.flatten(F.collect_list("matches")).alias("matches"))
        same = found["doc_id"].eqNullSafe(more["doc_id"]) & (F.xxhash64(found["text"]) == more["text_hash"])
        found = found.join(more, same, "left").select(
            *(found[f"`{c}`"] for c in found.columns if c != "matches"),
            F.concat(found["matches"], F.coalesce(more["matches"], F.array())).alias("matches"))
    spans = F.array_sort(F.transform("matches", lambda m: F.struct(
        m.doc_word.alias("start"), (m.doc_word + m.n_words).alias("end"))))
    hit = F.aggregate(
        spans, F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n")),
        lambda a, s: F.struct(F.greatest(a.upto, s.end).alias("upto"),
                              (a.n + F.greatest(F.lit(0), s.end - F.greatest(a.upto, s.start))).alias("n")),
        lambda a: a.n)
    return found.withColumn("n_hit", hit)


def _search(docs: DataFrame, items, window: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = Passages(*zip(*items.value, strict=True), window) if items.value else Passages([], [], window)
        for batch in batches:
            for part in slices(batch):
                words, first = _words(part["text"])
                m = passages.search(words, first)
                order = np.argsort(m["text"], kind="stable")
                ends = np.searchsorted(m["text"][order], np.arange(part.num_rows + 1))
                rows = pa.StructArray.from_arrays(
                    [pa.array(passages.item_ids[m["item"][order]], pa.string()),
                     *(pa.array(m[k][order], pa.int32()) for k in ("item_word", "doc_word", "n_words"))],
                    fields=list(_ARROW_MATCH))
                columns = {n: part[n] for n in part.schema.names}
                columns["n_words"] = pa.array(np.diff(first), pa.int32())
                columns["matches"] = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)
                yield pa.RecordBatch.from_pydict(columns)

    return docs.mapInArrow(run, T.StructType([
        *docs.schema.fields, T.StructField("n_words", T.IntegerType()), T.StructField("matches", T.ArrayType(MATCH))]))


def is_contaminated(least_share: float = 0.05):
    """True where matches cover at least ``least_share`` of a document's words."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(least_share).cast("decimal(9,6)") * F.col("n_words"))


def decontaminate(docs: DataFrame, benchmark: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """The documents that are not contaminated, with ``doc_id``, ``text`` and the carried columns."""
    kept = benchmark_matches(docs, benchmark, carry).where(~is_contaminated())
    return kept.drop("n_words", "n_hit", "matches")
