"""Phrases whose words stand together more often than apart, counted with dynamic itemset counting.

The texts are dealt into a few shards, which are scanned in a cycle.  A phrase begins to be counted as soon as
both phrases that it holds without its last and without its first word have reached the threshold, even in the
middle of a cycle, and is counted until it has seen every shard once.  So phrases of all lengths are counted
side by side, and rare ones are never counted beyond two words.

The scans count short codes instead of phrases, and find the codes to count with a table of fixed size.  Phrases
that share a code or a place in the table are counted needlessly, but none is missed.  One last pass counts the
phrases behind the codes that have reached the threshold word for word, so the results are exact.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.llm.packed import bucket_count
from shelfscope.llm.tables import stored
from shelfscope.llm.text_arrays import LOWER, find_words, mix, rolling_hashes, slices, text_bytes, word_hashes

NO_LANGUAGE = "und"
BREAK, GAP = np.zeros(256, bool), np.zeros(256, bool)
BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
GAP[[0x20, 0x09]] = True
GAP |= BREAK
#: A code has so many bytes; its lowest bits hold the number of words.  Its highest bits are its place in the table.
CODE_BYTES, LENGTH_BITS, PLACE_BITS = 5, 3, 24
#: Codes that a task merges before it passes them on.
CODES_AT_ONCE = 2_000_000
CODES = "bucket int, codes binary, counts binary, kind string"
NEVER = 255


class _Words:
    """The words of some texts and the hashes of their phrases, which include the language."""

    def __init__(self, part: pa.RecordBatch):
        data, offsets = text_bytes(part["text"])
        self.data = LOWER[data]
        self.starts, self.ends, first = find_words(self.data, offsets, GAP)
        text = np.repeat(np.arange(part.num_rows), np.diff(first))
        languages = part["lang"].dictionary_encode()
        self.names, self.language = languages.dictionary, languages.indices.to_numpy(zero_copy_only=False)[text]
        #: Phrases lie within one piece of one text.
        self.piece = np.cumsum(BREAK[self.data], dtype=np.int64)[self.starts] + text
        self.words = word_hashes(self.data, self.starts, GAP)
        self.salt = mix(np.array([zlib.crc32(n.encode()) for n in self.names.to_pylist()], np.uint64))[self.language]

    def codes(self, n: int) -> np.ndarray:
        """The codes of the phrases of ``n`` words that begin at each word, whole or not."""
        found = mix(rolling_hashes(self.words, n) ^ self.salt[:max(0, len(self.words) - n + 1)])
        found >>= np.uint64(64 - 8 * CODE_BYTES)
        return found >> np.uint64(LENGTH_BITS) << np.uint64(LENGTH_BITS) | np.uint64(n)

    def whole(self, n: int) -> np.ndarray:
        return self.piece[:max(0, len(self.piece) - n + 1)] == self.piece[n - 1:]

    def phrases(self, n: int, at: np.ndarray) -> pa.Array:
        """The phrases of ``n`` words that begin at some words, with single spaces."""
        keep = ~GAP[self.data]
        keep[self.ends[self.ends < len(self.data)]] = True
        place = np.concatenate([[0], np.cumsum(keep)])
        plain = np.where(GAP[self.data], np.uint8(0x20), self.data)[keep]
        starts, lengths = place[self.starts[at]], place[self.ends[at + n - 1]] - place[self.starts[at]]
        to = np.concatenate([[0], np.cumsum(lengths)])
        picked = plain[np.repeat(starts - to[:-1], lengths) + np.arange(to[-1])]
        return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(to.astype(np.int64).tobytes()), pa.py_buffer(picked.tobytes())).cast(pa.string())


def _place(codes: np.ndarray) -> np.ndarray:
    return codes >> np.uint64(8 * CODE_BYTES - PLACE_BITS)


def _table(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(2, -1)


def _pack(codes: np.ndarray) -> bytes:
    """Ascending codes in about half their bytes: numbers of words apart, the rest as steps, equal bytes of all together."""
    steps = np.diff(codes >> np.uint64(LENGTH_BITS), prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8)
    lengths = (codes & np.uint64((1 << LENGTH_BITS) - 1)).astype(np.uint8)
    return zstandard.compress(lengths.tobytes() + steps[:, :CODE_BYTES].T.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(1 + CODE_BYTES, -1)
    steps = np.zeros((planes.shape[1], 8), np.uint8)
    steps[:, :CODE_BYTES] = planes[1:].T
    return np.cumsum(steps.view("<u8").ravel(), dtype=np.uint64) << np.uint64(LENGTH_BITS) | planes[0]


def _pack_counts(counts: np.ndarray, least: int) -> bytes:
    """Counts above the threshold tell no more than the threshold."""
    return zstandard.compress(np.minimum(counts, least).astype(np.min_scalar_type(least)).tobytes(), 1)


def _unpack_counts(packed: bytes, least: int) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), np.min_scalar_type(least))


def _sum(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, inverse = np.unique(np.concatenate(codes), return_inverse=True)
    return distinct, np.bincount(inverse, np.concatenate(counts), len(distinct)).astype(np.int64)


def _scan(texts: DataFrame, lengths: list[int], reached: np.ndarray, scan: int, n_shards: int, least: int) -> DataFrame:
    """Count the codes of the given lengths whose shorter phrases have lately reached the threshold."""
    shared, n_buckets = texts.sparkSession.sparkContext.broadcast(zstandard.compress(reached.tobytes(), 1)), bucket_count(texts.sparkSession)

    def emit(codes: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
        distinct, totals = _sum(codes, counts)
        # Codes are hashes, so ranges of them are even buckets.
        names, first = np.unique((distinct * np.uint64(n_buckets) >> np.uint64(8 * CODE_BYTES)).astype(np.int32), return_index=True)
        parts = [slice(*ends) for ends in zip(first, np.append(first, len(distinct))[1:], strict=True)]
        return pa.RecordBatch.from_pydict({
            "bucket": names, "codes": pa.array([_pack(distinct[p]) for p in parts], pa.binary()),
            "counts": pa.array([_pack_counts(totals[p], least) for p in parts], pa.binary()), "kind": pa.array(["new"] * len(parts), pa.string())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, last = _table(shared.value)
        codes, counts = [], []
        for batch in batches:
            for part in slices(batch):
                words = _Words(part)
                for n in lengths:
                    found = words.codes(n)
                    if n > 1:
                        place = _place(words.codes(n - 1))
                        begun = np.maximum(first[place[:-1]], first[place[1:]]) < scan
                        found = found[words.whole(n) & begun & (np.maximum(last[place[:-1]], last[place[1:]]) + n_shards >= scan)]
                    for into, values in zip((codes, counts), np.unique(found, return_counts=True), strict=True):
                        into.append(values)
                if sum(map(len, codes)) > CODES_AT_ONCE:
                    yield emit(codes, counts)
                    codes, counts = [], []
        if codes:
            yield emit(codes, counts)

    return texts.select("lang", "text").mapInArrow(run, CODES)


def _add_up(scanned: DataFrame, before: list[DataFrame], least: int) -> DataFrame:
    """The counts of one scan, and the codes that reach the threshold with it for the first time.

    ``before`` has what this function has found before: the counts of the scans that complete a cycle with this
    one, and all codes that have reached the threshold.
    """
    def run(bucket: pa.Table) -> pa.Table:
        rows = {kind: [] for kind in ("new", "counted", "reached")}
        for codes, counts, kind in zip(*(bucket[c].to_pylist() for c in ("codes", "counts", "kind")), strict=True):
            rows[kind].append((_unpack(codes), _unpack_counts(counts, least)))
        nothing = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        codes, totals = _sum(*zip(nothing, *rows["new"], strict=True))
        cycle, in_cycle = _sum(*zip((codes, totals), *rows["counted"], strict=True))
        new = np.setdiff1d(cycle[in_cycle >= least], np.concatenate([nothing[0], *(c for c, _ in rows["reached"])]))
        return pa.table({"bucket": pa.array([bucket["bucket"][0].as_py()] * 2, pa.int32()), "codes": pa.array([_pack(codes), _pack(new)], pa.binary()),
                         "counts": pa.array([_pack_counts(totals, least), _pack_counts(nothing[1], least)], pa.binary()), "kind": ["counted", "reached"]})

    return reduce(DataFrame.unionAll, [scanned, *before]).groupBy("bucket").applyInArrow(run, CODES)


def _places(reached: DataFrame) -> tuple[np.ndarray, set[int]]:
    """The places in the table of some codes, and their numbers of words; at most one row for each place and number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.concatenate([np.zeros(0, np.uint64), *map(_unpack, batch["codes"].to_pylist())])
            yield pa.RecordBatch.from_pydict({"key": np.unique(_place(codes) << np.uint64(LENGTH_BITS) | codes & np.uint64((1 << LENGTH_BITS) - 1)).view(np.int64)})

    keys = reached.mapInArrow(run, "key long").distinct().toPandas()["key"].to_numpy(np.int64)
    return keys >> LENGTH_BITS, {*(keys & (1 << LENGTH_BITS) - 1).tolist()}


def _count_words(texts: DataFrame, longest: int, reached: np.ndarray) -> DataFrame:
    """Count phrases whose codes may have reached the threshold; one row for each language counts all words."""
    shared = texts.sparkSession.sparkContext.broadcast(zstandard.compress(reached.tobytes(), 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, _ = _table(shared.value)
        for batch in batches:
            for part in slices(batch):
                words = _Words(part)
                totals = np.bincount(words.language, minlength=len(words.names))
                yield pa.RecordBatch.from_pydict({
                    "lang": words.names, "phrase": pa.array([""] * len(totals), pa.string()), "words": pa.array(np.zeros(len(totals), np.int32)), "count": totals})
                frequent = np.ones(len(words.words) + 1, bool)
                for n in range(1, longest + 1):
                    # A phrase is as rare as the rarest phrase in it, so few that only share a place are counted.
                    frequent = frequent[:-1] & frequent[1:] & words.whole(n) & (first[_place(words.codes(n))] < NEVER)
                    found = np.flatnonzero(frequent)
                    # Codes are short, so different phrases are told apart by their whole hashes.
                    hashes = rolling_hashes(words.words, n)[found] ^ words.salt[found]
                    _, at, counts = np.unique(hashes, return_index=True, return_counts=True)
                    at = found[at]
                    yield pa.RecordBatch.from_pydict({
                        "lang": words.names.take(pa.array(words.language[at])), "phrase": words.phrases(n, at),
                        "words": pa.array(np.full(len(at), n, np.int32)), "count": counts.astype(np.int64)})

    return (texts.select("lang", "text").mapInArrow(run, "lang string, phrase string, words int, count long")
            .groupBy("lang", "phrase").agg(F.first("words").alias("words"), F.sum("count").alias("count")))


def count_phrases(docs: DataFrame, least: int = 100, longest: int = 5, n_shards: int = 3) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words with at least ``least`` occurrences in a language, and all words.

    Returns (lang, phrase, words, count) and (lang, n), the number of word occurrences.  Texts are lower-cased
    (A-Z) and parted at ``.,;:!?`` and line breaks; no phrase crosses these.  Null texts are empty, a null
    language is ``und``.  ``longest`` may be up to 7.
    """
    shard = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_shards)).cast("int")
    texts = stored(docs.where("text <> ''").select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text", shard.alias("shard")),
                   "phrase-texts", partition_by="shard")
    #: In which scans the phrases of a place have reached the threshold: the first and the last.
    reached = np.stack([np.full(1 << PLACE_BITS, NEVER, np.uint8), np.zeros(1 << PLACE_BITS, np.uint8)])
    counted, known, lately, scan = [], [], set(), 0
    while True:
        scan += 1
        # Words are counted in the first cycle; longer phrases while a shorter one has lately reached the threshold.
        lengths = [n for n in range(1, longest + 1) if (scan <= n_shards if n == 1 else any((n - 1, k) in lately for k in range(scan - n_shards, scan)))]
        if not lengths:
            break
        here = texts.where(F.col("shard") == (scan - 1) % n_shards)
        found = stored(_add_up(_scan(here, lengths, reached, scan, n_shards, least), counted + known, least), "phrase-codes", partition_by="kind")
        counted = [*counted, found.where("kind = 'counted'")][max(0, len(counted) + 2 - n_shards):]
        known.append(found.where("kind = 'reached'"))
        places, words = _places(known[-1])
        lately |= {(n, scan) for n in words}
        reached[0, places], reached[1, places] = np.minimum(reached[0, places], scan), scan
    counts = stored(_count_words(texts, longest, reached).where((F.col("count") >= least) | (F.col("words") == 0)), "phrase-counts")
    return counts.where("words > 0"), counts.where("words = 0").select("lang", F.col("count").alias("n"))


def _part(first: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice("split", first, size), " ")


def find_collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, n_shards: int = 3) -> DataFrame:
    """The best phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts a phrase of two or more words.  Where it falls apart most easily, its parts occur ``l`` and ``r``
    times, and the score is 1000 * a * n / (l * r) without its fraction.  Phrases that never occur outside one
    longer phrase are left out.  Higher scores come first, then higher counts, then phrases in byte order.
    Documents without text add nothing, repeated ones count each time, and an empty table has no phrases.
    """
    counts, words = count_phrases(docs, least, longest, n_shards)
    split = counts.where("words > 1").withColumn("split", F.split("phrase", " "))
    inner = split.where("words > 2").select("lang", "count", F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
            F.sequence(F.lit(1), F.col("words") - size + 1), lambda at: _part(at, size))))).alias("phrase"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
    kept = split.join(longer, ["lang", "phrase"], "left").where("longer is null or longer < count").select(
        "lang", "phrase", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"), "split", "words")
    cuts = kept.select("lang", "phrase", "a", "cut", _part(1, F.col("cut")).alias("left"),
                       _part(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
    whole = {c: f"cast({c} as decimal(19, 0))" for c in "anlr"}
    cuts = cuts.join(words, "lang").withColumn(
        "score", F.expr(f"cast(1000 * {whole['a']} * {whole['n']} as decimal(38, 0)) div ({whole['l']} * {whole['r']})"))
    lowest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("low"))
    scored = lowest.select("lang", "phrase", "low.*")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A language's best phrases are among the best of its parts, so no task ranks all of them.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    few = scored.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
