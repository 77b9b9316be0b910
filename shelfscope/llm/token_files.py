"""Token-id files, compressed by Re-Pair grammars that allow random access.

Documents are tokenized in the order of their ids and written in blocks.  In each block frequent pairs of
ids are replaced by new symbols again and again; the block keeps the rules and how many ids each symbol
stands for.  No symbol crosses a document's end, so a document can be read without those before it.
The files are Parquet, so they can be written to and read from any store that Spark reaches.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from shelfscope.llm.tables import texts
from shelfscope.llm.text_arrays import find_words, slices, text_bytes, word_hashes

END = 2
#: The table of known pieces has 2 ** SLOT_BITS places; their ids are dropped when so many pieces are held.
SLOT_BITS, CACHED_PIECES = 21, 2_000_000
BLANK = np.zeros(256, bool)
BLANK[[0x09, 0x0A, 0x20]] = True
#: 1 for ASCII letters, 0 for other ASCII characters, 2 for apostrophes, the bars of special tokens and other bytes.
KINDS = np.repeat(np.array([0, 2], np.uint8), 128)
KINDS[[ord("'"), ord("|")]] = 2
KINDS[65:91] = KINDS[97:123] = 1
SMALL_LETTERS = re.compile("[a-zß-öø-ɏ]+")
#: How often pairs occur that are replaced first, and how often one must be replaced to save more than its rule takes.
FIRST_USES, LEAST_USES = 64, 4
#: Texts that are tokenized at once, in bytes; a block holds several such parts.
TOKENIZED_BYTES = 1 << 20
BLOCK = ("shard int, block int, n_tokens long, doc_ids array<long>, n_symbols array<int>, symbols binary, rules binary, "
         "lengths binary, first_rule int")


def _order(keys: np.ndarray) -> np.ndarray:
    """Their stable order; plain numbers sort much faster than places, so both share one number where they fit."""
    bits = len(keys).bit_length()
    if len(keys) and int(keys.max()).bit_length() + bits < 64:
        return np.sort(keys << bits | np.arange(len(keys))) & (1 << bits) - 1
    return np.argsort(keys, kind="stable")


def compress(ids: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols, rules (pairs of symbols) and how many ids each rule's symbol stands for.

    Rule ``k`` defines symbol ``first_rule + k``.  The symbol below ``first_rule`` marks the end of a document and
    is never part of a rule.  The most frequent pairs are replaced first; the last rounds leave no pair that pays.
    """
    symbols, mark, frequent = ids.astype(np.int64), first_rule - 1, FIRST_USES
    rules, lengths = [np.zeros((0, 2), np.int64)], np.ones(first_rule, np.int32)
    # Where pairs begin that may still pay.  Only a new symbol makes new pairs, so others are never counted again.
    open_ = np.ones(len(symbols), bool)
    open_[-1:] = False
    while True:
        at = np.flatnonzero(open_)
        left, right = symbols[at], symbols[at + 1]
        keys = left << len(lengths).bit_length() | right
        places = (keys * -7046029254386353131 >> 44) & 0xFFFFF
        about = np.bincount(places, minlength=1 << 20)[places]
        open_[at[(about < LEAST_USES) | (left == mark) | (right == mark)]] = False
        chosen = open_[at] & (about >= frequent)
        # In a run of one symbol every other pair counts.
        twins = np.flatnonzero(chosen & (left == right))
        runs = np.maximum.accumulate(np.where(np.diff(at[twins], prepend=-2) == 1, 0, at[twins]))
        chosen[twins[(at[twins] - runs) % 2 == 1]] = False
        at, keys, left, right = at[chosen], keys[chosen], left[chosen], right[chosen]
        order = _order(keys)
        keys = keys[order]
        heads = np.flatnonzero(np.diff(keys, prepend=-1))
        counts = np.diff(heads, append=len(keys))
        open_[at[order]] = np.repeat(counts >= LEAST_USES, counts)
        weights = np.where(counts >= frequent, counts << 32 | np.arange(len(heads)), 0)
        # Of overlapping pairs the more frequent one is replaced.
        weight = np.zeros(len(symbols) + 2, np.int64)
        weight[at[order] + 1] = np.repeat(weights, counts)
        here = weight[at + 1]
        wins = (here > weight[at]) & (here >= weight[at + 2])
        begins, pair = at[wins], here[wins] & 0xFFFFFFFF
        pays = np.bincount(pair, minlength=len(heads)) >= LEAST_USES
        begins, pair = begins[pays[pair]], pair[pays[pair]]
        if not len(begins) and frequent == LEAST_USES:
            return symbols.astype(np.int32), np.concatenate(rules).astype(np.int32), lengths[first_rule:]
        frequent = max(LEAST_USES, frequent // 4)
        first = order[heads[pays]]
        symbols[begins] = len(lengths) + (np.cumsum(pays) - 1)[pair]
        open_[begins], open_[begins[begins > 0] - 1] = True, True
        keep = np.ones(len(symbols), bool)
        keep[begins + 1] = False
        symbols, open_ = symbols[keep], open_[keep]
        open_[-1:] = False
        rules.append(np.stack([left[first], right[first]], axis=1))
        lengths = np.concatenate([lengths, lengths[rules[-1]].sum(axis=1, dtype=np.int32)])


def expand(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    sizes = np.concatenate([np.ones(first_rule, np.int32), lengths])
    ends = np.cumsum(sizes[symbols], dtype=np.int64)
    ids, at = np.empty(ends[-1] if len(ends) else 0, np.int32), ends - sizes[symbols]
    while len(symbols):
        plain = symbols < first_rule
        ids[at[plain]] = symbols[plain]
        left, right = rules[symbols[~plain] - first_rule].T
        at = at[~plain]
        symbols, at = np.concatenate([left, right]), np.concatenate([at, at + sizes[left]])
    return ids


class _Tokens:
    """Tokenizes each distinct piece of text once, as long as it stays in a table of ``2 ** SLOT_BITS`` places.

    This vocabulary drops blanks and makes one stretch of each run of letters, in lower case, so texts can be
    parted at blanks and between an ASCII letter and another ASCII character.  An apostrophe can belong to the
    letters after it and isn't parted from them, nor are the bars of special tokens (``<|name|>``).
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        #: The same merges for pieces that are one run of Latin letters, which only need lower case.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        #: Which ids end a run of letters.
        self.closing = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.closing[[i for t, i in self.tokenizer.get_vocab().items() if t.endswith(self.tokenizer.model.end_of_word_suffix)]] = True
        #: Marks the end of a document; the end id itself can also stand for text.
        self.mark = self.tokenizer.get_vocab_size()
        self.clear()

    def clear(self) -> None:
        self.hashes, self.numbers = np.zeros(1 << SLOT_BITS, np.uint64), np.zeros(1 << SLOT_BITS, np.int32)
        self.ids, self.ends = np.array([self.mark], np.int32), np.array([0, 1])

    def learn(self, pieces: list[str]) -> np.ndarray:
        """Tokenize pieces; returns their numbers."""
        small = [p.lower() for p in pieces]
        plain = np.array([bool(SMALL_LETTERS.fullmatch(p)) for p in small], bool)
        simple, other = [small[i] for i in np.flatnonzero(plain).tolist()], [pieces[i] for i in np.flatnonzero(~plain).tolist()]
        joined = self.plain.encode_batch_fast(
            [" ".join(simple[i:i + 1000]) for i in range(0, len(simple), 1000)], add_special_tokens=False)
        found = self.tokenizer.encode_batch_fast(other, add_special_tokens=False)
        ids = np.array([i for f in joined for i in f.ids], np.int32)
        counts = [np.diff(np.flatnonzero(self.closing[ids]), prepend=-1), np.array([len(f.ids) for f in found], np.int64)]
        numbers = np.empty(len(pieces), np.int32)
        numbers[np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])] = np.arange(len(pieces)) + len(self.ends) - 1
        self.ids = np.concatenate([self.ids, ids, np.array([i for f in found for i in f.ids], np.int32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate(counts))])
        return numbers

    def __call__(self, documents: pa.Array) -> np.ndarray:
        """The ids of all documents with ``mark`` after each."""
        if len(self.ends) > CACHED_PIECES:
            self.clear()
        data, offsets = text_bytes(documents)
        capital = (data >= 65) & (data <= 90)
        capital[:-1] &= data[1:] < 128  # A letter may form one character with a mark after it.
        if b"<|" not in data.tobytes():  # Special tokens are only known as they are spelled.
            data = data + 32 * capital.astype(np.uint8)
        starts, ends, first = find_words(data, offsets, BLANK, KINDS)
        hashes = word_hashes(data, starts, BLANK)
        slots = hashes >> np.uint64(64 - SLOT_BITS)
        new = np.flatnonzero(self.hashes[slots] != hashes)
        distinct, at = np.unique(hashes[new], return_index=True)
        raw, at = data.tobytes(), new[at]
        numbers = self.learn([raw[a:z].decode() for a, z in zip(starts[at].tolist(), ends[at].tolist(), strict=True)])
        places = distinct >> np.uint64(64 - SLOT_BITS)
        chosen = self.numbers[slots]
        chosen[new] = numbers[np.searchsorted(distinct, hashes[new])]
        self.hashes[places], self.numbers[places] = distinct, numbers
        chosen = np.insert(chosen, first[1:], 0)
        lengths = np.diff(self.ends)[chosen]
        done = np.cumsum(lengths)
        return self.ids[np.arange(done[-1]) + np.repeat(self.ends[chosen] - done + lengths, lengths)]


def write_tokens(docs: DataFrame, tokenizer_path: str, path: str) -> None:
    """Write the token ids of all documents to ``path``, in ascending order of ``doc_id``.

    Null and empty texts hold the end id alone.  Rows without an id come first; rows that share one are
    ordered by text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Each core has a task of its own.
        tokens, shard, block = _Tokens(tokenizer_path), TaskContext.get().partitionId(), 0
        first_rule = tokens.mark + 1
        for batch in batches:
            for part in slices(batch):
                ids = np.concatenate([tokens(p["text"]) for p in slices(part, most=TOKENIZED_BYTES)])
                symbols, rules, lengths = compress(ids, first_rule)
                n_symbols = np.diff(np.flatnonzero(symbols == tokens.mark), prepend=-1).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([shard], pa.int32()), "block": pa.array([block], pa.int32()), "n_tokens": [len(ids)],
                    "doc_ids": pa.array([part["doc_id"].to_pylist()], pa.list_(pa.int64())),
                    "n_symbols": pa.array([n_symbols], pa.list_(pa.int32())), "symbols": [symbols.tobytes()],
                    "rules": [rules.tobytes()], "lengths": [lengths.tobytes()],
                    "first_rule": pa.array([first_rule], pa.int32())})
                block += 1

    (texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(run, BLOCK)
     .write.parquet(path))


def _grammar(block: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(block["rules"], np.int32).reshape(-1, 2), np.frombuffer(block["lengths"], np.int32)


def read_document(block: dict, place: int) -> np.ndarray:
    """The ids of the document at ``place`` in a block (a row of the files), without expanding others."""
    ends = np.cumsum(block["n_symbols"])
    symbols = np.frombuffer(block["symbols"], np.int32)[ends[place] - block["n_symbols"][place]:ends[place]]
    ids = expand(symbols, *_grammar(block), block["first_rule"])
    return np.append(ids[:-1], END)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids before it in all files), ``n_tokens`` and ``ids_crc32`` of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                grammar = _grammar({c: batch[c][row].as_py() for c in ("rules", "lengths")})
                first_rule = batch["first_rule"][row].as_py()
                symbols = np.frombuffer(batch["symbols"][row].as_py(), np.int32)
                ids = expand(symbols, *grammar, first_rule).astype("<u4")
                ends = np.flatnonzero(ids == first_rule - 1) + 1
                ids[ends - 1] = END
                starts = np.concatenate([[0], ends[:-1]])
                n = len(ends)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_ids"][row].values, "shard": pa.array(np.full(n, batch["shard"][row].as_py(), np.int32)),
                    "block": pa.array(np.full(n, batch["block"][row].as_py(), np.int32)), "place": starts,
                    "n_tokens": ends - starts,
                    "ids_crc32": [zlib.crc32(ids[a:z]) for a, z in zip(starts.tolist(), ends.tolist(), strict=True)]})

    files = spark.read.schema(BLOCK).parquet(path)
    sizes = files.select("shard", "block", "n_tokens")
    shards = sizes.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    earlier = F.coalesce(F.sum("total").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    inside = F.coalesce(F.sum("n_tokens").over(
        Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    before = sizes.withColumn("inside", inside).join(shards.select("shard", earlier.alias("earlier")), "shard").select(
        "shard", "block", (F.col("earlier") + F.col("inside")).alias("before"))
    found = files.mapInArrow(run, "doc_id long, shard int, block int, place long, n_tokens long, ids_crc32 long")
    return found.join(before, ["shard", "block"]).select(
        "doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")
