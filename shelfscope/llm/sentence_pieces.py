"""SentencePiece encoding and decoding by a parallel best-path search.

An encoding is the path through a text whose pieces have the largest total score.  Giant documents are
split into chunks anywhere.  For each chunk a matrix holds the best total for every way of entering it
(inside a piece of the chunk before) and of leaving it; such matrices combine by sums and maxima, in any
grouping.  Once entries and exits are known, each chunk finds its own pieces without the others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.llm.tables import stored, texts

SPACE = "▁"
NEVER = float("-inf")
CACHED_UNITS = 500_000
#: What a character without a piece costs beyond the lowest score.
UNKNOWN_PENALTY = 10.0


class Pieces:
    """The pieces of a SentencePiece model file and the best paths over them."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self.model.vocab_size())
        self.pieces = [self.model.id_to_piece(i) for i in ids]
        self.scores = {self.pieces[i]: (self.model.get_score(i), i) for i in ids if not (
            self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_unused(i))}
        self.bytes = {i: int(self.pieces[i][3:5], 16) for i in ids if self.model.is_byte(i)}
        self.byte_ids = {b: i for i, b in self.bytes.items()}
        self.unknown = min(s for s, _ in self.scores.values()) - UNKNOWN_PENALTY
        self.longest = max(map(len, self.scores))
        #: The pieces letter by letter; the entry "" of a node holds the score and id of the piece that ends there.
        self.tree: dict = {}
        for piece, found in self.scores.items():
            node = self.tree
            for character in piece:
                node = node.setdefault(character, {})
            node[""] = found
        #: No piece goes on after a space mark that follows something else, so paths always part there.
        self.parts = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.scores)
        self.units: dict[str, tuple[float, tuple[int, ...]]] = {}

    def search(self, text: str, begin: int = 0, stop: int | None = None) -> tuple[list[float], list[int]]:
        """Best total at each position, and the last piece on the way there (-1: a character without one).

        Pieces begin before ``stop``.
        """
        size = len(text)
        best, last = [NEVER] * (size + 1), [-1] * (size + 1)
        best[begin] = 0.0
        tree = self.tree
        for i in range(begin, size if stop is None else stop):
            total = best[i]
            if total == NEVER:
                continue
            node = tree.get(text[i])
            if (node is None or "" not in node) and total + self.unknown > best[i + 1]:
                best[i + 1], last[i + 1] = total + self.unknown, -1
            j = i + 1
            while node is not None:
                if "" in node:
                    score, piece = node[""]
                    if total + score > best[j]:
                        best[j] = total + score
                        last[j] = piece
                if j == size:
                    break
                node = node.get(text[j])
                j += 1
        return best, last

    def trace(self, text: str, last: list[int], begin: int, end: int) -> list[int]:
        """The ids of the best path from ``begin`` to ``end``."""
        ids: list[int] = []
        while end > begin:
            piece = last[end]
            if piece < 0:
                end -= 1
                ids.extend(reversed(self.spelled(text[end])))
            else:
                ids.append(piece)
                end -= len(self.pieces[piece])
        ids.reverse()
        return ids

    def spelled(self, text: str) -> list[int]:
        """The bytes of an unknown character, or the unknown piece if the model has no byte pieces."""
        return [self.byte_ids[b] for b in text.encode("utf-8", "replace")] if self.byte_ids else [self.model.unk_id()]

    def unit(self, text: str) -> tuple[float, tuple[int, ...]]:
        found = self.units.get(text)
        if found is None:
            if len(self.units) > CACHED_UNITS:
                self.units.clear()
            best, last = self.search(text)
            found = self.units[text] = best[-1], tuple(self.trace(text, last, 0, len(text)))
        return found

    def split(self, text: str) -> list[str]:
        """Stretches that no piece crosses."""
        return re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", text) if self.parts else [text] if text else []

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for unit in self.split(text):
            ids.extend(self.unit(unit)[1])
        return ids

    def cuts(self, text: str, size: int) -> tuple[int, int] | None:
        """The first and the last place in ``text[:size]`` that no piece crosses."""
        if not self.parts:
            return None
        first = re.search(f"(?<=[^{SPACE}]){SPACE}", text[:size + 1])
        if not first:
            return None
        at = size
        while text[at:at + 1] != SPACE or text[at - 1] == SPACE:
            at -= 1
        return first.start(), at

    def matrix(self, text: str, size: int) -> np.ndarray:
        """Best totals of the chunk ``text[:size]`` by characters skipped at its start and taken beyond its end."""
        n = self.longest
        result = np.full((n, n), NEVER)
        cuts = self.cuts(text, size)
        if cuts is None:
            for entry in range(min(n, size + 1)):
                row = self.search(text, entry, size)[0][size:size + n]
                result[entry, :len(row)] = row
            for entry in range(size + 1, n):  # One piece takes in the whole chunk.
                result[entry, entry - size] = 0.0
            return result
        first, last = cuts
        middle = sum(self.unit(u)[0] for u in self.split(text[first:last]))
        tail = self.search(text[last:], 0, size - last)[0][size - last:size - last + n]
        for entry in range(min(n, first + 1)):
            result[entry, :len(tail)] = self.search(text[:first], entry)[0][-1] + middle + np.array(tail)
        return result

    def chunk_ids(self, text: str, size: int, entry: int, leave: int) -> list[int]:
        """The pieces of a chunk between a known entry and exit."""
        cuts = self.cuts(text, size)
        if entry >= size:
            return []
        if cuts is None:
            return self.trace(text, self.search(text, entry, size)[1], entry, size + leave)
        first, last = cuts
        ids = self.trace(text, self.search(text[:first], entry)[1], entry, first) + self.encode(text[first:last])
        rest = text[last:]
        return ids + self.trace(rest, self.search(rest, 0, size - last)[1], 0, size - last + leave)


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The transfer matrix of two neighbouring stretches; associative."""
    return (a[:, :, None] + b[None, :, :]).max(axis=1)


def boundaries(matrices: Sequence[np.ndarray]) -> list[int]:
    """How far the best path of the whole reaches across each boundary, both ends included."""
    heads = [m[0] for m in accumulate(matrices, combine)]
    states = [0]
    for head, matrix in zip(reversed(heads[:-1]), reversed(matrices[1:]), strict=True):
        states.append(int(np.argmax(head + matrix[:, states[-1]])))
    return [0, *reversed(states)]


def encode(docs: DataFrame, model_path: str, chunk_chars: int = 1 << 15) -> DataFrame:
    """``doc_id``, ``text`` and ``ids``, the pieces of each whole text.

    For a unigram model this is the library's own encoding.  The scores of a byte-pair model are merge
    ranks; its texts get the best path by these, which can differ from the order of merges but decodes to
    the same text.  Texts longer than ``chunk_chars`` are split into chunks that are searched by different
    tasks.  Null and empty texts have no pieces.  The model file must lie under ``model_path`` on all machines.
    """
    docs = texts(docs)
    long = F.coalesce(F.length("text") > chunk_chars, F.lit(False))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model_path)
        for batch in batches:
            ids = [pieces.encode(pieces.model.normalize(t)) if t else [] for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "text": batch["text"], "ids": pa.array(ids, pa.list_(pa.int32()))})

    schema = T.StructType([*docs.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return docs.where(~long).mapInArrow(whole, schema).union(
        _encode_long(docs.where(long), model_path, chunk_chars, schema))


def _encode_long(docs: DataFrame, model_path: str, chunk_chars: int, schema: T.StructType) -> DataFrame:
    docs = stored(docs.withColumn("row", F.monotonically_increasing_id()), "long-texts")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model_path)
        for batch in batches:
            for row, text in zip(batch["row"].to_pylist(), batch["text"].to_pylist(), strict=True):
                text = pieces.model.normalize(text)
                starts = range(0, len(text), chunk_chars)
                yield pa.RecordBatch.from_pydict({
                    "row": [row] * len(starts), "chunk": list(range(len(starts))),
                    "size": [min(chunk_chars, len(text) - s) for s in starts],
                    "part": [text[s:s + chunk_chars + pieces.longest - 1] for s in starts]})

    def transfer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model_path)
        for batch in batches:
            found = [pieces.matrix(t, n).ravel() for t, n in zip(
                batch["part"].to_pylist(), batch["size"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_pydict({"row": batch["row"], "chunk": batch["chunk"],
                                              "matrix": pa.array(found, pa.list_(pa.float64()))})

    def states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, found in zip(batch["row"].to_pylist(), batch["matrices"].to_pylist(), strict=True):
                side = int(len(found[0]["matrix"]) ** 0.5)
                ends = boundaries([np.array(m["matrix"]).reshape(side, side) for m in found])
                yield pa.RecordBatch.from_pydict({"row": [row] * len(found), "chunk": [m["chunk"] for m in found],
                                                  "entry": ends[:-1], "leave": ends[1:]})

    def backtrace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model_path)
        for batch in batches:
            found = [pieces.chunk_ids(*x) for x in zip(
                *(batch[c].to_pylist() for c in ("part", "size", "entry", "leave")), strict=True)]
            yield pa.RecordBatch.from_pydict({"row": batch["row"], "chunk": batch["chunk"],
                                              "ids": pa.array(found, pa.list_(pa.int32()))})

    chunks = stored(docs.select("row", "text").mapInArrow(split, "row long, chunk long, size long, part string")
                    .repartition("row", "chunk"), "text-chunks")
    matrices = chunks.mapInArrow(transfer, "row long, chunk long, matrix array<double>").groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("chunk", "matrix"))).alias("matrices"))
    ends = matrices.mapInArrow(states, "row long, chunk long, entry long, leave long")
    ids = chunks.join(ends, ["row", "chunk"]).mapInArrow(backtrace, "row long, chunk long, ids array<int>").groupBy(
        "row").agg(F.array_sort(F.collect_list(F.struct("chunk", "ids"))).alias("found"))
    return docs.join(ids, "row", "left").select(
        "doc_id", "text", F.flatten("found.ids").cast(schema["ids"].dataType).alias("ids"))


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` with the column ``decoded``, the text that its ``ids`` spell; null ids give null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        for batch in batches:
            columns = {n: batch[n] for n in batch.schema.names}
            lists = batch["ids"]
            ends = np.cumsum(np.array(pa.compute.fill_null(pa.compute.list_value_length(lists), 0))).tolist()
            ids = lists.flatten().to_numpy()
            columns["decoded"] = pa.array(
                [model.decode(ids[a:z].tolist()) if known else None for a, z, known in zip(
                    [0, *ends], ends, lists.is_valid().to_pylist(), strict=False)], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    schema = T.StructType([*(f for f in encoded.schema.fields if f.name != "decoded"),
                           T.StructField("decoded", T.StringType())])
    return encoded.mapInArrow(run, schema)
