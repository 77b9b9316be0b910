import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from shelfscope.llm.sentence_pieces import Pieces, boundaries, decode, encode


@pytest.fixture(scope="module")
def unigram(tmp_path_factory):
    """The same pieces and scores, marked as a unigram model, so that the library searches best paths too."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        data = file.read()
    at = _model_type_at(data)
    path = tmp_path_factory.mktemp("model") / "unigram.model"
    path.write_bytes(data[:at] + b"\x01" + data[at + 1:])
    return str(path)


def _varint(data, at):
    value = shift = 0
    while True:
        value |= (data[at] & 127) << shift
        at, shift = at + 1, shift + 7
        if data[at - 1] < 128:
            return value, at


def _fields(data, at, end):
    """Field number, wire type, start and end of each field of a protocol buffer message."""
    while at < end:
        key, at = _varint(data, at)
        kind = key & 7
        if kind == 0:
            start, (_, at) = at, _varint(data, at)
        elif kind == 2:
            size, start = _varint(data, at)
            at = start + size
        else:
            start, at = at, at + (4 if kind == 5 else 8)
        yield key >> 3, kind, start, at


def _model_type_at(data):
    trainer = next(f for f in _fields(data, 0, len(data)) if f[0] == 2)
    return next(f[2] for f in _fields(data, trainer[2], trainer[3]) if f[0] == 3)


#: Made up for the tests.
ODD = ["", " ", "  two  spaces ", "plain words and a thousandfold internationalisation", "naïve Ünïcode ñandú", "line\nbreak\ttab",
       "漢字 and 😀 emoji", "a" * 50, "▁ mark", "x", "<s> not a control piece </s>"]


def test_best_paths_are_those_of_the_library(unigram):
    pieces, library = Pieces(unigram), sentencepiece.SentencePieceProcessor(model_file=unigram)
    for text in ODD:
        if any(c not in pieces.scores for c in library.normalize(text)):
            continue  # The library adds scores in single precision, where an unknown character drowns all others.
        assert pieces.encode(library.normalize(text)) == library.encode(text), text


@pytest.mark.parametrize("size", [1, 3, 7, 40])
def test_chunks_find_the_path_of_the_whole(unigram, size):
    pieces = Pieces(unigram)
    rng = random.Random(size)
    for text in [*ODD, "".join(rng.choice("ab cde▁th") for _ in range(300)), "the" * 60]:
        text = pieces.model.normalize(text)
        if not text:
            continue
        chunks = [(text[s:s + size + pieces.longest - 1], min(size, len(text) - s)) for s in range(0, len(text), size)]
        ends = boundaries([pieces.matrix(*c) for c in chunks])
        ids = [i for c, a, z in zip(chunks, ends, ends[1:]) for i in pieces.chunk_ids(*c, a, z)]
        total = lambda found: sum(pieces.scores.get(pieces.pieces[i], (0,))[0] for i in found)
        assert total(ids) == total(pieces.encode(text))
        assert pieces.model.decode(ids) == pieces.model.decode(pieces.encode(text))


def test_documents_are_restored(spark, unigram):
    rows = [(i, t, "x") for i, t in enumerate(ODD)] + [(None, None, None), (3, "again " * 200, "x"), (3, "again " * 200, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = decode(encode(docs, unigram, chunk_chars=64), unigram)
    assert found.count() == len(rows)
    marked = F.coalesce("text", F.lit("")).contains("▁")
    assert found.where(~marked & (F.col("decoded") != F.coalesce("text", F.lit("")))).count() == 0
    assert encode(docs.limit(0), unigram).count() == 0
