"""Each operator against a plain-Python version, over stored documents with nulls and repeated rows."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shelfscope.llm import queries, token_files

SPACED = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def docs(spark, tables):
    return [(r[0], r[1] or "") for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]


def sha(text):
    return hashlib.sha256(text).hexdigest()


def marked(size, starts, width):
    flags = [False] * size
    for s in starts:
        flags[s:s + width] = [True] * width
    return flags


def test_benchmark_words(spark, tables, docs):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words = lambda t: word.findall((t or "").translate({c: c + 32 for c in range(65, 91)}))
    windows = {}
    for item in spark.read.parquet(f"{tables}/benchmark.parquet").collect():
        w = words(item.text)
        for i in range(max(0, len(w) - min(13, len(w)) + 1) if w else 0):
            windows.setdefault(tuple(w[i:i + 13]), set()).add(str(item.item_id))
    expected = Counter()
    for doc_id, text in docs:
        w, items, hit = words(text), set(), set()
        for width in {len(k) for k in windows}:
            for i in range(len(w) - width + 1):
                if found := windows.get(tuple(w[i:i + width])):
                    items |= found
                    hit |= set(range(i, i + width))
        expected[doc_id, len(w), len(hit), len(items), sha(",".join(sorted(items)).encode())] += 1
    assert Counter(tuple(r)[:5] for r in queries.benchmark_contamination(spark, tables).collect()) == expected


def test_near_duplicate_components(spark, tables):
    rows = queries.near_duplicate_documents(spark, tables).collect()
    prints = np.array([int(r.fingerprint, 16) for r in rows], np.uint64)
    label = np.arange(len(rows))
    near = [np.flatnonzero(np.bitwise_count(prints ^ p) <= 4) for p in prints]
    while True:
        new = np.array([label[n].min() for n in near])
        if (new == label).all():
            break
        label = new
    ids = [r.doc_id for r in rows]
    least = {k: min((ids[i] for i in np.flatnonzero(label == k) if ids[i] is not None), default=None) for k in set(label)}
    assert [r.component_id for r in rows] == [least[k] for k in label]


def test_repeated_passages(spark, tables, docs):
    first = {}
    split = [(doc_id, SPACED.findall(text)) for doc_id, text in docs]
    for doc_id, w in split:
        for i in range(len(w) - 49 if doc_id is not None else 0):
            key = tuple(w[i:i + 50])
            first[key] = min(first.get(key, doc_id), doc_id)
    expected = Counter()
    for doc_id, w in split:
        gone = marked(len(w), [i for i in range(len(w) - 49) if doc_id is not None and first[tuple(w[i:i + 50])] < doc_id], 50)
        kept = " ".join(x for x, g in zip(w, gone) if not g)
        expected[doc_id, len(w), sum(gone), sha(kept.encode())] += 1
    assert Counter(map(tuple, queries.repeated_passages_removed(spark, tables).collect())) == expected


def test_repeated_bytes(spark, tables, docs):
    data = [(doc_id, text.encode()) for doc_id, text in docs]
    counts = Counter(b[i:i + 200] for _, b in data for i in range(len(b) - 199))
    expected = Counter()
    for doc_id, b in data:
        gone = marked(len(b), [i for i in range(len(b) - 199) if counts[b[i:i + 200]] > 1], 200)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        expected[doc_id, len(b), sum(gone), spans, sha(bytes(x for x, g in zip(b, gone) if not g))] += 1
    assert Counter(map(tuple, queries.repeated_bytes_removed(spark, tables).collect())) == expected


def test_quality_measures(spark, tables, docs):
    expected = Counter()
    for doc_id, text in docs:
        w = SPACED.findall(text)
        counts = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        repeated = sum(marked(len(w), [i for i in range(len(w) - 4) if counts[tuple(w[i:i + 5])] > 1], 5))
        lines = [x for x in text.split("\n") if SPACED.search(x)]
        expected[doc_id, len(w), sum(map(len, w)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), repeated,
                 len(w) < 10 or 100 * repeated > 20 * len(w)] += 1
    assert Counter(tuple(r)[:7] for r in queries.document_quality(spark, tables).collect()) == expected


def test_shards(spark, tables, docs):
    rows = queries.document_shards(spark, tables).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter(
        (d, len(t.encode()) + 16, zlib.crc32(t.encode())) for d, t in docs)
    shards = {s: [r for r in rows if r.shard == s] for s in range(40)}
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    sizes = [sum(r.size for r in s) for s in shards.values()]
    assert max(sizes) < 1.01 * min(sizes)
    assert len({(r.text_crc32, r.size, r.shard) for r in rows}) == len({(r.text_crc32, r.size) for r in rows})


def test_token_files(spark, tables, docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected, at = Counter(), 0
    for doc_id, text in sorted(docs, key=lambda d: (d[0] is not None, d[0] or 0, d[1])):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected[doc_id, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())] += 1
        at += len(ids)
    assert Counter(map(tuple, queries.token_files(spark, tables).collect())) == expected


def test_held_out_toxicity(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    held = queries.toxicity(spark, tables).where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.toxic for r in held) > 0.97 * len(held)


def test_pieces_have_the_tokens_of_whole_texts():
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    # Texts made up to hold what parts or joins tokens in unusual ways.
    made_up = ["", None, "don't 'this IT'S ,'t a=b ''s'''s", "J̌X Ǆǅǆ İİ ΣΑΣ éÉ Éa", "a\x0bb\x0cc\r\nd 12½३ x²", "﻿a b 日本語abc",
               "<|startoftext|>b <|endoftext|>a A<|STARTOFTEXT|>", "a≠ ≠a a̸b", "straßE GROẞ ĿL ŉ", "\x00\x1c\x1da\x1eb", "K Å ﬁ 👍🏽a"]
    tokens = token_files._Tokens(path)
    for _ in range(2):  # The second time all pieces are known.
        for text in made_up:
            whole = tokens.tokenizer.encode(text or "", add_special_tokens=False).ids
            assert tokens(pa.array([text], pa.string())).tolist() == [*whole, tokens.mark]
