import os
import zlib
from collections import Counter

import numpy as np

from tokenizers import Tokenizer

from shelfscope.llm import token_files
from shelfscope.llm.tables import prepare


def test_no_pair_is_left_that_pays_for_a_rule():
    rng = np.random.default_rng(5)
    # Mostly pairs that occur once, a few that occur some ten times, and a run of one id.
    ids = np.concatenate([rng.integers(0, 40_000, 200_000), np.tile([7, 8, 9], 10), np.full(50, 3), [50_000]]).astype(np.int32)
    symbols, rules, lengths = token_files.compress(ids, 50_001)
    assert (token_files.expand(symbols, rules, lengths, 50_001) == ids).all()
    left = Counter(pair for pair in zip(symbols.tolist(), symbols[1:].tolist(), strict=False) if pair[0] != pair[1])
    assert max(left.values()) < 4
    assert len(rules) > 0


def test_odd_documents_and_random_access(spark, scratch):
    prepare(spark)
    # Made up for the test: nulls, an empty and a long text, repeated rows and columns named like results.
    rows = [(3, "The cat sat; the cat's hat. " * 9000, 1, 1), (1, None, 2, 2), (2, "", 3, 3), (5, "one two", 4, 4), (5, "one two", 4, 4), (None, "x <|startoftext|>", 5, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start long, block int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    expected, start = [], 0
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    token_files.write_tokens(docs, path, f"{scratch}/tokens")
    assert sorted(map(tuple, token_files.read_tokens(spark, f"{scratch}/tokens").collect()), key=lambda r: r[1]) == expected
    alone = [(doc_id, zlib.crc32(token_files.read_document(block.asDict(), place).astype("<u4").tobytes()))
             for block in spark.read.parquet(f"{scratch}/tokens").collect() for place, doc_id in enumerate(block.doc_ids)]
    assert Counter(alone) == Counter((doc_id, crc) for doc_id, _, _, crc in expected)
    token_files.write_tokens(docs.limit(0), path, f"{scratch}/none")
    assert token_files.read_tokens(spark, f"{scratch}/none").collect() == []
