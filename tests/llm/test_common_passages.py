"""Passages that a third of all documents share, read in many parts and summed up in between."""

import random

import pytest

from shelfscope.llm import substring_dedup
from shelfscope.llm.tables import prepare


def _plain(docs, least):
    """Words left of each text after every window that also begins in a document with a smaller id is cut."""
    first = {}
    windows = {i: [tuple(t.split()[k:k + least]) for k in range(len(t.split()) - least + 1)] for i, t in docs}
    for i, found in windows.items():
        for w in found:
            first[w] = min(i, first.get(w, i))
    out = {}
    for i, text in docs:
        words, gone = text.split(), set()
        for k, w in enumerate(windows[i]):
            if first[w] < i:
                gone |= set(range(k, k + least))
        out[i] = (len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return out


@pytest.mark.parametrize("gathered", [3, 1 << 20])
def test_common_passages(spark, monkeypatch, gathered):
    monkeypatch.setattr(substring_dedup, "GATHERED", gathered)
    pick = random.Random(11)
    words = lambda n: [f"w{pick.randrange(100000)}" for _ in range(n)]
    common, rare = words(70), [words(25) for _ in range(5)]
    docs = []
    for i in range(-20, 280):
        parts = [words(pick.randrange(0, 60)), common[pick.randrange(0, 30):] if i % 3 == 0 else [],
                 words(pick.randrange(0, 9)), pick.choice(rare) if i % 7 == 0 else [], common if i % 50 == 1 else []]
        docs.append((i, " ".join(sum(parts, []))))
    pick.shuffle(docs)
    prepare(spark)
    stored = spark.createDataFrame(docs, "doc_id long, text string").repartition(12)
    found = substring_dedup.remove_repeated_passages(stored, least=20).collect()
    assert {r.doc_id: (r.n_removed, " ".join(r.text.split())) for r in found} == _plain(docs, 20) and len(found) == len(docs)
