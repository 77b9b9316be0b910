import os
import re
from collections import Counter

import pytest

from shelfscope.llm.phrases import find_collocations
from shelfscope.llm.tables import prepare


def plain_collocations(rows, least, longest=5, top=2000):
    counts, words = {}, Counter()
    for lang, text in rows:
        lang, text = lang or "und", (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(w)
            for k in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(tuple(w[i:i + k]) for i in range(len(w) - k + 1))
    expected = []
    for lang, f in counts.items():
        frequent = [p for p, a in f.items() if len(p) > 1 and a >= least]
        inner = {q[i:i + k] for q in frequent for k in range(2, len(q)) for i in range(len(q) - k + 1) if f[q] >= f[q[i:i + k]]}
        found = []
        for p in {*frequent} - inner:
            score, cut = min((1000 * f[p] * words[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -f[p], " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        expected += [(lang, rank, p.decode(), -a, left, right, words[lang], -score)
                     for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return expected


@pytest.mark.parametrize("n_shards, top", [(1, 2000), (3, 7)])
def test_phrases_of_stored_documents(spark, data_root, n_shards, top):
    prepare(spark)
    docs = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet"))
    expected = plain_collocations([(r.lang, r.text) for r in docs.collect()], least=8, top=top)
    assert sorted(map(tuple, find_collocations(docs, least=8, top=top, n_shards=n_shards).collect())) == sorted(expected)


def test_odd_rows(spark):
    prepare(spark)
    # Made up for the test: nulls, empty texts, tabs, letters beyond ASCII, repeated rows and a clashing column.
    rows = [(1, "New\tYork, new  York\nÉa new york", None, 1), (1, "New\tYork, new  York\nÉa new york", None, 1), (None, "new york", "und", 2),
            (2, None, "en", 3), (3, "", None, 4), (4, "york new. York", "en", 5), (5, "a " * 30_000, "en", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, phrase long")
    expected = plain_collocations([(r[2], r[1]) for r in rows], least=2)
    assert sorted(map(tuple, find_collocations(docs, least=2).collect())) == sorted(expected)
    assert find_collocations(docs.limit(0), least=2).collect() == []
