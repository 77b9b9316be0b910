import os

import corpus_pipeline

EXTRA = ["score", "features", "n_words", "hits", "matches", "n_hit", "fingerprint", "row", "a.b"]


def test_stages_keep_columns_and_drop_what_they_should(spark, data_root):
    tables = os.path.join(data_root, "odd")
    item = max((r.text or "" for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect()), key=len)
    # Made up for the test: a shared passage, an exact copy, a repeated row, a benchmark copy, and texts that are null or empty.
    passage = " ".join(f"shared{k}" for k in range(60))
    first, second = (passage + " " + " ".join(f"{name}{k}" for k in range(90)) for name in ("one", "two"))
    texts = {-1: first, -2: second, -3: second, -4: item, -5: None, -6: "", -7: "A short clean text."}
    rows = [(text, doc_id, *range(len(EXTRA))) for doc_id, text in [*texts.items(), (-7, texts[-7])]]
    docs = spark.createDataFrame(rows, "text string, doc_id long, " + ", ".join(f"`{c}` int" for c in EXTRA))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        found = docs.collect()
        kept[name] = sorted(r.doc_id for r in found)
        assert docs.columns == ["text", "doc_id", *EXTRA] and {tuple(r)[2:] for r in found} == {tuple(range(len(EXTRA)))}
        docs = spark.createDataFrame(found, docs.schema)
    assert kept == {"toxicity": [-7, -7, -6, -5, -4, -3, -2, -1], "near duplicates": [-7, -7, -6, -4, -3, -1],
                    "repeated passages": [-7, -7, -6, -4, -3, -1], "benchmark decontamination": [-7, -7, -6, -3, -1]}
    assert {r.doc_id: r.text for r in found} == {-7: texts[-7], -6: "", -3: second, -1: first.split(" ", 60)[-1]}
    encoded = corpus_pipeline.encode(spark, docs, tables).collect()
    assert len(encoded) == len(found) and all(r.restored for r in encoded)
