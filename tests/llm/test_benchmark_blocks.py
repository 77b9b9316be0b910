"""A benchmark too large for one block is searched in several, with the same matches."""

from pyspark.sql import functions as F

from shelfscope.llm.decontamination import benchmark_matches
from shelfscope.llm.tables import prepare


def _rows(found):
    return sorted((repr(r.doc_id), repr(r.text), r.source, r.n_words, r.n_hit, sorted(map(tuple, r.matches)))
                  for r in found.collect())


def test_blocks_give_the_same_matches(spark):
    items = [(f"i{k}", " ".join(f"w{k}x{n}" for n in range(4 + 3 * k))) for k in range(12)]
    # Made up for the test: each text quotes two items; one row is repeated, and two ids are missing or shared.
    docs = [(k, f"before {items[k][1]} between {items[(k + 5) % 12][1]} after", "a") for k in range(12)]
    docs += [docs[3], (None, items[7][1], "b"), (None, items[8][1], "b"), (4, items[9][1], "c"), (20, None, "c"), (21, "", "c")]
    prepare(spark)
    docs = spark.createDataFrame(docs, "doc_id long, text string, source string").repartition(3)
    benchmark = spark.createDataFrame([*items, items[2], (None, None)], "item_id string, text string")
    whole = _rows(benchmark_matches(docs, benchmark, ["source"], window=6))
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0]
    assert _rows(benchmark_matches(docs, benchmark, ["source"], window=6, block_bytes=size // 3)) == whole
    assert len(whole) == 18 and sum(r[4] > 0 for r in whole) == 16
