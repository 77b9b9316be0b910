import pytest

from shelfscope.llm import (
    byte_repeats, decontamination, licenses, quality_rules, sharding, simhash, substring_dedup, toxicity)
from shelfscope.llm.tables import prepare

#: Made up for the tests: nulls, empty and very long texts, repeated rows, and columns named like results.
ROWS = [(1, "Released under the MIT Licence", "en", 1), (1, "Released under the MIT Licence", "en", 1), (2, "", None, 2),
        (None, None, None, None), (None, "a b c", "en", 3), (4, "word " * 50_000, "en", 4), (5, " \n\t", "en", 5)]
SCHEMA = "doc_id long, text string, lang string, {} long"


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (4, 0, 1), (5, None, None)], "doc_id long, quality int, toxic int")


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, "a b c"), (None, None), (2, "")], "item_id long, text string")


OPERATORS = {
    "licenses": ("licenses", lambda d, b, q: licenses.find_licenses(d)),
    "benchmark": ("n_words", lambda d, b, q: decontamination.benchmark_matches(d, b)),
    "toxicity": ("score", lambda d, b, q: toxicity.toxicity_scores(d, q)),
    "simhash": ("fingerprint", lambda d, b, q: simhash.near_duplicates(d)),
    "quality": ("n_words", lambda d, b, q: quality_rules.judge_quality(d, q)),
    "passages": ("hits", lambda d, b, q: substring_dedup.remove_repeated_passages(d)),
    "shards": ("shard", lambda d, b, q: sharding.assign_shards(d, 3)),
    "bytes": ("home", lambda d, b, q: byte_repeats.remove_repeated_bytes(d)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_has_a_result(spark, labels, benchmark, name):
    prepare(spark)
    extra, operator = OPERATORS[name]
    docs = spark.createDataFrame(ROWS, SCHEMA.format(extra))
    assert len(operator(docs, benchmark, labels).collect()) == len(ROWS)
    assert operator(docs.limit(0), benchmark, labels).collect() == []
