from shelfscope.llm import quality_rules

SCHEMA = ("doc_id long, lang string, n_words int, word_chars int, n_symbols int, n_dup_lines int, n_repeat_words int, "
          "base_failed boolean")


def cutoffs(spark, good):
    """The cutoffs by language and rule; ``good`` has each language's (documents, symbols, repeated lines) of 1000 words."""
    rows = [(lang, 1000, 5000, symbols, lines, 0, False) for lang, kinds in good.items()
            for n, symbols, lines in kinds for _ in range(n)]
    measures = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], SCHEMA)
    labels = spark.range(len(rows)).selectExpr("id as doc_id", "1 as quality")
    return {(r.lang, r.rule): r.cutoff for r in quality_rules.safe_cutoffs(measures, labels).collect()}


def test_few_hundred_good_documents_are_enough(spark):
    found = cutoffs(spark, {"de": [(300, 0, 0)], "es": [(299, 0, 0), (1, 0, 200)], "fr": [(150, 0, 0)]})
    assert found["de", "symbols"] == found["es", "symbols"] == 0.02
    assert found["de", "repeated_lines"] == 0.001
    assert ("es", "repeated_lines") not in found
    assert not [lang for lang, _ in found if lang == "fr"]


def test_rules_together_reject_few_good_documents(spark):
    # Each of two rules would reject 1.5% of the good documents at its strictest cutoff.
    found = cutoffs(spark, {"en": [(9700, 0, 0), (150, 30, 0), (150, 0, 3)]})
    assert found["en", "symbols"] == 0.05
    assert found["en", "repeated_lines"] == 0.005
    assert found["en", "long_words"] == 8.0
