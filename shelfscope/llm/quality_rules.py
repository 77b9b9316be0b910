"""Quality rules whose thresholds bound the share of good documents that they reject.

Thresholds are used for a language only if labelled documents prove, by an exact binomial bound, that all of
them together reject few good ones.  They are tried in a fixed order from loosest to strictest, so that one
error level holds until a first threshold fails.
"""

from __future__ import annotations

from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.tables import stored

SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 5
#: What each rule measures, and the cutoffs that it may use; a document fails above its cutoff.
RULES = {
    "symbols": ("n_symbols / n_words", [0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.8, 1.0]),
    "repeated_lines": ("n_dup_lines / n_words", [0.001, 0.002, 0.005, 0.01, 0.02, 0.05, 0.1]),
    "repeated_words": ("n_repeat_words / n_words", [0.01, 0.02, 0.05, 0.1, 0.15]),
    "long_words": ("word_chars / n_words", [8.0, 9.0, 10.0, 12.0, 15.0, 20.0]),
    "short_words": ("n_words / word_chars", [0.2, 0.25, 0.3, 0.4, 0.5]),
}
#: One rule after the other, its cutoffs from loosest to strictest: the rule's place and how many cutoffs it then uses.
STEPS = [(rule, used) for rule, (_, cutoffs) in enumerate(RULES.values()) for used in range(1, len(cutoffs) + 1)]


def _bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in five-word windows that occur twice or more."""
    def windows(h: Column) -> Column:
        return F.transform(F.slice(h, F.lit(1), F.greatest(F.size(h) - (WINDOW - 1), F.lit(0))),
                           lambda x, i: F.xxhash64(x, *(F.get(h, i + k) for k in range(1, WINDOW))))

    def width(at: Column) -> Column:
        gaps = F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(gaps, F.lit(0), lambda a, x: a + x)

    def positions(found: Column) -> Column:
        twice = F.filter(found, lambda s, k: F.coalesce(F.get(found, k + 1)["h"] == s["h"], F.lit(False))
                         | ((k > 0) & (F.get(found, F.greatest(k - 1, F.lit(0)))["h"] == s["h"])))
        return F.sort_array(F.transform(twice, lambda s: s["i"]))

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            _bind(_bind(ordered, positions), width))

    return _bind(_bind(F.transform(words, lambda w: F.xxhash64(w)), windows), count)


def text_measures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang`` (empty for null) and the counts that the rules use, from whole texts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, SPACES), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def without(characters: str) -> Column:
        return F.length(text) - F.length(F.translate(text, characters, ""))

    return docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("lang"),
        _bind(words, lambda w: F.struct(F.size(w).alias("n_words"), repeated_words(w).alias("n_repeat_words"))).alias("w"),
        (F.length(text) - without(" \t\n\x0b\f\r")).alias("word_chars"), without("#*$%&|<>").alias("n_symbols"),
        _bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
    ).select("doc_id", "lang", F.col("w.n_words").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines",
             F.col("w.n_repeat_words").alias("n_repeat_words")).withColumn(
        "base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words"))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """The chance of at most ``k`` successes in ``n`` trials of chance ``p``, for ``k`` below ``n * p``."""
    odds = p / (1 - p)
    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    last = F.aggregate(steps, n * F.log(F.lit(1 - p)), lambda a, i: a + F.log((n - i + 1) / i * odds))
    terms = F.aggregate(
        steps, F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total")),
        lambda a, i: _bind(a["term"] * (k - i + 1) / ((n - k + i) * odds),
                           lambda t: F.struct(t.alias("term"), (a["total"] + t).alias("total"))),
        lambda a: a["total"])
    return F.exp(last) * terms


def safe_cutoffs(measures: DataFrame, labels: DataFrame, most_rejected: float = 0.02, error: float = 0.05) -> DataFrame:
    """The strictest proven cutoff by ``lang`` and ``rule``.

    All rules together reject at most ``most_rejected`` of a language's good documents, with confidence
    ``1 - error`` for all languages at once.  A rule without a proven cutoff is missing and rejects nothing.

    A rule stays at its last proven cutoff once a stricter one fails, and the others go on.  What is tried after
    ``f`` failures depends only on which steps failed, so the error level is shared by all choices of ``f`` steps.
    The first rules reject no more than their even share, so that enough is left for the others.
    """
    good = measures.where("not base_failed").join(
        labels.where("quality = 1").select("doc_id").distinct(), "doc_id", "left_semi")
    # From how many used cutoffs on each rule rejects a document; the counts by these numbers hold all that is needed.
    rejects = F.array(*(F.lit(len(cutoffs) + 1) - sum((F.expr(value) > c).cast("int") for c in cutoffs)
                        for value, cutoffs in RULES.values()))
    counts = good.select("lang", rejects.alias("rejects")).groupBy("lang", "rejects").agg(F.count("*").alias("rows"))
    found = counts.groupBy("lang").agg(F.sum("rows").alias("n"), F.collect_list(F.struct("rejects", "rows")).alias("found"))
    strata = found.agg(F.count("*").alias("strata"))
    levels = F.array(*(F.lit(error / 2 ** (f + 1) / comb(len(STEPS), f)) for f in range(len(RULES))))

    def rejected(used: Column) -> Column:
        return F.aggregate("found", F.lit(0).cast("long"), lambda a, s: a + F.when(
            F.exists(F.zip_with(s["rejects"], used, lambda r, u: r <= u), lambda x: x), s["rows"]).otherwise(0))

    def proven(k: Column, failures: Column | int) -> Column:
        return F.when(k < F.col("n") * most_rejected, binomial_tail(
            k, F.col("n"), most_rejected) <= F.get(levels, F.lit(failures)) / F.col("strata")).otherwise(False)

    def passes(used: Column, rule: Column, failures: Column) -> Column:
        return _bind(rejected(used), lambda k: proven(k, failures) & (
            (k == 0) | _bind(F.ceil(k * len(RULES) / (rule + 1)), lambda all_rules: proven(all_rules, len(RULES) - 1))))

    def step(state: Column, tried: Column) -> Column:
        used = F.transform(state["used"], lambda u, i: F.when(i == tried["rule"], tried["used"]).otherwise(u))
        # A rule that failed before is a cutoff behind and isn't tried again.
        return F.when(F.get(state["used"], tried["rule"]) < tried["used"] - 1, state).otherwise(_bind(
            used, lambda u: F.when(passes(u, tried["rule"], state["failures"]), F.struct(u.alias("used"), state["failures"].alias("failures")))
            .otherwise(F.struct(state["used"].alias("used"), (state["failures"] + 1).alias("failures")))))

    steps = F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(used).alias("used")) for rule, used in STEPS))
    start = F.struct(F.array(*(F.lit(0) for _ in RULES)).alias("used"), F.lit(0).alias("failures"))
    chosen = found.crossJoin(F.broadcast(strata)).select("lang", F.aggregate(steps, start, step)["used"].alias("used"))
    rules = F.array(*(F.struct(F.lit(rule).alias("rule"), F.get(
        F.array(*(F.lit(c) for c in reversed(cutoffs))), F.get("used", F.lit(i)) - 1).alias("cutoff"))
        for i, (rule, (_, cutoffs)) in enumerate(RULES.items())))
    return chosen.select("lang", F.inline(rules)).where("cutoff is not null")


def judge_quality(docs: DataFrame, labels: DataFrame, most_rejected: float = 0.02) -> DataFrame:
    """Each document's measures, ``base_failed`` and ``kept``.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; ``labels`` has ``doc_id`` and ``quality`` (1 for good).
    Null and empty texts have no words and fail the base rules.  Repeated rows are judged one by one.
    """
    measures = stored(text_measures(docs), "text-measures")
    chosen = safe_cutoffs(measures, labels, most_rejected).groupBy("lang").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    passed = [F.coalesce(F.expr(f"{value}") <= F.col("cutoffs")[rule], F.lit(True)) for rule, (value, _) in RULES.items()]
    verdict = passed[0]
    for each in passed[1:]:
        verdict = verdict & each
    kept = F.when(F.col("base_failed"), F.lit(False)).otherwise(verdict)
    return measures.join(chosen, "lang", "left").withColumn("kept", kept).drop("cutoffs")
