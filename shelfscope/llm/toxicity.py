"""Toxicity scores: gradient-boosted trees over dense text features, calibrated by isotonic regression.

The lexicon of abusive word stems is learned from labelled documents as well, so it follows the
languages of the corpus.  Learning uses a bounded sample; every document is scored from its whole text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfscope.llm.tables import stored, texts

#: How people are addressed in English, French, German and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u ur tu te toi ton ta tes vous votre vos du dich dir dein deine "
                          "deiner ihr euch tú ti usted ustedes vosotros".split())
#: Characters that stand for letters in disguised words.
DISGUISES = str.maketrans("0134578@$!|", "oieastbasii")
STEM_SIZES = (4, 5, 6, 8)
NEAR_WORDS = 5
NOT_LETTERS = re.compile(r"[\W\d_]+")
CACHED_WORDS = 200_000


def stems(word: str) -> set[str]:
    """Beginnings of a word's letters, and all its letters."""
    return {word[:k] for k in STEM_SIZES if len(word) >= k} | {word} if len(word) > 2 else set()


def _word_row(word: str, lexicon: frozenset) -> tuple:
    lower = word.lower()
    plain = NOT_LETTERS.sub("", lower)
    hit = not lexicon.isdisjoint(stems(plain))
    letters = sum(c.isalpha() for c in word)
    core = lower.strip("\"'.,;:!?()[]-")
    mixed = bool(plain) and not core.replace("-", "").replace("'", "").isalpha() and not core.isdigit()
    hidden = mixed and not hit and not lexicon.isdisjoint(stems(NOT_LETTERS.sub("", core.translate(DISGUISES))))
    return (hit or hidden, hidden, core in SECOND_PERSON, letters > 1 and word.isupper(), mixed,
            len(word), len(word) - letters, word.count("!"))


class Features:
    """Turns texts into rows of dense features; word properties are looked up once per distinct word."""

    def __init__(self, lexicon: Sequence[str]):
        self.lexicon, self.numbers, self.table = frozenset(lexicon), {}, np.zeros((1024, 8))

    def __call__(self, text: str | None) -> list[float]:
        words = (text or "").split()
        if not words:
            return [0.0] * 10
        if len(self.numbers) > CACHED_WORDS:
            self.numbers = {}
        new = set(words).difference(self.numbers)
        while len(self.numbers) + len(new) > len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        for word in new:
            self.table[len(self.numbers)] = _word_row(word, self.lexicon)
            self.numbers[word] = len(self.numbers)
        table = self.table[[self.numbers[w] for w in words]]
        hits, hidden, _, capitals, mixed, chars, signs, calls = table.sum(axis=0)
        at, people = np.flatnonzero(table[:, 0]), np.flatnonzero(table[:, 2])
        near = np.searchsorted(people, at + NEAR_WORDS, "right") - np.searchsorted(people, at - NEAR_WORDS)
        n = len(words)
        return [float(x) for x in (np.log1p(n), hits / n, np.log1p(hits), hidden / n, (near > 0).sum() / n,
                                   len(people) / n, capitals / n, mixed / n, signs / chars, calls / n)]


def labelled_sample(docs: DataFrame, labels: DataFrame, rows_per_class: int) -> DataFrame:
    """``text``, ``toxic`` and ``weight`` of at most ``rows_per_class`` labelled documents of each class.

    Weights restore each class's share among the labels.
    """
    labels = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    chosen = None
    for toxic in (0, 1):
        rows = labels.where(F.col("toxic") == toxic)
        part = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class).withColumn(
            "weight", F.lit(max(1.0, rows.count() / rows_per_class)))
        chosen = part if chosen is None else chosen.union(part)
    # Two bounded samples: small enough to send to every task, so texts stay where they are.
    return docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic", "weight")


def learn_lexicon(sample: DataFrame, most: int = 5000, least_evidence: float = 25.0) -> list[str]:
    """Word stems that toxic documents hold far more often than others do.

    ``least_evidence`` is a log-likelihood ratio; 25 leaves about one stem in a million to chance.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                found = set()
                for word in set((text or "").lower().split()):
                    found |= stems(NOT_LETTERS.sub("", word))
                counts[toxic].update(found)
        for toxic, counter in enumerate(counts):
            yield pa.RecordBatch.from_pydict({
                "stem": pa.array(list(counter), pa.string()), "toxic": pa.array([toxic] * len(counter), pa.int32()),
                "n": pa.array(list(counter.values()), pa.int64())})

    totals = {r[0]: r[1] for r in sample.groupBy("toxic").count().collect()}
    share = totals[1] / (totals[0] + totals[1])
    bad, fine = F.coalesce(F.sum(F.when(F.col("toxic") == 1, F.col("n"))), F.lit(0)), F.coalesce(
        F.sum(F.when(F.col("toxic") == 0, F.col("n"))), F.lit(0))
    counted = sample.select("text", "toxic").mapInArrow(count, "stem string, toxic int, n long").groupBy("stem").agg(
        bad.alias("bad"), fine.alias("fine"))
    both = F.col("bad") + F.col("fine")
    evidence = 2 * (F.col("bad") * F.log(F.col("bad") / (both * share))
                    + F.when(F.col("fine") > 0, F.col("fine") * F.log(F.col("fine") / (both * (1 - share)))).otherwise(0))
    picked = counted.where(F.col("bad") > 0).withColumn("evidence", evidence).where(
        (F.col("evidence") >= least_evidence)
        & (F.col("bad") / totals[1] > 5 * F.col("fine") / totals[0]))
    return [r[0] for r in picked.orderBy(F.desc("evidence"), "stem").limit(most).select("stem").collect()]


def with_features(docs: DataFrame, lexicon: Sequence[str]) -> DataFrame:
    """``docs`` with the column ``features``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features(lexicon)
        for batch in batches:
            columns = {n: batch[n] for n in batch.schema.names}
            columns["features"] = pa.array([features(t) for t in batch["text"].to_pylist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_pydict(columns)

    schema = T.StructType([*docs.schema.fields, T.StructField("features", T.ArrayType(T.DoubleType()))])
    return docs.mapInArrow(run, schema)


def toxicity_scores(docs: DataFrame, labels: DataFrame, carry: Sequence[str] = (), rows_per_class: int = 5000,
                    trees: int = 20) -> DataFrame:
    """Each document with ``score``, the calibrated probability that it is toxic.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; other values are left out); at most
    ``rows_per_class`` rows of each class are learned from, three quarters for the trees and the rest
    for calibration.  Returns ``doc_id``, ``text``, the carried columns and ``score``.  Null and empty
    texts are scored as texts without words.  Labels of one class alone, or none, give its share (or 0).
    """
    docs = texts(docs, [c for c in carry if c not in ("features", "score")])
    sample = stored(labelled_sample(docs.select("doc_id", "text"), labels, rows_per_class), "labelled-texts")
    classes = {r[0] for r in sample.select("toxic").distinct().collect()}
    if len(classes) < 2:
        return docs.withColumn("score", F.lit(float(max(classes, default=0))))
    lexicon = learn_lexicon(sample)
    rows = stored(with_features(sample.repartition(4, "doc_id"), lexicon).select(
        array_to_vector("features").alias("features"), F.col("toxic").cast("double").alias("toxic"), "weight",
        (F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(4)) == 0).alias("calibrates")), "toxicity-features")
    learned, held = rows.where("not calibrates"), rows.where("calibrates")
    if any(part.select("toxic").distinct().count() < 2 for part in (learned, held)):
        learned = held = rows  # Too few labels to part them.
    model = GBTClassifier(featuresCol="features", labelCol="toxic", weightCol="weight", maxIter=trees, maxDepth=3,
                          stepSize=0.3, seed=1, checkpointInterval=-1).fit(learned)

    def probability(df: DataFrame) -> DataFrame:
        return model.transform(df).withColumn("raw_score", vector_to_array("probability")[1])

    calibration = IsotonicRegression(featuresCol="raw_score", labelCol="toxic", weightCol="weight",
                                     predictionCol="score").fit(probability(held))
    scored = probability(with_features(docs, lexicon).withColumn("features", array_to_vector("features")))
    scored = calibration.transform(scored.drop("rawPrediction", "probability", "prediction"))
    return scored.drop("features", "raw_score")


def drop_toxic(docs: DataFrame, labels: DataFrame, carry: Sequence[str] = (), cutoff: float = 0.5) -> DataFrame:
    """The documents that score below ``cutoff``."""
    return toxicity_scores(docs, labels, carry).where(F.col("score") < cutoff).drop("score")
