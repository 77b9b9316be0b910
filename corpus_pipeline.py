"""From raw documents to training ids: each stage works on what the one before it kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm import decontamination, sentence_pieces, simhash, substring_dedup, toxicity
from shelfscope.llm.tables import prepare, stored


def _packed(docs: DataFrame) -> DataFrame:
    """Documents with all columns but the text in one, so that no name clashes with those of an operator."""
    return docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("carried"))


def _unpacked(found: DataFrame, docs: DataFrame) -> DataFrame:
    return found.select(*(F.col("text") if c == "text" else F.col("carried").getField(c).alias(c) for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not.

    Null and empty texts are scored as texts without words; repeated rows stay or go together.
    """
    prepare(spark)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return _unpacked(toxicity.drop_toxic(_packed(docs), labels, carry=["carried"]), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates.

    Null, empty and blank texts are copies of each other.  Repeated rows of one id are one document.
    """
    prepare(spark)
    return simhash.keep_one_of_each(docs, shingle_words=4, max_bits=4).select(*(F.col(f"`{c}`") for c in docs.columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words that an earlier document has; documents left without words by it go.

    Null and empty texts stay as they are, and so do passages that only rows of the same id share.
    """
    prepare(spark)
    cut = substring_dedup.remove_repeated_passages(_packed(docs), least=50, carry=["carried"])
    left = _unpacked(cut.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))), docs)
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else left


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark passages; null and empty texts repeat nothing."""
    prepare(spark)
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _unpacked(decontamination.decontaminate(_packed(docs), benchmark, carry=["carried"]), docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn the texts into SentencePiece ids and check that these decode to the same text; null texts have no ids."""
    prepare(spark)
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = sentence_pieces.decode(sentence_pieces.encode(docs, model), model)
    return found.select("doc_id", "ids", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("sentence pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; what each keeps is stored before the next begins."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus-stage")
    return docs
