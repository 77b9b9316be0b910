"""The corpus operators applied to stored tables: functions of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm import decontamination, simhash, substring_dedup, web_archives
from shelfscope.llm.byte_repeats import remove_repeated_bytes
from shelfscope.llm.licenses import find_licenses
from shelfscope.llm.phrases import find_collocations
from shelfscope.llm.quality_rules import judge_quality
from shelfscope.llm.sentence_pieces import decode, encode
from shelfscope.llm.sharding import assign_shards
from shelfscope.llm.tables import prepare
from shelfscope.llm.token_files import read_tokens, write_tokens
from shelfscope.llm.toxicity import toxicity_scores
from shelfscope.session import fresh_dir


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark passages, and which items these come from."""
    found = decontamination.benchmark_matches(
        _read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.col("matches.item_id")))
    return found.select(
        "doc_id", F.col("n_words").cast("long"), F.col("n_hit").cast("long"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"), "matches")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the near-duplicate component that it belongs to."""
    found = simhash.near_duplicates(_read(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier document has."""
    found = substring_dedup.remove_repeated_passages(_read(spark, tables_dir, "documents"), least=50)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity score, learned from four fifths of the labelled documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = _read(spark, tables_dir, "labels").where(~held_out)
    found = toxicity_scores(_read(spark, tables_dir, "documents"), labels)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def sentence_pieces(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """The SentencePiece ids of each document, and whether they decode to its text again.

    ``model_path`` defaults to the 32,000-piece model in the folder that ``TOKENIZER_DIR`` names.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = decode(encode(_read(spark, tables_dir, "documents"), path), path)
    return found.select("doc_id", F.size("ids").alias("n_pieces"), "ids",
                        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and the slot in it of each document, for 40 shards of nearly equal size."""
    found = assign_shards(_read(spark, tables_dir, "documents"), n_shards=40)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality measures and whether the rules keep it."""
    found = judge_quality(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "labels"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return found.select("doc_id", *(F.col(c).cast("long") for c in counts), "base_failed", "kept")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that each document names or consists of."""
    return find_licenses(_read(spark, tables_dir, "documents"))


def token_files(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the documents' token ids to the shared folder and report what the files hold.

    ``tokenizer_path`` defaults to the 49,408-token vocabulary in the folder that ``TOKENIZER_DIR`` names.
    """
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = fresh_dir(spark, "token-files")
    write_tokens(_read(spark, tables_dir, "documents"), tokenizer_path, path)
    return read_tokens(spark, path)


def repeated_bytes_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without 200-byte strings that occur anywhere else."""
    found = remove_repeated_bytes(_read(spark, tables_dir, "documents"), least=200)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the pages to WARC archives in the shared folder, equal ones once, and report the records in them."""
    folder = fresh_dir(spark, "web-archives")
    archives = web_archives.write_archives(_read(spark, tables_dir, "pages"), folder)
    return web_archives.read_archives(archives, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 best phrases of two to five words of each language."""
    return find_collocations(_read(spark, tables_dir, "documents"))
