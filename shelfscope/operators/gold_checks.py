"""Integrity checks on the gold dimension and fact."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.labels import (PRICE_CATEGORY_LABELS, PRICE_STATUS_LABELS,
                                         PRICE_TREND_LABELS, RATING_LABELS)

FACT_KEY = ("product_id", "category", "scrape_date")


def orphan_fact_rows(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact rows whose product is null or absent from the dimension (anti join)."""
    keys = dim.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return fact.join(keys, "product_id", "left_anti")


def check_references(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Orphan fact rows counted per (product_id, category, scrape_date)."""
    return (orphan_fact_rows(fact, dim).groupBy(*FACT_KEY)
            .agg(F.count(F.lit(1)).alias("orphan_rows")))


def _repeated_rows(df: DataFrame, cols) -> DataFrame:
    """Rows checked, and rows whose key occurs more than once.

    Rows whose key columns are all null are never counted as repeated.
    """
    has_key = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in cols])
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(F.sum("_n").alias("checked_count"),
                      F.sum(F.when(has_key & (F.col("_n") > 1), F.col("_n"))).alias("unexpected_count"))


def _unknown_products(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Rows checked, and rows whose product is null or absent from the dimension."""
    keys = dim.select("product_id", F.lit(True).alias("_known")).where(F.col("product_id").isNotNull()).distinct()
    return fact.select("product_id").join(keys, "product_id", "left").agg(
        F.count(F.lit(1)).alias("checked_count"), F.count_if(F.col("_known").isNull()).alias("unexpected_count"))


def _result(rule: str, table: str, counts: DataFrame) -> DataFrame:
    checked, unexpected = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("checked_count", "unexpected_count"))
    return counts.select(F.lit(rule).alias("rule"), F.lit(table).alias("table_name"), checked.alias("checked_count"),
                         unexpected.alias("unexpected_count"), (unexpected == 0).alias("success"))


def _row_rules(df: DataFrame, table: str, broken: dict) -> DataFrame:
    """All rules that judge single rows of a table, counted in one pass."""
    counts = df.agg(F.count(F.lit(1)).alias("checked_count"), *[F.count_if(c).alias(n) for n, c in broken.items()])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("rule"), F.lit(table).alias("table_name"), "checked_count",
                 F.col(n).alias("unexpected_count"), (F.col(n) == 0).alias("success")) for n in broken])))


def _outside(col: str, labels) -> F.Column:
    return F.col(col).isNull() | ~F.col(col).isin(list(labels))


def validate_gold(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per gold rule with the rows checked, rows failing and the verdict.

    Each table is read three times, so pass stored tables rather than their definitions.
    """
    return reduce(DataFrame.unionByName, [
        _result("dim_key_unique", "dim", _repeated_rows(dim, ["product_id"])),
        _result("fact_key_unique", "fact", _repeated_rows(fact, list(FACT_KEY))),
        _result("fact_references_dim", "fact", _unknown_products(fact, dim)),
        _row_rules(dim, "dim", {
            "rating_category_in_set": _outside("rating_category", RATING_LABELS),
            "price_category_in_set": _outside("price_category", PRICE_CATEGORY_LABELS),
            "min_le_max": F.col("min_price") > F.col("max_price")}),
        _row_rules(fact, "fact", {
            "price_trend_in_set": _outside("price_trend", PRICE_TREND_LABELS),
            "price_status_in_set": _outside("price_status", PRICE_STATUS_LABELS)}),
    ])
