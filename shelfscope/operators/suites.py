"""The rule suites of each layer and the views they judge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.rules import Rule, evaluate_rules

# Column list of the raw contract, in order.
RAW_CONTRACT_COLUMNS = ("url", "scrape_date", "product_id", "name", "price", "description",
                        "rating", "num_reviews", "in_stock", "brand", "categories", "image_urls")
# Column list the silver suite expects, in order.
SILVER_SUITE_COLUMNS = ("url", "scrape_date", "product_id", "name", "price", "description",
                        "rating", "num_reviews", "in_stock", "brand", "category", "image_urls",
                        "processed_at", "data_source", "scrape_timestamp")
URL_SCHEME = "^https?://"

RAW_SUITE = [
    Rule("order", columns=RAW_CONTRACT_COLUMNS),
    Rule("row_count", min_value=1, max_value=10_000),
    *[Rule("not_null", c) for c in ("url", "scrape_date", "product_id", "name", "price",
                                     "in_stock", "brand", "categories")],
    *[Rule("type", c, type_name=t) for c, t in (
        ("url", "str"), ("scrape_date", "str"), ("product_id", "str"), ("name", "str"),
        ("price", "float"), ("rating", "float"), ("num_reviews", "int"), ("in_stock", "bool"),
        ("brand", "str"), ("categories", "list"), ("image_urls", "list"))],
    Rule("between", "price", min_value=0, max_value=10_000),
    Rule("between", "rating", min_value=0, max_value=5, mostly="0.95"),
    Rule("regex", "url", pattern=URL_SCHEME, mostly="0.99"),
    Rule("time_format", "scrape_date", mostly="0.95"),
    Rule("unique", "product_id"),
]

SILVER_SUITE = [
    Rule("order", columns=SILVER_SUITE_COLUMNS),
    Rule("row_count", min_value=1, max_value=100_000),
    *[Rule("not_null", c) for c in ("url", "product_id", "name", "price", "brand", "category",
                                     "processed_at")],
    *[Rule("type", c, type_name=t) for c, t in (
        ("name", "str"), ("price", "float"), ("rating", "float"), ("in_stock", "bool"),
        ("brand", "str"), ("category", "str"))],
    Rule("between", "price", min_value=0, max_value=10_000),
    Rule("between", "rating", min_value=0, max_value=5, mostly="0.99"),
    Rule("regex", "url", pattern=URL_SCHEME, mostly="0.99"),
    Rule("compound_unique", columns=("product_id", "category")),
    Rule("not_regex", "name", pattern="(?U)\\s{2,}", mostly="0.99"),
    Rule("in_set", "data_source", value_set=("web_scraper",)),
    Rule("distinct_in_set", "brand"),
    Rule("distinct_in_set", "category"),
]

RAW_COMPLETENESS_SUITE = [
    Rule("row_count", min_value=1, max_value=1_000_000),
    Rule("column_count", min_value=10, max_value=15),
    *[Rule("not_null", c) for c in ("product_id", "name", "price", "brand", "in_stock")],
    Rule("not_null", "categories", mostly="0.95"),
]

RAW_CONSISTENCY_SUITE = [
    Rule("between", "price", min_value=0, max_value=10_000),
    Rule("between", "rating", min_value=0, max_value=5, mostly="0.99"),
    Rule("type", "product_id", type_name="str"),
    Rule("type", "price", type_name="float"),
    Rule("type", "in_stock", type_name="bool"),
    Rule("regex", "url", pattern="^https?://.*$"),
    Rule("regex", "scrape_date", pattern="^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}.*$"),
]

RAW_UNIQUENESS_SUITE = [
    Rule("unique", "product_id"),
    Rule("compound_unique", columns=("name", "brand")),
    Rule("unique", "url"),
]

SUITES = {
    "raw": RAW_SUITE,
    "silver": SILVER_SUITE,
    "raw_completeness": RAW_COMPLETENESS_SUITE,
    "raw_consistency": RAW_CONSISTENCY_SUITE,
    "raw_uniqueness": RAW_UNIQUENESS_SUITE,
}

RESULT_COLUMNS = ["rule_type", "column", "element_count", "evaluated_count",
                  "unexpected_count", "success"]


def raw_contract_view(raw: DataFrame, batch_cols=("dt",)) -> DataFrame:
    """Raw rows as the contract sees them: its columns in their incoming order, name from title.

    Missing columns stay missing, so their rules and the order rule fail and the others still run.
    """
    if "title" in raw.columns:
        raw = (raw.withColumn("name", F.coalesce("name", "title")) if "name" in raw.columns
               else raw.withColumnRenamed("title", "name"))
    return raw.select(*batch_cols, *[c for c in raw.columns if c in RAW_CONTRACT_COLUMNS])


def silver_suite_view(silver: DataFrame, batch_cols=("dt",)) -> DataFrame:
    """Silver rows in the fifteen-column layout the silver suite checks."""
    return silver.select(*batch_cols, *[c for c in SILVER_SUITE_COLUMNS if c in silver.columns])


def run_suite(view: DataFrame, rules, batch_cols=("dt",)) -> DataFrame:
    """One row per batch and rule, in suite order."""
    return evaluate_rules(view, rules, batch_cols)


def validate_raw(raw: DataFrame) -> DataFrame:
    """The main raw suite on every daily batch."""
    result = run_suite(raw_contract_view(raw), RAW_SUITE)
    return result.select("dt", *RESULT_COLUMNS)


def validate_silver(silver: DataFrame) -> DataFrame:
    """The silver suite on every stored batch."""
    result = run_suite(silver_suite_view(silver), SILVER_SUITE)
    return result.select("dt", *RESULT_COLUMNS)


def summarize_runs(results: DataFrame, batch_cols=("dt",)) -> DataFrame:
    """Per batch: overall verdict, failure rate and the sorted failed rules.

    The failure rate is the largest unexpected count among failed rules over the
    batch's rows (not a sum); it is 0 when only table rules failed or all passed.
    """
    failed = ~F.col("success")
    label = F.concat(F.col("rule_type"), F.lit(":"), F.coalesce(F.col("column"), F.lit("")))
    return results.groupBy(*batch_cols).agg(
        F.bool_and("success").alias("success"),
        F.coalesce(F.try_divide(F.max(F.when(failed, F.col("unexpected_count"))).cast("double"),
                                F.max("element_count").cast("double")), F.lit(0.0))
        .alias("failure_rate"),
        F.sort_array(F.collect_list(F.when(failed, label)))
        .alias("failed_rules"),
    )


def validate_raw_completeness(raw: DataFrame) -> DataFrame:
    """The completeness suite (row and column counts, required fields) on every raw batch as stored."""
    view = raw.select("dt", *[c for c in raw.columns if c != "dt"])
    return run_suite(view, RAW_COMPLETENESS_SUITE).select("dt", *RESULT_COLUMNS)


def validate_raw_consistency(raw: DataFrame) -> DataFrame:
    """The consistency suite (ranges, types, URL and time shapes) on every raw batch."""
    return run_suite(raw, RAW_CONSISTENCY_SUITE).select("dt", *RESULT_COLUMNS)


def validate_raw_uniqueness(raw: DataFrame) -> DataFrame:
    """The uniqueness suite (product id, name and brand, URL) on every raw batch."""
    return run_suite(raw, RAW_UNIQUENESS_SUITE).select("dt", *RESULT_COLUMNS)
