"""Extraction jobs over stored product and search pages.

The page HTML goes through one Arrow UDF that returns small capture
structs; the ``html`` column is dropped right after, so no shuffle ever carries
page bodies.  Every rule that turns captures into values is a Column expression.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (ArrayType, BooleanType, StringType, StructField, StructType)

from shelfscope.extraction.html_capture import capture_product, capture_search_hits
from shelfscope.functions.text import strip_unicode
from shelfscope.functions.times import utc_date, utc_stamp
from shelfscope.session import ship_package

PRODUCT_CAPTURE = StructType([
    StructField("id_value", StringType()),
    StructField("price_text", StringType()),
    StructField("brand_text", StringType()),
    StructField("rating_found", BooleanType()),
    StructField("rating_text", StringType()),
    StructField("reviews_found", BooleanType()),
    StructField("reviews_text", StringType()),
    StructField("stock_found", BooleanType()),
    StructField("stock_text", StringType()),
    StructField("sold_out", BooleanType()),
    StructField("breadcrumbs", ArrayType(StringType())),
    StructField("category_tags", ArrayType(StringType())),
    StructField("images", ArrayType(StringType())),
    StructField("error", StringType()),
])
HIT = StructType([StructField("title", StringType()), StructField("url", StringType()),
                  StructField("description", StringType())])
SEARCH_CAPTURE = StructType([StructField("hits", ArrayType(HIT)), StructField("error", StringType())])

PRODUCT_ID_IN_URL = "(?i)product[/_-]id[/_-]?=?([A-Za-z0-9]+)"
PRICE_NUMBER = "[0-9,]+\\.[0-9]+|[0-9]+"
RATING_RUN = "[0-9.]+"
SCRAPE_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
TOP_HITS = 5
UNCATEGORIZED = "Uncategorized"


def _capture_products_batch(html: pd.Series) -> pd.DataFrame:
    rows = []
    for page in html:
        try:
            row = capture_product(page)
            row["error"] = None
        except Exception as exc:  # a page that cannot be read is reported, not fatal
            row = dict.fromkeys(PRODUCT_CAPTURE.names) | {"error": f"{type(exc).__name__}: {exc}"}
        rows.append(row)
    return pd.DataFrame(rows, columns=[f.name for f in PRODUCT_CAPTURE.fields])


def _capture_search_batch(html: pd.Series) -> pd.DataFrame:
    rows = []
    for page in html:
        try:
            rows.append({"hits": capture_search_hits(page), "error": None})
        except Exception as exc:  # a page that cannot be read is reported, not fatal
            rows.append({"hits": None, "error": f"{type(exc).__name__}: {exc}"})
    return pd.DataFrame(rows, columns=["hits", "error"])


# Pages whose text exists as Python objects at a time.
PAGES_AT_ONCE = 100


def _capture_packed(html: pa.Array, capture: Callable[[pd.Series], pd.DataFrame], kind: pa.DataType) -> pa.Array:
    """Capture a batch from Spark, which holds thousands of page bodies, a few pages at a time.

    The other bodies and the finished captures stay packed, so memory hardly grows with the batch.
    """
    parts = [pa.RecordBatch.from_pandas(capture(html.slice(start, PAGES_AT_ONCE).to_pandas()), pa.schema(list(kind)), preserve_index=False)
             .to_struct_array() for start in range(0, len(html), PAGES_AT_ONCE)]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def _capture_products(html: pa.Array) -> pa.Array:
    return _capture_packed(html, _capture_products_batch, to_arrow_type(PRODUCT_CAPTURE))


def _capture_search(html: pa.Array) -> pa.Array:
    return _capture_packed(html, _capture_search_batch, to_arrow_type(SEARCH_CAPTURE))


# Marked non-deterministic so the optimizer never copies a capture into a pushed-down
# filter, which would parse every page twice.
capture_products_udf = F.arrow_udf(_capture_products, PRODUCT_CAPTURE).asNondeterministic()
capture_search_udf = F.arrow_udf(_capture_search, SEARCH_CAPTURE).asNondeterministic()


def fetched_pages(pages: DataFrame) -> DataFrame:
    """Successful fetches only: status below 400 with a body."""
    return pages.where((F.col("status") < 400) & F.col("html").isNotNull())


def capture_pages(pages: DataFrame) -> DataFrame:
    """``(url, fetched_at, status, cap)`` for every successful fetch; the body is dropped."""
    ship_package(pages.sparkSession)
    return (fetched_pages(pages)
            .select("url", "fetched_at", "status", capture_products_udf(F.col("html")).alias("cap")))


# ---------------------------------------------------------------- value rules

def product_id_rule(url: Column, id_value: Column) -> Column:
    """From the URL pattern, else the page's id element, else the last URL segment, else a hash."""
    from_url = F.nullif(F.regexp_extract(url, PRODUCT_ID_IN_URL, 1), F.lit(""))
    segment = F.substring_index(F.substring_index(url, "/", -1), "?", 1)
    from_segment = F.when(F.length(segment).between(1, 50), segment)
    hashed = F.concat(F.lit("p"), F.substring(F.md5(url), 1, 16))
    return F.coalesce(from_url, F.nullif(id_value, F.lit("")), from_segment, hashed)


# Thousands separators read as part of the number (the ``corrected`` variants).
PRICE_NUMBER_GROUPED = "[0-9][0-9,]*(\\.[0-9]+)?"


def price_rule(text: Column, corrected: bool = False) -> Column:
    """Leftmost decimal-with-fraction or integer in the text, commas removed; else null.

    The default keeps the established reading, where ``$1,299`` is 1; with
    ``corrected=True`` a grouped integer is read whole (1299).
    """
    found = F.regexp_extract(text, PRICE_NUMBER_GROUPED if corrected else PRICE_NUMBER, 0)
    return F.when(found != "", F.replace(found, F.lit(","), F.lit("")).try_cast("double"))


def rating_rule(text: Column) -> Column:
    """First digit-and-dot run; (5, 10] halved, (10, 100] divided by 20, capped at 5."""
    run = F.regexp_extract(text, RATING_RUN, 0)
    r = F.when(run != "", run.try_cast("double"))
    scaled = (F.when((r > 5) & (r <= 10), r / 2).when((r > 10) & (r <= 100), r / 20).otherwise(r))
    return F.when(scaled.isNotNull(), F.least(scaled, F.lit(5.0)))


def review_count_rule(found: Column, text: Column, corrected: bool = False) -> Column:
    """No element gives 0; otherwise the first digit run, or null without digits.

    With ``corrected=True`` thousands separators are kept, so ``1,234`` is 1234.
    """
    if corrected:
        text = F.regexp_replace(text, "(?<=[0-9]),(?=[0-9]{3})", "")
    digits = F.regexp_extract(text, "[0-9]+", 0)
    return F.when(~found, F.lit(0)).otherwise(F.when(digits != "", digits.try_cast("int")))


def stock_rule(found: Column, text: Column, sold_out: Column, corrected: bool = False) -> Column:
    """With a stock element: its text says in stock or available; without: no sold-out marker.

    The default reads ``Unavailable`` as in stock (it contains "available");
    ``corrected=True`` requires the word itself and rejects negations.
    """
    lowered = F.lower(text)
    if corrected:
        positive = lowered.rlike("\\bin stock\\b|(?<!un)\\bavailable\\b")
        negative = lowered.rlike("out of stock|unavailable|not available|sold out")
        return F.when(found, positive & ~negative).otherwise(~sold_out)
    return F.when(found, lowered.contains("in stock") | lowered.contains("available")).otherwise(~sold_out)


def categories_rule(breadcrumbs: Column, tags: Column, search_term: Column) -> Column:
    """Breadcrumb items, else category tags, else the search term's first word when it has two."""
    words = F.split(strip_unicode(search_term), "(?U)\\s+")
    from_term = F.when(F.size(words) >= 2, F.array(F.get(words, 0))).otherwise(F.array(F.lit(UNCATEGORIZED)))
    return (F.when(F.size(F.coalesce(breadcrumbs, F.array())) > 0, breadcrumbs)
            .when(F.size(F.coalesce(tags, F.array())) > 0, tags)
            .otherwise(F.when(search_term.isNotNull(), from_term).otherwise(F.array(F.lit(UNCATEGORIZED)))))


def image_urls_rule(url: Column, images: Column, corrected: bool = False) -> Column:
    """Values starting with '/' get the page's scheme and host; order and repeats kept.

    With ``corrected=True`` a protocol-relative value (``//cdn/x``) gets only the scheme.
    """
    scheme = F.regexp_extract(url, "^([A-Za-z][A-Za-z0-9+.-]*):", 1)
    host = F.regexp_extract(url, "^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1)
    origin = F.concat(scheme, F.lit("://"), host)

    def absolute(v):
        site_relative = F.when(v.startswith("/"), F.concat(origin, v)).otherwise(v)
        if corrected:
            return F.when(v.startswith("//"), F.concat(scheme, F.lit(":"), v)).otherwise(site_relative)
        return site_relative
    return F.transform(F.coalesce(images, F.array().cast("array<string>")), absolute)


# ---------------------------------------------------------------- per-page queries

def _product_pages(pages: DataFrame) -> DataFrame:
    return capture_pages(pages).where(F.col("cap.error").isNull())


def extract_product_id(pages: DataFrame) -> DataFrame:
    p = _product_pages(pages)
    return p.select("url", "fetched_at", product_id_rule(F.col("url"), F.col("cap.id_value")).alias("product_id"))


def extract_price(pages: DataFrame) -> DataFrame:
    return _product_pages(pages).select("url", "fetched_at", price_rule(F.col("cap.price_text")).alias("price"))


def extract_brand(pages: DataFrame) -> DataFrame:
    return _product_pages(pages).select(
        "url", "fetched_at", F.coalesce(F.col("cap.brand_text"), F.lit("Unknown")).alias("brand"))


def extract_rating(pages: DataFrame) -> DataFrame:
    return _product_pages(pages).select("url", "fetched_at", rating_rule(F.col("cap.rating_text")).alias("rating"))


def extract_review_count(pages: DataFrame) -> DataFrame:
    return _product_pages(pages).select(
        "url", "fetched_at", review_count_rule(F.col("cap.reviews_found"), F.col("cap.reviews_text"))
        .alias("num_reviews"))


def extract_stock_status(pages: DataFrame) -> DataFrame:
    return _product_pages(pages).select(
        "url", "fetched_at", stock_rule(F.col("cap.stock_found"), F.col("cap.stock_text"),
                                        F.col("cap.sold_out")).alias("in_stock"))


def extract_image_urls(pages: DataFrame) -> DataFrame:
    return _product_pages(pages).select(
        "url", "fetched_at", image_urls_rule(F.col("url"), F.col("cap.images")).alias("image_urls"))


# ---------------------------------------------------------------- search pages and joins

def extract_search_hits(search_pages: DataFrame) -> DataFrame:
    """One row per result block with a link, ranked from 1 within its page."""
    ship_package(search_pages.sparkSession)
    captured = search_pages.select("search_term", "fetched_at",
                                   capture_search_udf(F.col("html")).alias("cap"))
    exploded = captured.select("search_term", "fetched_at", F.posexplode("cap.hits").alias("pos", "hit"))
    return exploded.select("search_term", "fetched_at", (F.col("pos") + 1).cast("int").alias("rank"),
                           "hit.title", "hit.url", "hit.description")


def top_hits_per_term(hits: DataFrame, k: int = TOP_HITS) -> DataFrame:
    """The first ``k`` hits of each search page, before any product page is fetched."""
    return hits.where(F.col("rank") <= k)


def pages_for_hits(top_hits: DataFrame, product_pages: DataFrame) -> DataFrame:
    """Only the stored pages some top hit points to, captured.

    With stored hits Spark knows their size: while it is small they are broadcast, and the page bodies are
    filtered where they lie.
    """
    return capture_pages(product_pages.join(top_hits.select("url"), "url", "left_semi"))


def join_hits_to_pages(top_hits: DataFrame, captured: DataFrame) -> DataFrame:
    """Each top hit with every successful fetch of exactly its URL; hits without one drop out."""
    pages = captured.select("url", F.col("fetched_at").alias("page_fetched_at"), "status", "cap")
    joined = top_hits.join(pages, "url")
    return joined.select("search_term", F.col("fetched_at").alias("search_fetched_at"), "rank", "url",
                         "title", "description", "page_fetched_at", "status", "cap")


def extract_categories(joined: DataFrame) -> DataFrame:
    return joined.select("url", "page_fetched_at", "search_term",
                         categories_rule(F.col("cap.breadcrumbs"), F.col("cap.category_tags"),
                                         F.col("search_term")).alias("categories"))


def scrape_products(joined: DataFrame, corrected: bool = False) -> DataFrame:
    """One raw product record per hit and fetched page, in the raw layer's layout.

    The scrape time is the page's fetch time (UTC, ISO with microseconds); the batch
    date is its UTC date.  The scraper never sets ``name``; cleaning falls back to
    the title.  Pages that failed to parse are dropped.  ``corrected=True`` switches
    price, review count, stock and image rules to their corrected readings.
    """
    ok = joined.where(F.col("cap.error").isNull())
    return ok.select(
        "url",
        utc_stamp("page_fetched_at", SCRAPE_TIME_PATTERN).alias("scrape_date"),
        product_id_rule(F.col("url"), F.col("cap.id_value")).alias("product_id"),
        "title", F.lit(None).cast("string").alias("name"),
        price_rule(F.col("cap.price_text"), corrected).alias("price"),
        "description",
        rating_rule(F.col("cap.rating_text")).alias("rating"),
        review_count_rule(F.col("cap.reviews_found"), F.col("cap.reviews_text"), corrected).alias("num_reviews"),
        stock_rule(F.col("cap.stock_found"), F.col("cap.stock_text"), F.col("cap.sold_out"), corrected)
        .alias("in_stock"),
        F.coalesce(F.col("cap.brand_text"), F.lit("Unknown")).alias("brand"),
        categories_rule(F.col("cap.breadcrumbs"), F.col("cap.category_tags"), F.col("search_term"))
        .alias("categories"),
        image_urls_rule(F.col("url"), F.col("cap.images"), corrected).alias("image_urls"),
        "search_term",
        utc_date("page_fetched_at").alias("dt"))
