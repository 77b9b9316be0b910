"""Raw records to the deduplicated silver layer.

Every step is a Column expression.  The only shuffle brings the raw rows of each
product and day together, before there is a row for each category, and the
deduplication on ``(dt, product_id, category)`` then runs where they lie.  It sorts whole
rows, so it must not run on the splits of the scan: a compressed split of the usual size
takes gigabytes of one task's memory.  The same shuffle puts the products of a day next to
each other, so that the result can be stored by day without another one.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.nulls import nan_to_null
from shelfscope.functions.text import first_space_token, normalize_brand, normalize_name
from shelfscope.functions.times import parse_iso_timestamp
from shelfscope.sources.raw_layer import RAW_COLUMNS

DATA_SOURCE = "web_scraper"
NO_DESCRIPTION = "No description available"
UNCATEGORIZED = "Uncategorized"

SILVER_COLUMNS = RAW_COLUMNS + ["processed_at", "data_source", "scrape_timestamp", "category", "dt"]


def as_of_literal(as_of) -> Column:
    """A fixed run time, or the current time when none is given."""
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    return F.lit(as_of).cast("timestamp")


def category_fallback(categories, search_term) -> Column:
    """A missing list becomes the search term's first space-delimited token, else Uncategorized."""
    fallback = F.array(F.coalesce(first_space_token(search_term), F.lit(UNCATEGORIZED)))
    return F.coalesce(F.col(categories) if isinstance(categories, str) else categories, fallback)


def clean_records(raw: DataFrame, as_of=None) -> DataFrame:
    """Apply the per-record cleaning rules and explode one row per category.

    A null name takes the title (an empty name stays), names are trimmed and their
    whitespace runs collapsed, brands trimmed and lower-cased, missing measures and
    descriptions filled, and the scrape time parsed.  An empty category list yields
    no row.
    """
    cleaned = raw.select(
        "url", "scrape_date", "product_id", "title",
        normalize_name(F.coalesce(F.col("name"), F.col("title"))).alias("name"),
        F.coalesce(nan_to_null(F.col("price")), F.lit(0.0)).alias("price"),
        F.coalesce(F.col("description"), F.lit(NO_DESCRIPTION)).alias("description"),
        F.coalesce(nan_to_null(F.col("rating")), F.lit(0.0)).alias("rating"),
        F.coalesce(F.col("num_reviews"), F.lit(0)).alias("num_reviews"),
        F.coalesce(F.col("in_stock"), F.lit(False)).alias("in_stock"),
        normalize_brand("brand").alias("brand"),
        category_fallback("categories", F.col("search_term")).alias("categories"),
        "image_urls", "search_term",
        as_of_literal(as_of).alias("processed_at"),
        F.lit(DATA_SOURCE).alias("data_source"),
        parse_iso_timestamp("scrape_date").alias("scrape_timestamp"),
        "dt",
    )
    return (cleaned
            .withColumn("category", F.explode("categories"))
            .withColumn("category", F.coalesce(F.col("category"), F.lit(UNCATEGORIZED)))
            .select(*SILVER_COLUMNS))


def dedup_per_batch(silver: DataFrame, ties=()) -> DataFrame:
    """Keep one row per ``(dt, product_id, category)``; null ids group together.

    The newest scrape time wins (unknown times last), then the smallest URL, then the
    smallest ``ties``, then the remaining columns, so the pick is the same on every run.
    """
    payload = [c for c in SILVER_COLUMNS if c not in ("dt", "product_id", "category")]
    pick = F.struct(
        F.col("scrape_timestamp").isNull().alias("_ts_missing"),
        (-F.unix_micros("scrape_timestamp")).alias("_ts_desc"),
        F.col("url").isNull().alias("_url_missing"),
        *[F.col(c).alias(f"_{c}") for c in (("url", *ties) if ties else ())],
        *[F.col(c) for c in payload],
    )
    best = (silver.groupBy("dt", "product_id", "category")
            .agg(F.min(pick).alias("_best")))
    return best.select(*[F.col(f"_best.{c}").alias(c) if c in payload else F.col(c)
                         for c in SILVER_COLUMNS])


def gather_products(raw: DataFrame) -> DataFrame:
    """Put a product's rows of a day into one partition, and each day into as few partitions as its size allows."""
    return raw.repartitionByRange("dt", "product_id")


def raw_to_silver(raw: DataFrame, as_of=None, ties=()) -> DataFrame:
    """Clean raw batches into silver rows, one per product, category and batch date; each day's rows lie together."""
    return dedup_per_batch(clean_records(gather_products(raw), as_of), ties)


# Reference SQL (DuckDB dialect, ``raw_products`` as a view, session time zone UTC)
# for the cleaned silver rows; tests compare ``raw_to_silver`` with it.
RAW_TO_SILVER_SQL = r"""
WITH c AS (
  SELECT url, scrape_date, product_id, title,
    regexp_replace(trim(coalesce(name, title), ' '), '[ \t\n\v\f\r]+', ' ', 'g') AS name,
    coalesce(CASE WHEN isnan(price) THEN NULL ELSE price END, 0.0) AS price,
    coalesce(description, 'No description available') AS description,
    coalesce(CASE WHEN isnan(rating) THEN NULL ELSE rating END, 0.0) AS rating,
    coalesce(num_reviews, 0) AS num_reviews,
    coalesce(in_stock, false) AS in_stock,
    coalesce(lower(trim(brand, ' ')), 'Unknown') AS brand,
    coalesce(categories, [coalesce(split_part(search_term, ' ', 1), 'Uncategorized')]) AS categories,
    image_urls, search_term,
    TIMESTAMPTZ '2025-06-29 00:00:00+00' AS processed_at,
    'web_scraper' AS data_source,
    CASE WHEN regexp_full_match(scrape_date,
              '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?')
         THEN TRY_CAST(scrape_date AS TIMESTAMPTZ) END AS scrape_timestamp,
    dt
  FROM raw_products
), e AS (
  SELECT *, coalesce(unnest(categories), 'Uncategorized') AS category FROM c
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY dt, product_id, category
    ORDER BY scrape_timestamp DESC NULLS LAST, url ASC NULLS LAST, scrape_date NULLS FIRST,
             title NULLS FIRST, name NULLS FIRST, price, description NULLS FIRST, rating, num_reviews,
             in_stock, brand) AS rn
  FROM e
)
SELECT url, scrape_date, product_id, title, name, price, description, rating, num_reviews, in_stock,
       brand, categories, image_urls, search_term, processed_at, data_source, scrape_timestamp, category, dt
FROM ranked WHERE rn = 1
"""

STAGE_ROW_COUNTS_SQL = """
WITH silver AS (""" + RAW_TO_SILVER_SQL + """),
landed AS (SELECT dt, COUNT(*) AS raw_rows FROM raw_products GROUP BY dt),
kept AS (SELECT dt, COUNT(*) AS silver_rows FROM silver GROUP BY dt)
SELECT landed.dt, raw_rows, coalesce(silver_rows, 0) AS silver_rows
FROM landed LEFT JOIN kept USING (dt)
"""
