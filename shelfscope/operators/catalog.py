"""The product dimension and per-product price statistics.

Both group-bys run with map-side partial aggregation, so a product that fills a
large share of silver is summed where it lies before the shuffle.  The two results
meet in one join on ``product_id``; both sides are already one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.labels import exact_price, price_category, rating_category

DIM_COLUMNS = [
    "product_id", "product_name", "brand", "rating", "num_reviews", "is_in_stock",
    "latest_price", "min_price", "max_price", "avg_price", "price_stddev", "categories",
    "rating_category", "price_category", "scrape_date",
]


def _price_sums(silver: DataFrame) -> DataFrame:
    return silver.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("observations"),
        F.sum(exact_price("price")).alias("_price_sum"),
        F.count("price").alias("_price_n"),
        F.stddev_samp("price").alias("price_stddev"),
    )


def product_price_stats(silver: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of price per product id over all history.

    Every category row and every repeat counts; null ids form one group; a single
    observation has a null deviation.
    """
    s = _price_sums(silver)
    return s.select("product_id", "observations",
                    (F.col("_price_sum").cast("double") / F.col("_price_n")).alias("avg_price"),
                    "price_stddev")


def product_rollup(silver: DataFrame, latest: str = "max") -> DataFrame:
    """Per (product_id, name, brand): best rating and reviews, stock, price range, categories.

    ``latest="max"`` (the default) makes ``latest_price`` the highest price seen, which
    is how the dimension has always defined it; ``latest="by_time"`` takes the price
    of the newest scrape instead (ties to the higher price).
    """
    if latest == "max":
        latest_price = F.max("price")
    elif latest == "by_time":
        latest_price = F.max_by("price", F.struct(F.col("scrape_timestamp"), F.col("price")))
    else:
        raise ValueError("latest must be 'max' or 'by_time'")
    return silver.groupBy("product_id", "name", "brand").agg(
        F.max("rating").alias("rating"),
        F.max("num_reviews").alias("num_reviews"),
        F.coalesce(F.max(F.col("in_stock").cast("int")), F.lit(0)).alias("is_in_stock"),
        latest_price.alias("latest_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.max("scrape_timestamp").alias("scrape_date"),
        F.sort_array(F.collect_set("category")).alias("categories"),
    )


def dim_product(silver: DataFrame, latest: str = "max") -> DataFrame:
    """The product dimension: one row per (product_id, name, brand) with price labels."""
    keyed = silver.where(F.col("product_id").isNotNull())
    rollup = product_rollup(keyed, latest)
    sums = _price_sums(keyed)
    joined = rollup.join(sums, "product_id", "inner")
    return joined.select(
        "product_id", F.col("name").alias("product_name"), "brand", "rating", "num_reviews",
        "is_in_stock", "latest_price", "min_price", "max_price",
        (F.col("_price_sum").cast("double") / F.col("_price_n")).alias("avg_price"),
        "price_stddev", "categories",
        rating_category("rating").alias("rating_category"),
        price_category("latest_price", "_price_sum", "_price_n").alias("price_category"),
        "scrape_date",
    )


# Reference SQL (DuckDB dialect, ``silver_history`` as a view); tests compare with it.
PRODUCT_PRICE_STATS_SQL = """
SELECT product_id, COUNT(*) AS observations,
       CAST(SUM(CAST(price AS DECIMAL(18,6))) AS DOUBLE) / COUNT(price) AS avg_price,
       STDDEV_SAMP(price) AS price_stddev
FROM silver_history GROUP BY product_id
"""

DIM_PRODUCT_SQL = """
WITH keyed AS (SELECT * FROM silver_history WHERE product_id IS NOT NULL),
rollup AS (
  SELECT product_id, name, brand, MAX(rating) AS rating, MAX(num_reviews) AS num_reviews,
         COALESCE(MAX(CAST(in_stock AS INTEGER)), 0) AS is_in_stock,
         MAX(price) AS latest_price, MIN(price) AS min_price, MAX(price) AS max_price,
         MAX(scrape_timestamp) AS scrape_date, list_sort(list_distinct(list(category))) AS categories
  FROM keyed GROUP BY product_id, name, brand
), stats AS (
  SELECT product_id, SUM(CAST(price AS DECIMAL(18,6))) AS s, COUNT(price) AS n,
         STDDEV_SAMP(price) AS price_stddev
  FROM keyed GROUP BY product_id
)
SELECT r.product_id, r.name AS product_name, r.brand, r.rating, r.num_reviews, r.is_in_stock,
       r.latest_price, r.min_price, r.max_price, CAST(st.s AS DOUBLE) / st.n AS avg_price,
       st.price_stddev, r.categories,
       CASE WHEN r.rating >= 4.5 THEN 'Excellent' WHEN r.rating >= 4 THEN 'Very Good'
            WHEN r.rating >= 3 THEN 'Good' WHEN r.rating >= 2 THEN 'Fair' ELSE 'Poor' END AS rating_category,
       CASE WHEN 10 * CAST(r.latest_price AS DECIMAL(18,6)) * st.n < 9 * st.s THEN 'Discount'
            WHEN 10 * CAST(r.latest_price AS DECIMAL(18,6)) * st.n > 11 * st.s THEN 'Premium'
            ELSE 'Regular' END AS price_category,
       r.scrape_date
FROM rollup r JOIN stats st USING (product_id)
"""
