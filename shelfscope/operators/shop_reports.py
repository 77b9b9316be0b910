"""Reports on shops and products over time: prices side by side, stock, ratings, and price levels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_PRICE = 10_000


def shop_of(url: str) -> Column:
    """The shop behind a URL: its host in lower case without a leading ``www.``; null if there is none."""
    host = F.lower(F.regexp_extract(url, "^(?s:.*?://)?([^/?#:]*)", 1))
    return F.nullif(F.regexp_replace(host, "^www\\.", ""), F.lit(""))


def compare_shop_prices(raw: DataFrame) -> DataFrame:
    """For each product and day with an offer in stock: the cheapest shop and how far prices lie apart.

    A shop's price is its lowest offer above 0 and up to 10,000.  Saving is the part of the highest price that
    the cheapest shop saves, in percent.
    """
    offers = raw.where(F.col("in_stock") & (F.col("price") > 0) & (F.col("price") <= MAX_PRICE)
                       & F.col("product_id").isNotNull()).withColumn("shop", shop_of("url")).where("shop is not null")
    prices = offers.groupBy("dt", "product_id", "shop").agg(F.min("price").alias("price"))
    return prices.groupBy("dt", "product_id").agg(
        F.count("*").alias("shops"), F.min(F.struct("price", "shop")).alias("low"), F.max("price").alias("highest_price")).select(
        "dt", "product_id", "shops", F.col("low.shop").alias("cheapest_shop"), F.col("low.price").alias("lowest_price"), "highest_price",
        (100 * (F.col("highest_price") - F.col("low.price")) / F.col("highest_price")).alias("saving_pct"))


def stock_outages(silver: DataFrame) -> DataFrame:
    """Every run of observed days on which a product was out of stock in all categories.

    ``back_in_stock`` is the next day on which it was seen, then in stock; null if it hasn't been seen again.
    """
    days = (silver.where("product_id is not null").groupBy("product_id", "dt")
            .agg(F.coalesce(F.max("in_stock"), F.lit(False)).alias("in_stock")))
    in_order = Window.partitionBy("product_id").orderBy("dt")
    # Days out of stock with the same number of days in stock before them form one run.
    runs = days.select("product_id", "dt", "in_stock", F.count_if("in_stock").over(in_order).alias("run"), F.lead("dt").over(in_order).alias("next"))
    return runs.where(~F.col("in_stock")).groupBy("product_id", "run").agg(
        F.min("dt").alias("first_day"), F.max("dt").alias("last_day"), F.count("*").alias("observed_days"),
        F.max(F.struct("dt", "next")).alias("end")).select(
        "product_id", "first_day", "last_day", "observed_days", F.col("end.next").alias("back_in_stock"))


def rating_history(silver: DataFrame) -> DataFrame:
    """Each product's best rating and review count of a day, and the change since the day it was last rated."""
    rated = silver.where(F.col("product_id").isNotNull() & (F.col("rating") > 0) & ~F.isnan("rating"))
    days = rated.groupBy("product_id", "dt").agg(F.max("rating").alias("rating"), F.max("num_reviews").alias("num_reviews"))
    before = Window.partitionBy("product_id").orderBy("dt")
    return days.select(
        "product_id", "dt", "rating", "num_reviews", F.lag("dt").over(before).alias("previous_dt"),
        (F.col("rating") - F.lag("rating").over(before)).alias("rating_change"),
        (F.col("num_reviews") - F.lag("num_reviews").over(before)).alias("new_reviews"))


def category_price_index(silver: DataFrame) -> DataFrame:
    """Monthly price level of each category, 100 in its first month.

    A month is compared with the category's month before it over the products that both have: the index moves
    by the geometric mean of their price ratios, so products that come and go don't move it.
    """
    real = F.col("product_id").isNotNull() & (F.col("price") > 0) & (F.col("price") < float("inf"))
    days = silver.where(real).groupBy("category", "product_id", "dt").agg(F.min("price").alias("price"))
    months = days.groupBy("category", "product_id", F.trunc("dt", "month").alias("month")).agg(F.avg(F.ln("price")).alias("level"))
    in_order = Window.partitionBy("category").orderBy("month")
    known = months.groupBy("category", "month").agg(F.count("*").alias("products")).withColumn("before", F.lag("month").over(in_order))
    earlier = months.select("category", "product_id", F.col("month").alias("before"), F.col("level").alias("old"))
    matched = (months.join(known.select("category", "month", "before"), ["category", "month"]).join(earlier, ["category", "product_id", "before"])
               .groupBy("category", "month").agg(F.count("*").alias("matched"), F.avg(F.col("level") - F.col("old")).alias("step")))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return known.join(matched, ["category", "month"], "left").select(
        "category", "month", "products", F.coalesce("matched", F.lit(0)).cast("long").alias("matched_products"), F.exp("step").alias("price_ratio"),
        (100 * F.exp(F.coalesce(F.sum("step").over(so_far), F.lit(0.0)))).alias("price_index"))


def misread_prices(raw: DataFrame, factor: float = 10.0) -> DataFrame:
    """Rows whose price is more than ``factor`` times, or less than a ``factor``-th of, the product's median price.

    The median is the smallest price that at least half of the product's prices don't exceed.  It is found among
    counted distinct prices, so a product with very many rows costs no more than its number of prices.
    """
    priced = raw.where(F.col("product_id").isNotNull() & (F.col("price") > 0) & (F.col("price") < float("inf")))
    counts = priced.groupBy("product_id", "price").agg(F.count("*").alias("n"))
    product = Window.partitionBy("product_id")
    up_to = F.sum("n").over(product.orderBy("price").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    usual = (counts.withColumn("up_to", up_to).withColumn("all", F.sum("n").over(product)).where("2 * up_to >= all")
             .groupBy("product_id").agg(F.min("price").alias("usual_price")))
    ratio = F.col("price") / F.col("usual_price")
    return (priced.join(usual, "product_id").withColumn("ratio", ratio).where((ratio > factor) | (ratio < 1 / factor))
            .select("url", "scrape_date", "product_id", "price", "dt", "usual_price", "ratio"))


def fetch_backlog(top_hits: DataFrame, product_pages: DataFrame) -> DataFrame:
    """URLs that searches found and no fetch has brought a page for, with what was tried so far."""
    found = top_hits.where("url <> ''").groupBy("url").agg(F.count("*").alias("hits"), F.max("fetched_at").alias("last_found_at"))
    good = F.coalesce((F.col("status") < 400) & F.col("html").isNotNull(), F.lit(False))
    tried = product_pages.select("url", "fetched_at", "status", good.alias("good")).groupBy("url").agg(
        F.bool_or("good").alias("good"), F.count("*").alias("attempts"), F.max(F.struct("fetched_at", "status")).alias("last"))
    return found.join(tried, "url", "left").where("not coalesce(good, false)").select(
        "url", "hits", "last_found_at", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        F.col("last.fetched_at").alias("last_attempt_at"), F.col("last.status").alias("last_status"))


def release_changes(old_dim: DataFrame, new_dim: DataFrame, old_prices: DataFrame, new_prices: DataFrame) -> DataFrame:
    """Products that are new or changed in a gold release, and how many price rows they gained.

    A product that was merely seen again is left out: means and dates change with every reading.
    """
    moving = ("avg_price", "price_stddev", "scrape_date")
    keys = ["product_id", "product_name", "brand"]
    compared = [c for c in new_dim.columns if c not in (*keys, *moving)]
    both = old_dim.select(*keys, F.struct(*compared).alias("old"), F.lit(None).alias("new"), F.lit(0).alias("rows")).unionByName(
        new_dim.select(*keys, F.lit(None).alias("old"), F.struct(*compared).alias("new"), F.lit(0).alias("rows")))
    for prices, sign in ((old_prices, -1), (new_prices, 1)):
        both = both.unionByName(prices.groupBy(*keys).agg((sign * F.count("*")).alias("rows")).select(
            *keys, F.lit(None).alias("old"), F.lit(None).alias("new"), "rows"))
    # Grouping takes equal nulls together, which a join on these keys would not.
    found = both.groupBy(*keys).agg(F.first("old", True).alias("old"), F.first("new", True).alias("new"), F.sum("rows").alias("new_price_rows"))
    differ = F.array_sort(F.array_compact(F.array(*(
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in compared))))
    added = F.col("old").isNull()
    changed = F.when(added, F.array().cast("array<string>")).otherwise(differ)
    return found.where("new is not null").select(
        *keys, F.when(added, "added").otherwise("changed").alias("change"), changed.alias("changed_columns"),
        F.col("old.latest_price").alias("previous_latest_price"), F.col("new.latest_price").alias("latest_price"), "new_price_rows").where(
        (F.col("change") == "added") | (F.size("changed_columns") > 0))
