"""Queries behind the product dashboard, each over the product dimension.

Filter defaults (first three brands, rating 3-5, price from the minimum to half the
maximum) are computed inside the plan: the brand list is a three-row broadcast
semi join and the price bounds are scalar subqueries, so nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.operators.positions import number_rows


def rank_order() -> list:
    """Best rating first; ties by product id, name and brand, nulls first."""
    return [F.col("rating").desc_nulls_last(), F.col("product_id").asc_nulls_first(),
            F.col("product_name").asc_nulls_first(), F.col("brand").asc_nulls_first()]


# Rank-error bound of the approximate quartiles is 1 / APPROX_ACCURACY of the group size.
APPROX_ACCURACY = 10_000


def distinct_brands(dim: DataFrame) -> DataFrame:
    """Distinct non-null brands in code-point order (case matters)."""
    return dim.where(F.col("brand").isNotNull()).select("brand").distinct().orderBy("brand")


def price_bounds(dim: DataFrame) -> DataFrame:
    """Global minimum and maximum latest price, nulls ignored."""
    return dim.agg(F.min("latest_price").alias("min_latest_price"),
                   F.max("latest_price").alias("max_latest_price"))


def default_brands(dim: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` distinct brands: what the brand filter starts with."""
    return distinct_brands(dim).limit(n)


def filter_products(dim: DataFrame, brands=None, rating_range=(3.0, 5.0),
                    price_range=None) -> DataFrame:
    """Rows of the dimension inside the brand, rating and price filters (inclusive).

    ``brands=None`` uses the first three brands and ``price_range=None`` the range
    from the lowest latest price to half the highest.  An empty brand list matches
    nothing, and null values never match.
    """
    if price_range is None:
        low: Column = dim.select(F.min("latest_price")).scalar()
        high: Column = dim.select(F.max("latest_price") / 2).scalar()
    else:
        low, high = F.lit(float(price_range[0])), F.lit(float(price_range[1]))
    rating_ok = F.col("rating").between(F.lit(float(rating_range[0])), F.lit(float(rating_range[1])))
    price_ok = F.col("latest_price").between(low, high)
    kept = dim.where(rating_ok & price_ok)
    if brands is None:
        return kept.join(F.broadcast(default_brands(dim)), "brand", "left_semi").select(*dim.columns)
    return kept.where(F.col("brand").isin(list(brands)))


def filter_match_count(dim: DataFrame, filtered: DataFrame) -> DataFrame:
    """Matching rows and all rows, as one row."""
    shown = filtered.select(F.count(F.lit(1))).scalar()
    return dim.agg(F.count(F.lit(1)).alias("total")).select(shown.alias("shown"), "total")


def _value_at(rank: Column) -> Column:
    """The value whose cumulative-count range covers a 0-based rank (an aggregate, also usable over a window)."""
    return F.min(F.when((F.col("_before") <= rank) & (rank < F.col("_upto")), F.col("_v")))


def value_counts(values: DataFrame, group: str, value: str) -> DataFrame:
    """Rows per distinct ``(group, value)``: ``(group, _v, _c)``, partially aggregated map-side."""
    return values.groupBy(group, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))


def with_quartiles(counts: DataFrame, group: str) -> DataFrame:
    """Attach each group's size and exact quartiles to its distinct-value rows.

    A running count over the distinct values of each group locates the values at the
    needed ranks; quartiles are interpolated at (n - 1) * p.  Everything is a window
    over one partitioning by ``group``, so a later grouping on ``group`` needs no
    further shuffle, and a group holding most rows only contributes its distinct values.
    """
    ordered = Window.partitionBy(group).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(group)
    ranked = counts.select(group, "_v", "_c", F.sum("_c").over(ordered).alias("_upto"),
                           F.sum("_c").over(whole).alias("n"))
    ranked = ranked.withColumn("_before", F.col("_upto") - F.col("_c"))
    picks = []
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        pos = (F.col("n") - 1) * F.lit(p)
        lo = F.floor(pos)
        picks += [_value_at(lo).over(whole).alias(f"_{name}_lo"),
                  _value_at(F.least(lo + 1, F.col("n") - 1)).over(whole).alias(f"_{name}_hi"),
                  (pos - lo).alias(f"_{name}_f")]
    picked = ranked.select(group, "_v", "_c", "n", *picks)
    return picked.select(group, "_v", "_c", F.col("n").cast("bigint").alias("n"), *[
        (F.col(f"_{q}_lo") + (F.col(f"_{q}_hi") - F.col(f"_{q}_lo")) * F.col(f"_{q}_f")).alias(q)
        for q in ("q1", "median", "q3")])


def exact_quartiles(counts: DataFrame, group: str) -> DataFrame:
    """Exact quartiles per group from distinct-value counts, interpolated at (n - 1) * p."""
    return with_quartiles(counts, group).select(group, "n", "q1", "median", "q3").dropDuplicates([group])


def brand_price_boxplot(filtered: DataFrame) -> DataFrame:
    """Quartiles, whiskers and outlier count of latest price per brand.

    Quartiles are exact, interpolated at position (n - 1) * p.  Whiskers are the
    furthest values within 1.5 IQR of the quartiles.  Everything works on one table
    of distinct (brand, price) counts, not on products: the quartiles are windows
    over that table and the whiskers one grouping on the same brand partitioning.
    """
    values = filtered.where(F.col("latest_price").isNotNull()).select("brand", "latest_price")
    stats = with_quartiles(value_counts(values, "brand", "latest_price"), "brand")
    iqr = F.col("q3") - F.col("q1")
    lo, hi = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    v, c = F.col("_v"), F.col("_c")
    return stats.groupBy("brand", "n", "q1", "median", "q3").agg(
        F.min(F.when(v >= lo, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi, v)).alias("upper_whisker"),
        F.coalesce(F.sum(F.when((v < lo) | (v > hi), c)), F.lit(0)).cast("bigint").alias("outlier_count"))


def approx_brand_price_quartiles(dim: DataFrame, method: str = "closest_rank",
                                 accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Latest-price quartiles per brand, each an actual value, with bounded rank error.

    ``closest_rank`` (the default) picks, for each p, the brand's value whose count of
    values at or below it is closest to p * n (ties to the smaller value), working on
    distinct (brand, price) counts; repeated prices cannot push it off target.
    ``sketch`` uses ``percentile_approx`` (rank error n / ``accuracy``), which with many
    repeated values can land on a value whose cumulative count overshoots p * n.
    """
    values = dim.where(F.col("latest_price").isNotNull()).select("brand", "latest_price")
    if method == "sketch":
        q = values.groupBy("brand").agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("latest_price", [0.25, 0.5, 0.75], accuracy).alias("_q"))
        return q.select("brand", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                        F.col("_q")[2].alias("q3"))
    counts = value_counts(values, "brand", "latest_price")
    ordered = Window.partitionBy("brand").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.select("brand", "_v", F.sum("_c").over(ordered).alias("_le"),
                           F.sum("_c").over(Window.partitionBy("brand")).alias("n"))
    picks = [F.min_by("_v", F.struct(F.abs(F.col("_le") - F.col("n") * F.lit(p)), F.col("_v"))).alias(name)
             for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))]
    return ranked.groupBy("brand", "n").agg(*picks).select(
        "brand", F.col("n").cast("bigint").alias("n"), "q1", "median", "q3")


def price_category_counts(filtered: DataFrame) -> DataFrame:
    """Products per price category, largest first, ties by label."""
    return (filtered.groupBy("price_category").agg(F.count(F.lit(1)).alias("products"))
            .orderBy(F.col("products").desc(), F.col("price_category").asc()))


def rating_histogram(filtered: DataFrame) -> DataFrame:
    """Counts in rating bins of width 0.5; the top bin is closed, so 5.0 lands in [4.5, 5]."""
    r = F.col("rating")
    start = F.when(r >= 4.5, F.lit(4.5)).otherwise(F.floor(r * 2) / 2).cast("double")
    return (filtered.where(r.isNotNull()).groupBy(start.alias("bin_start"))
            .agg(F.count(F.lit(1)).alias("products"))
            .select("bin_start", (F.col("bin_start") + 0.5).alias("bin_end"), "products")
            .orderBy("bin_start"))


def stock_by_brand(filtered: DataFrame) -> DataFrame:
    """Products per brand and stock flag."""
    return filtered.groupBy("brand", "is_in_stock").agg(F.count(F.lit(1)).alias("products"))


def top_rated_products(filtered: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-rated rows, ties broken by id, name and brand, with position 1..k."""
    top = filtered.orderBy(*rank_order()).limit(k)
    w = Window.orderBy(*rank_order())
    return top.withColumn("position", F.row_number().over(w))


def search_products(dim: DataFrame, pattern: str, filtered: DataFrame | None = None) -> DataFrame:
    """Rows whose name matches a case-insensitive, Unicode-aware regular expression.

    Searches all of the dimension, best-rated first, with no limit.  An empty pattern
    returns the top-rated filtered products instead.
    """
    if not pattern:
        if filtered is None:
            raise ValueError("an empty pattern needs the filtered products")
        return top_rated_products(filtered)
    hits = dim.where(F.col("product_name").rlike("(?iuU)" + pattern))
    return number_rows(hits, rank_order()).withColumn("position", F.col("position").cast("int"))


# Reference SQL (DuckDB dialect) over a ``dim_product`` view.
DISTINCT_BRANDS_SQL = "SELECT DISTINCT brand FROM dim_product WHERE brand IS NOT NULL"
PRICE_BOUNDS_SQL = ("SELECT MIN(latest_price) AS min_latest_price, MAX(latest_price) AS max_latest_price "
                    "FROM dim_product")
