"""The daily price-history fact and the queries built on it.

All moving measures share one window specification, so the plan has a single
exchange on ``(product_id, category)``, one sort and one window pass.  A series is
one product in one category; silver holds about one row per series and day, so a
series grows with the number of days observed, not with the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.labels import (at_window_high, at_window_low, exact_price, price_change,
                                         price_status, price_trend)
from shelfscope.functions.times import utc_date
from shelfscope.operators.positions import in_blocks, number_rows

FACT_COLUMNS = [
    "product_id", "product_name", "brand", "category", "current_price", "previous_price",
    "price_change_pct", "price_7day_avg", "price_30day_avg", "price_30day_min",
    "price_30day_max", "price_trend", "price_status", "is_at_30day_low", "is_at_30day_high",
    "scrape_date",
]

SERIES_KEYS = ("product_id", "category")
# Order inside a series; ascending sorts put nulls first.  Name and brand only break
# exact ties so that every run orders repeated rows the same way.
SERIES_ORDER = ("scrape_date", "scrape_timestamp", "dt", "price", "name", "brand")
# Series longer than this are cut into blocks, each a window of its own.
LONG_SERIES_ROWS = 2_000_000
ROWS_PER_BLOCK = 1_000_000
# Rows of the longest frame before the current one.
FRAME_ROWS_BEFORE = 29
# Above this many long series their key list is joined with a shuffle, not broadcast.
MAX_BROADCAST_KEYS = 100_000


def _in_order(columns) -> list:
    return [F.col(c).asc_nulls_first() for c in columns]


def _base(silver: DataFrame) -> DataFrame:
    return silver.select("product_id", "name", "brand", "category", "price", "scrape_timestamp", "dt",
                         utc_date("scrape_timestamp").alias("scrape_date"))


def _window_measures(base: DataFrame, keys=SERIES_KEYS, order=SERIES_ORDER) -> DataFrame:
    """All measures in one window pass: one exchange, one sort."""
    w = Window.partitionBy(*keys).orderBy(*_in_order(order))
    last7 = w.rowsBetween(-6, Window.currentRow)
    last30 = w.rowsBetween(-FRAME_ROWS_BEFORE, Window.currentRow)
    p = exact_price("price")
    m = base.select(
        "*",
        F.lag("price").over(w).alias("previous_price"),
        F.sum(p).over(last7).alias("_sum7"), F.count(p).over(last7).alias("_n7"),
        F.sum(p).over(last30).alias("_sum30"), F.count(p).over(last30).alias("_n30"),
        F.min("price").over(last30).alias("price_30day_min"),
        F.max("price").over(last30).alias("price_30day_max"),
        F.lead(F.lit(1)).over(w).isNull().alias("_is_last"),
    )
    if "_copy" in base.columns:
        m = m.where(~F.col("_copy"))
    return m.select(
        "product_id", "name", "brand", "category", "price", "scrape_date", "scrape_timestamp", "previous_price",
        (F.col("_sum7").cast("double") / F.col("_n7")).alias("price_7day_avg"),
        (F.col("_sum30").cast("double") / F.col("_n30")).alias("price_30day_avg"),
        "price_30day_min", "price_30day_max",
        price_trend("price", "previous_price").alias("price_trend"),
        price_status("price", "_sum30", "_n30").alias("price_status"),
        at_window_low("price", "price_30day_min").alias("is_at_30day_low"),
        at_window_high("price", "price_30day_max").alias("is_at_30day_high"),
        "_is_last")


def _null_safe_keys(left: DataFrame, right: DataFrame):
    return (left["product_id"].eqNullSafe(right["_pid"])) & (left["category"].eqNullSafe(right["_cat"]))


def _measures(silver: DataFrame, long_series_rows: int | None, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Measures for every silver row; long series are cut into blocks first.

    One small aggregate counts rows per series; only when some series exceed
    ``long_series_rows`` is the data divided.  The long-series key list is bounded
    by rows / threshold and is broadcast while it stays under ``MAX_BROADCAST_KEYS``.
    """
    base = _base(silver)
    if long_series_rows is None:
        return _window_measures(base)
    sizes = base.groupBy(*SERIES_KEYS).agg(F.count(F.lit(1)).alias("_n"))
    keys = sizes.where(F.col("_n") > long_series_rows).select(
        F.col("product_id").alias("_pid"), F.col("category").alias("_cat"))
    n_keys = keys.count()
    if not n_keys:
        return _window_measures(base)
    keys = F.broadcast(keys) if n_keys <= MAX_BROADCAST_KEYS else keys
    short = base.join(keys, _null_safe_keys(base, keys), "left_anti")
    long = base.join(keys, _null_safe_keys(base, keys), "left_semi")
    # Rows of one series stand together, so blocks of positions cut it into runs.
    numbered = number_rows(long, _in_order(SERIES_KEYS + SERIES_ORDER), "_position")
    blocks = in_blocks(numbered, rows_per_block, FRAME_ROWS_BEFORE, "_position")
    return _window_measures(short).unionByName(_window_measures(blocks, (*SERIES_KEYS, "_block"), ("_position",)))


def _fact_projection() -> list:
    return [
        F.col("product_id"), F.col("name").alias("product_name"), F.col("brand"),
        F.col("category"), F.col("price").alias("current_price"), F.col("previous_price"),
        price_change("price", "previous_price").alias("price_change_pct"),
        F.col("price_7day_avg"), F.col("price_30day_avg"),
        F.col("price_30day_min"), F.col("price_30day_max"),
        F.col("price_trend"), F.col("price_status"),
        F.col("is_at_30day_low"), F.col("is_at_30day_high"),
        F.col("scrape_date"),
    ]


def fact_price_history(silver: DataFrame, long_series_rows: int | None = LONG_SERIES_ROWS,
                       rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """One fact row per silver row with lagged price, moving measures and labels.

    Frames count rows, not days, and a short series uses whatever rows exist.  Means
    are exact decimal means; the labels compare them without rounding.
    """
    return _measures(silver, long_series_rows, rows_per_block).select(*_fact_projection())


def reading_price_history(readings: DataFrame, long_series_rows: int | None = LONG_SERIES_ROWS,
                          rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """The measures of ``fact_price_history`` for readings taken through the day, one row for each reading.

    A series that holds most of all readings is cut into blocks like any long one, with the same figures.
    """
    named = readings.withColumns({"name": F.lit(None).cast("string"), "brand": F.lit(None).cast("string")})
    columns = ["product_id", "category", "scrape_timestamp", *(c for c in FACT_COLUMNS if c not in (
        "product_id", "product_name", "brand", "category", "scrape_date"))]
    return _measures(named, long_series_rows, rows_per_block).select("scrape_timestamp", *_fact_projection()).select(*columns)


def good_deals(silver: DataFrame, long_series_rows: int | None = LONG_SERIES_ROWS,
               rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """The last fact row of each series when it is a Good Deal at a positive price.

    "Last" comes out of the same window pass as the measures, so no second exchange
    is planned.
    """
    m = _measures(silver, long_series_rows, rows_per_block)
    last = m.where(F.col("_is_last")).select(*_fact_projection())
    return last.where((F.col("price_status") == "Good Deal") & (F.col("current_price") > 0))


def previous_prices_fan_out(silver: DataFrame, long_series_rows: int | None = LONG_SERIES_ROWS) -> DataFrame:
    """Compatibility view of the previous-price step that joins on product and date only.

    Each row meets the lagged price of every row of the same product and day in any
    category, so a product with k categories on a day yields k x k rows.  Rows with a
    null product or date meet nothing and appear once.  The lag comes from the same
    series pass as the fact (long series included).
    """
    known = F.col("product_id").isNotNull() & F.col("scrape_date").isNotNull()
    lagged = (_measures(silver, long_series_rows).where(known)
              .select("product_id", "scrape_date", F.col("category").alias("lag_category"), "previous_price"))
    current = _base(silver).select("product_id", "category", "scrape_date", F.col("price").alias("current_price"))
    # Rows without a key would all meet in one task of the join, so they stay out of it.
    joined = current.where(known).join(lagged, ["product_id", "scrape_date"], "left").unionByName(
        current.where(~known), allowMissingColumns=True)
    return joined.select("product_id", "category", "scrape_date", "current_price",
                         "previous_price", "lag_category")


def observed_prices(silver: DataFrame) -> DataFrame:
    """Key and price of every fact row, for queries that need none of its moving measures."""
    return silver.select("product_id", "category", F.col("price").alias("current_price"),
                         utc_date("scrape_timestamp").alias("scrape_date"))


def top_product_daily_prices(fact: DataFrame, top: DataFrame, start, end) -> DataFrame:
    """Mean daily price of each top product between two dates, inclusive.

    ``top`` is a handful of ``(product_id, product_name)`` rows, so it is broadcast;
    the fact is filtered by date before the semi join.
    """
    top_keys = top.select("product_id", "product_name")
    daily = (fact.where(F.col("scrape_date").between(F.lit(start), F.lit(end)))
             .join(F.broadcast(top_keys.select("product_id").distinct()), "product_id", "left_semi")
             .groupBy("product_id", "scrape_date")
             .agg(F.avg("current_price").alias("price")))
    return (daily.join(F.broadcast(top_keys), "product_id")
            .select("product_id", "product_name", "scrape_date", "price"))


# Reference SQL (DuckDB dialect, ``silver_history`` as a view) for the fact and the
# good-deals query; tests compare the DataFrame jobs with it.
_FACT_BASE_SQL = """
WITH s AS (
  SELECT product_id, name, brand, category, price, scrape_timestamp, dt,
         CAST(timezone('UTC', scrape_timestamp) AS DATE) AS scrape_date,
         CAST(price AS DECIMAL(18,6)) AS p
  FROM silver_history
), m AS (
  SELECT *,
    LAG(price) OVER w AS previous_price,
    SUM(p) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS sum7,
    COUNT(p) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS n7,
    SUM(p) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS sum30,
    COUNT(p) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS n30,
    MIN(price) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS min30,
    MAX(price) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS max30,
    ROW_NUMBER() OVER w AS pos,
    COUNT(*) OVER (PARTITION BY product_id, category) AS len
  FROM s
  WINDOW w AS (PARTITION BY product_id, category
               ORDER BY scrape_date ASC NULLS FIRST, scrape_timestamp ASC NULLS FIRST,
                        dt ASC NULLS FIRST, price ASC NULLS FIRST, name ASC NULLS FIRST,
                        brand ASC NULLS FIRST)
), f AS (
  SELECT product_id, name AS product_name, brand, category, price AS current_price, previous_price,
    CASE WHEN previous_price IS NULL THEN 0.0 WHEN previous_price = 0 THEN NULL
         ELSE (price - previous_price) / previous_price END AS price_change_pct,
    CAST(sum7 AS DOUBLE) / n7 AS price_7day_avg,
    CAST(sum30 AS DOUBLE) / n30 AS price_30day_avg,
    min30 AS price_30day_min, max30 AS price_30day_max,
    CASE WHEN previous_price > 0 AND 20 * (p - CAST(previous_price AS DECIMAL(18,6))) > CAST(previous_price AS DECIMAL(18,6)) THEN 'Rising'
         WHEN previous_price < 0 AND 20 * (p - CAST(previous_price AS DECIMAL(18,6))) < CAST(previous_price AS DECIMAL(18,6)) THEN 'Rising'
         WHEN previous_price > 0 AND 20 * (p - CAST(previous_price AS DECIMAL(18,6))) < -CAST(previous_price AS DECIMAL(18,6)) THEN 'Falling'
         WHEN previous_price < 0 AND 20 * (p - CAST(previous_price AS DECIMAL(18,6))) > -CAST(previous_price AS DECIMAL(18,6)) THEN 'Falling'
         ELSE 'Stable' END AS price_trend,
    CASE WHEN 100 * p * n30 < 95 * sum30 THEN 'Good Deal'
         WHEN 100 * p * n30 > 105 * sum30 THEN 'Premium Pricing'
         ELSE 'Normal Pricing' END AS price_status,
    COALESCE(100 * p <= 101 * CAST(min30 AS DECIMAL(18,6)), FALSE) AS is_at_30day_low,
    COALESCE(100 * p >= 99 * CAST(max30 AS DECIMAL(18,6)), FALSE) AS is_at_30day_high,
    scrape_date, pos, len
  FROM m
)
"""

FACT_PRICE_HISTORY_SQL = _FACT_BASE_SQL + """
SELECT * EXCLUDE (pos, len) FROM f
"""

GOOD_DEALS_SQL = _FACT_BASE_SQL + """
SELECT * EXCLUDE (pos, len) FROM f
WHERE pos = len AND price_status = 'Good Deal' AND current_price > 0
"""

PREVIOUS_PRICES_FAN_OUT_SQL = """
WITH s AS (
  SELECT product_id, category, price, scrape_timestamp, dt, name, brand,
         CAST(timezone('UTC', scrape_timestamp) AS DATE) AS scrape_date
  FROM silver_history
), lagged AS (
  SELECT product_id, scrape_date, category AS lag_category,
         LAG(price) OVER (PARTITION BY product_id, category
                          ORDER BY scrape_date ASC NULLS FIRST, scrape_timestamp ASC NULLS FIRST,
                                   dt ASC NULLS FIRST, price ASC NULLS FIRST, name ASC NULLS FIRST,
                                   brand ASC NULLS FIRST) AS previous_price
  FROM s
)
SELECT s.product_id, s.category, s.scrape_date, s.price AS current_price, l.previous_price, l.lag_category
FROM s LEFT JOIN lagged l ON s.product_id = l.product_id AND s.scrape_date = l.scrape_date
"""
