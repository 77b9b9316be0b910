"""Gold models against their reference SQL on stored data, plus hand-built series."""

import datetime as dt

from pyspark.sql import functions as F

from shelfscope.operators import catalog, price_history
from shelfscope.sources.tables import read_table
from tests.helpers import assert_same_rows, duck_rows, rows_of


def test_fact_matches_reference_sql(spark, sf001):
    silver = read_table(spark, sf001, "silver_history")
    fact = price_history.fact_price_history(silver)
    cols = fact.columns
    assert_same_rows(rows_of(fact), duck_rows(price_history.FACT_PRICE_HISTORY_SQL, sf001, ["silver_history"], cols))


def test_good_deals_match_reference_sql(spark, sf001):
    silver = read_table(spark, sf001, "silver_history")
    deals = price_history.good_deals(silver)
    assert_same_rows(rows_of(deals), duck_rows(price_history.GOOD_DEALS_SQL, sf001, ["silver_history"], deals.columns))


def test_fan_out_matches_reference_sql(spark, sf001):
    silver = read_table(spark, sf001, "silver_history")
    out = price_history.previous_prices_fan_out(silver)
    assert_same_rows(rows_of(out), duck_rows(price_history.PREVIOUS_PRICES_FAN_OUT_SQL, sf001,
                                             ["silver_history"], out.columns))


def test_dim_matches_reference_sql(spark, sf001):
    silver = read_table(spark, sf001, "silver_history")
    dim = catalog.dim_product(silver)
    assert_same_rows(rows_of(dim), duck_rows(catalog.DIM_PRODUCT_SQL, sf001, ["silver_history"], dim.columns))


def test_price_stats_match_reference_sql(spark, sf001):
    silver = read_table(spark, sf001, "silver_history")
    stats = catalog.product_price_stats(silver)
    assert_same_rows(rows_of(stats), duck_rows(catalog.PRODUCT_PRICE_STATS_SQL, sf001,
                                               ["silver_history"], stats.columns))


SILVER_DDL = ("product_id string, name string, brand string, category string, price double, "
              "scrape_timestamp timestamp, dt date")


def _ts(day, hour=1):
    return dt.datetime(2025, 1, day, hour, tzinfo=dt.timezone.utc)


def test_fact_series_brute_force(spark):
    prices = [100.0, 106.0, 100.7, 0.0, 50.0, 40.0, 95.0, 100.0, 104.0]
    rows = [("A", "n", "b", "c", p, _ts(i + 1), dt.date(2025, 1, i + 1)) for i, p in enumerate(prices)]
    rows.append(("A", "n", "b", "other", 10.0, _ts(1), dt.date(2025, 1, 1)))
    rows.append((None, "x", "b", "c", 5.0, None, dt.date(2025, 1, 2)))
    fact = price_history.fact_price_history(spark.createDataFrame(rows, SILVER_DDL))
    got = {(r.category, r.scrape_date): r for r in fact.where("product_id = 'A'").collect()}
    for i, p in enumerate(prices):
        r = got[("c", dt.date(2025, 1, i + 1))]
        prev = prices[i - 1] if i else None
        window7, window30 = prices[max(0, i - 6):i + 1], prices[max(0, i - 29):i + 1]
        assert r.previous_price == prev
        assert abs(r.price_7day_avg - sum(window7) / len(window7)) < 1e-9
        assert abs(r.price_30day_avg - sum(window30) / len(window30)) < 1e-9
        assert r.price_30day_min == min(window30) and r.price_30day_max == max(window30)
        if prev is None:
            assert r.price_change_pct == 0.0 and r.price_trend == "Stable"
        elif prev == 0:
            assert r.price_change_pct is None and r.price_trend == "Stable"
    by_day = {d.day: got[("c", d)] for (_, d) in got if _ == "c"}
    assert by_day[2].price_trend == "Rising"      # +6%
    assert by_day[3].price_trend == "Stable"      # 100.7 / 106 - 1 is exactly -5%, not beyond it
    assert by_day[6].price_trend == "Falling"     # -20%
    lonely = fact.where("product_id is null").collect()
    assert len(lonely) == 1 and lonely[0].is_at_30day_low and lonely[0].previous_price is None


def test_trend_threshold_is_exact(spark):
    rows = [("A", "n", "b", "c", 100.0, _ts(1), dt.date(2025, 1, 1)),
            ("A", "n", "b", "c", 105.0, _ts(2), dt.date(2025, 1, 2)),
            ("A", "n", "b", "c", 99.75, _ts(3), dt.date(2025, 1, 3))]
    fact = price_history.fact_price_history(spark.createDataFrame(rows, SILVER_DDL)).orderBy("scrape_date")
    trends = [r.price_trend for r in fact.collect()]
    assert trends == ["Stable", "Stable", "Stable"]   # +5% and -5% exactly are not beyond the band


def test_dim_groups_and_labels(spark):
    rows = [("A", "n1", "b", "c1", 10.0, _ts(1), dt.date(2025, 1, 1)),
            ("A", "n1", "b", "c2", 10.0, _ts(1), dt.date(2025, 1, 1)),
            ("A", None, "b", "c1", 30.0, _ts(2), dt.date(2025, 1, 2)),
            (None, "n", "b", "c1", 1.0, _ts(2), dt.date(2025, 1, 2))]
    df = spark.createDataFrame(rows, SILVER_DDL)
    df = df.selectExpr("*", "4.5 as rating", "3 as num_reviews", "true as in_stock")
    dim = {r.product_name: r for r in catalog.dim_product(df).collect()}
    assert set(dim) == {"n1", None}
    assert dim["n1"].categories == ["c1", "c2"] and dim["n1"].avg_price == 50.0 / 3
    assert dim["n1"].price_category == "Discount"      # 10 < 0.9 * 16.67
    assert dim[None].price_category == "Premium"       # 30 > 1.1 * 16.67
    assert dim["n1"].rating_category == "Excellent" and dim["n1"].is_in_stock == 1


def test_dim_latest_by_time(spark):
    rows = [("A", "n", "b", "c", 30.0, _ts(1), dt.date(2025, 1, 1)),
            ("A", "n", "b", "c", 20.0, _ts(5), dt.date(2025, 1, 5))]
    df = spark.createDataFrame(rows, SILVER_DDL).selectExpr("*", "4.0 as rating", "1 as num_reviews",
                                                            "true as in_stock")
    assert catalog.dim_product(df).first().latest_price == 30.0
    newest = catalog.dim_product(df, latest="by_time").first()
    assert newest.latest_price == 20.0 and newest.price_category == "Discount"   # 20 < 0.9 * 25


def test_split_path_equals_window_path(spark, sf001):
    silver = read_table(spark, sf001, "silver_history")
    # Make one id-less series long by folding every row of one category into it.
    tilted = silver.selectExpr("*").withColumn(
        "product_id", F.when(F.col("category") == "Headphones", F.lit(None)).otherwise(F.col("product_id")))
    # Prices made up for the test: some are no numbers or infinite.
    odd = F.abs(F.hash("name", "dt")) % 50
    tilted = tilted.withColumn("price", F.when(odd == 0, float("nan")).when(odd == 1, float("inf"))
                               .when(odd == 2, F.lit(None)).otherwise(F.col("price")))
    whole = price_history.fact_price_history(tilted, long_series_rows=None)
    split = price_history.fact_price_history(tilted, long_series_rows=40, rows_per_block=97)
    assert_same_rows(rows_of(split), rows_of(whole))
    deals_whole = price_history.good_deals(tilted, long_series_rows=None)
    deals_split = price_history.good_deals(tilted, long_series_rows=40, rows_per_block=97)
    assert_same_rows(rows_of(deals_split), rows_of(deals_whole))
