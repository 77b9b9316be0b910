"""Shop and product reports against plain Python versions over stored tables with nulls and repeated rows."""

import math
import os
import re
from collections import Counter, defaultdict
from decimal import Decimal
from statistics import fmean

import pytest

from shelfscope import jobs
from tests.helpers import assert_same_rows, normalize_value, rows_of


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "odd")


def stored(spark, tables, name):
    return spark.read.parquet(f"{tables}/{name}.parquet").collect()


def counted(rows):
    return Counter(tuple(normalize_value(v) for v in row) for row in rows)


def is_price(p):
    return p is not None and 0 < p < math.inf


def test_compare_shop_prices(spark, tables):
    offers = defaultdict(dict)
    for r in stored(spark, tables, "raw_products"):
        host = re.split(r"[/?#:]", (r.url or "").split("://", 1)[-1])[0].lower()
        shop = host.removeprefix("www.")
        if r.product_id is not None and r.in_stock and is_price(r.price) and r.price <= 10_000 and shop:
            found = offers[r.dt, r.product_id]
            found[shop] = min(r.price, found.get(shop, r.price))
    expected = []
    for (dt, product), shops in offers.items():
        low, high = min((p, s) for s, p in shops.items()), max(shops.values())
        expected.append((dt, product, len(shops), low[1], low[0], high, 100 * (high - low[0]) / high))
    assert_same_rows(rows_of(jobs.compare_shop_prices(spark, tables)), counted(expected))


def test_stock_outages(spark, tables):
    days = defaultdict(dict)
    for r in stored(spark, tables, "silver_history"):
        if r.product_id is not None:
            days[r.product_id][r.dt] = days[r.product_id].get(r.dt, False) or r.in_stock
    expected = []
    for product, seen in days.items():
        run = []
        for dt in [*sorted(seen), None]:
            if dt and not seen[dt]:
                run.append(dt)
            elif run:
                expected.append((product, run[0], run[-1], len(run), dt))
                run = []
    assert_same_rows(rows_of(jobs.stock_outages(spark, tables)), counted(expected))


def test_rating_history(spark, tables):
    days = defaultdict(list)
    for r in stored(spark, tables, "silver_history"):
        if r.product_id is not None and r.rating > 0:
            days[r.product_id, r.dt].append((r.rating, r.num_reviews))
    expected, last = [], {}
    for (product, dt), found in sorted(days.items()):
        rating, reviews = (max(column) for column in zip(*found))
        before = last.get(product)
        expected.append((product, dt, rating, reviews, *((before[0], rating - before[1], reviews - before[2]) if before else (None,) * 3)))
        last[product] = dt, rating, reviews
    assert_same_rows(rows_of(jobs.rating_history(spark, tables)), counted(expected))


def test_category_price_index(spark, tables):
    days = {}
    for r in stored(spark, tables, "silver_history"):
        if r.product_id is not None and is_price(r.price):
            key = r.category, r.dt.replace(day=1), r.product_id, r.dt
            days[key] = min(r.price, days.get(key, r.price))
    logs = defaultdict(lambda: defaultdict(list))
    for (category, month, product, _), price in days.items():
        logs[category, month][product].append(math.log(price))
    expected, last = [], {}
    for (category, month), products in sorted(logs.items()):
        level = {p: fmean(v) for p, v in products.items()}
        before, index = last.get(category, ({}, 100.0))
        both = [level[p] - before[p] for p in level if p in before]
        ratio = math.exp(fmean(both)) if both else None
        index *= ratio or 1
        expected.append((category, month, len(level), len(both), ratio, index))
        last[category] = level, index
    assert_same_rows(rows_of(jobs.category_price_index(spark, tables)), counted(expected))


def test_find_misread_prices(spark, tables):
    priced = defaultdict(list)
    for r in stored(spark, tables, "raw_products"):
        if r.product_id is not None and is_price(r.price):
            priced[r.product_id].append(r)
    expected = []
    for rows in priced.values():
        usual = sorted(r.price for r in rows)[(len(rows) - 1) // 2]
        expected += [(r.url, r.scrape_date, r.product_id, r.price, r.dt, usual, r.price / usual)
                     for r in rows if r.price / usual > 10 or r.price / usual < 0.1]
    assert expected
    assert_same_rows(rows_of(jobs.find_misread_prices(spark, tables)), counted(expected))


def test_fetch_backlog(spark, tables):
    tried = defaultdict(list)
    for r in stored(spark, tables, "product_pages"):
        tried[r.url].append(r)
    hits = defaultdict(list)
    for r in jobs.top_hits_per_term(spark, tables).collect():
        if r.url and not any(p.status < 400 and p.html is not None for p in tried[r.url]):
            hits[r.url].append(r.fetched_at)
    expected = [(url, len(found), max(found), len(tried[url]), *max(((p.fetched_at, p.status) for p in tried[url]), default=(None, None)))
                for url, found in hits.items()]
    assert_same_rows(rows_of(jobs.fetch_backlog(spark, tables)), counted(expected))


def test_file_arrival_status(spark, tables):
    landed = {r.file_path: r.modified_at for r in stored(spark, tables, "raw_batches")}
    expected = []
    for r in stored(spark, tables, "expected_files"):
        at = landed.get(r.file_path)
        late = None if at is None else (at - r.due_at).total_seconds() / 3600
        dataset = re.search("landing/([^/]+)/", r.file_path)
        expected.append((r.file_path, dataset and dataset[1], r.due_at, at, late, late is None or late > 24))
    assert_same_rows(rows_of(jobs.file_arrival_status(spark, tables)), counted(expected))


def test_reading_measures_are_those_of_plain_windows(spark, tables):
    from shelfscope.operators.price_history import reading_price_history

    readings = spark.read.parquet(f"{tables}/price_readings.parquet")
    series = defaultdict(list)
    mean = lambda prices: float(sum(Decimal(repr(p)) for p in prices)) / len(prices)
    first = lambda v: (v is not None, v)
    for r in readings.collect():
        series[r.product_id, r.category].append(r)
    expected = Counter()
    for (product, category), rows in series.items():
        rows.sort(key=lambda r: (first(r.scrape_timestamp), first(r.dt), first(r.price)))
        for i, r in enumerate(rows):
            last7, last30 = ([x.price for x in rows[max(0, i - n + 1):i + 1]] for n in (7, 30))
            expected[tuple(normalize_value(v) for v in (product, category, r.scrape_timestamp, r.price, rows[i - 1].price if i else None,
                                                         mean(last7), mean(last30), min(last30), max(last30)))] += 1
    columns = ["product_id", "category", "scrape_timestamp", "current_price", "previous_price", "price_7day_avg", "price_30day_avg",
               "price_30day_min", "price_30day_max"]
    whole = reading_price_history(readings)
    found = Counter(tuple(normalize_value(v) for v in r) for r in whole.select(*columns).collect())
    assert_same_rows(found, expected)
    # The longest series holds most rows; cut into blocks it has the same figures.
    assert_same_rows(rows_of(reading_price_history(readings, long_series_rows=5000, rows_per_block=1000)), rows_of(whole))
