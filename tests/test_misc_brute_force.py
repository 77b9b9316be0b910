"""Remaining jobs against plain-Python computations over the stored tables."""

import datetime as dt
import math
import os
import re
from collections import Counter

import duckdb
import pytest

from shelfscope import jobs
from shelfscope.extraction.html_capture import capture_product, capture_search_hits
from shelfscope.operators import catalog, price_history

AS_OF = dt.datetime(2025, 6, 29, tzinfo=dt.timezone.utc)


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _missing(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


def _time_ok(s):
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}", s):
        return False
    try:
        dt.datetime.strptime(s, "%Y-%m-%dT%H:%M:%S.%f")
        return True
    except ValueError:
        return False


def test_quarantine_and_summaries(spark, folder):
    raw = [r.asDict() for r in spark.read.parquet(os.path.join(folder, "raw_products.parquet")).collect()]
    ids = Counter((r["dt"], r["product_id"]) for r in raw if r["product_id"] is not None)
    want = Counter()
    for r in raw:
        failed = []
        for c in ("url", "scrape_date", "product_id", "name", "price", "in_stock", "brand", "categories"):
            gone = _missing(r[c]) and not (c == "name" and r["title"] is not None)
            if gone:
                failed.append(f"not_null:{c}")
        if not _missing(r["price"]) and not 0 <= r["price"] <= 10_000:
            failed.append("between:price")
        if not _missing(r["rating"]) and not 0 <= r["rating"] <= 5:
            failed.append("between:rating")
        if r["url"] is not None and not re.search(r"^https?://", r["url"]):
            failed.append("regex:url")
        if r["scrape_date"] is not None and not _time_ok(r["scrape_date"]):
            failed.append("time_format:scrape_date")
        if r["product_id"] is not None and ids[(r["dt"], r["product_id"])] > 1:
            failed.append("unique:product_id")
        want[(r["url"], r["dt"], r["product_id"], tuple(sorted(failed)))] += 1
    got = Counter((r.url, r.dt, r.product_id, tuple(r.failed_rules))
                  for r in jobs.quarantine_rows(spark, folder).collect())
    assert got == want
    suite = {}
    for r in jobs.validate_raw_suite(spark, folder).collect():
        suite.setdefault(r.dt, []).append(r)
    for s in jobs.validation_summary(spark, folder).collect():
        rules = suite[s.dt]
        failed = [r for r in rules if not r.success]
        assert s.success == (not failed)
        counts = [r.unexpected_count for r in failed if r.unexpected_count is not None]
        assert s.failure_rate == (max(counts) / rules[0].element_count if counts else 0.0)
        assert s.failed_rules == sorted(f"{r.rule_type}:{r.column or ''}" for r in failed)


def test_gold_checks(spark, folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW silver_history AS SELECT * FROM read_parquet('{folder}/silver_history.parquet')")
    dim = con.execute(catalog.DIM_PRODUCT_SQL).fetchall()
    fact = con.execute(price_history.FACT_PRICE_HISTORY_SQL + "").fetchall()
    dim_ids = Counter(r[0] for r in dim)
    keys = Counter((r[0], r[3], r[15]) for r in fact if not (r[0] is None and r[3] is None and r[15] is None))
    want = {
        "dim_key_unique": sum(n for n in dim_ids.values() if n > 1),
        "fact_key_unique": sum(n for n in keys.values() if n > 1),
        "fact_references_dim": sum(1 for r in fact if r[0] is None or r[0] not in dim_ids),
        "rating_category_in_set": 0, "price_category_in_set": 0, "price_trend_in_set": 0,
        "price_status_in_set": 0, "min_le_max": sum(1 for r in dim if r[7] > r[8]),
    }
    got = {r.rule: r.unexpected_count for r in jobs.validate_gold(spark, folder).collect()}
    assert got == want
    orphans = Counter((r[0], r[3], r[15]) for r in fact if r[0] is None or r[0] not in dim_ids)
    got = Counter({(r.product_id, r.category, r.scrape_date): r.orphan_rows
                   for r in jobs.check_references(spark, folder).collect()})
    assert got == orphans


def test_freshness_and_assets(spark, folder):
    files = spark.read.parquet(os.path.join(folder, "raw_batches.parquet")).collect()
    newest = {}
    for f in files:
        m = re.search(r"landing/([^/]+)/", f.file_path)
        if m:
            newest[m.group(1)] = max(newest.get(m.group(1), f.modified_at), f.modified_at)
    for r in jobs.data_freshness(spark, folder).collect():
        last = newest.get(r.dataset)
        if last is None:
            assert r.last_modified is None and r.is_delayed
        else:
            last = last if last.tzinfo else last.astimezone(dt.timezone.utc)
            hours = (AS_OF - last).total_seconds() / 3600
            assert abs(r.hours_since_update - hours) < 1e-9 and r.is_delayed == (hours > 24)
    listed = {r.file_path: r for r in jobs.list_assets(spark, folder).collect()}
    for f in files:
        m = re.search(r"(^|/)landing/([^/]+)/dt=(\d{4}-\d{2}-\d{2})/([^/]+\.json)$", f.file_path)
        ok = False
        if m:
            try:
                day = dt.date.fromisoformat(m.group(3))
                ok = True
            except ValueError:
                ok = False
        assert (f.file_path in listed) == ok
        if ok:
            r = listed[f.file_path]
            assert (r.asset_name, r.batch_date, r.file_name, r.length) == (m.group(2), day, m.group(4), f.length)


def test_hits_joined_to_pages(spark, folder):
    pages = [r for r in spark.read.parquet(os.path.join(folder, "product_pages.parquet")).collect()
             if r.status < 400 and r.html is not None]
    by_url = {}
    for p in pages:
        by_url.setdefault(p.url, []).append(p)
    want, cats = Counter(), Counter()
    for s in spark.read.parquet(os.path.join(folder, "search_pages.parquet")).collect():
        for rank, h in enumerate(capture_search_hits(s.html)[:5], 1):
            for p in by_url.get(h["url"], []):
                want[(s.search_term, s.fetched_at, rank, h["url"], h["title"], p.fetched_at, p.status)] += 1
                cap = capture_product(p.html)
                words = s.search_term.split()
                c = (cap["breadcrumbs"] or cap["category_tags"]
                     or ([words[0]] if len(words) > 1 else ["Uncategorized"]))
                cats[(h["url"], p.fetched_at, s.search_term, tuple(c))] += 1
    got = Counter(tuple(r) for r in jobs.join_hits_to_pages(spark, folder).collect())
    assert got == want
    got = Counter((r.url, r.page_fetched_at, r.search_term, tuple(r.categories))
                  for r in jobs.extract_categories(spark, folder).collect())
    assert got == cats
