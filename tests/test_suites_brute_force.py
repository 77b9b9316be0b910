"""The raw and silver suites against a pandas evaluation of the same rules."""

import datetime as dt
import math
import os
import re
from decimal import Decimal

import pytest

from shelfscope import jobs

RAW_COLS = ["url", "scrape_date", "product_id", "name", "price", "description", "rating", "num_reviews",
            "in_stock", "brand", "categories", "image_urls"]
SILVER_COLS = ["url", "scrape_date", "product_id", "name", "price", "description", "rating", "num_reviews",
               "in_stock", "brand", "category", "image_urls", "processed_at", "data_source", "scrape_timestamp"]
UNICODE_SPACE = re.compile(r"[\t\n\x0b\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{2,}")


def missing(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


def time_ok(s):
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}", s):
        return False
    try:
        dt.datetime.strptime(s, "%Y-%m-%dT%H:%M:%S.%f")
        return True
    except ValueError:
        return False


def value_rule(rows, col, bad, mostly="1"):
    vals = [r[col] for r in rows if not missing(r[col])]
    u = sum(1 for v in vals if bad(v))
    return len(vals), u, len(vals) == 0 or Decimal(len(vals) - u) >= Decimal(mostly) * len(vals)


def repeated(rows, key):
    counts = {}
    for r in rows:
        k = key(r)
        if k is not None:
            counts[k] = counts.get(k, 0) + 1
    ev = sum(counts.values())
    u = sum(n for n in counts.values() if n > 1)
    return ev, u, u == 0


def raw_expected(rows):
    n = len(rows)
    out = [("order", None, None, None, True), ("row_count", None, None, None, 1 <= n <= 10_000)]
    for c in ("url", "scrape_date", "product_id", "name", "price", "in_stock", "brand", "categories"):
        u = sum(1 for r in rows if missing(r[c]))
        out.append(("not_null", c, n, u, u == 0))
    for c in ("url", "scrape_date", "product_id", "name", "price", "rating", "num_reviews", "in_stock", "brand",
              "categories", "image_urls"):
        ev = sum(1 for r in rows if not missing(r[c]))
        out.append(("type", c, ev, 0, True))
    out.append(("between", "price", *value_rule(rows, "price", lambda v: v < 0 or v > 10_000)))
    out.append(("between", "rating", *value_rule(rows, "rating", lambda v: v < 0 or v > 5, "0.95")))
    out.append(("regex", "url", *value_rule(rows, "url", lambda v: not re.search(r"^https?://", v), "0.99")))
    out.append(("time_format", "scrape_date", *value_rule(rows, "scrape_date", lambda v: not time_ok(v), "0.95")))
    out.append(("unique", "product_id", *repeated(rows, lambda r: r["product_id"])))
    return out


def silver_expected(rows):
    n = len(rows)
    out = [("order", None, None, None, True), ("row_count", None, None, None, 1 <= n <= 100_000)]
    for c in ("url", "product_id", "name", "price", "brand", "category", "processed_at"):
        u = sum(1 for r in rows if missing(r[c]))
        out.append(("not_null", c, n, u, u == 0))
    for c in ("name", "price", "rating", "in_stock", "brand", "category"):
        out.append(("type", c, sum(1 for r in rows if not missing(r[c])), 0, True))
    out.append(("between", "price", *value_rule(rows, "price", lambda v: v < 0 or v > 10_000)))
    out.append(("between", "rating", *value_rule(rows, "rating", lambda v: v < 0 or v > 5, "0.99")))
    out.append(("regex", "url", *value_rule(rows, "url", lambda v: not re.search(r"^https?://", v), "0.99")))
    pair = (lambda r: None if r["product_id"] is None and r["category"] is None else (r["product_id"], r["category"]))
    out.append(("compound_unique", "product_id,category", *repeated(rows, pair)))
    out.append(("not_regex", "name", *value_rule(rows, "name", lambda v: bool(UNICODE_SPACE.search(v)), "0.99")))
    out.append(("in_set", "data_source", *value_rule(rows, "data_source", lambda v: v != "web_scraper")))
    for c in ("brand", "category"):
        out.append(("distinct_in_set", c, sum(1 for r in rows if not missing(r[c])), 0, True))
    return out


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("layer", ["raw", "silver"])
def test_suite_matches_brute_force(spark, folder, layer):
    if layer == "raw":
        table = spark.read.parquet(os.path.join(folder, "raw_products.parquet")).selectExpr(
            "dt", *[("coalesce(name, title) as name" if c == "name" else c) for c in RAW_COLS])
        result, expect = jobs.validate_raw_suite(spark, folder), raw_expected
    else:
        table = spark.read.parquet(os.path.join(folder, "silver_history.parquet")).select("dt", *SILVER_COLS)
        result, expect = jobs.validate_silver_suite(spark, folder), silver_expected
    by_dt = {}
    for r in table.collect():
        by_dt.setdefault(r.dt, []).append(r.asDict())
    got = {}
    for r in result.collect():
        got.setdefault(r.dt, []).append((r.rule_type, r.column, r.evaluated_count, r.unexpected_count, r.success,
                                         r.element_count))
    assert set(got) == set(by_dt)
    for day, rows in by_dt.items():
        want = [(*e, len(rows)) for e in expect(rows)]
        assert sorted(got[day], key=repr) == sorted(want, key=repr), day
