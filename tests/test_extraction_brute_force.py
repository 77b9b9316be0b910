"""Extraction value rules against the same rules in plain Python, over every stored page."""

import hashlib
import os
import re
from urllib.parse import urlparse

import pytest

from shelfscope import jobs
from shelfscope.extraction.html_capture import capture_product, capture_search_hits


def _price(text):
    if text is None:
        return None
    m = re.search(r"[0-9,]+\.[0-9]+|[0-9]+", text)
    return float(m.group(0).replace(",", "")) if m else None


def _rating(text):
    if text is None:
        return None
    m = re.search(r"[0-9.]+", text)
    if not m:
        return None
    try:
        r = float(m.group(0))
    except ValueError:
        return None
    if 5 < r <= 10:
        r /= 2
    elif 10 < r <= 100:
        r /= 20
    return min(5.0, r)


def _product_id(url, id_value):
    m = re.search(r"product[/_-]id[/_-]?=?([A-Za-z0-9]+)", url, re.IGNORECASE)
    if m:
        return m.group(1)
    if id_value:
        return id_value
    seg = url.split("/")[-1].split("?")[0]
    if seg and len(seg) <= 50:
        return seg
    return "p" + hashlib.md5(url.encode("utf-8")).hexdigest()[:16]


def _images(url, images):
    p = urlparse(url)
    return [f"{p.scheme}://{p.netloc}{v}" if v.startswith("/") else v for v in images]


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_product_rules(spark, folder):
    pages = [r for r in spark.read.parquet(os.path.join(folder, "product_pages.parquet")).collect()
             if r.status < 400 and r.html is not None]
    expected = {}
    for r in pages:
        cap = capture_product(r.html)
        stock = (("in stock" in cap["stock_text"].lower() or "available" in cap["stock_text"].lower())
                 if cap["stock_found"] else not cap["sold_out"])
        reviews = 0
        if cap["reviews_found"]:
            m = re.search(r"[0-9]+", cap["reviews_text"])
            reviews = int(m.group(0)) if m else None
        expected[(r.url, r.fetched_at)] = (_product_id(r.url, cap["id_value"]), _price(cap["price_text"]),
                                           cap["brand_text"] if cap["brand_text"] is not None else "Unknown",
                                           _rating(cap["rating_text"]), reviews, stock,
                                           _images(r.url, cap["images"]))
    parts = {name: {(x.url, x.fetched_at): x[2] for x in getattr(jobs, name)(spark, folder).collect()}
             for name in ("extract_product_id", "extract_price", "extract_brand", "extract_rating",
                          "extract_review_count", "extract_stock_status", "extract_image_urls")}
    for i, name in enumerate(parts):
        got = parts[name]
        assert set(got) == set(expected), name
        for key, want in expected.items():
            value = got[key]
            if isinstance(want[i], float) and value is not None:
                assert abs(value - want[i]) < 1e-12, (name, key, value, want[i])
            else:
                assert value == want[i], (name, key, value, want[i])


def test_search_hits(spark, folder):
    expected = []
    for r in spark.read.parquet(os.path.join(folder, "search_pages.parquet")).collect():
        for rank, h in enumerate(capture_search_hits(r.html), 1):
            expected.append((r.search_term, r.fetched_at, rank, h["title"], h["url"], h["description"]))
    got = [tuple(x) for x in jobs.extract_search_hits(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
