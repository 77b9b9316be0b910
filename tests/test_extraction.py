"""Page extraction rules on pages built by the tests (made-up shops and products)."""

import datetime as dt

import pandas as pd
import pyarrow as pa

from shelfscope.extraction import pages
from shelfscope.extraction.html_capture import capture_product, capture_search_hits

FETCHED = dt.datetime(2025, 5, 1, 1, 0, tzinfo=dt.timezone.utc)
PAGE_DDL = "url string, html string, fetched_at timestamp, status int"


def _pages(spark, items):
    return spark.createDataFrame([(u, h, FETCHED, s) for u, h, s in items], PAGE_DDL)


def _value(spark, fn, html, url="https://shop.example/item/X1", column=None):
    out = fn(_pages(spark, [(url, html, 200)])).collect()
    assert len(out) == 1
    return out[0][column]


def test_price_examples(spark):
    cases = {"$1,299.99": 1299.99, "$1,299": 1.0, "Was $50 now $39.99": 50.0, "Call us": None}
    for text, want in cases.items():
        html = f'<div><span class="price">{text}</span></div>'
        assert _value(spark, pages.extract_price, html, column="price") == want, text


def test_price_element_is_first_in_document_order(spark):
    html = '<p itemprop="price">7</p><span class="price">9.50</span>'
    assert _value(spark, pages.extract_price, html, column="price") == 7.0


def test_rating_examples(spark):
    cases = {"4.5 out of 5": 4.5, "8.6": 4.3, "92%": 4.6, "250": 5.0, "Avg. 4.5": None}
    for text, want in cases.items():
        html = f'<span class="rating">{text}</span>'
        got = _value(spark, pages.extract_rating, html, column="rating")
        assert (got is None and want is None) or abs(got - want) < 1e-12, text
    attr_only = '<span class="product-rating" data-rating="9"></span>'
    assert _value(spark, pages.extract_rating, attr_only, column="rating") == 4.5
    assert _value(spark, pages.extract_rating, "<p>none</p>", column="rating") is None


def test_review_count_examples(spark):
    cases = {"87 reviews": 87, "1,234 reviews": 1, "(1523)": 1523, "none yet": None}
    for text, want in cases.items():
        html = f'<span class="review-count">{text}</span>'
        assert _value(spark, pages.extract_review_count, html, column="num_reviews") == want
    assert _value(spark, pages.extract_review_count, "<p></p>", column="num_reviews") == 0


def test_stock_rules(spark):
    cases = {'<div class="stock">In Stock</div>': True, '<div class="availability">Out of stock</div>': False,
             '<div class="stock">Unavailable</div>': True,
             '<link itemprop="availability" href="/x">Available now</link>': False,
             '<p class="sold-out">gone</p>': False, '<p data-availability="out-of-stock"></p>': False,
             "<p>nothing</p>": True}
    for html, want in cases.items():
        assert _value(spark, pages.extract_stock_status, html, column="in_stock") is want, html


def test_brand_and_product_id(spark):
    assert _value(spark, pages.extract_brand, "<p>x</p>", column="brand") == "Unknown"
    assert _value(spark, pages.extract_brand, '<b class="brand">  </b>', column="brand") == ""
    html = '<div data-product-id="ZZ9"></div>'
    assert _value(spark, pages.extract_product_id, html, url="https://a.example/p?product_id=AB12",
                  column="product_id") == "AB12"
    assert _value(spark, pages.extract_product_id, html, url="https://a.example/p/", column="product_id") == "ZZ9"
    assert _value(spark, pages.extract_product_id, "<p></p>", url="https://a.example/x/B0C?v=1",
                  column="product_id") == "B0C"
    import hashlib
    url = "https://a.example/x/"
    want = "p" + hashlib.md5(url.encode()).hexdigest()[:16]
    assert _value(spark, pages.extract_product_id, "<p></p>", url=url, column="product_id") == want


def test_image_urls(spark):
    html = ('<img itemprop="image" src="/a.jpg"><div class="product-photo"><img data-src="//cdn.x/b.jpg">'
            '<img src=""><img src="https://c/c.jpg"></div><img src="/skip.jpg">')
    got = _value(spark, pages.extract_image_urls, html, url="https://shop.example:8080/p/1", column="image_urls")
    assert got == ["https://shop.example:8080/a.jpg", "https://shop.example:8080//cdn.x/b.jpg", "https://c/c.jpg"]


def test_failed_fetches_are_skipped(spark):
    df = _pages(spark, [("u1", "<p></p>", 404), ("u2", None, 200), ("u3", "<p></p>", 301)])
    assert [r.url for r in pages.extract_brand(df).collect()] == ["u3"]


def test_lenient_reading():
    html = ('<script>var s = "<span class=brand>Fake</span>";</script><!-- <span class="brand">C</span> -->'
            '<ul class="breadcrumb"><li>Home<li>Audio &amp; Video</ul><span class="brand">Real &eacute;</span>')
    cap = capture_product(html)
    assert cap["brand_text"] == "Real é"
    assert cap["breadcrumbs"] == ["HomeAudio & Video", "Audio & Video"]


def test_search_hits():
    html = ('<div class="g"><div class="r"><a href="u1"> One </a></div><span class="st"> s1 </span></div>'
            '<div class="g"><a href="ad">Ad</a></div>'
            '<div class="g"><div class="r"><a>Two</a></div></div>')
    assert capture_search_hits(html) == [{"title": "One", "url": "u1", "description": "s1"},
                                         {"title": "Two", "url": None, "description": ""}]


def test_categories_fall_back_to_search_term(spark):
    hits = spark.createDataFrame([("smart plug", FETCHED, 1, "T", "u", "d"), ("plug", FETCHED, 1, "T", "v", "d")],
                                 "search_term string, fetched_at timestamp, rank int, title string, url string, "
                                 "description string")
    captured = pages.capture_pages(_pages(spark, [("u", "<p></p>", 200), ("v", "<p></p>", 200)]))
    got = {r.url: r.categories for r in pages.extract_categories(pages.join_hits_to_pages(hits, captured)).collect()}
    assert got == {"u": ["smart"], "v": ["Uncategorized"]}


def test_corrected_readings(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([("$1,299", "1,234 reviews", "Unavailable", "//cdn.x/a.jpg"),
                                ("$1,299.50", "87", "In stock", "/b.jpg")], "p string, r string, s string, i string")
    out = df.select(pages.price_rule(F.col("p"), corrected=True).alias("p"),
                    pages.review_count_rule(F.lit(True), F.col("r"), corrected=True).alias("r"),
                    pages.stock_rule(F.lit(True), F.col("s"), F.lit(False), corrected=True).alias("s"),
                    pages.image_urls_rule(F.lit("https://h.example/x"), F.array("i"), corrected=True).alias("i"))
    rows = out.collect()
    assert (rows[0].p, rows[0].r, rows[0].s, rows[0].i) == (1299.0, 1234, False, ["https://cdn.x/a.jpg"])
    assert (rows[1].p, rows[1].r, rows[1].s, rows[1].i) == (1299.5, 87, True, ["https://h.example/b.jpg"])


def test_unknown_marked_sections_are_comments(spark):
    # Pages made up around a section that no browser knows.
    html = '<![foo]><div class="price">$12.50</div>'
    assert _value(spark, pages.extract_price, html, column="price") == 12.5
    hits = capture_search_hits('<![foo]><div class="g"><h3 class="r"><a href="https://s.example/1">T</a></h3></div><![if')
    assert [h["url"] for h in hits] == ["https://s.example/1"]


def test_unreadable_page_is_reported(monkeypatch):
    def fail(html):
        raise ValueError(html)

    monkeypatch.setattr(pages, "capture_product", fail)
    row = pages._capture_products_batch(pd.Series(["x"])).iloc[0]
    assert row["error"] == "ValueError: x" and row["images"] is None


def test_a_batch_is_read_a_few_pages_at_a_time(monkeypatch):
    sizes, capture = [], pages._capture_products_batch
    monkeypatch.setattr(pages, "_capture_products_batch", lambda html: sizes.append(len(html)) or capture(html))
    count = 2 * pages.PAGES_AT_ONCE + 1
    found = pages._capture_products(pa.array([f'<p class="price">{k}</p>' for k in range(count)])).to_pylist()
    assert [row["price_text"] for row in found] == [str(k) for k in range(count)]
    assert max(sizes) == pages.PAGES_AT_ONCE
    assert len(pages._capture_products(pa.array([], "string"))) == 0
