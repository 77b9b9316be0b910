"""Raw-to-silver cleaning on hand-built rows, including odd ones."""

import datetime as dt

from shelfscope.operators.cleaning import SILVER_COLUMNS, raw_to_silver
from shelfscope.sources.raw_layer import RAW_SCHEMA_WITH_DT

AS_OF = dt.datetime(2025, 6, 29, tzinfo=dt.timezone.utc)
D1 = dt.date(2025, 3, 1)


def raw_row(**kw):
    base = dict(url="https://s.example/p/1", scrape_date="2025-03-01T01:00:00.000001", product_id="P1",
                title="Title", name="Name", price=10.0, description="d", rating=4.0, num_reviews=3,
                in_stock=True, brand="Brand", categories=["Cat"], image_urls=[], search_term="smart plug",
                dt=D1)
    base.update(kw)
    return tuple(base[f.name] for f in RAW_SCHEMA_WITH_DT.fields)


def clean(spark, rows):
    return raw_to_silver(spark.createDataFrame(rows, RAW_SCHEMA_WITH_DT), as_of=AS_OF)


def test_columns_and_defaults(spark):
    out = clean(spark, [raw_row(name=None, title="  Big \t Box  ", price=None, rating=None, num_reviews=None,
                                in_stock=None, description=None, brand=None, categories=None)]).collect()
    assert len(out) == 1
    r = out[0]
    assert list(r.asDict()) == SILVER_COLUMNS
    assert r.name == "Big Box" and r.price == 0.0 and r.rating == 0.0 and r.num_reviews == 0
    assert r.in_stock is False and r.description == "No description available" and r.brand == "Unknown"
    assert r.categories == ["smart"] and r.category == "smart"
    assert r.data_source == "web_scraper" and r.processed_at.replace(tzinfo=None) == AS_OF.replace(tzinfo=None)


def test_name_rules(spark):
    rows = [raw_row(product_id=str(i), name=n) for i, n in enumerate(["", "\tLead tab", "a\u00a0 b", " x  y "])]
    names = {r.product_id: r.name for r in clean(spark, rows).collect()}
    assert names["0"] == ""                 # empty name does not take the title
    assert names["1"] == " Lead tab"        # only spaces are trimmed
    assert names["2"] == "a\u00a0 b"        # the no-break space is not ASCII whitespace
    assert names["3"] == "x y"


def test_explode_and_category_fallbacks(spark):
    rows = [raw_row(product_id="E", categories=[]),
            raw_row(product_id="N", categories=["A", None]),
            raw_row(product_id="T", categories=None, search_term=None),
            raw_row(product_id="S", categories=None, search_term=" lead")]
    got = sorted((r.product_id, r.category) for r in clean(spark, rows).collect())
    assert got == [("N", "A"), ("N", "Uncategorized"), ("S", ""), ("T", "Uncategorized")]


def test_brand_and_timestamps(spark):
    rows = [raw_row(product_id="1", brand="  ACME Co ", scrape_date="2025-03-01 02:03:04"),
            raw_row(product_id="2", brand="Unknown", scrape_date="2025-03-01T02:03:04.5+02:00"),
            raw_row(product_id="3", scrape_date="n/a"),
            raw_row(product_id="4", scrape_date="01/03/2025 10:00")]
    got = {r.product_id: r for r in clean(spark, rows).collect()}
    assert got["1"].brand == "acme co" and got["2"].brand == "unknown"
    utc = dt.timezone.utc
    assert got["1"].scrape_timestamp.astimezone(utc) == dt.datetime(2025, 3, 1, 2, 3, 4, tzinfo=utc)
    assert got["2"].scrape_timestamp.astimezone(utc) == dt.datetime(2025, 3, 1, 0, 3, 4, 500000, tzinfo=utc)
    assert got["3"].scrape_timestamp is None and got["4"].scrape_timestamp is None


def test_dedup_prefers_newest_then_smallest_url(spark):
    rows = [raw_row(url="u3", scrape_date="2025-03-01T01:00:00.000001"),
            raw_row(url="u2", scrape_date="2025-03-01T05:00:00.000001"),
            raw_row(url="u1", scrape_date="2025-03-01T05:00:00.000001"),
            raw_row(url="u0", scrape_date=None),
            raw_row(url="n1", product_id=None), raw_row(url="n0", product_id=None),
            raw_row(url="d2", dt=dt.date(2025, 3, 2))]
    got = sorted((str(r.dt), r.product_id or "", r.url) for r in clean(spark, rows).collect())
    assert got == [("2025-03-01", "", "n0"), ("2025-03-01", "P1", "u1"), ("2025-03-02", "P1", "d2")]


def test_dedup_is_stable_under_repartitioning(spark):
    rows = [raw_row(url=f"u{i % 7}", product_id=f"P{i % 3}", scrape_date=f"2025-03-01T0{i % 9}:00:00.000001")
            for i in range(60)]
    df = spark.createDataFrame(rows, RAW_SCHEMA_WITH_DT)
    a = raw_to_silver(df, as_of=AS_OF).collect()
    b = raw_to_silver(df.repartition(7), as_of=AS_OF).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
