"""Repaired quarantine rows and withdrawn shops."""

import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pytest

from shelfscope import jobs
from shelfscope.operators import cleaning, quarantine
from shelfscope.plans import withdrawal
from shelfscope.sources.gold_layer import read_release
from shelfscope.sources.raw_layer import RAW_SCHEMA_WITH_DT
from tests.helpers import assert_same_rows, rows_of
from tests.test_whole_days import AS_OF, DAY, NEXT, raw_row


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "odd")


def in_utc(text):
    """A clearly written time as the scraper writes it, else None."""
    shape = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9:]{8})(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?", text)
    try:
        if shape:
            y, m, d, time, fraction, zone = shape.groups()
            found = dt.datetime.fromisoformat(f"{y}-{m}-{d}T{time}{(fraction or '.0').ljust(7, '0')}{(zone or 'Z').replace('Z', '+00:00')}")
        else:
            found = dt.datetime.strptime(text, "%d/%m/%Y %H:%M").replace(tzinfo=dt.timezone.utc) if len(text) == 16 else None
    except ValueError:
        return None
    return found and f"{found.astimezone(dt.timezone.utc):%Y-%m-%dT%H:%M:%S.%f}"


def repaired(row):
    new = dict(row)
    if row["url"]:
        scheme = re.match("https?://", row["url"], re.I)
        if scheme:
            new["url"] = scheme[0].lower() + row["url"][scheme.end():]
        elif "://" not in row["url"] and re.match("[A-Za-z0-9]", row["url"]):
            new["url"] = "https://" + row["url"]
    if row["scrape_date"] and "time_format:scrape_date" in row["failed_rules"]:
        new["scrape_date"] = in_utc(row["scrape_date"]) or row["scrape_date"]
    new["brand"] = "Unknown" if row["brand"] is None else row["brand"]
    changed = sorted(c for c in new if new[c] != row[c])
    mended = {"url": "regex:url", "scrape_date": "time_format:scrape_date", "brand": "not_null:brand"}
    return new | {"repaired_fields": changed, "failed_rules": [r for r in row["failed_rules"] if r not in {mended[c] for c in changed}]}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_repairs_of_stored_rows(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rejected = jobs.quarantine_rows(spark, tables).where("not valid").drop("valid")
    columns = [*rejected.columns[:-1], "repaired_fields", "failed_rules"]
    freeze = lambda r: tuple(repr(r[c]) for c in columns)
    found = jobs.repair_quarantined_rows(spark, tables)
    assert found.columns == columns
    expected = Counter(freeze(repaired(r.asDict())) for r in rejected.collect())
    assert_same_rows(Counter(map(freeze, found.collect())), expected)
    assert {c for k in expected for c in eval(k[-2])} == {"brand", "scrape_date", "url"}


def test_repaired_rows_move_and_odd_values_stay(spark, scratch):
    # Made up for the test.
    times = {"2025-03-01 09:00:00": "2025-03-01T09:00:00.000000", "2025-03-01T01:30:00.25+02:00": "2025-02-28T23:30:00.250000",
             "01/03/2025 07:05": "2025-03-01T07:05:00.000000", "31/02/2025 07:05": None, "2025-03-01T25:00:00": None, "2025-03-01T09:00:00\n": None, "n/a": None}
    rows = [raw_row(k, DAY, scrape_date=text) for k, text in enumerate(times)]
    rows += [raw_row(1, NEXT, url="HTTPS://Shop.example/A"), raw_row(2, NEXT, url="shop.example/a", brand=None)]
    raw, paths = spark.createDataFrame(rows, RAW_SCHEMA_WITH_DT), (f"{scratch}/valid", f"{scratch}/rejected")
    quarantine.write_quarantine(quarantine.tag_failed_rules(raw), *paths)
    for _ in range(2):
        found = {(r.dt, r.product_id): r for r in quarantine.repair_quarantine(raw, *paths).collect()}
        assert [found[DAY, f"P{k}"].scrape_date for k in range(len(times))] == [new or old for old, new in times.items()]
        assert (found[NEXT, "P1"].url, found[NEXT, "P2"].url) == ("https://Shop.example/A", "https://shop.example/a")
        assert found[NEXT, "P2"].repaired_fields == ["brand", "url"]
        stored = quarantine.read_quarantine(spark, raw.schema, *paths).collect()
        assert Counter((r.dt, r.stored_in) for r in stored) == {(DAY, "valid"): 3, (DAY, "quarantine"): 4, (NEXT, "valid"): 2}


def shop(url):
    host = re.split("[/?#:]", (url or "").split("://", 1)[-1])[0].lower()
    return host.removeprefix("www.")


def test_withdrawn_shop(spark, tables):
    raw = spark.read.parquet(f"{tables}/raw_products.parquet")
    rows = raw.collect()
    removed = Counter(r.dt for r in rows if shop(r.url) == jobs.WITHDRAWN_SHOP)
    left = spark.createDataFrame([r for r in rows if shop(r.url) != jobs.WITHDRAWN_SHOP], raw.schema)
    counts = defaultdict(Counter)
    for r in quarantine.tag_failed_rules(left).collect():
        counts[r.dt][r.valid] += 1
    silver = Counter(r.dt for r in cleaning.raw_to_silver(left, as_of=AS_OF).collect())
    expected = Counter({(d, n, counts[d][True], counts[d][False], silver[d]): 1 for d, n in removed.items()})
    assert expected
    assert_same_rows(Counter(map(tuple, jobs.withdraw_shop(spark, tables).collect())), expected)


def test_layers_are_as_if_the_shop_had_never_come(spark, scratch):
    # Made up for the test: one product that two shops list, and a day that only the withdrawn shop has.
    theirs = {"url": "https://www.Gone.example/x"}
    rows = [raw_row(1, DAY), raw_row(1, DAY, **theirs), raw_row(2, DAY, url=None), raw_row(3, NEXT, **theirs)]
    withdrawal.store_layers(spark.createDataFrame(rows, RAW_SCHEMA_WITH_DT), scratch, AS_OF)
    assert sorted(r.product_id for r in read_release(spark, f"{scratch}/gold", "dim_product").collect()) == ["P1", "P2", "P3"]
    assert sorted(map(tuple, withdrawal.withdraw_shop(spark, scratch, "gone.example", AS_OF).collect())) == [(DAY, 1, 1, 1, 2), (NEXT, 1, 0, 0, 0)]
    layers = lambda: [rows_of(spark.read.schema("product_id string, dt date").parquet(f"{scratch}/{name}")) for name in ("raw", "valid", "rejected", "silver")]
    one, two = ("P1", DAY), ("P2", DAY)
    assert layers() == [{one: 1, two: 1}, {one: 1}, {two: 1}, {one: 1, two: 1}]
    for name in ("dim_product", "fact_price_history"):
        assert sorted(r.product_id for r in read_release(spark, f"{scratch}/gold", name).collect()) == ["P1", "P2"]
    assert withdrawal.withdraw_shop(spark, scratch, "gone.example", AS_OF).collect() == []
    assert layers() == [{one: 1, two: 1}, {one: 1}, {two: 1}, {one: 1, two: 1}]
