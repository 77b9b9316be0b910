"""Tables that take days over whole, releases, and the jobs that can be run again."""

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shelfscope import jobs
from shelfscope.operators import cleaning, landed, price_history, quarantine, suites
from shelfscope.plans import landing, valid_days
from shelfscope.sources.days import replace_days
from shelfscope.sources.gold_layer import publish_release, read_release
from shelfscope.sources.raw_layer import RAW_COLUMNS, RAW_SCHEMA_WITH_DT
from tests.helpers import assert_same_rows, rows_of

AS_OF = dt.datetime(2025, 6, 29, tzinfo=dt.timezone.utc)
DAY, NEXT = dt.date(2025, 3, 1), dt.date(2025, 3, 2)


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "odd")


def raw_row(k, day, **values):
    row = {"url": f"https://shop.example/{k}", "scrape_date": f"{day}T01:02:03.5", "product_id": f"P{k}", "title": "T", "name": "N", "price": 1.0 + k,
           "description": "D", "rating": 4.0, "num_reviews": 1, "in_stock": True, "brand": "B", "categories": ["C"], "image_urls": [],
           "search_term": "s", "dt": day}
    return tuple((row | values).values())


def test_a_day_without_rows_becomes_empty(spark, scratch):
    table = lambda *rows: spark.createDataFrame(rows, "value int, dt date")
    for fmt in ("parquet", "json"):
        path = f"{scratch}/{fmt}"
        replace_days(table((1, DAY), (2, NEXT)), path, fmt=fmt)
        replace_days(table(), path, [DAY], fmt)
        read = lambda: Counter(map(tuple, spark.read.schema("value int, dt date").format(fmt).load(path).collect()))
        assert read() == {(2, NEXT): 1}
        replace_days(table((3, DAY)), path, fmt=fmt)
        assert read() == {(3, DAY): 1}


def test_a_corrected_row_leaves_the_rejected_table(spark, scratch):
    paths = f"{scratch}/valid", f"{scratch}/rejected"
    for price in (-1.0, 5.0):
        raw = spark.createDataFrame([raw_row(1, DAY, price=price), raw_row(2, NEXT, price=-1.0)], RAW_SCHEMA_WITH_DT)
        quarantine.write_quarantine(quarantine.tag_failed_rules(raw), *paths)
        stored = quarantine.read_quarantine(spark, raw.schema, *paths)
        quarantine.require_same_rows(raw, stored)
    assert stored.where("stored_in = 'quarantine'").count() == 1


def test_readers_see_whole_releases(spark, scratch):
    old, new = (spark.createDataFrame([(k,)], "k int") for k in (1, 2))
    publish_release(spark, {"a": old, "b": old}, scratch)
    broken = new.select(F.raise_error(F.lit("stopped")).alias("k"))
    with pytest.raises(Exception, match="stopped"):
        publish_release(spark, {"a": new, "b": broken}, scratch)
    assert [read_release(spark, scratch, name).first().k for name in "ab"] == [1, 1]
    publish_release(spark, {"a": new, "b": new}, scratch)
    assert [read_release(spark, scratch, name).first().k for name in "ab"] == [2, 2]


def test_published_changes(spark, tables):
    silver = spark.read.parquet(f"{tables}/silver_history.parquet")
    from shelfscope.operators import catalog
    keys, moving = ("product_id", "product_name", "brand"), {"avg_price", "price_stddev", "scrape_date"}
    dims, prices = [], []
    for rows in (silver.where("dt < '2025-06-01'"), silver):
        dims.append({tuple(r[k] for k in keys): r.asDict() for r in catalog.dim_product(rows).collect()})
        prices.append(Counter((r.product_id, r.product_name, r.brand) for r in price_history.fact_price_history(rows).collect()))
    expected = Counter()
    for key, new in dims[1].items():
        old = dims[0].get(key)
        changed = sorted(c for c in new if old and c not in moving and old[c] != new[c])
        if changed or not old:
            expected[*key, "changed" if old else "added", tuple(changed), old and old["latest_price"], new["latest_price"],
                     prices[1][key] - prices[0][key]] += 1
    assert {k[3] for k in expected} == {"changed", "added"}
    assert Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in jobs.publish_gold_release(spark, tables).collect()) == expected


def typed(value, kind):
    """The value if it fits, else None; numbers of Python's parser keep whole numbers apart from others."""
    number = isinstance(value, (int, float)) and not isinstance(value, bool)
    if kind == "string":
        return value if isinstance(value, str) else None
    if kind == "double":
        return float(value) if number and abs(value) < float("inf") else None
    if kind == "int":
        return int(value) if number and value == value // 1 and -2**31 <= value < 2**31 else None
    if kind == "boolean":
        return value if isinstance(value, bool) else None
    return value if isinstance(value, list) and all(v is None or isinstance(v, str) for v in value) else None


def loaded(row):
    return tuple(json.dumps(v) if isinstance(v, list) else v for v in row)


def test_landed_batches(spark, data_root):
    sf01 = os.path.join(data_root, "sf0.1")
    kinds = {f.name: f.dataType.simpleString() for f in RAW_SCHEMA_WITH_DT if f.name != "dt"}
    expected = Counter()
    for r in jobs.read_json_records(spark, sf01).collect():
        record = json.loads(r.record)
        if isinstance(record, dict):
            values = {c: typed(record.get(c), kind) for c, kind in kinds.items()}
            unfit = sorted(c for c, v in values.items() if v is None and record.get(c) is not None)
            expected[loaded((r.file_path, r.pos, r.dataset, *values.values(), r.dt, unfit))] += 1
    assert any(k[-1] == '["price"]' for k in expected)
    assert Counter(map(loaded, jobs.load_landed_batches(spark, sf01).collect())) == expected


def test_values_that_do_not_fit_are_named(spark, scratch):
    # Made up for the test: odd values, records that are no objects, and files that hold no records.
    record = {"price": "1,299.00", "rating": 4, "num_reviews": 4.5, "in_stock": 1, "categories": ["a", None], "image_urls": ["a", 1], "url": "", "extra": 1}
    texts = {"a": json.dumps([record, 7, None, {"price": 2, "num_reviews": 3.0}]), "b": "[]", "c": "[1", "d": "null", "e": '{"price": 1e400, "num_reviews": 3000000000}'}
    files = spark.createDataFrame([(f"landing/shop/dt=2025-03-01/{k}.json", v) for k, v in texts.items()], "file_path string, content string")
    for _ in range(2):
        landed.load_batches(files, f"{scratch}/raw", f"{scratch}/rejected")
    rows = {(r.file_path[-6], r.pos): r for r in spark.read.parquet(f"{scratch}/raw").collect()}
    assert {k: r.unfit_fields for k, r in rows.items()} == {
        ("a", 0): ["image_urls", "in_stock", "num_reviews", "price"], ("a", 3): [], ("e", 0): ["num_reviews", "price"]}
    first = rows["a", 0]
    assert (first.price, first.rating, first.categories, first.url, first.dt) == (None, 4.0, ["a", None], "", DAY)
    assert (rows["a", 3].price, rows["a", 3].num_reviews) == (2.0, 3)
    rejected = spark.read.parquet(f"{scratch}/rejected").collect()
    assert sorted((r.file_path[-6], r.pos, r.rejected) for r in rejected if r.pos is not None) == [("a", 1, "record"), ("a", 2, "record")]
    assert sorted(r.file_path[-6] for r in rejected if r.rejected == "file") == ["c", "d"]


def test_bad_rows_and_bad_days_are_set_aside(spark, scratch):
    days = [DAY + dt.timedelta(days=k) for k in range(4)]
    rows = [raw_row(k, day) for day in days[:2] for k in range(3)]
    rows += [raw_row(0, DAY, scrape_date=f"{DAY}T09:00:00.5", price=9.0), raw_row(7, DAY, price=-1.0), raw_row(7, DAY)]  # The newer row of P0 stays.
    rows += [raw_row(k, days[2], name="a  b") for k in range(3)]  # Passes as raw; silver allows no runs of spaces.
    rows += [raw_row(1, days[3], brand=None)]  # Nothing valid is left.
    raw = spark.createDataFrame(rows, RAW_SCHEMA_WITH_DT)
    for _ in range(2):
        result = valid_days.refresh_valid_days(raw, scratch, as_of=AS_OF)
        assert sorted((r.scrape_date, r.product_id, r.current_price) for r in result.collect()) == [
            (DAY, "P0", 9.0), (DAY, "P1", 2.0), (DAY, "P2", 3.0), (DAY, "P7", 8.0), (NEXT, "P0", 1.0), (NEXT, "P1", 2.0), (NEXT, "P2", 3.0)]
        report = {r.dt: r for r in spark.read.parquet(f"{scratch}/days").collect()}
        assert [(r.rows_read, r.rows_rejected, r.rows_kept, r.stopped_at) for _, r in sorted(report.items())] == [
            (6, 2, 4, None), (3, 0, 3, None), (3, 0, 3, "silver"), (1, 1, 0, "raw")]
        assert report[days[2]].failed_rules == ["not_regex:name"]
    rejected = spark.read.parquet(f"{scratch}/rejected").collect()
    assert sorted((r.product_id, r.failed_rules) for r in rejected) == [("P0", ["unique:product_id"]), ("P1", ["not_null:brand"]), ("P7", ["between:price"])]


def test_refresh_of_stored_tables(spark, tables):
    raw = spark.read.parquet(f"{tables}/raw_products.parquet")
    best = {}
    for r in quarantine.tag_failed_rules(raw).collect():
        if not {*r.failed_rules} - {"unique:product_id"}:
            when = dt.datetime.fromisoformat(r.scrape_date)
            key = r.dt, r.product_id
            if key not in best or (-when.timestamp(), r.url) < best[key][0]:
                best[key] = (-when.timestamp(), r.url), r
    valid = spark.createDataFrame([tuple(r[c] for c in raw.columns) for _, r in best.values()], raw.schema)
    failed = lambda results: {r.dt for r in results.collect() if not r.success and r.rule_type != "row_count"}
    valid = valid.where(~F.col("dt").isin(failed(suites.validate_raw(valid))))
    silver = cleaning.raw_to_silver(valid, as_of=AS_OF)
    silver = silver.where(~F.col("dt").isin(failed(suites.validate_silver(silver))))
    keys = ["product_id", "category", "current_price", "previous_price", "scrape_date"]
    assert_same_rows(rows_of(jobs.quarantined_refresh(spark, tables), keys), rows_of(price_history.fact_price_history(silver), keys))


def test_pages_to_silver_can_be_run_again(spark, tables, scratch):
    search, product = (spark.read.parquet(f"{tables}/{name}_pages.parquet") for name in ("search", "product"))
    found = []
    for _ in range(2):
        silver = landing.pages_to_silver(spark, search, product, scratch, AS_OF)
        found.append(rows_of(silver))
    assert found[0] == found[1]
    raw = spark.read.schema(RAW_SCHEMA_WITH_DT).json(f"{scratch}/raw")
    assert_same_rows(rows_of(raw), rows_of(jobs.scrape_product_batch(spark, tables)))
    hits = jobs.join_hits_to_pages(spark, tables).collect()
    assert Counter((r.search_term, r.url, r.title, f"{r.page_fetched_at:%Y-%m-%dT%H:%M:%S.%f}") for r in hits) == Counter(
        (r.search_term, r.url, r.title, r.scrape_date) for r in raw.collect())
    expected = {(r.dt, r.product_id, c) for r in raw.collect() for c in r.categories}
    assert {(r.dt, r.product_id, r.category) for r in silver.collect()} == expected and silver.count() == len(expected)
    counts = {r.dt: (r.rows_read, r.rows_kept) for r in spark.read.parquet(f"{scratch}/day_counts").collect()}
    assert counts == {d: (n, sum(k[0] == d for k in expected)) for d, n in Counter(r.dt for r in raw.collect()).items()}
    # Without pages nothing is left of the days.
    assert landing.pages_to_silver(spark, search.limit(0), product, scratch, AS_OF).count() == 0


def test_stored_counts_of_cleaning(spark, tables, scratch):
    landing.clean_and_store(spark.read.parquet(f"{tables}/raw_products.parquet").select(*RAW_COLUMNS, "dt"), scratch, AS_OF)
    counts = spark.read.parquet(f"{scratch}/day_counts").select("dt", "rows_read", "rows_kept")
    assert Counter(map(tuple, counts.collect())) == Counter(map(tuple, jobs.stage_row_counts(spark, tables).collect()))


def test_feed_scores_and_alerts(spark, tables, scratch):
    files = spark.read.parquet(f"{tables}/raw_batches.parquet")
    for hour in (1, 2):
        result = landing.score_feeds(files, AS_OF + dt.timedelta(hours=hour), f"{scratch}/metrics", f"{scratch}/outbox").collect()
    scores = defaultdict(Counter)
    scraper = {"title", "search_term"}
    for r in jobs.record_count_anomaly(spark, tables).collect():
        scores[r.dataset].update(batches=1, records=r.current_count, low_volume_batches=r.is_anomaly)
    for r in jobs.schema_drift(spark, tables).collect():
        scores[r.dataset]["drifted_batches"] += bool({*r.added_columns} - scraper or r.removed_columns or r.modified_columns)
    newest = {}
    for r in files.collect():
        dataset, day = r.file_path.split("landing/")[1].split("/")[:2]
        newest[dataset, day[3:]] = max(r.modified_at, newest.get((dataset, day[3:]), r.modified_at))
    for (dataset, day), at in newest.items():
        scores[dataset]["late_batches"] += at - dt.datetime.fromisoformat(day) > dt.timedelta(hours=24)
    broken = {(r.file_path, r.pos) for r in jobs.contract_violations(spark, tables).collect() if r.field not in scraper}
    for path, _ in broken:
        scores[path.split("landing/")[1].split("/")[0]]["invalid_records"] += 1
    assert {r.dataset for r in result} == {*scores}
    for r in result:
        n = scores[r.dataset]
        assert all(r[c] == n[c] for c in r.asDict() if c not in ("dataset", "invalid_pct"))
        assert r.invalid_pct == (pytest.approx(100 * r.invalid_records / r.records) if r.records else None)
    documents = Counter((r.metrics_type, json.loads(r.body)["metadata"]["data_path"]) for r in spark.read.parquet(f"{scratch}/metrics").collect())
    assert {*documents.values()} == {1} and len([k for k in documents if k[0] == "record_count"]) == len(newest)
    alerts = spark.read.parquet(f"{scratch}/outbox").collect()
    assert len(alerts) == len({(r.kind, r.data_path) for r in alerts}) == sum(
        n[c] for n in scores.values() for c in ("drifted_batches", "late_batches", "low_volume_batches"))
