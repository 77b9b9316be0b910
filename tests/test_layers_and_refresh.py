"""Layer round trips through fresh folders, and the gated refresh on clean and dirty batches."""

import datetime as dt
import os

from pyspark.sql import functions as F

from shelfscope import jobs
from shelfscope.operators.cleaning import raw_to_silver
from shelfscope.plans.refresh import gated_refresh
from shelfscope.sources import metrics_store
from shelfscope.sources.assets import list_files, list_assets
from shelfscope.sources.gold_layer import read_release
from shelfscope.sources.raw_layer import RAW_SCHEMA_WITH_DT, read_layer_day, read_raw_json, write_raw_json
from shelfscope.sources.silver_layer import read_silver, write_silver

AS_OF = dt.datetime(2025, 6, 29, tzinfo=dt.timezone.utc)


def _raw_rows(day, n, bad=False):
    rows = []
    for i in range(n):
        rows.append((f"https://shop.example/p/{i}" if not bad else f"ftp://x/{i}",
                     f"{day}T01:02:03.{i + 1:06d}", f"P{i}", f"Title {i}", f"Name {i}", 10.0 + i, "desc",
                     4.0, 3, True, "Brand", ["Cat"], ["https://img/1.jpg"], "smart plug", day))
    return rows


def test_raw_round_trip_and_day_pick(spark, scratch):
    rows = _raw_rows(dt.date(2025, 3, 1), 3) + _raw_rows(dt.date(2025, 3, 2), 2)
    df = spark.createDataFrame(rows, RAW_SCHEMA_WITH_DT)
    path = os.path.join(scratch, "raw")
    write_raw_json(df, path)
    write_raw_json(df.where("dt = '2025-03-02'"), path)         # rerun of one day replaces it only
    back = read_raw_json(spark, path)
    assert sorted(map(tuple, back.select(*df.columns).collect())) == sorted(map(tuple, df.collect()))
    assert read_layer_day(back, "2025-03-02").count() == 2
    assert read_layer_day(back, "2025-04-10").count() == 0


def test_silver_rerun_replaces_only_written_days(spark, scratch):
    raw = spark.createDataFrame(_raw_rows(dt.date(2025, 3, 1), 3) + _raw_rows(dt.date(2025, 3, 2), 2),
                                RAW_SCHEMA_WITH_DT)
    silver = raw_to_silver(raw, as_of=AS_OF)
    path = os.path.join(scratch, "silver")
    assert write_silver(silver, path)["rows_written"] == 5
    write_silver(silver.where("dt = '2025-03-02'").limit(1), path)
    counts = {r.dt.day: r["count"] for r in read_silver(spark, path).groupBy("dt").count().collect()}
    assert counts == {1: 3, 2: 1}


def test_silver_brand_category_layout_replaces_only_written_partitions(spark, scratch):
    raw = spark.createDataFrame(_raw_rows(dt.date(2025, 3, 1), 4), RAW_SCHEMA_WITH_DT)
    silver = (raw_to_silver(raw, as_of=AS_OF)
              .withColumn("brand", F.when(F.col("product_id").isin("P0", "P1"), "acme").otherwise("zeta")))
    path = os.path.join(scratch, "silver_bc")
    layout = {"partition_cols": ("brand", "category"), "sort_within": ()}
    assert write_silver(silver, path, **layout)["rows_written"] == 4
    # A rerun carrying only one acme row replaces the acme partition and leaves zeta as it was.
    assert write_silver(silver.where("product_id = 'P0'"), path, **layout)["rows_written"] == 1
    back = read_silver(spark, path)
    assert sorted((r.brand, r.product_id) for r in back.collect()) == [("acme", "P0"), ("zeta", "P2"),
                                                                       ("zeta", "P3")]
    # An empty partition value is stored as the default partition and reads back as null.
    write_silver(silver.where("product_id = 'P3'").withColumn("category", F.lit("")), path, **layout)
    assert back.sparkSession.read.parquet(path).where("category IS NULL").count() == 1


def test_metrics_store_appends_by_run_date(spark, scratch):
    df = spark.createDataFrame([("name", 3)], "column string, null_count long")
    stamped = metrics_store.stamp_metrics(df, "null_counts", F.lit("raw/dt=2025-03-01"), AS_OF)
    assert stamped.first().timestamp == "20250629_000000"
    root = os.path.join(scratch, "metrics")
    metrics_store.store_metrics(stamped, root, "null_counts", dt.date(2025, 6, 29))
    metrics_store.store_metrics(stamped, root, "null_counts", dt.date(2025, 6, 30))
    assert metrics_store.read_metrics(spark, root, "null_counts").count() == 2
    assert metrics_store.read_metrics(spark, root, "null_counts", since=dt.date(2025, 6, 30)).count() == 1


def test_file_listing_reads_no_content(spark, scratch):
    folder = os.path.join(scratch, "landing", "shop", "dt=2025-03-01")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.json"), "w") as handle:
        handle.write("[]")
    listed = list_assets(list_files(spark, scratch))
    row = listed.first()
    assert (row.asset_name, row.batch_date, row.file_name, row.length) == ("shop", dt.date(2025, 3, 1), "a.json", 2)
    assert "content" not in list_files(spark, scratch).columns


def _silver_history(spark):
    raw = spark.createDataFrame(_raw_rows(dt.date(2025, 2, 1), 4), RAW_SCHEMA_WITH_DT)
    return raw_to_silver(raw, as_of=AS_OF)


def test_refresh_publishes_clean_day(spark, scratch):
    raw = spark.createDataFrame(_raw_rows(dt.date(2025, 3, 1), 4), RAW_SCHEMA_WITH_DT)
    report = {r.step: r for r in gated_refresh(spark, raw, _silver_history(spark), dt.date(2025, 3, 1),
                                               scratch, as_of=AS_OF).collect()}
    assert [report[s].status for s in ("validate_raw", "write_silver", "validate_silver", "validate_gold",
                                       "write_gold")] == ["passed"] * 5
    gold = os.path.join(scratch, "gold")
    assert read_release(spark, gold, "dim_product").count() == 4
    assert read_release(spark, gold, "fact_price_history").count() == 8


def test_refresh_blocks_after_failed_gate(spark, scratch):
    raw = spark.createDataFrame(_raw_rows(dt.date(2025, 3, 1), 4, bad=True), RAW_SCHEMA_WITH_DT)
    report = {r.step: r for r in gated_refresh(spark, raw, _silver_history(spark), dt.date(2025, 3, 1),
                                               scratch, as_of=AS_OF).collect()}
    assert report["validate_raw"].status == "failed" and "regex:url" in report["validate_raw"].failed_rules
    assert all(report[s].status == "blocked" for s in ("write_silver", "validate_silver", "validate_gold",
                                                       "write_gold"))
    assert not os.path.exists(os.path.join(scratch, "gold"))


def test_monitoring_documents_are_stored_by_kind(spark, scratch):
    import json

    from shelfscope.operators import quality_reports
    from shelfscope.plans.landing import monitor_and_store
    good = {"url": "https://a/1", "scrape_date": "2025-03-01T01:00:00.5", "product_id": "P1", "name": "N",
            "price": 1.0, "in_stock": True, "brand": "B", "categories": ["c"]}
    rows = [(f"s3a://lake/landing/shop/dt=2025-03-0{d}/f.json", json.dumps([good] * n),
             dt.datetime(2025, 3, d, 2, tzinfo=dt.timezone.utc), 10) for d, n in [(1, 4), (2, 1)]]
    files = spark.createDataFrame(rows, "file_path string, content string, modified_at timestamp, length long")
    root = os.path.join(scratch, "metrics")
    monitor_and_store(files, AS_OF, root)
    stored = spark.read.parquet(root)
    assert sorted(r.metrics_type for r in stored.select("metrics_type").distinct().collect()) == [
        "data_arrival", "null_counts", "record_count", "schema_drift", "validation_failure"]
    rate = quality_reports.validation_success_rate(stored).first()[0]
    assert rate == 50.0            # the day with four copies of one product fails uniqueness
    failed = {r.expectation_type for r in quality_reports.failed_rule_log(stored).collect()}
    assert failed == {"unique"}
    assert quality_reports.recent_anomalies(stored).first().data_path == "dt=2025-03-02"


def test_refresh_holds_back_gold_that_fails_its_rules(spark, scratch):
    rows = _raw_rows(dt.date(2025, 3, 1), 2)
    renamed = [r[:4] + ("Other name",) + r[5:] for r in _raw_rows(dt.date(2025, 2, 1), 2)]
    history = raw_to_silver(spark.createDataFrame(renamed, RAW_SCHEMA_WITH_DT), as_of=AS_OF)
    raw = spark.createDataFrame(rows, RAW_SCHEMA_WITH_DT)
    report = {r.step: r for r in gated_refresh(spark, raw, history, dt.date(2025, 3, 1), scratch,
                                               as_of=AS_OF).collect()}
    assert report["validate_silver"].status == "passed"
    assert report["validate_gold"].status == "failed" and report["validate_gold"].failed_rules == ["dim_key_unique"]
    assert report["write_gold"].status == "blocked"
    assert not os.path.exists(os.path.join(scratch, "gold"))


def test_refresh_stops_at_a_day_without_silver_rows(spark, scratch):
    raw = spark.createDataFrame(_raw_rows(dt.date(2025, 3, 1), 4), RAW_SCHEMA_WITH_DT).withColumn(
        "categories", F.array().cast("array<string>"))
    report = {r.step: r.status for r in gated_refresh(spark, raw, _silver_history(spark), dt.date(2025, 3, 1), scratch,
                                                      as_of=AS_OF).collect()}
    assert report["write_silver"] == "passed"
    assert report["validate_silver"] == "failed" and report["write_gold"] == "blocked"


def test_quarantine_tables_hold_the_input(spark, sf001):
    stored = jobs.quarantine_write(spark, sf001)
    tagged = jobs.quarantine_rows(spark, sf001)
    assert stored.where("stored_in = 'valid'").count() == tagged.where("valid").count()
    assert stored.where("stored_in = 'quarantine' AND size(failed_rules) = 0").count() == 0
