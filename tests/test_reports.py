"""Dashboard and monitoring-document reports on small made-up inputs."""

import datetime as dt
import json

from shelfscope.operators import insights, quality_reports

DIM_DDL = ("product_id string, product_name string, brand string, rating double, latest_price double, "
           "price_category string, is_in_stock int")


def test_boxplot_example(spark):
    rows = [(f"p{i}", "n", "b", 4.0, float(v), "Regular", 1) for i, v in enumerate([1, 2, 3, 4, 5, 100])]
    rows.append(("q", "n", "b", 4.0, None, "Regular", 1))
    r = insights.brand_price_boxplot(spark.createDataFrame(rows, DIM_DDL)).first()
    assert (r.n, r.q1, r.median, r.q3) == (6, 2.25, 3.5, 4.75)
    assert (r.lower_whisker, r.upper_whisker, r.outlier_count) == (1.0, 5.0, 1)


def test_default_filters_and_positions(spark):
    rows = [(f"p{i}", f"n{i}", b, r, float(p), "Regular", 1)
            for i, (b, r, p) in enumerate([("c", 4.0, 10), ("a", 5.0, 100), ("B", 3.0, 50), ("b", 4.5, 20),
                                           ("a", 2.5, 10), ("d", 4.0, 10), (None, 4.0, 10), ("a", 4.0, 200)])]
    dim = spark.createDataFrame(rows, DIM_DDL)
    kept = sorted(r.product_id for r in insights.filter_products(dim).collect())
    assert kept == ["p1", "p2", "p3"]           # brands B, a, b; price 10..100; rating 3..5
    top = insights.top_rated_products(insights.filter_products(dim)).collect()
    assert [(r.product_id, r.position) for r in top] == [("p1", 1), ("p3", 2), ("p2", 3)]
    many = spark.createDataFrame([(f"p{i:03d}", "earbuds", "b", float(i % 7), 1.0, "Regular", 1)
                                  for i in range(200)], DIM_DDL).repartition(5)
    numbered = insights.search_products(many, "EARBUDS").collect()
    expect = sorted(numbered, key=lambda r: (-r.rating, r.product_id))
    assert [r.position for r in sorted(numbered, key=lambda r: r.position)] == list(range(1, 201))
    assert [r.product_id for r in sorted(numbered, key=lambda r: r.position)] == [r.product_id for r in expect]


def test_histogram_closes_top_bin(spark):
    rows = [(f"p{i}", "n", "b", r, 1.0, "Regular", 1) for i, r in enumerate([3.0, 3.49, 4.5, 5.0, None])]
    got = {r.bin_start: r.products for r in insights.rating_histogram(spark.createDataFrame(rows, DIM_DDL)).collect()}
    assert got == {3.0: 2, 4.5: 2}


def _docs(spark, items):
    rows = [(f"metrics/{kind}/{kind}_{i:03d}.json", kind, dt.datetime(2025, 6, 28, tzinfo=dt.timezone.utc),
             body if isinstance(body, str) else json.dumps(body)) for i, (kind, body) in enumerate(items)]
    return spark.createDataFrame(rows, "source_file string, metrics_type string, modified_at timestamp, body string")


def meta(ts, path="data/raw/x/products_1.json"):
    return {"metadata": {"timestamp": ts, "data_path": path}}


def test_metric_time_forms(spark):
    docs = _docs(spark, [("null_counts", meta("20250316_010203")), ("null_counts", meta("2025-03-16T01:02:03.5+02:00")),
                         ("null_counts", meta("junk")), ("null_counts", "not json"), ("null_counts", {"a": 1})])
    got = sorted((r.raw_timestamp or "", r.timestamp or "") for r in quality_reports.metric_time(docs).collect())
    assert got == [("", ""), ("", ""), ("2025-03-16T01:02:03.5+02:00", "2025-03-16 01:02:03"),
                   ("20250316_010203", "2025-03-16 01:02:03"), ("junk", "junk")]


def test_alerts_and_rates(spark):
    docs = _docs(spark, [
        ("schema_drift", {"has_drift": True, **meta("20250101_000000")}),
        ("schema_drift", {"has_drift": False, **meta("20250102_000000")}),
        ("validation_failure", {"validation_success": False, **meta("20250101_000000")}),
        ("validation_failure", {**meta("20250102_000000")}),
        ("record_count", {"is_anomaly": None, **meta("20250101_000000")}),
        ("data_arrival", {"is_delayed": True, "file_path": "a/f1.json", **meta("20250101_000000")}),
        ("data_arrival", {"is_delayed": False, "file_path": "a/f1.json", **meta("20250103_000000")}),
        ("data_arrival", {"is_delayed": False, "file_path": "b/f2.json", **meta("junk")}),
        ("data_arrival", "{broken"),
    ])
    kinds = sorted(r.kind for r in quality_reports.quality_alerts(docs).collect())
    assert kinds == ["data_arrival", "schema_drift", "validation_failure"]
    assert quality_reports.validation_success_rate(docs).first()[0] == 50.0
    assert quality_reports.schema_stability(docs).first()[0] == 50.0
    assert quality_reports.record_count_stability(docs).first()[0] == 100.0
    assert quality_reports.files_on_schedule(docs).first()[0] == 50.0
    latest = {r.file_name: r.timestamp for r in quality_reports.latest_arrival_status(docs).collect()}
    assert latest == {"f1.json": "2025-01-03 00:00:00", "f2.json": "junk"}


def test_null_count_series_and_latest(spark):
    docs = _docs(spark, [("null_counts", {"name": 3, "price": 1.5, "brand": "x", **meta("20250101_000000")}),
                         ("null_counts", {"name": 4, **meta("20250102_000000", "p/q.json")}),
                         ("null_counts", {"name": 9, **meta("junk")})])
    series = sorted((r.column, r.null_count) for r in quality_reports.null_count_series(docs).collect())
    assert series == [("name", 3), ("name", 4), ("name", 9)]
    latest = [(r.data_path, r.null_count) for r in quality_reports.latest_null_counts(docs).collect()]
    assert latest == [("q.json", 4)]


def test_exact_quartiles_match_numpy(spark):
    import numpy as np
    rng = np.random.default_rng(7)
    rows = []
    for brand, n in (("a", 1), ("b", 2), ("c", 57), ("d", 400)):
        rows += [(f"{brand}{i}", "n", brand, 4.0, float(rng.integers(0, 40)), "Regular", 1) for i in range(n)]
    df = spark.createDataFrame(rows, DIM_DDL)
    got = {r.brand: r for r in insights.brand_price_boxplot(df).collect()}
    for brand in "abcd":
        vals = np.array([r[4] for r in rows if r[2] == brand])
        q1, med, q3 = np.quantile(vals, [0.25, 0.5, 0.75])
        r = got[brand]
        assert r.n == len(vals) and abs(r.q1 - q1) < 1e-9 and abs(r.median - med) < 1e-9 and abs(r.q3 - q3) < 1e-9
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        assert r.lower_whisker == vals[vals >= lo].min() and r.upper_whisker == vals[vals <= hi].max()
        assert r.outlier_count == int(((vals < lo) | (vals > hi)).sum())


def test_recent_documents_of_any_kind_and_outbox(spark, scratch):
    import os
    docs = _docs(spark, [("validation_failure", {"validation_success": False, "failure_rate": 0.5,
                                                 "failed_expectations": [{"expectation_type": "x"}],
                                                 **meta("20250628_000000")}),
                         ("data_arrival", {"file_path": "a/b.json", "is_delayed": True, **meta("20250628_000000")})])
    as_of = dt.datetime(2025, 6, 29, tzinfo=dt.timezone.utc)
    v = quality_reports.read_recent_metrics(docs, "validation_failure", as_of).first()
    assert (v.validation_success, v.failure_rate, json.loads(v.failed_expectations)) == (
        False, 0.5, [{"expectation_type": "x"}])
    a = quality_reports.read_recent_metrics(docs, "data_arrival", as_of).first()
    assert (a.file_path, a.is_delayed, a.error, a.source_file) == ("a/b.json", True, None, "data_arrival_001.json")
    outbox = os.path.join(scratch, "outbox")
    quality_reports.store_alerts(quality_reports.quality_alerts(docs), outbox, as_of.date())
    assert spark.read.parquet(outbox).count() == 2
