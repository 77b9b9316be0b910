"""Schemaless JSON records, type inference, drift, volume and freshness on small made-up batches."""

import datetime as dt
import json

from shelfscope.operators import monitoring

P = "s3a://lake/landing/{}/dt={}/f{}.json"


def _files(spark, items):
    rows = [(P.format(ds, day, i), content, dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc), len(content))
            for i, (ds, day, content) in enumerate(items)]
    return spark.createDataFrame(rows, "file_path string, content string, modified_at timestamp, length long")


def test_volume_history_and_anomaly(spark):
    counts = spark.createDataFrame(
        [("a", dt.date(2025, 3, d), n) for d, n in [(1, 10), (3, 20), (8, 7), (9, 0), (20, 5)]]
        + [("b", dt.date(2025, 3, 1), 0), ("b", dt.date(2025, 3, 2), 0), ("b", dt.date(2025, 3, 3), 1)],
        "dataset string, dt date, record_count long")
    hist = sorted((r.dt.day, r.history_dt.day) for r in monitoring.historical_counts(counts)
                  .where("dataset = 'a'").collect())
    assert hist == [(3, 1), (8, 1), (8, 3), (9, 3), (9, 8)]
    got = {(r.dataset, r.dt.day): r for r in monitoring.record_count_anomaly(counts).collect()}
    assert got[("a", 1)].is_anomaly is False and got[("a", 1)].percent_change == 0.0
    assert abs(got[("a", 8)].percent_change - (7 - 15) / 15) < 1e-12 and got[("a", 8)].is_anomaly is True
    assert got[("a", 9)].is_anomaly is True          # 0 against a mean of 13.5
    assert got[("a", 20)].avg_historical_count is None
    assert got[("b", 2)].is_anomaly is True and got[("b", 3)].is_anomaly is False


def test_freshness_boundary(spark):
    as_of = dt.datetime(2025, 6, 29, tzinfo=dt.timezone.utc)
    rows = [(P.format("x", "2025-06-28", 0), "[]", as_of - dt.timedelta(hours=24), 2),
            (P.format("y", "2025-06-28", 0), "[]", as_of - dt.timedelta(hours=24, microseconds=1), 2)]
    files = spark.createDataFrame(rows, "file_path string, content string, modified_at timestamp, length long")
    got = {r.dataset: r for r in monitoring.data_freshness(files, as_of, expected=("x", "y", "z")).collect()}
    assert got["x"].is_delayed is False and got["x"].hours_since_update == 24.0
    assert got["y"].is_delayed is True and got["z"].is_delayed is True and got["z"].last_modified is None
