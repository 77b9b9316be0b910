"""Monitoring-document reports against a plain-Python reading of the same documents."""

import datetime as dt
import json
import os

import pytest

from shelfscope.operators import quality_reports
from shelfscope.sources.tables import read_table
from collections import Counter

from tests.helpers import normalize_value, rows_of


def assert_same_rows(actual, expected):
    from tests.helpers import assert_same_rows as same
    same(actual, Counter({tuple(normalize_value(v) for v in k): n for k, n in expected.items()}))


def _normalize(raw):
    if raw is None:
        return None
    try:
        if "_" in raw:
            t = dt.datetime.strptime(raw, "%Y%m%d_%H%M%S")
        else:
            t = dt.datetime.fromisoformat(raw)
        return t.strftime("%Y-%m-%d %H:%M:%S")
    except ValueError:
        return raw


def _docs(spark, folder):
    table = read_table(spark, folder, "metric_docs")
    out = []
    for r in table.collect():
        try:
            body = json.loads(r.body)
        except ValueError:
            body = None
        out.append((r, body))
    return table, out


def _meta(body, key):
    m = body.get("metadata")
    return m.get(key) if isinstance(m, dict) else None


def _tail(path):
    return None if path is None else str(path).rsplit("/", 1)[-1]


def _as_text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v)


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_series_reports(spark, folder):
    table, docs = _docs(spark, folder)
    objects = [(r, b) for r, b in docs if isinstance(b, dict)]

    def kind(k):
        return [(r, b) for r, b in objects if r.metrics_type == k]

    def num(v):
        return None if v is None or isinstance(v, bool) else float(v)

    expected = Counter((r.source_file, _normalize(_as_text(_meta(b, "timestamp"))), _tail(_meta(b, "data_path")),
                        b.get("current_count"), num(b.get("avg_historical_count")), num(b.get("percent_change")),
                        b.get("is_anomaly")) for r, b in kind("record_count"))
    assert_same_rows(rows_of(quality_reports.record_count_series(table)), expected)

    def size(v):
        return len(v) if isinstance(v, (list, dict)) else 0
    expected = Counter((r.source_file, _normalize(_as_text(_meta(b, "timestamp"))), _tail(_meta(b, "data_path")),
                        b.get("has_drift"), size(b.get("added_columns")), size(b.get("removed_columns")),
                        size(b.get("modified_columns"))) for r, b in kind("schema_drift"))
    assert_same_rows(rows_of(quality_reports.drift_change_counts(table)), expected)

    expected = Counter()
    for r, b in kind("null_counts"):
        for k, v in b.items():
            if k != "metadata" and isinstance(v, int) and not isinstance(v, bool):
                expected[(r.source_file, _normalize(_as_text(_meta(b, "timestamp"))),
                          _tail(_meta(b, "data_path")), k, v)] += 1
    assert_same_rows(rows_of(quality_reports.null_count_series(table)), expected)

    expected = Counter()
    for r, b in kind("validation_failure"):
        items = b.get("failed_expectations")
        for pos, item in enumerate(items if isinstance(items, list) else []):
            et = item.get("expectation_type") if isinstance(item, dict) else None
            expected[(r.source_file, pos, et or "unknown")] += 1
    got = Counter((x.source_file, x.pos, x.expectation_type) for x in quality_reports.failed_rule_log(table).collect())
    assert got == expected


def test_alerts_and_times(spark, folder):
    table, docs = _docs(spark, folder)
    flags = {"schema_drift": ("has_drift", True), "data_arrival": ("is_delayed", True),
             "record_count": ("is_anomaly", True), "validation_failure": ("validation_success", False)}
    expected = sorted(r.source_file for r, b in docs if isinstance(b, dict) and r.metrics_type in flags
                      and b.get(flags[r.metrics_type][0]) is flags[r.metrics_type][1])
    got = sorted(x.source_file for x in quality_reports.quality_alerts(table).collect())
    assert got == expected
    times = {x.source_file: x.timestamp for x in quality_reports.metric_time(table).collect()}
    for r, b in docs:
        raw = _as_text(_meta(b, "timestamp")) if isinstance(b, dict) else None
        assert times[r.source_file] == _normalize(raw), (r.source_file, raw)
