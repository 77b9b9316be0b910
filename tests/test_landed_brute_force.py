"""Landed-file jobs against a plain-Python reading of the same files."""

import datetime as dt
import json
import os
import re
from collections import Counter, defaultdict

import pytest

from shelfscope import jobs

PATH = re.compile(r"landing/([^/]+)/dt=(\d{4}-\d{2}-\d{2})/[^/]+$")
BASELINE = {"url": "string", "scrape_date": "string", "product_id": "string", "name": "string",
            "description": "string", "brand": "string", "price": "number", "rating": "number",
            "num_reviews": "integer", "in_stock": "boolean", "categories": "array", "image_urls": "array"}


def _type(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


def _records(spark, folder):
    out, batches = [], set()
    for r in spark.read.parquet(os.path.join(folder, "raw_batches.parquet")).collect():
        m = PATH.search(r.file_path)
        dataset, day = (m.group(1), dt.date.fromisoformat(m.group(2))) if m else (None, None)
        if m:
            batches.add((dataset, day))
        try:
            value = json.loads(r.content)
        except ValueError:
            continue
        items = value if isinstance(value, list) else [value] if isinstance(value, dict) else []
        for pos, item in enumerate(items):
            out.append((r.file_path, dataset, day, pos, item))
    return out, batches


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_records_types_and_drift(spark, folder):
    records, _ = _records(spark, folder)
    got = {(r.file_path, r.pos): json.loads(r.record) for r in jobs.read_json_records(spark, folder).collect()}
    assert got == {(f, p): item for f, _, _, p, item in records}
    seen = defaultdict(set)
    for _, ds, day, _, item in records:
        if isinstance(item, dict):
            for k, v in item.items():
                seen[(ds, day, k)].add(_type(v))
    expected = {}
    for key, kinds in seen.items():
        kinds = kinds - {"null"}
        expected[key] = ("null" if not kinds else kinds.pop() if len(kinds) == 1
                         else "number" if kinds == {"integer", "number"} else "mixed")
    types = {(r.dataset, r.dt, r.column): r.json_type for r in jobs.infer_field_types(spark, folder).collect()}
    assert types == expected
    drift = {(r.dataset, r.dt): r for r in jobs.schema_drift(spark, folder).collect()}
    per_batch = defaultdict(dict)
    for (ds, day, k), t in expected.items():
        per_batch[(ds, day)][k] = t
    assert set(drift) == set(per_batch)
    for batch, fields in per_batch.items():
        present = {k: t for k, t in fields.items() if t != "null"}
        r = drift[batch]
        assert r.added_columns == sorted(set(present) - set(BASELINE))
        assert r.removed_columns == sorted(set(BASELINE) - set(present))
        changed = sorted((k, BASELINE[k], t) for k, t in present.items() if k in BASELINE and t != BASELINE[k]
                         and not (BASELINE[k] == "number" and t == "integer"))
        assert [(m.column, m.from_type, m.to_type) for m in r.modified_columns] == changed


def test_type_check_and_volume(spark, folder):
    records, batches = _records(spark, folder)
    want = {"product_id": ("string",), "price": ("integer", "number"), "in_stock": ("boolean",)}
    expected = {}
    days = Counter(day for _, _, day, _, _ in records)
    for day, n in days.items():
        for col, ok in want.items():
            vals = [item.get(col) for _, _, d, _, item in records if d == day and isinstance(item, dict)]
            vals = [v for v in vals if v is not None]
            bad = sum(1 for v in vals if _type(v) not in ok)
            expected[(day, col)] = (n, len(vals), bad)
    got = {(r.dt, r.column): (r.element_count, r.evaluated_count, r.unexpected_count)
           for r in jobs.check_type(spark, folder).collect()}
    assert got == expected
    counts = Counter((ds, day) for _, ds, day, _, _ in records if ds is not None)
    counts = {b: counts.get(b, 0) for b in batches}
    anomalies = {(r.dataset, r.dt): r for r in jobs.record_count_anomaly(spark, folder).collect()}
    assert set(anomalies) == set(counts)
    for (ds, day), n in counts.items():
        hist = [c for (d2, day2), c in counts.items() if d2 == ds and 1 <= (day - day2).days <= 7]
        r = anomalies[(ds, day)]
        assert r.current_count == n
        if not hist:
            assert (r.avg_historical_count, r.percent_change, r.is_anomaly) == (None, 0.0, False)
        else:
            mean = sum(hist) / len(hist)
            assert abs(r.avg_historical_count - mean) < 1e-9
            if mean == 0:
                assert (r.percent_change, r.is_anomaly) == (0.0, n == 0)
            else:
                assert abs(r.percent_change - (n - mean) / mean) < 1e-9 and r.is_anomaly == ((n - mean) / mean < -0.5)


URI = re.compile(r"^[A-Za-z][A-Za-z0-9+.-]*:\S*$")
DATE_TIME = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$")
TYPES = {"url": "string", "scrape_date": "string", "product_id": "string", "name": "string", "price": "number",
         "description": "string", "rating": "number", "num_reviews": "integer", "in_stock": "boolean",
         "brand": "string", "categories": "array", "image_urls": "array"}
REQUIRED = ("url", "scrape_date", "product_id", "name", "price", "in_stock", "brand", "categories")


def _is(v, want):
    if want == "string":
        return isinstance(v, str)
    if want == "boolean":
        return isinstance(v, bool)
    if want == "array":
        return isinstance(v, list)
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return False
    return want == "number" or isinstance(v, int) or float(v).is_integer()


def _real_time(s):
    try:
        dt.datetime.fromisoformat(s.replace("Z", "+00:00"))
        return True
    except ValueError:
        return False


def _violations(item):
    if not isinstance(item, dict):
        return {("", "type")}
    out = {(f, "required") for f in REQUIRED if f not in item}
    out |= {(k, "additionalProperties") for k in item if k not in TYPES}
    ok = {}
    for f, want in TYPES.items():
        if f in item:
            ok[f] = _is(item[f], want)
            if not ok[f]:
                out.add((f, "type"))
    if ok.get("url") and not URI.match(item["url"]):
        out.add(("url", "format"))
    if ok.get("scrape_date") and not (DATE_TIME.match(item["scrape_date"]) and _real_time(item["scrape_date"])):
        out.add(("scrape_date", "format"))
    if ok.get("name") and len(item["name"]) < 1:
        out.add(("name", "minLength"))
    if ok.get("name") and len(item["name"]) > 500:
        out.add(("name", "maxLength"))
    for f in ("price", "rating", "num_reviews"):
        if ok.get(f) and item[f] < 0:
            out.add((f, "minimum"))
    if ok.get("rating") and item["rating"] > 5:
        out.add(("rating", "maximum"))
    if ok.get("categories") and len(item["categories"]) == 0:
        out.add(("categories", "minItems"))
    for f in ("categories", "image_urls"):
        if ok.get(f) and any(not isinstance(x, str) for x in item[f]):
            out.add((f, "items_type"))
    if ok.get("image_urls") and any(isinstance(x, str) and not URI.match(x) for x in item["image_urls"]):
        out.add(("image_urls", "format"))
    return out


def test_contract_violations(spark, folder):
    records, _ = _records(spark, folder)
    expected = Counter((f, p, field, kw) for f, _, _, p, item in records for field, kw in _violations(item))
    got = Counter((r.file_path, r.pos, r.field, r.keyword) for r in jobs.contract_violations(spark, folder).collect())
    assert got - expected == Counter() and expected - got == Counter(), (
        list((got - expected).items())[:5], list((expected - got).items())[:5])
