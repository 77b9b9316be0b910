"""Streaming jobs against their batch equivalents, with late files and restarts."""

import datetime as dt
import json
import os

from shelfscope.operators.cleaning import raw_to_silver
from shelfscope.operators.monitoring import record_count_anomaly
from shelfscope.sources.raw_layer import read_raw_json
from shelfscope.streaming.ingest import run_incremental_ingest
from shelfscope.streaming.volume import LISTING_TASKS, run_volume_monitor

AS_OF = dt.datetime(2025, 6, 29, tzinfo=dt.timezone.utc)


def _raw(day, pid, url, ts, price=1.0, cats=("c",)):
    return dict(url=url, scrape_date=ts, product_id=pid, title="t", name=None, price=price, description=None,
                rating=None, num_reviews=None, in_stock=None, brand="B", categories=list(cats), image_urls=None,
                search_term="x y", dt=day)


def _land(folder, day, name, rows):
    path = os.path.join(folder, f"dt={day}")
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w") as handle:
        for r in rows:
            handle.write(json.dumps({k: v for k, v in r.items() if k != "dt"}) + "\n")


def test_ingest_rebuilds_late_days_and_survives_restart(spark, scratch):
    landing, silver, ckpt = (os.path.join(scratch, p) for p in ("landing", "silver", "ckpt"))
    _land(landing, "2025-03-01", "a.json", [_raw("2025-03-01", "P", "u1", "2025-03-01T01:00:00.000001"),
                                            _raw("2025-03-01", "Q", "u2", None, cats=())])
    _land(landing, "2025-03-02", "a.json", [_raw("2025-03-02", "P", "u1", "2025-03-02T01:00:00.000001")])
    run_incremental_ingest(spark, landing, silver, ckpt, as_of=AS_OF, files_per_trigger=1)
    # A late file for an already processed day, with a newer row for the same key.
    _land(landing, "2025-03-01", "late.json", [_raw("2025-03-01", "P", "u0", "2025-03-01T09:00:00.000001", 2.0)])
    run_incremental_ingest(spark, landing, silver, ckpt, as_of=AS_OF)
    run_incremental_ingest(spark, landing, silver, ckpt, as_of=AS_OF)      # nothing new: no change
    got = spark.read.parquet(silver)
    expected = raw_to_silver(read_raw_json(spark, landing), as_of=AS_OF)
    assert got.count() == 2
    assert sorted(map(tuple, got.select(*expected.columns).collect())) == sorted(map(tuple, expected.collect()))
    day1 = got.where("dt = '2025-03-01'").first()
    assert (day1.url, day1.price) == ("u0", 2.0)


def test_volume_monitor_counts_each_file_once(spark, scratch):
    root = os.path.join(scratch, "files", "landing")
    def land(ds, day, name, content, mtime):
        folder = os.path.join(root, ds, f"dt={day}")
        os.makedirs(folder, exist_ok=True)
        path = os.path.join(folder, name)
        with open(path, "w") as handle:
            handle.write(content)
        os.utime(path, (mtime, mtime))
    base = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc).timestamp()
    for i in range(8):
        land("shop", f"2025-03-0{i + 1}", "a.json", json.dumps([{"k": j} for j in range(10)]), base + i * 86400)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    glob = os.path.join(root, "*", "*", "*.json")
    first = run_volume_monitor(spark, glob, out, ckpt, files_per_trigger=3)
    assert first.where("is_anomaly").count() == 0
    # Late, nearly empty extra file for day 8 is added to its batch; the drop is then flagged.
    land("shop", "2025-03-09", "a.json", "[]", base + 8 * 86400)
    land("shop", "2025-03-08", "b.json", '{"k": 1}', base)
    second = run_volume_monitor(spark, glob, out, ckpt, files_per_trigger=3)
    rows = {r.dt.day: r for r in second.collect()}
    assert rows[8].current_count == 11 and rows[9].current_count == 0 and rows[9].is_anomaly is True
    again = run_volume_monitor(spark, glob, out, ckpt)
    counts = spark.createDataFrame([("shop", dt.date(2025, 3, d), 10 + (d == 8)) for d in range(1, 9)]
                                   + [("shop", dt.date(2025, 3, 9), 0)], "dataset string, dt date, record_count long")
    expected = record_count_anomaly(counts)
    assert sorted(map(tuple, again.select(*expected.columns).collect())) == sorted(map(tuple, expected.collect()))


def test_volume_monitor_reads_a_backlog_of_small_files_at_once(spark, scratch):
    root = os.path.join(scratch, "landing")
    for i in range(60):
        folder = os.path.join(root, "shop", f"dt=2025-03-{i % 20 + 1:02d}")
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, f"{i}.json"), "w") as handle:
            handle.write('[{"k": 1}]')
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    before = spark.conf.get(LISTING_TASKS)
    counts = run_volume_monitor(spark, root, out, ckpt)
    assert [r.current_count for r in counts.collect()] == [3] * 20
    assert [n for n in os.listdir(os.path.join(ckpt, "commits")) if n.isdigit()] == ["0"]
    assert spark.conf.get(LISTING_TASKS) == before
