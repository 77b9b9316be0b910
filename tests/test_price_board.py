"""The streaming price board against a plain version, in every order of arrival and after restarts."""

import datetime as dt
import math
import os
import random
from collections import Counter, defaultdict

import pytest

from shelfscope import jobs
from shelfscope.streaming.price_board import counted_readings, price_board, readings_stream, run_price_board
from tests.helpers import assert_same_rows, normalize_value, rows_of

SCHEMA = "product_id string, category string, scrape_timestamp timestamp, price double, dt date"
COLUMNS = ["product_id", "category", "last_seen", "price", "day_low", "day_high", "previous_close", "change_pct", "price_trend"]


def _plain_board(rows):
    """All readings of each series looked through in time order."""
    series = defaultdict(dict)
    for r in rows:
        if r.product_id is None or r.scrape_timestamp is None or r.price is None or not 0 < r.price < math.inf:
            continue
        prices = series[r.product_id, r.category]
        prices[r.scrape_timestamp] = min(r.price, prices.get(r.scrape_timestamp, math.inf))
    out = Counter()
    for key, prices in series.items():
        last = max(prices)
        today = [p for t, p in prices.items() if t.date() == last.date()]
        earlier = [t for t in prices if t.date() < last.date()]
        close = prices[max(earlier)] if earlier else None
        change = None if close is None else (prices[last] - close) / close
        trend = "Rising" if change is not None and change > 0.05 else "Falling" if change is not None and change < -0.05 else "Stable"
        row = (*key, last, prices[last], min(today), max(today), close, change, trend)
        out[tuple(normalize_value(v) for v in row)] += 1
    return out


def _readings():
    """Odd readings: repeats, shared times, gaps of days, null keys, and prices that don't count."""
    pick, start = random.Random(7), dt.datetime(2025, 5, 1, 22)
    rows = [(pick.choice(["A", "B", "C", None]), pick.choice(["x", "X", None]),
             start + dt.timedelta(hours=pick.randrange(0, 120, 3)),
             pick.choice([9.0, 9.45, 9.5, 10.0, 11.0, 0.0, -1.0, None, math.nan, math.inf]), dt.date(2025, 5, 1)) for _ in range(400)]
    return rows + rows[:40] + [("A", "x", None, 5.0, None), ("only", "x", start, 3.0, None), ("never", "x", start, 0.0, None)]


@pytest.mark.parametrize("order", ["as read", "newest first", "shuffled"])
def test_board_is_the_same_for_every_order_and_restart(spark, scratch, order):
    rows = _readings()
    if order == "newest first":
        rows.sort(key=lambda r: r[2] or dt.datetime.min, reverse=True)
    elif order == "shuffled":
        random.Random(3).shuffle(rows)
    landed, root, checkpoint = (os.path.join(scratch, p) for p in ("landed", "board", "checkpoint"))
    for part in range(3):                                      # each run goes on where the last one stopped
        spark.createDataFrame(rows[part::3] if order == "as read" else rows[part * 150:(part + 1) * 150], SCHEMA).repartition(
            2).write.mode("append").parquet(landed)
        found = run_price_board(readings_stream(spark, landed, files_per_trigger=1), root, checkpoint)
        assert_same_rows(rows_of(found, COLUMNS), _plain_board(spark.read.parquet(landed).collect()))
    again = run_price_board(readings_stream(spark, landed), root, checkpoint)
    assert rows_of(again) == rows_of(found)


def test_interrupted_batch_runs_again(spark, scratch):
    """A stop before the commit leaves the files of the batch behind; the next run repeats it over them."""
    landed, root, checkpoint = (os.path.join(scratch, p) for p in ("landed", "board", "checkpoint"))
    rows = _readings()
    for part in (rows[:200], rows[200:]):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(landed)
        expected = rows_of(run_price_board(readings_stream(spark, landed), root, checkpoint))
    for name in ("1", ".1.crc"):
        os.remove(os.path.join(checkpoint, "commits", name))
    assert rows_of(run_price_board(readings_stream(spark, landed), root, checkpoint)) == expected


def test_board_without_readings(spark, scratch):
    empty = spark.createDataFrame([], SCHEMA)
    assert price_board(counted_readings(empty)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_readings(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = spark.read.parquet(os.path.join(tables, "price_readings.parquet")).collect()
    found = jobs.live_price_board(spark, tables)
    assert found.columns == COLUMNS
    assert_same_rows(rows_of(found), _plain_board(rows))
