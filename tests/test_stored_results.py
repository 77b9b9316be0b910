"""Jobs that write tables, missing columns and unreadable lines."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from shelfscope import jobs
from shelfscope.operators import suites
from shelfscope.sources.gold_layer import read_gold, write_gold
from shelfscope.sources.raw_layer import RAW_SCHEMA_WITH_DT
from shelfscope.sources.tables import read_table
from shelfscope.streaming.ingest import rebuild_days


def test_missing_column_fails_its_rules_only(spark, sf0001):
    raw = read_table(spark, sf0001, "raw_products")
    whole = {(r.dt, r.rule_type, r.column): r.success for r in suites.validate_raw(raw).collect()}
    found = {(r.dt, r.rule_type, r.column): r.success for r in suites.validate_raw(raw.drop("brand")).collect()}
    assert all(ok for (_, rule, _), ok in whole.items() if rule == "order")
    for key, ok in found.items():
        assert ok == (whole[key] and key[1] != "order" and key[2] != "brand"), key


def test_changed_column_order_is_found(spark, sf0001):
    raw = read_table(spark, sf0001, "raw_products")
    turned = raw.select(*reversed(raw.columns))
    assert not any(r.success for r in suites.validate_raw(turned).where("rule_type = 'order'").collect())


def test_unreadable_lines_are_no_products(spark, scratch):
    # Lines made up for the test: a record, one cut off in the middle, and one with a price that is no number.
    folder = os.path.join(scratch, "landing", "dt=2025-01-01")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.json"), "w") as file:
        file.write('{"url": "http://x/1", "product_id": "1", "name": "A", "price": 2.0, "categories": ["c"]}\n'
                   '{"url": "http://x/2", "product_\n'
                   '{"url": "http://x/3", "product_id": "3", "name": "C", "price": "none", "categories": ["c"]}\n')
    silver = os.path.join(scratch, "silver")
    rebuild_days(spark, os.path.join(scratch, "landing"), silver, [dt.date(2025, 1, 1)],
                 as_of=dt.datetime(2025, 1, 2, tzinfo=dt.timezone.utc))
    assert sorted(r.product_id for r in spark.read.parquet(silver).collect()) == ["1", "3"]
    assert [r["_corrupt_record"] for r in spark.read.parquet(f"{silver}_unreadable").collect()] == ['{"url": "http://x/2", "product_']


def test_small_days_give_one_file_each(spark, scratch):
    days = spark.range(0, 3000, 1, 8).select("id", F.date_add(F.lit("2025-01-01"), (F.col("id") % 20).cast("int")).alias("day"))
    path = os.path.join(scratch, "fact")
    write_gold(days, path, partition_by="day")
    assert len(glob.glob(f"{path}/day=*/*.parquet")) == 20
    assert read_gold(spark, path).count() == 3000


@pytest.mark.parametrize("job", [jobs.validation_summary, jobs.write_metrics])
def test_stored_results_can_be_written_again(spark, sf0001, job):
    first, second = (sorted(map(str, job(spark, sf0001).collect())) for _ in range(2))
    assert first and first == second


def test_refresh_from_valid_rows_publishes_or_names_the_rule(spark, sf0001):
    steps = {r.step: r for r in jobs.refresh_from_valid_rows(spark, sf0001).collect()}
    assert steps["validate_raw"].status == "passed"
    failed = [r for r in steps.values() if r.status == "failed"]
    assert steps["write_gold"].status == "passed" or all(r.failed_rules for r in failed)
    if steps["write_gold"].status == "passed":
        assert read_gold(spark, f"{steps['write_gold'].output_path}/dim_product").count() > 0
