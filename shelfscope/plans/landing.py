"""Landing jobs: scraped pages to raw batches and silver, and landed batches to stored monitoring documents."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.extraction import pages
from shelfscope.operators import cleaning, contracts, monitoring, quality_reports, suites
from shelfscope.session import fresh_dir, shared_dir
from shelfscope.sources.days import append_new, replace_days, store_day_counts
from shelfscope.sources.gold_layer import stored_gold
from shelfscope.sources.json_records import dataset_of, json_items
from shelfscope.sources.raw_layer import RAW_SCHEMA_WITH_DT, read_raw_json, write_raw_json
from shelfscope.sources.silver_layer import write_silver

#: Keys that the scraper adds to every record; monitoring doesn't take them for drift or breaches.
SCRAPER_KEYS = ("title", "search_term")


def top_hits(search_pages: DataFrame) -> DataFrame:
    """The first hits of each search page, stored: each page is read once, however often they are used."""
    hits = pages.top_hits_per_term(pages.extract_search_hits(search_pages))
    return stored_gold(hits, fresh_dir(search_pages.sparkSession, "search-hits"))


def scrape_and_land(spark: SparkSession, search_pages: DataFrame, product_pages: DataFrame, raw_root: str,
                    corrected: bool = False) -> DataFrame:
    """Build raw records from all stored pages and land them by batch date; returns the landed days.

    Hits are cut to the first five per search page before pages are matched; failed fetches drop out.
    Rerunning replaces all days, also those that no page is left for.
    """
    hits = top_hits(search_pages)
    records = pages.scrape_products(pages.join_hits_to_pages(hits, pages.pages_for_hits(hits, product_pages)), corrected)
    write_raw_json(records, raw_root, days=None)
    return read_raw_json(spark, raw_root)


def pages_to_silver(spark: SparkSession, search_pages: DataFrame, product_pages: DataFrame, out_root: str,
                    as_of: _dt.datetime | None = None) -> DataFrame:
    """Take stored pages through landed raw batches to silver, and return the silver table.

    Under ``out_root``: ``raw`` (JSON), ``silver`` and ``day_counts`` (rows read and kept).  Every step takes what
    the one before has stored, and a rerun leaves the same rows.  Of equally new rows of one product and
    category the smallest URL, search term, title and description win, in this order.
    """
    raw = scrape_and_land(spark, search_pages, product_pages, f"{out_root}/raw")
    return clean_and_store(raw, out_root, as_of, ties=("search_term", "title", "description"))


def clean_and_store(raw: DataFrame, out_root: str, as_of: _dt.datetime | None = None, ties=()) -> DataFrame:
    """Clean all raw batches into ``<out_root>/silver``, count each day's rows, and return the silver table."""
    silver = cleaning.raw_to_silver(raw, as_of=as_of, ties=ties)
    write_silver(silver, f"{out_root}/silver", days=None, gathered=True)
    stored = raw.sparkSession.read.schema(silver.schema).parquet(f"{out_root}/silver")
    store_day_counts(raw, stored, f"{out_root}/day_counts")
    return stored


def monitor_and_store(files: DataFrame, as_of: _dt.datetime, metrics_root: str, allowed=()) -> DataFrame:
    """Monitor every landed batch, store one document for each batch and check, and return the monitoring rows.

    Documents (with the suite's verdict on each batch) are kept by batch date: a rerun replaces those of its
    days.  ``allowed`` keys of records never count as drift.
    """
    shared_dir(files.sparkSession)
    records = json_items(files).checkpoint(eager=True)
    return store_monitoring(files, records, as_of, metrics_root, allowed)


def store_monitoring(files: DataFrame, records: DataFrame, as_of: _dt.datetime, metrics_root: str, allowed=()) -> DataFrame:
    """``monitor_and_store`` for records that have been parsed before."""
    monitor = stored_gold(monitoring.monitor_batches(files, records, allowed), fresh_dir(files.sparkSession, "monitoring"))
    raw = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMA_WITH_DT if f.name != "dt")
    view = records.select("dataset", "dt", F.from_json("record", raw).alias("r")).select("dataset", "dt", "r.*")
    typed = suites.raw_contract_view(view, batch_cols=("dataset", "dt"))
    summaries = suites.summarize_runs(suites.run_suite(typed, suites.RAW_SUITE, ("dataset", "dt")), ("dataset", "dt"))
    replace_days(monitoring.metric_documents(monitor, summaries, as_of, keep=("dt",)), metrics_root,
                 [r.dt for r in monitor.select("dt").distinct().collect()])
    return monitor


def score_feeds(files: DataFrame, as_of: _dt.datetime, metrics_root: str, outbox: str) -> DataFrame:
    """Monitor all landed batches, store the results, alert on each problem once, and score each shop's feed.

    A drifted, late or shrunken batch is a problem of its own and gives one alert of each kind; a retry adds no
    alert that is in the outbox already.
    """
    shared_dir(files.sparkSession)
    records = json_items(files).checkpoint(eager=True)
    monitor = store_monitoring(files, records, as_of, metrics_root, SCRAPER_KEYS)
    documents = files.sparkSession.read.parquet(metrics_root).where(F.col("metrics_type") != "validation_failure")
    append_new(quality_reports.quality_alerts(documents).where("data_path is not null"), outbox, ["kind", "data_path"])

    broken = (contracts.contract_violations(records).where(~F.col("field").isin(*SCRAPER_KEYS)).select("file_path", "pos").distinct()
              .groupBy(dataset_of("file_path").alias("dataset")).agg(F.count("*").alias("invalid")))
    per_feed = monitor.groupBy("dataset").agg(
        F.count("*").alias("batches"), F.sum("current_count").alias("records"),
        *(F.count_if(flag).alias(name) for flag, name in (
            ("has_drift", "drifted_batches"), ("is_delayed", "late_batches"), ("is_anomaly", "low_volume_batches"))))
    invalid = F.coalesce("invalid", F.lit(0)).cast("long")
    return per_feed.join(broken, "dataset", "left").select(
        "dataset", "batches", "records", invalid.alias("invalid_records"), F.try_divide(F.lit(100.0) * invalid, "records").alias("invalid_pct"),
        "drifted_batches", "late_batches", "low_volume_batches")
