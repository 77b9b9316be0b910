"""Runnable jobs over the stored tables.

Each function takes a session and the folder holding the tables
(``<tables_dir>/<name>.parquet``) and returns the job's result as a DataFrame.
Nothing is collected; the caller decides whether to show, count or write.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.extraction import pages
from shelfscope.functions.nulls import is_missing
from shelfscope.operators import (catalog, category_suggestions, cleaning, contracts, gold_checks, insights, monitoring,
                                  landed, price_history, quality_reports, quarantine, rules, shop_reports, suites)
from shelfscope.plans import landing, refresh, valid_days, withdrawal
from shelfscope.session import fresh_dir
from shelfscope.sources import assets, json_records, metrics_store, raw_layer
from shelfscope.sources.gold_layer import publish_release, stored_gold
from shelfscope.sources.tables import read_table, spread
from shelfscope.streaming.price_board import readings_stream, run_price_board

# Fixed run time for reproducible results: the morning after the newest batch.
AS_OF = _dt.datetime(2025, 6, 29, tzinfo=_dt.timezone.utc)
FIRST_RELEASE_BEFORE = _dt.date(2025, 6, 1)
WITHDRAWN_SHOP = "megamart.example"


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "silver_history")


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "raw_products"))


# ---------------------------------------------------------------- cleaning and gold models

def raw_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw batch cleaned and stored as silver rows, one per (dt, product_id, category), with counts per day."""
    return landing.clean_and_store(_raw(spark, tables_dir), fresh_dir(spark, "silver"), AS_OF)


def pages_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored search and product pages taken through landed raw batches to silver."""
    return landing.pages_to_silver(spark, _search_pages(spark, tables_dir), _product_pages(spark, tables_dir),
                                   fresh_dir(spark, "pages-to-silver"), AS_OF)


def load_landed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed JSON files loaded into the typed raw table; what can't be read goes to a table of its own."""
    out = fresh_dir(spark, "landed")
    landed.load_batches(_files(spark, tables_dir), f"{out}/raw", f"{out}/rejected")
    return spark.read.parquet(f"{out}/raw").select(*landed.ROW_COLUMNS)


def build_dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product dimension rebuilt from all silver history."""
    return catalog.dim_product(_silver(spark, tables_dir))


def build_fact_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price-history fact rebuilt from all silver history."""
    return price_history.fact_price_history(_silver(spark, tables_dir))


def publish_gold_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish both gold tables as of the end of May and then of all history, and list what the second changes."""
    root, silver, releases = fresh_dir(spark, "gold"), _silver(spark, tables_dir), []
    for rows in (silver.where(F.col("dt") < FIRST_RELEASE_BEFORE), silver):
        tables = {"dim_product": catalog.dim_product(rows), "fact_price_history": price_history.fact_price_history(rows)}
        folder = publish_release(spark, tables, root)
        releases.append([spark.read.parquet(f"{folder}/{name}") for name in tables])
    (old_dim, old_prices), (new_dim, new_prices) = releases
    return shop_reports.release_changes(old_dim, new_dim, old_prices, new_prices)


def skew_safe_series_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price-history measures of the readings taken through the day."""
    return price_history.reading_price_history(read_table(spark, tables_dir, "price_readings"))


def compare_shop_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cheapest shop of each product and day."""
    return shop_reports.compare_shop_prices(_raw(spark, tables_dir))


def find_misread_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scraped prices more than ten times above or below the product's usual price."""
    return shop_reports.misread_prices(_raw(spark, tables_dir))


def stock_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each product was sold out, and when it came back."""
    return shop_reports.stock_outages(_silver(spark, tables_dir))


def rating_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's rating and review count by day, with the change since it was last seen."""
    return shop_reports.rating_history(_silver(spark, tables_dir))


def category_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How prices moved in each category, month by month."""
    return shop_reports.category_price_index(_silver(spark, tables_dir))


def good_deals_now(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that are a good deal at their most recent price, per category."""
    return price_history.good_deals(_silver(spark, tables_dir))


def product_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-product price mean and sample deviation over all silver history."""
    return catalog.product_price_stats(_silver(spark, tables_dir))


def join_previous_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fan-out previous-price join kept for comparison with older outputs."""
    return price_history.previous_prices_fan_out(_silver(spark, tables_dir))


# ---------------------------------------------------------------- dashboard

def _dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.dim_product(_silver(spark, tables_dir))


def _stored_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension for queries that read it several times, built once."""
    return stored_gold(_dim(spark, tables_dir), fresh_dir(spark, "dim-product"))


def _filtered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.filter_products(_stored_dim(spark, tables_dir))


def distinct_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brands offered by the dashboard's brand filter."""
    return insights.distinct_brands(_dim(spark, tables_dir))


def price_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range of the dashboard's price filter."""
    return insights.price_bounds(_dim(spark, tables_dir))


def filter_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products inside the dashboard's default filters."""
    return _filtered(spark, tables_dir)


def filter_match_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filtered products out of all products."""
    dim = _stored_dim(spark, tables_dir)
    return insights.filter_match_count(dim, insights.filter_products(dim))


def brand_price_boxplot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics of latest price per brand over the filtered products."""
    return insights.brand_price_boxplot(_filtered(spark, tables_dir))


def price_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filtered products per price category."""
    return insights.price_category_counts(_filtered(spark, tables_dir))


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating histogram of the filtered products."""
    return insights.rating_histogram(_filtered(spark, tables_dir))


def stock_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filtered products by brand and stock flag."""
    return insights.stock_by_brand(_filtered(spark, tables_dir))


def top_rated_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten best-rated filtered products."""
    return insights.top_rated_products(_filtered(spark, tables_dir))


TREND_DAYS = 30


def top_product_price_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily prices over the last 30 days for the five best-rated filtered products."""
    top5 = insights.top_rated_products(_filtered(spark, tables_dir), k=5)
    end = AS_OF.date() - _dt.timedelta(days=1)
    start = AS_OF.date() - _dt.timedelta(days=TREND_DAYS)
    prices = price_history.observed_prices(_silver(spark, tables_dir))
    return price_history.top_product_daily_prices(prices, top5, start, end)


SEARCH_PATTERN = "earbuds|webcam"


def search_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose name matches the default search, best-rated first."""
    return insights.search_products(_dim(spark, tables_dir), SEARCH_PATTERN)


def approx_brand_price_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate latest-price quartiles per brand over the whole dimension."""
    return insights.approx_brand_price_quartiles(_dim(spark, tables_dir))


# ---------------------------------------------------------------- rule suites and checks

def validate_raw_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main raw suite on every daily raw batch."""
    return suites.validate_raw(_raw(spark, tables_dir))


def validate_silver_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver suite on every stored silver batch."""
    return suites.validate_silver(_silver(spark, tables_dir))


def validate_raw_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw completeness suite on every daily raw batch."""
    return suites.validate_raw_completeness(_raw(spark, tables_dir))


def validate_raw_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw consistency suite on every daily raw batch."""
    return suites.validate_raw_consistency(_raw(spark, tables_dir))


def validate_raw_uniqueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw uniqueness suite on every daily raw batch."""
    return suites.validate_raw_uniqueness(_raw(spark, tables_dir))


def validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the verdict, failure rate and failed rules of each raw batch's suite run, and read them back."""
    return stored_gold(_suite_summaries(spark, tables_dir), fresh_dir(spark, "validation-summary"))


def _suite_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suites.summarize_runs(suites.validate_raw(_raw(spark, tables_dir)))


def failure_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema failure rate of each raw batch."""
    return _suite_summaries(spark, tables_dir).select("dt", "failure_rate")


def validate_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integrity rules over the rebuilt dimension and fact."""
    fact = price_history.fact_price_history(_silver(spark, tables_dir))
    return gold_checks.validate_gold(_stored_dim(spark, tables_dir), stored_gold(fact, fresh_dir(spark, "fact-prices")))


def check_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows whose product is missing from the dimension."""
    silver = _silver(spark, tables_dir)
    return gold_checks.check_references(price_history.observed_prices(silver), catalog.dim_product(silver))


def quarantine_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row tagged with the row rules it breaks."""
    return quarantine.tag_failed_rules(_raw(spark, tables_dir))


def quarantine_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write valid and rejected raw rows to their own tables and return what these hold.

    Fails if both tables together differ from the input.
    """
    raw, out = _raw(spark, tables_dir), fresh_dir(spark, "quarantine")
    paths = f"{out}/valid", f"{out}/rejected"
    quarantine.write_quarantine(quarantine.tag_failed_rules(raw), *paths)
    stored = quarantine.read_quarantine(spark, raw.schema, *paths)
    quarantine.require_same_rows(raw, stored)
    return stored


def repair_quarantined_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected raw rows after repairs with one clear fix; those that then pass move to the valid table.

    Fails if both tables together differ from the repaired input.
    """
    raw, out = _raw(spark, tables_dir), fresh_dir(spark, "quarantine")
    paths = f"{out}/valid", f"{out}/rejected"
    quarantine.write_quarantine(quarantine.tag_failed_rules(raw), *paths)
    repaired = quarantine.repair_quarantine(raw, *paths)
    quarantine.require_same_rows(quarantine.repair_fields(raw).select(*raw.columns),
                                 quarantine.read_quarantine(spark, raw.schema, *paths).select(*raw.columns))
    return repaired


def withdraw_shop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all layers of the raw rows, take one shop out of them, and report what is left of each of its days."""
    out = fresh_dir(spark, "layers")
    withdrawal.store_layers(_raw(spark, tables_dir), out, AS_OF)
    return withdrawal.withdraw_shop(spark, out, WITHDRAWN_SHOP, AS_OF)


CHECK_COLUMNS = ["dt", "column", "element_count", "evaluated_count", "unexpected_count", "success"]


def _check(df: DataFrame, rule_list) -> DataFrame:
    return rules.evaluate_rules(df, rule_list, ["dt"]).select(*CHECK_COLUMNS)


def check_column_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table's stored column order against the contract's list."""
    observed = _raw(spark, tables_dir).columns
    expected = list(suites.RAW_CONTRACT_COLUMNS)
    return spark.range(1).select(
        F.array(*[F.lit(c) for c in observed]).alias("observed"),
        F.array(*[F.lit(c) for c in expected]).alias("expected"),
        F.lit(observed == expected).alias("success"))


def check_column_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table's column count against the completeness bounds."""
    n = len(_raw(spark, tables_dir).columns)
    return spark.range(1).select(F.lit(n).alias("column_count"), F.lit(10 <= n <= 15).alias("success"))


def check_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw batch's row count against the main suite's bounds."""
    r = rules.evaluate_rules(_raw(spark, tables_dir).select("dt"),
                             [rules.Rule("row_count", min_value=1, max_value=10_000)], ["dt"])
    return r.select("dt", F.col("element_count").alias("row_count"), "success")


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing required values per raw batch (stored names, no title fallback)."""
    rule_list = [rules.Rule("not_null", c) for c in ("product_id", "name", "price", "brand", "in_stock")]
    rule_list.append(rules.Rule("not_null", "categories", mostly="0.95"))
    return _check(_raw(spark, tables_dir), rule_list)


def check_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw prices and ratings inside their ranges, per batch."""
    return _check(_raw(spark, tables_dir), [
        rules.Rule("between", "price", min_value=0, max_value=10_000),
        rules.Rule("between", "rating", min_value=0, max_value=5, mostly="0.99")])


def check_regex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw URLs with an http or https scheme, per batch."""
    return _check(_raw(spark, tables_dir),
                  [rules.Rule("regex", "url", pattern=suites.URL_SCHEME, mostly="0.99")])


def check_not_regex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver names without whitespace runs, per batch."""
    return _check(_silver(spark, tables_dir),
                  [rules.Rule("not_regex", "name", pattern="(?U)\\s{2,}", mostly="0.99")])


def check_time_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw scrape times in the scraper's format, per batch."""
    return _check(_raw(spark, tables_dir), [rules.Rule("time_format", "scrape_date", mostly="0.95")])


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated raw product ids and URLs within each batch."""
    return _check(_raw(spark, tables_dir), [rules.Rule("unique", "product_id"), rules.Rule("unique", "url")])


def check_compound_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated (name, brand) pairs within each raw batch."""
    return _check(_raw(spark, tables_dir), [rules.Rule("compound_unique", columns=("name", "brand"))])


def check_in_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows naming the expected data source, per batch."""
    return _check(_silver(spark, tables_dir),
                  [rules.Rule("in_set", "data_source", value_set=("web_scraper",))])


def check_distinct_in_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct brands and categories of each silver batch."""
    return rules.distinct_values_report(_silver(spark, tables_dir), ["brand", "category"])


def critical_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls in the critical fields of each raw batch."""
    raw = _raw(spark, tables_dir)
    return raw.groupBy("dt").agg(*[
        F.count_if(is_missing(raw, c)).cast("bigint").alias(f"{c}_nulls")
        for c in monitoring.CRITICAL_FIELDS])


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows landed in each raw batch and rows left after cleaning."""
    raw = _raw(spark, tables_dir)
    landed = raw.groupBy("dt").agg(F.count(F.lit(1)).alias("raw_rows"))
    kept = (cleaning.raw_to_silver(raw, as_of=AS_OF).groupBy("dt")
            .agg(F.count(F.lit(1)).alias("silver_rows")))
    return (landed.join(kept, "dt", "left")
            .select("dt", "raw_rows", F.coalesce("silver_rows", F.lit(0)).cast("bigint").alias("silver_rows")))


LAYER_DAY = _dt.date(2025, 5, 20)


def read_layer_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One processing date of the raw layer."""
    return raw_layer.read_layer_day(_raw(spark, tables_dir), LAYER_DAY)


# ---------------------------------------------------------------- landed files and monitoring

def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "raw_batches"))


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return json_records.read_json_records(_files(spark, tables_dir))


def _items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with their parsed values, for jobs that inspect keys and types."""
    return json_records.json_items(_files(spark, tables_dir))


def read_json_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every landed raw batch file, keys and value types as written."""
    return _records(spark, tables_dir)


def list_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed data files named by their dataset and batch date, contents unread."""
    return assets.list_assets(_files(spark, tables_dir))


def check_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON value types of key raw fields in the landed files, per batch date."""
    return monitoring.record_type_check(_items(spark, tables_dir))


def contract_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every contract breach of every landed record."""
    return contracts.contract_violations(_items(spark, tables_dir))


def infer_field_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON type of every field seen in each landed batch."""
    return monitoring.infer_field_types(_items(spark, tables_dir))


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed batch's fields against the declared contract."""
    return monitoring.schema_drift(monitoring.infer_field_types(_items(spark, tables_dir)))


def data_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours since each expected dataset's newest file, and whether it is late."""
    return monitoring.data_freshness(_files(spark, tables_dir), AS_OF)


def _batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = _files(spark, tables_dir)
    return monitoring.batch_record_counts(files, json_records.read_json_records(files))


def historical_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each dataset's batches in the seven days before every batch."""
    return monitoring.historical_counts(_batch_counts(spark, tables_dir))


def record_count_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed batches whose record count dropped sharply against the previous week."""
    return monitoring.record_count_anomaly(_batch_counts(spark, tables_dir))


def monitor_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts, drift, delivery delay and volume anomaly of every landed batch, stored as documents too."""
    return landing.monitor_and_store(_files(spark, tables_dir), AS_OF, fresh_dir(spark, "metrics"))


def feed_quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shop's feed by validity, drift, punctuality and volume; documents and alerts are stored."""
    out = fresh_dir(spark, "feeds")
    return landing.score_feeds(_files(spark, tables_dir), AS_OF, f"{out}/metrics", f"{out}/outbox")


def file_arrival_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scheduled file: on time, late, or never delivered."""
    return monitoring.file_arrival_status(read_table(spark, tables_dir, "expected_files"), read_table(spark, tables_dir, "raw_batches"))


def write_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append per-batch critical null counts to the table of ``null_counts`` metrics and read it back."""
    raw = _raw(spark, tables_dir)
    counts = raw.groupBy("dt").agg(*[F.count_if(is_missing(raw, c)).cast("bigint").alias(c)
                                     for c in monitoring.CRITICAL_FIELDS])
    long = counts.select("dt", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("null_count"))
        for c in monitoring.CRITICAL_FIELDS])))
    path = F.concat(F.lit("raw_products/dt="), F.col("dt").cast("string"))
    stamped = metrics_store.stamp_metrics(long, "null_counts", path, AS_OF).drop("dt")
    root = fresh_dir(spark, "metrics")
    metrics_store.store_metrics(stamped, root, "null_counts", AS_OF.date())
    return metrics_store.read_metrics(spark, root, "null_counts").select(stamped.columns)


# ---------------------------------------------------------------- monitoring documents

def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "metric_docs")


RECENT_KIND, RECENT_DAYS = "record_count", 7


def read_recent_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume documents of the last seven days, flattened."""
    return quality_reports.read_recent_record_counts(_docs(spark, tables_dir), AS_OF, RECENT_DAYS)


def normalize_metric_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored monitoring times in one display format."""
    return quality_reports.metric_time(_docs(spark, tables_dir))


def quality_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per stored document that signals a problem, delivered to the outbox."""
    outbox = fresh_dir(spark, "outbox")
    alerts = quality_reports.quality_alerts(_docs(spark, tables_dir))
    quality_reports.store_alerts(alerts, outbox, AS_OF.date())
    return spark.read.parquet(outbox).select(*alerts.columns)


def failure_rate_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality_reports.failure_rate_series(_docs(spark, tables_dir))


def failed_rule_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality_reports.failed_rule_log(_docs(spark, tables_dir))


def null_count_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality_reports.null_count_series(_docs(spark, tables_dir))


def latest_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality_reports.latest_null_counts(_docs(spark, tables_dir))


def drift_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality_reports.drift_change_counts(_docs(spark, tables_dir))


def drift_change_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality_reports.drift_change_series(_docs(spark, tables_dir))


def latest_drift_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality_reports.latest_drift_details(_docs(spark, tables_dir))


def arrival_delay_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality_reports.arrival_delay_series(_docs(spark, tables_dir))


def latest_arrival_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality_reports.latest_arrival_status(_docs(spark, tables_dir))


def record_count_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality_reports.record_count_series(_docs(spark, tables_dir))


def recent_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality_reports.recent_anomalies(_docs(spark, tables_dir))


def validation_success_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality_reports.validation_success_rate(_docs(spark, tables_dir))


def schema_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality_reports.schema_stability(_docs(spark, tables_dir))


def files_on_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality_reports.files_on_schedule(_docs(spark, tables_dir))


def record_count_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality_reports.record_count_stability(_docs(spark, tables_dir))


# ---------------------------------------------------------------- page extraction

def _product_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "product_pages"))


def _search_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "search_pages"))


def _search_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.extract_search_hits(_search_pages(spark, tables_dir))


def _joined_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    top = landing.top_hits(_search_pages(spark, tables_dir))
    return pages.join_hits_to_pages(top, pages.pages_for_hits(top, _product_pages(spark, tables_dir)))


def extract_search_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked hits of every stored search page."""
    return _search_hits(spark, tables_dir)


def top_hits_per_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five hits of each search page."""
    return pages.top_hits_per_term(_search_hits(spark, tables_dir))


def join_hits_to_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top hits paired with their successfully fetched product pages."""
    return _joined_hits(spark, tables_dir).select(
        "search_term", "search_fetched_at", "rank", "url", "title", "page_fetched_at", "status")


def extract_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories of each scraped product from breadcrumbs, tags or the search term."""
    return pages.extract_categories(_joined_hits(spark, tables_dir))


def scrape_product_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw product records built from stored search and product pages, landed by batch date."""
    return landing.scrape_and_land(spark, _search_pages(spark, tables_dir), _product_pages(spark, tables_dir), fresh_dir(spark, "raw"))


def fetch_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product pages that searches found and no fetch has brought yet."""
    hits = pages.top_hits_per_term(_search_hits(spark, tables_dir))
    return shop_reports.fetch_backlog(hits, read_table(spark, tables_dir, "product_pages"))


def extract_product_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.extract_product_id(_product_pages(spark, tables_dir))


def extract_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.extract_price(_product_pages(spark, tables_dir))


def extract_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.extract_brand(_product_pages(spark, tables_dir))


def extract_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.extract_rating(_product_pages(spark, tables_dir))


def extract_review_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.extract_review_count(_product_pages(spark, tables_dir))


def extract_stock_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.extract_stock_status(_product_pages(spark, tables_dir))


def extract_image_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.extract_image_urls(_product_pages(spark, tables_dir))


# ---------------------------------------------------------------- daily refresh

def gated_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the newest raw batch through silver and gold behind the quality gates."""
    raw = _raw(spark, tables_dir)
    day = raw.agg(F.max("dt")).first()[0]
    out_root = fresh_dir(spark, "refresh")
    return refresh.gated_refresh(spark, raw, _silver(spark, tables_dir), day, out_root, as_of=AS_OF)


def refresh_from_valid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set aside rejected rows of the newest raw batch, then refresh silver and gold from the others."""
    raw = _raw(spark, tables_dir)
    day = raw.agg(F.max("dt")).first()[0]
    out_root = fresh_dir(spark, "refresh")
    paths = f"{out_root}/valid", f"{out_root}/rejected"
    quarantine.write_quarantine(quarantine.tag_failed_rules(raw_layer.read_layer_day(raw, day)), *paths)
    valid = spark.read.schema(raw.schema).parquet(paths[0])
    return refresh.gated_refresh(spark, valid, _silver(spark, tables_dir), day, out_root, as_of=AS_OF)


def quarantined_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set bad raw rows aside, clean the others, and publish the price history of the days that pass every gate."""
    return valid_days.refresh_valid_days(_raw(spark, tables_dir), fresh_dir(spark, "valid-days"), as_of=AS_OF)


def suggest_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category that each product's titles point to, beside those it has."""
    return category_suggestions.suggest_categories(_raw(spark, tables_dir))


# ---------------------------------------------------------------- streams

def live_price_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current price, day range and change of each series, kept up to date from the stream of price readings."""
    out = fresh_dir(spark, "price-board")
    # A stream reads a folder or a pattern, and the table may be a single file.
    readings = readings_stream(spark, f"{tables_dir}/price_readings.parque[t]")
    return run_price_board(readings, f"{out}/board", f"{out}/checkpoint")
