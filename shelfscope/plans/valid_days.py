"""A refresh that sets bad rows aside and lets every day pass or stop by itself."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.times import parse_iso_timestamp
from shelfscope.operators import cleaning, price_history, quarantine, suites
from shelfscope.operators.rules import Rule
from shelfscope.session import shared_dir
from shelfscope.sources.days import replace_days
from shelfscope.sources.gold_layer import publish_release, read_release
from shelfscope.sources.silver_layer import write_silver

UNIQUE = "unique:product_id"
REPORT = "rows_read long, rows_rejected long, rows_kept long, stopped_at string, failed_rules array<string>, dt date"


def keep_newest_of_each(tagged: DataFrame) -> DataFrame:
    """Let one row of each product and day stay valid where nothing else is wrong with it.

    ``tagged`` comes from ``tag_failed_rules``.  Of a product's otherwise valid rows in a day the one with the
    latest scrape time stays (ties: the smallest URL, then any); only the others break the uniqueness rule.
    """
    shared_dir(tagged.sparkSession)
    others = F.array_remove("failed_rules", UNIQUE)
    rows = (tagged.withColumn("failed_rules", others).withColumn("_row", F.monotonically_increasing_id())
            .checkpoint(eager=True))  # The row numbers must not change between the two uses.
    order = F.struct((-F.unix_micros(parse_iso_timestamp("scrape_date"))).alias("age"), "url", "_row")
    sound = F.size("failed_rules") == 0
    newest = (rows.where(sound).groupBy("dt", "product_id").agg(F.min(order).alias("best"))
              .select(F.col("best._row").alias("_row"), F.lit(True).alias("_newest")))
    # Rows with other faults stay out of the join and so out of its shuffle.
    judged = rows.where(sound).join(newest, "_row", "left").withColumn(
        "failed_rules", F.when(F.col("_newest").isNull(), F.array(F.lit(UNIQUE))).otherwise(F.col("failed_rules")))
    return (judged.drop("_newest").unionByName(rows.where(~sound))
            .withColumn("valid", F.size("failed_rules") == 0).select(*tagged.columns))


def _any_number_of_rows(rules: list[Rule]) -> list[Rule]:
    return [replace(r, max_value=2**63 - 1) if r.rule_type == "row_count" else r for r in rules]


def _failed_by_day(results: DataFrame) -> dict:
    """The failed rules of each judged day; one row a day."""
    return {r.dt: r.failed_rules for r in suites.summarize_runs(results).collect()}


def refresh_valid_days(raw: DataFrame, out_root: str, as_of=None) -> DataFrame:
    """Clean the valid raw rows into silver and publish the price history of the days that pass every gate.

    Under ``out_root``: ``valid`` and ``rejected`` hold all raw rows between them, ``silver`` the days whose valid
    rows pass the raw suite, ``days`` what became of each day (rows read, rejected and kept, the gate that stopped
    it and the rules that failed there), and ``gold`` the published releases.  Each suite judges all days in one
    pass, and a day without rows at a gate stops there.  Returns the published price history.
    """
    spark, paths = raw.sparkSession, {name: f"{out_root}/{name}" for name in ("valid", "rejected", "silver", "days", "gold")}
    quarantine.write_quarantine(keep_newest_of_each(quarantine.tag_failed_rules(raw)), paths["valid"], paths["rejected"])
    stored = quarantine.read_quarantine(spark, raw.schema, paths["valid"], paths["rejected"])
    valid = stored.where("stored_in = 'valid'").select(*raw.columns)
    read = {r.dt: r for r in stored.groupBy("dt").agg(
        F.count("*").alias("rows"), F.count_if(F.col("stored_in") != "valid").alias("rejected")).collect()}

    at_raw = _failed_by_day(suites.run_suite(suites.raw_contract_view(valid), _any_number_of_rows(suites.RAW_SUITE)))
    clean = [dt for dt, failed in at_raw.items() if not failed]
    write_silver(cleaning.raw_to_silver(valid.where(F.col("dt").isin(clean)), as_of=as_of), paths["silver"], days=[*read], gathered=True)
    silver = spark.read.schema(cleaning.raw_to_silver(valid, as_of=as_of).schema).parquet(paths["silver"]).where(F.col("dt").isin(clean))

    at_silver = _failed_by_day(suites.run_suite(suites.silver_suite_view(silver), _any_number_of_rows(suites.SILVER_SUITE)))
    kept = {r.dt: r["count"] for r in silver.groupBy("dt").count().collect()}
    passed = [dt for dt, failed in at_silver.items() if not failed]
    report = []
    for dt, day in sorted(read.items()):
        gate, failed = ("raw", at_raw.get(dt, ["row_count:"])) if dt not in clean else ("silver", at_silver.get(dt, ["row_count:"]))
        report.append((day.rows, day.rejected, kept.get(dt, 0), None if dt in passed else gate, [] if dt in passed else failed, dt))
    replace_days(spark.createDataFrame(report, REPORT), paths["days"], [*read])
    publish_release(spark, {"fact_price_history": price_history.fact_price_history(silver.where(F.col("dt").isin(passed)))}, paths["gold"])
    return read_release(spark, paths["gold"], "fact_price_history")
