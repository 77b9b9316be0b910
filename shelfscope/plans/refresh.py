"""The daily refresh: raw batch to silver to gold, with a quality gate after each layer.

Each gate evaluates its suite as one aggregate and brings back a single verdict row;
a failed gate blocks every later step.  Tables are written only after their gate
passes, so a bad batch never reaches gold.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators import catalog, cleaning, gold_checks, price_history, suites
from shelfscope.sources.gold_layer import publish_release, write_gold
from shelfscope.sources.raw_layer import read_layer_day
from shelfscope.sources.silver_layer import write_silver

REPORT_SCHEMA = ("step string, dt date, status string, rows bigint, failed_rules array<string>, "
                 "output_path string")


@dataclass
class StepResult:
    step: str
    status: str
    rows: int | None = None
    failed_rules: list | None = None
    output_path: str | None = None


def _gate(results: DataFrame, label_cols=("rule_type", "column")) -> tuple[bool, list, int | None]:
    """Collapse a suite result into (passed, failed rule labels, rows judged): one row."""
    label = F.concat_ws(":", *[F.coalesce(F.col(c), F.lit("")) for c in label_cols])
    row = results.agg(F.bool_and("success").alias("ok"),
                      F.sort_array(F.collect_list(F.when(~F.col("success"), label))).alias("failed"),
                      F.max("element_count" if "element_count" in results.columns else "checked_count")
                      .alias("rows")).first()
    return bool(row.ok) if row.ok is not None else True, list(row.failed or []), row.rows


def gated_refresh(spark: SparkSession, raw: DataFrame, silver_history: DataFrame, day, out_root: str,
                  as_of=None) -> DataFrame:
    """Run one day through every layer and report each step's outcome.

    Silver for the day replaces that day's rows of the stored history before gold is
    rebuilt.  Gold is staged, checked and only then published.  The report has one
    row per step: passed, failed or blocked.
    """
    steps: list[StepResult] = []
    raw_day = read_layer_day(raw, day)
    ok, failed, rows = _gate(suites.validate_raw(raw_day))
    steps.append(StepResult("validate_raw", "passed" if ok and rows else "failed", rows, failed))
    blocked = not (ok and rows)

    silver_path = os.path.join(out_root, "silver")
    if blocked:
        steps.append(StepResult("write_silver", "blocked"))
    else:
        written = write_silver(cleaning.raw_to_silver(raw_day, as_of=as_of), silver_path, gathered=True)
        steps.append(StepResult("write_silver", "passed", written.get("rows_written"), [], silver_path))

    if blocked:
        steps.append(StepResult("validate_silver", "blocked"))
    else:
        if written.get("rows_written"):
            new_silver = spark.read.parquet(silver_path).where(F.col("dt") == F.lit(day))
            ok, failed, rows = _gate(suites.validate_silver(new_silver))
        else:  # A day without silver rows never reaches gold.
            ok, failed, rows = False, [], 0
        steps.append(StepResult("validate_silver", "passed" if ok else "failed", rows, failed))
        blocked = not ok

    if blocked:
        steps += [StepResult("validate_gold", "blocked"), StepResult("write_gold", "blocked")]
    else:
        history = silver_history.where(F.col("dt") != F.lit(day)).unionByName(
            spark.read.parquet(silver_path).where(F.col("dt") == F.lit(day)).select(*silver_history.columns))
        # Gold is computed once into a staging folder of this run, checked there, and
        # published from the staged files only when every gold rule passes.
        staging = os.path.join(out_root, "gold_staging")
        write_gold(catalog.dim_product(history), os.path.join(staging, "dim_product"))
        write_gold(price_history.fact_price_history(history), os.path.join(staging, "fact_price_history"))
        dim = spark.read.parquet(os.path.join(staging, "dim_product"))
        fact = spark.read.parquet(os.path.join(staging, "fact_price_history"))
        ok, failed, rows = _gate(gold_checks.validate_gold(dim, fact), ("rule",))
        steps.append(StepResult("validate_gold", "passed" if ok else "failed", rows, failed))
        if ok:
            published = publish_release(spark, {"dim_product": dim, "fact_price_history": fact}, os.path.join(out_root, "gold"),
                                        {"fact_price_history": "scrape_date"})
            steps.append(StepResult("write_gold", "passed", None, [], published))
        else:
            steps.append(StepResult("write_gold", "blocked"))

    return spark.createDataFrame(
        [(s.step, day, s.status, s.rows, s.failed_rules, s.output_path) for s in steps], REPORT_SCHEMA)
