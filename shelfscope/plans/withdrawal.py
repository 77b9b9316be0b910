"""Taking a shop's data out of every layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators import catalog, cleaning, price_history, quarantine
from shelfscope.operators.shop_reports import shop_of
from shelfscope.session import shared_dir
from shelfscope.sources.days import replace_days
from shelfscope.sources.gold_layer import publish_release
from shelfscope.sources.raw_layer import RAW_SCHEMA_WITH_DT
from shelfscope.sources.silver_layer import write_silver


def store_layers(raw: DataFrame, root: str, as_of=None, days=()) -> None:
    """Store the raw rows' days in ``valid``, ``rejected`` and ``silver``, publish ``gold``, and store ``raw`` last.

    ``days`` may name days that have no rows any more.  Other days stay as they are; both gold tables are built from
    the whole silver layer.  The raw rows are shuffled and checkpointed once, by day and product; every layer is
    made from them where they lie.
    """
    spark = raw.sparkSession
    shared_dir(spark)
    # The rows may come from the table that is replaced.
    tagged = quarantine.tag_gathered(cleaning.gather_products(raw)).checkpoint(eager=True)
    raw = tagged.select(*raw.columns)
    days = {r.dt for r in raw.select("dt").distinct().collect()} | {*days}
    quarantine.store_quarantine(tagged, f"{root}/valid", f"{root}/rejected", days, gathered=True)
    silver = cleaning.raw_to_silver(raw, as_of=as_of)
    write_silver(silver, f"{root}/silver", days=days, gathered=True)
    stored = spark.read.schema(silver.schema).parquet(f"{root}/silver")
    publish_release(spark, {"dim_product": catalog.dim_product(stored), "fact_price_history": price_history.fact_price_history(stored)}, f"{root}/gold")
    replace_days(raw, f"{root}/raw", days, gathered=True)


def withdraw_shop(spark: SparkSession, root: str, shop: str, as_of=None) -> DataFrame:
    """Make every layer under ``root`` as if the shop's rows had never arrived.

    Only days with rows of the shop are written again.  Its raw rows go last, so a run that was stopped finds them
    again and is finished by the next; once they are gone a rerun changes nothing.  Returns one row for each of these
    days: the rows removed and what is left in the valid, the rejected and the silver table.  Older gold releases
    remain until their folders are deleted.
    """
    raw = spark.read.schema(RAW_SCHEMA_WITH_DT).parquet(f"{root}/raw")
    theirs = F.coalesce(shop_of("url") == shop, F.lit(False))
    removed = {r.dt: r["count"] for r in raw.where(theirs).groupBy("dt").count().collect()}
    if removed:
        store_layers(raw.where(~theirs & F.col("dt").isin([*removed])), root, as_of, removed)
    report = spark.createDataFrame([*removed.items()], "dt date, raw_removed long")
    for name in ("valid", "rejected", "silver"):
        left = spark.read.schema("dt date").parquet(f"{root}/{name}").groupBy("dt").agg(F.count("*").alias(f"{name}_left"))
        report = report.join(left, "dt", "left")
    return report.fillna(0)
