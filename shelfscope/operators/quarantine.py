"""Row-level rules that split raw records into valid and quarantined rows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from shelfscope.functions.nulls import is_missing
from shelfscope.functions.times import SCRAPER_TIME_PATTERN, conforms_to_scraper_time, utc_stamp
from shelfscope.operators.suites import URL_SCHEME
from shelfscope.session import shared_dir
from shelfscope.sources.days import replace_days

REQUIRED = ("url", "scrape_date", "product_id", "name", "price", "in_stock", "brand", "categories")


def tag_failed_rules(raw: DataFrame) -> DataFrame:
    """Every raw row with the sorted names of the row rules it breaks and a valid flag.

    The uniqueness rule needs the per-batch count of each product id.  Only ids that
    repeat are kept in that count table, which is joined back on ``(dt, product_id)``;
    adaptive execution splits a hot id across tasks on the large side.
    """
    return _tag(raw, _with_repeats_joined(raw))


def tag_gathered(raw: DataFrame) -> DataFrame:
    """``tag_failed_rules`` for rows from ``gather_products``: ids are counted where they lie, without a shuffle."""
    same_product = Window.partitionBy("dt", "product_id")
    return _tag(raw, raw.withColumn("_repeated", F.count("product_id").over(same_product) > 1))


def _with_repeats_joined(raw: DataFrame) -> DataFrame:
    repeated = (raw.where(F.col("product_id").isNotNull())
                .groupBy("dt", "product_id").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select("dt", "product_id", F.lit(True).alias("_repeated")))
    return raw.join(repeated, ["dt", "product_id"], "left")


def _tag(raw: DataFrame, counted: DataFrame) -> DataFrame:
    """The row rules on ``counted``, which is ``raw`` with ``_repeated`` for ids that repeat within their day."""
    checks = []
    for c in REQUIRED:
        missing = is_missing(raw, c)
        if c == "name":
            missing = missing & F.col("title").isNull()
        checks.append(F.when(missing, F.lit(f"not_null:{c}")))
    price, rating, url, when_ = F.col("price"), F.col("rating"), F.col("url"), F.col("scrape_date")
    checks += [
        F.when(~is_missing(raw, "price") & ((price < 0) | (price > 10_000)), F.lit("between:price")),
        F.when(~is_missing(raw, "rating") & ((rating < 0) | (rating > 5)), F.lit("between:rating")),
        F.when(url.isNotNull() & ~url.rlike(URL_SCHEME), F.lit("regex:url")),
        F.when(when_.isNotNull() & ~conforms_to_scraper_time(when_), F.lit("time_format:scrape_date")),
        F.when(F.coalesce(F.col("_repeated"), F.lit(False)), F.lit("unique:product_id")),
    ]
    failed = F.sort_array(F.array_compact(F.array(*checks)))
    return (counted.withColumn("failed_rules", failed)
            .select(*raw.columns, "failed_rules", (F.size("failed_rules") == 0).alias("valid")))


#: Times that can only mean one thing: ISO text with a space, without a fraction or with an offset, and day/month/year.
CLEAR_TIME = r"^(?!0000)\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
DAY_FIRST = r"^(\d{2})/(\d{2})/((?!0000)\d{4}) (\d{2}:\d{2})\z"


def repair_fields(raw: DataFrame) -> DataFrame:
    """Raw rows with the faults mended that have one clear fix, and the sorted names of the changed columns.

    A URL's scheme becomes lower case, or ``https`` where there is none; a time in another clear form is written
    as the scraper writes it, in UTC; a missing brand is ``Unknown``.  Rows that keep all rules stay as they are.
    """
    url, when_ = F.col("url"), F.col("scrape_date")
    scheme = F.regexp_extract(url, "^(?i:https?)://", 0)
    text = F.regexp_replace(when_, DAY_FIRST, "$3-$2-$1 $4:00")
    text = F.when(text.rlike(CLEAR_TIME), F.when(text.rlike(r"(Z|[+-]\d{2}:\d{2})\z"), text).otherwise(F.concat(text, F.lit("Z"))))
    fixed = {
        "brand": F.coalesce("brand", F.lit("Unknown")),
        "scrape_date": F.when(conforms_to_scraper_time(when_), when_).otherwise(
            F.coalesce(utc_stamp(text.try_cast("timestamp"), SCRAPER_TIME_PATTERN), when_)),
        "url": F.when(scheme != "", F.concat(F.lower(scheme), F.substr(url, F.length(scheme) + 1)))
        .when(~url.contains("://") & url.rlike("^[A-Za-z0-9]"), F.concat(F.lit("https://"), url)).otherwise(url),
    }
    changed = F.array_compact(F.array(*(F.when(~F.col(c).eqNullSafe(new), F.lit(c)) for c, new in fixed.items())))
    return raw.withColumns({**fixed, "repaired_fields": changed})


def repair_quarantine(raw: DataFrame, valid_path: str, rejected_path: str) -> DataFrame:
    """Repair rejected rows and move those that then keep all rules to the valid table.

    Both tables hold the rows of ``raw`` from ``write_quarantine``; the days with a repair are written again from
    ``raw``, so a run that was stopped is mended by the next, and a rerun leaves the same rows.  Returns every row
    that was rejected, as it is now, with ``repaired_fields`` and the ``failed_rules`` that it still breaks.
    """
    shared_dir(raw.sparkSession)
    tagged = tag_failed_rules(repair_fields(raw)).checkpoint(eager=True)
    days = [r.dt for r in tagged.where(F.size("repaired_fields") > 0).select("dt").distinct().collect()]
    write_quarantine(tagged.where(F.col("dt").isin(days)).drop("repaired_fields"), valid_path, rejected_path)
    # Only rejected rows have faults to repair.
    return tagged.where(~F.col("valid") | (F.size("repaired_fields") > 0)).drop("valid")


def split_quarantine(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows without the tags, quarantined rows with their reasons)."""
    valid = tagged.where("valid").drop("failed_rules", "valid")
    rejected = tagged.where(~F.col("valid")).drop("valid")
    return valid, rejected


def write_quarantine(tagged: DataFrame, valid_path: str, rejected_path: str, also_days: Iterable[dt.date] = ()) -> None:
    """Write valid rows onward and rejected rows with reasons, both by ``dt``.

    The tagged rows are checkpointed first so both writes read the same rows and the
    union of the two outputs equals the input.  Both tables take the days over whole: a row that was
    corrected leaves the rejected ones, even if it was the last of its day.  ``also_days`` may name days that have
    no rows any more.
    """
    shared_dir(tagged.sparkSession)
    stable = tagged.checkpoint(eager=True)
    days = {r.dt for r in stable.select("dt").distinct().collect()} | {*also_days}
    store_quarantine(stable, valid_path, rejected_path, days)


def store_quarantine(stable: DataFrame, valid_path: str, rejected_path: str, days: Iterable[dt.date], gathered: bool = False) -> None:
    """Write checkpointed tagged rows, which are all rows of ``days``, to the valid and the rejected table."""
    for df, path in zip(split_quarantine(stable), (valid_path, rejected_path), strict=True):
        replace_days(df, path, days, gathered=gathered)


def read_quarantine(spark: SparkSession, raw_schema: StructType, valid_path: str, rejected_path: str) -> DataFrame:
    """Both tables again as raw rows with ``failed_rules`` and ``stored_in``; either table may be empty."""
    reasons = StructType([*raw_schema.fields, StructField("failed_rules", ArrayType(StringType()))])
    valid = spark.read.schema(raw_schema).parquet(valid_path).select(
        *raw_schema.names, F.array().cast("array<string>").alias("failed_rules"), F.lit("valid").alias("stored_in"))
    rejected = spark.read.schema(reasons).parquet(rejected_path).select(*reasons.names, F.lit("quarantine").alias("stored_in"))
    return valid.unionByName(rejected)


def require_same_rows(expected: DataFrame, found: DataFrame) -> None:
    """Raise ``ValueError`` unless both hold the same rows equally often, by their count and the sum of their hashes."""
    columns = expected.columns
    sums = [df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))).first() for df in (expected, found)]
    if tuple(sums[0]) != tuple(sums[1]):
        raise ValueError(f"stored rows differ from the input: {sums[1][0]} of {sums[0][0]} rows")
