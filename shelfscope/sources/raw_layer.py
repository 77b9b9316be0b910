"""The raw layer: landed product records, one batch per day."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DoubleType, IntegerType, StringType, StructField, StructType)

from shelfscope.sources.days import replace_days

# The fields of a raw product record in landing order, and the batch date that the folder layout carries.
TEXT, TEXTS = StringType(), ArrayType(StringType())
RAW_SCHEMA_WITH_DT = StructType([StructField(name, kind) for name, kind in (
    ("url", TEXT), ("scrape_date", TEXT), ("product_id", TEXT), ("title", TEXT), ("name", TEXT), ("price", DoubleType()),
    ("description", TEXT), ("rating", DoubleType()), ("num_reviews", IntegerType()), ("in_stock", BooleanType()), ("brand", TEXT),
    ("categories", TEXTS), ("image_urls", TEXTS), ("search_term", TEXT), ("dt", DateType()))])
RAW_COLUMNS = RAW_SCHEMA_WITH_DT.names[:-1]
# Column for the text of lines that are no JSON records.
UNREADABLE = "_corrupt_record"


def read_raw_json(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read raw JSON batches under the fixed schema.

    ``multi_line`` reads whole-file JSON arrays; the default reads JSON Lines, which
    split into many tasks per file.  Folders named ``dt=...`` become the ``dt`` column.
    """
    return (spark.read.schema(RAW_SCHEMA_WITH_DT)
            .option("multiLine", multi_line)
            .option("mode", "PERMISSIVE")
            .json(path))


def split_unreadable(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, unreadable lines) of raw JSON read with the ``UNREADABLE`` column.

    A record with a value of the wrong type is kept; a line that gave no field at all is not a record.
    """
    broken = F.col(UNREADABLE).isNotNull() & F.coalesce(*[F.col(c).cast("string") for c in RAW_COLUMNS]).isNull()
    return lines.where(~broken).drop(UNREADABLE), lines.where(broken)


def write_raw_json(df: DataFrame, path: str, days=()) -> None:
    """Land raw records as JSON Lines partitioned by ``dt``; a rerun replaces its days only.

    ``days`` are batch dates that ``df`` holds all rows of (None: all days); those without rows become empty.
    """
    replace_days(df.select(*RAW_COLUMNS, "dt"), path, days, "json")


def read_layer_day(layer: DataFrame, day) -> DataFrame:
    """Rows of one processing date; on a ``dt``-partitioned scan only that folder is read."""
    if isinstance(day, str):
        day = _dt.date.fromisoformat(day)
    return layer.where(F.col("dt") == F.lit(day))
