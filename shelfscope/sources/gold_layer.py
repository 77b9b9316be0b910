"""The gold layer: the product dimension and the price-history fact."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfscope.sources.days import stored_files


def write_gold(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Replace a gold table in full; the fact may be partitioned by its date.

    Rows of one date are brought together first: a small date gives one file, a large one several.
    """
    if partition_by:
        df = df.hint("rebalance", F.col(partition_by))
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


PUBLISHED = "release long, folder string"


def publish_release(spark: SparkSession, tables: dict[str, DataFrame], root: str, partition_by: dict[str, str] | None = None) -> str:
    """Publish gold tables together and return their folder.

    Each release has a folder of its own.  It counts once its one row in ``<root>/published`` is written, which is
    the last step, so readers see the old tables or the new ones, and a failure before it leaves the old ones.
    """
    last = _last_release(spark, root)
    number = last.release + 1 if last else 1
    folder = f"releases/{number}-{uuid.uuid4().hex[:12]}"
    for name, df in tables.items():
        write_gold(df, f"{root}/{folder}/{name}", (partition_by or {}).get(name))
    spark.createDataFrame([(number, folder)], PUBLISHED).coalesce(1).write.mode("append").parquet(f"{root}/published")
    return f"{root}/{folder}"


def _last_release(spark: SparkSession, root: str) -> Row | None:
    schema = StructType.fromDDL(PUBLISHED)
    if not stored_files(spark, f"{root}/published", schema):
        return None
    return spark.read.schema(schema).parquet(f"{root}/published").orderBy(F.desc("release"), "folder").first()


def read_release(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the newest release."""
    last = _last_release(spark, root)
    if last is None:
        raise ValueError(f"nothing has been published in {root}")
    return read_gold(spark, f"{root}/{last.folder}/{name}")


def stored_gold(df: DataFrame, path: str) -> DataFrame:
    """Write a gold table and read it back, for queries that go through it more than once."""
    write_gold(df, path)
    return read_gold(df.sparkSession, path)


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
