"""The silver layer: cleaned products, stored as Parquet partitioned by batch date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfscope.sources.days import empty_days, stored_files


def write_silver(df: DataFrame, path: str, partition_cols=("dt",),
                 sort_within=("brand", "category"), days=(), gathered: bool = False) -> dict:
    """Write silver, replacing only the partitions present in ``df``.

    A small day gives one file and a large day several.  Rows are clustered by brand and category inside each day so readers that filter
    on them skip row groups.  ``days`` are batch dates that ``df`` holds all rows of (None: all days); those
    that it has no row for become empty.  With ``gathered`` the rows of each day lie together already, as
    ``raw_to_silver`` leaves them, and are written without a shuffle.  Returns the number of rows written, observed on the
    write itself instead of a second scan.
    """
    before = set() if days == () else stored_files(df.sparkSession, path, df.schema)
    seen = Observation("silver_write")
    observed = df.observe(seen, F.count(F.lit(1)).alias("rows_written"))
    together = observed if gathered else observed.hint("rebalance", *[F.col(c) for c in partition_cols])
    (together.sortWithinPartitions(*partition_cols, *sort_within)
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols)
     .parquet(path))
    if before:
        empty_days(df, path, before, days)
    return seen.get


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """All silver history as one table; a ``dt`` filter prunes folders."""
    return spark.read.parquet(path)
