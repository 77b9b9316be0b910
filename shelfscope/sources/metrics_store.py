"""Storage of monitoring metrics: one append-only Parquet table per kind."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.times import RUN_STAMP_PATTERN, utc_stamp


def stamp_metrics(df: DataFrame, kind: str, data_path: Column, as_of) -> DataFrame:
    """Add ``data_path``, ``metrics_type`` and the run ``timestamp`` (``yyyyMMdd_HHmmss``, UTC)."""
    run = F.lit(as_of).cast("timestamp")
    return df.select(data_path.alias("data_path"), F.lit(kind).alias("metrics_type"),
                     utc_stamp(run, RUN_STAMP_PATTERN).alias("timestamp"), "*")


def store_metrics(df: DataFrame, root: str, kind: str, run_date) -> str:
    """Append stamped metrics to ``<root>/<kind>``, partitioned by ``run_date``."""
    path = os.path.join(root, kind)
    (df.withColumn("run_date", F.lit(run_date).cast("date"))
     .write.mode("append").partitionBy("run_date").parquet(path))
    return path


def read_metrics(spark: SparkSession, root: str, kind: str, since=None) -> DataFrame:
    """Read one kind back; a ``since`` date prunes the run-date folders."""
    df = spark.read.parquet(os.path.join(root, kind))
    if since is not None:
        df = df.where(F.col("run_date") >= F.lit(since).cast("date"))
    return df
