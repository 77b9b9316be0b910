"""Access to the stored input tables, one Parquet dataset per name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Give a small input at least one partition per core before CPU-heavy per-row work.

    A large table already scans as many splits and is returned unchanged; only an
    input smaller than the cluster's parallelism (one small file) is redistributed.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
