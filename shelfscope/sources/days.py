"""Tables kept by batch date, whose days are replaced whole, and tables that take each entry once."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DAY_IN_PATH = re.compile("/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/")


def stored_files(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> set[str]:
    """The files of a table; none if nothing has been stored yet."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return set()
    return {*spark.read.schema(schema).format(fmt).load(path).inputFiles()}


def empty_days(df: DataFrame, path: str, before: set[str], days: Iterable | None, fmt: str = "parquet") -> None:
    """Empty those of ``days`` that a write of ``df`` has left as they were; ``before`` has the files before it.

    Spark replaces only days that it has rows for, so a day that has lost its last row would keep the old ones.
    """
    spark, wanted = df.sparkSession, None if days is None else {str(d) for d in days}
    kept = before & stored_files(spark, path, df.schema, fmt)
    left = {found[1] for f in kept if (found := DAY_IN_PATH.search(f)) and (wanted is None or found[1] in wanted)}
    nothing = spark.createDataFrame([], StructType([f for f in df.schema if f.name != "dt"]))
    for day in sorted(left):
        nothing.write.mode("overwrite").format(fmt).save(f"{path}/dt={day}")


def replace_days(df: DataFrame, path: str, days: Iterable | None = None, fmt: str = "parquet", gathered: bool = False) -> None:
    """Make ``df`` all that a table partitioned by ``dt`` holds of ``days``, by default of all days.

    Other days stay as they are.  A repeated run leaves the same rows; one that was stopped is mended by the next.
    With ``gathered`` the rows of each day lie together already and are written without a shuffle.
    """
    before = stored_files(df.sparkSession, path, df.schema, fmt)
    together = df if gathered else df.hint("rebalance", F.col("dt"))
    (together.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("dt").format(fmt).save(path))
    empty_days(df, path, before, days, fmt)


def append_new(df: DataFrame, path: str, keys: list[str]) -> None:
    """Append the rows whose ``keys`` (never null) the table doesn't have yet, so that a retry adds nothing twice."""
    df = df.dropDuplicates(keys)
    if stored_files(df.sparkSession, path, df.schema):
        df = df.join(df.sparkSession.read.schema(df.schema).parquet(path).select(*keys).distinct(), keys, "left_anti")
    df.write.mode("append").parquet(path)


def store_day_counts(read: DataFrame, kept: DataFrame, path: str) -> None:
    """Store how many rows each day had in one layer and has in the next: ``dt``, ``rows_read``, ``rows_kept``.

    Both are stored layers, so no column but ``dt`` is read.
    """
    counts = [df.groupBy("dt").agg(F.count("*").alias(name)) for df, name in ((read, "rows_read"), (kept, "rows_kept"))]
    replace_days(counts[0].join(counts[1], "dt", "full").select(
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("rows_read", "rows_kept")), "dt"), path)
