"""Session set-up and stored intermediate tables of the corpus jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfscope.session import fresh_dir, ship_package

#: Texts are long, so Arrow batches hold fewer rows than Spark's default of 10,000.
ROWS_PER_BATCH = 1000


def prepare(spark: SparkSession) -> None:
    """Send this package's Python with the tasks, in batches that suit long texts."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))


def stored(df: DataFrame, purpose: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later steps then start from files that outlive any executor, and nothing is computed twice.
    ``partition_by`` names its last column, by which it may be read in parts.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``text`` and the columns to carry along; other columns are left out."""
    return docs.select("doc_id", "text", *(c for c in carry if c not in ("doc_id", "text")))
