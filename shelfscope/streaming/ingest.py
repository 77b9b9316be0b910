"""Incremental ingest of landed raw batches into silver.

New raw files are picked up by a file stream.  Each micro-batch names the batch
dates it touched; every touched date is rebuilt from all of its raw files and its
silver partition is replaced.  A late file therefore rebuilds its day instead of
adding rows, and rerunning a micro-batch after a failure rewrites the same
partitions with the same rows, so restarts neither lose nor repeat data.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from shelfscope.operators.cleaning import raw_to_silver
from shelfscope.sources.days import replace_days
from shelfscope.sources.raw_layer import RAW_SCHEMA_WITH_DT, UNREADABLE, split_unreadable
from shelfscope.sources.silver_layer import write_silver

# A late file must never be skipped for its age.
KEEP_LATE_FILES = "36500d"


def _read_days(spark: SparkSession, landing: str, days) -> DataFrame:
    paths = [os.path.join(landing, f"dt={d.isoformat()}") for d in days]
    schema = StructType([*RAW_SCHEMA_WITH_DT.fields, StructField(UNREADABLE, StringType())])
    return (spark.read.schema(schema).option("basePath", landing).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", UNREADABLE).json(paths))


def rebuild_days(spark: SparkSession, landing: str, silver_path: str, days, as_of=None) -> None:
    """Clean every raw file of the given batch dates and replace their silver partitions.

    Unreadable lines go to ``<silver_path>_unreadable``, by batch date, instead of becoming products.
    """
    if not days:
        return
    records, unreadable = split_unreadable(_read_days(spark, landing, days))
    write_silver(raw_to_silver(records, as_of=as_of), silver_path, days=days, gathered=True)
    replace_days(unreadable, f"{silver_path.rstrip('/')}_unreadable", days)


def start_incremental_ingest(spark: SparkSession, landing: str, silver_path: str, checkpoint: str,
                             as_of=None, files_per_trigger: int | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream over ``landing`` (JSON Lines under ``dt=...`` folders).

    Only the distinct batch dates of a micro-batch reach the driver (a handful of
    values); the rows themselves are re-read by the rebuild, folder by folder.
    """
    reader = (spark.readStream.schema(RAW_SCHEMA_WITH_DT).option("mode", "PERMISSIVE")
              .option("maxFileAge", KEEP_LATE_FILES))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.json(landing)

    def process(batch: DataFrame, batch_id: int) -> None:
        days = sorted(r.dt for r in batch.select("dt").where(F.col("dt").isNotNull()).distinct().collect())
        rebuild_days(batch.sparkSession, landing, silver_path, days, as_of)

    writer = (stream.writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint)
              .queryName(f"silver_ingest_{abs(hash(checkpoint)) % 10_000_000}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_incremental_ingest(spark: SparkSession, landing: str, silver_path: str, checkpoint: str,
                           as_of=None, files_per_trigger: int | None = None) -> None:
    """Process everything landed so far and return when done."""
    query = start_incremental_ingest(spark, landing, silver_path, checkpoint, as_of, files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
