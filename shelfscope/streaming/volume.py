"""Streaming volume monitor over landed raw batch files.

Files arrive as a stream (oldest modification time first).  Each file contributes
its record count to its batch, ``(dataset, dt)``; the running counts live in the
stream's state store, so a restart resumes from the checkpoint without counting a
file twice.  After every micro-batch the complete count table (one row per batch)
is turned into anomaly flags and the result table is replaced, so a late file also
revises the flags of the seven days after it.

A micro-batch costs the same however little it reads, so its size is measured in bytes:
a backlog of many small files is read in few micro-batches.  Watch the landing folder
itself where you can: Spark lists it folder by folder, and the matches of a pattern one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfscope.operators.monitoring import record_count_anomaly
from shelfscope.sources.json_records import batch_date_of, dataset_of, record_count_of

# A late file must never be skipped for its age.
KEEP_LATE_FILES = "36500d"
BYTES_PER_TRIGGER = 1 << 30
# Spark looks up the files of a micro-batch again, each in a task of its own unless this setting is lower.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def batch_counts_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Streaming ``(dataset, dt, record_count)`` totals over whole landed files.

    ``landing`` is a folder, whose files are found at any depth, or a pattern.  A micro-batch takes up to
    ``files_per_trigger`` files, by default files of up to ``BYTES_PER_TRIGGER``.
    """
    reader = (spark.readStream.format("text").option("wholetext", True).option("recursiveFileLookup", True)
              .option("maxFileAge", KEEP_LATE_FILES))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_TRIGGER)
    files = reader.load(landing).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("content"))
    per_file = files.select(dataset_of("file_path").alias("dataset"), batch_date_of("file_path").alias("dt"),
                            record_count_of("content").alias("n"))
    return (per_file.where(F.col("dataset").isNotNull() & F.col("dt").isNotNull())
            .groupBy("dataset", "dt").agg(F.sum("n").alias("record_count")))


def start_volume_monitor(spark: SparkSession, landing: str, output_path: str, checkpoint: str,
                         files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    counts = batch_counts_stream(spark, landing, files_per_trigger)

    def publish(batch: DataFrame, batch_id: int) -> None:
        flags = record_count_anomaly(batch.select("dataset", "dt", "record_count"))
        flags.write.mode("overwrite").parquet(output_path)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_volume_monitor(spark: SparkSession, landing: str, output_path: str, checkpoint: str,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Process every file landed so far and return the current flags."""
    listing_tasks = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(listing_tasks), 4 * spark.sparkContext.defaultParallelism)))
    try:
        query = start_volume_monitor(spark, landing, output_path, checkpoint, files_per_trigger)
        query.awaitTermination()
    finally:
        spark.conf.set(LISTING_TASKS, listing_tasks)
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(output_path)
