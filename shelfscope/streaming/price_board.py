"""Streaming price board: each series' current price, its range today and its change since the day before.

A series is one product in one category.  Of all its readings only those of its latest day, and the last one
before that day, can still change its row, so only these are kept from one micro-batch to the next.  A reading
counts once for its time, at the lowest price, so late, repeated and reordered readings lead to the same board,
and so does a micro-batch that runs again after a stop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfscope.functions.times import utc_date

# A late file must never be skipped for its age.
KEEP_LATE_FILES = "36500d"
SERIES = ("product_id", "category")


def readings_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """The readings stored under ``path``, and those that will be added, as a stream."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option("maxFileAge", KEEP_LATE_FILES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def counted_readings(readings: DataFrame) -> DataFrame:
    """One price for each series and time; readings without product, time or a finite price above 0 don't count.

    The time is part of the key, so a series with most of the readings is spread over all tasks.
    """
    usable = (F.col("product_id").isNotNull() & F.col("scrape_timestamp").isNotNull()
              & (F.col("price") > 0) & (F.col("price") < float("inf")))
    return readings.where(usable).groupBy(*SERIES, "scrape_timestamp").agg(F.min("price").alias("price"))


def price_board(counted: DataFrame) -> DataFrame:
    """One row for each series of ``counted`` readings, with ``previous_seen``, the time of its previous close."""
    days = counted.groupBy(*SERIES, utc_date("scrape_timestamp").alias("day")).agg(
        F.max(F.struct("scrape_timestamp", "price")).alias("last"),
        F.min("price").alias("day_low"), F.max("price").alias("day_high"))
    in_order = Window.partitionBy(*SERIES).orderBy("day")
    latest = (days.withColumns({"before": F.lag("last").over(in_order), "next_day": F.lead("day").over(in_order)})
              .where("next_day is null"))
    close = F.col("before.price")
    return latest.select(
        *SERIES, F.col("last.scrape_timestamp").alias("last_seen"), F.col("last.price").alias("price"), "day_low", "day_high",
        close.alias("previous_close"), ((F.col("last.price") - close) / close).alias("change_pct"),
        _trend((F.col("last.price") - close) / close).alias("price_trend"),
        F.col("before.scrape_timestamp").alias("previous_seen"))


def _trend(change: Column) -> Column:
    return F.when(change > 0.05, "Rising").when(change < -0.05, "Falling").otherwise("Stable")


def _still_open(counted: DataFrame, board: DataFrame) -> DataFrame:
    """The readings that later ones may be compared with: those of the latest day and the previous close."""
    own, row = counted.alias("own"), board.select(*SERIES, "last_seen", "previous_seen").alias("row")
    same = (F.col("own.product_id") == F.col("row.product_id")) & F.col("own.category").eqNullSafe(F.col("row.category"))
    time = F.col("own.scrape_timestamp")
    return own.join(row, same & ((utc_date(time) == utc_date("last_seen")) | (time == F.col("previous_seen")))).select("own.*")


def start_price_board(readings: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the board in ``root`` up to date with a stream of ``readings``.

    Micro-batches write to two folders in turn.  Each reads what the one before it left, which stays as it is until
    the batch is complete, so a batch that was stopped can run again, and readers keep a whole board meanwhile.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        spark, target, last = batch.sparkSession, f"{root}/{batch_id % 2}", f"{root}/{(batch_id + 1) % 2}"
        arrived = batch.select(*SERIES, "scrape_timestamp", "price")
        if batch_id:
            arrived = arrived.unionByName(spark.read.schema(arrived.schema).parquet(f"{last}/readings"))
        counted = counted_readings(arrived).persist()
        try:
            board = price_board(counted)
            _still_open(counted, board).write.mode("overwrite").parquet(f"{target}/readings")
            board.drop("previous_seen").write.mode("overwrite").parquet(f"{target}/board")
        finally:
            counted.unpersist()

    writer = readings.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_price_board(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete board."""
    finished = {}
    for folder in (f"{root}/0/board", f"{root}/1/board"):
        mark = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
        files = mark.getFileSystem(spark._jsc.hadoopConfiguration())
        if files.exists(mark):
            finished[folder] = files.getFileStatus(mark).getModificationTime()
    if not finished:
        raise ValueError(f"no price board has been completed in {root}")
    return spark.read.parquet(max(finished, key=finished.get))


def run_price_board(readings: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Take in everything that has arrived so far and return the board."""
    query = start_price_board(readings, root, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_price_board(readings.sparkSession, root)
