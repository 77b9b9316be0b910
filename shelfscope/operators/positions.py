"""Positions in a total order and row windows over long ordered series, both spread over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.session import shared_dir


def number_rows(df: DataFrame, order, name: str = "position") -> DataFrame:
    """Attach 1-based positions in a total order without moving all rows to one task.

    The rows are range-partitioned, sorted and checkpointed, which fixes every row's
    partition and place; each partition's size is counted, the sizes become starting
    offsets (one row per partition), and every row gets its offset plus its place
    inside the partition.  ``order`` must be a total order for stable positions.
    """
    shared_dir(df.sparkSession)
    ordered = (df.orderBy(*order)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_row_id", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"),
                                         F.min("_row_id").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    numbered = ordered.join(F.broadcast(offsets), "_part")
    position = F.col("_start") + (F.col("_row_id") - F.col("_first")) + 1
    return numbered.select(*df.columns, position.alias(name))


def in_blocks(numbered: DataFrame, block_rows: int, rows_before: int, position: str = "position") -> DataFrame:
    """Cut numbered rows into blocks that a window can take one by one.

    Adds ``_block`` and ``_copy``.  Each block also holds copies of the ``rows_before``
    rows before it and of the row after it, so frames reaching that far see the same
    rows as in the whole series.  Drop the copies after the window.
    """
    if block_rows < rows_before:
        raise ValueError("a block must hold at least the rows that the next one copies")
    place = F.col(position) - 1
    block, offset = F.floor(place / block_rows), place % block_rows
    own = F.struct(block.alias("_block"), F.lit(False).alias("_copy"))
    for_next = F.when(offset >= block_rows - rows_before, F.struct((block + 1).alias("_block"), F.lit(True).alias("_copy")))
    for_previous = F.when((offset == 0) & (block > 0), F.struct((block - 1).alias("_block"), F.lit(True).alias("_copy")))
    return numbered.select("*", F.inline(F.array_compact(F.array(own, for_next, for_previous))))
