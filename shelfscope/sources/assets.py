"""Listing landed files as named assets, reading paths and times only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# .../landing/<asset>/dt=<yyyy-mm-dd>/<name>.json
ASSET_PATH = "^(.*/)?landing/([^/]+)/dt=(\\d{4}-\\d{2}-\\d{2})/([^/]+\\.json)$"


def list_assets(listing: DataFrame) -> DataFrame:
    """Name each landed JSON file from its path; other paths are skipped.

    Only path, time and size are selected, so a columnar listing never reads file
    contents.
    """
    path = F.col("file_path")
    named = listing.select(
        "file_path",
        F.regexp_extract(path, ASSET_PATH, 2).alias("asset_name"),
        F.try_to_date(F.nullif(F.regexp_extract(path, ASSET_PATH, 3), F.lit("")), "yyyy-MM-dd").alias("batch_date"),
        F.regexp_extract(path, ASSET_PATH, 4).alias("file_name"),
        "modified_at", "length")
    return named.where(path.rlike(ASSET_PATH) & F.col("batch_date").isNotNull())


def list_files(spark: SparkSession, root: str, glob: str = "*.json") -> DataFrame:
    """List files under ``root`` as ``(file_path, modified_at, length)``.

    The binary-file source prunes the ``content`` column when it is not selected.
    """
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", True).load(root)
            .select(F.col("path").alias("file_path"), F.col("modificationTime").alias("modified_at"),
                    "length"))
