"""Missing-value tests that treat a floating NaN like a null."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def is_missing(df: DataFrame, column: str) -> Column:
    """True where the value is null, or NaN for floating columns."""
    c = F.col(column)
    if isinstance(df.schema[column].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def nan_to_null(c: Column) -> Column:
    return F.nanvl(c, F.lit(None).cast("double"))
