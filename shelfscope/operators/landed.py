"""Landed JSON records as typed raw rows; values of the wrong type are named instead of converted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.session import shared_dir
from shelfscope.sources.days import replace_days
from shelfscope.sources.json_records import batch_date_of, json_items
from shelfscope.sources.raw_layer import RAW_COLUMNS, RAW_SCHEMA_WITH_DT

ROW_COLUMNS = ["file_path", "pos", "dataset", *RAW_COLUMNS, "dt", "unfit_fields"]
NUMBER = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
#: A list of texts and nulls; a list without texts has no element type.
TEXTS = ("ARRAY<STRING>", "ARRAY<VOID>")


def _fitting(value: Column, kind: Column, type_name: str) -> Column:
    """The value under its column's type, null if it doesn't fit."""
    as_type = F.try_variant_get(value, "$", type_name)
    if type_name == "string":
        return F.when(kind == "STRING", as_type)
    if type_name == "boolean":
        return F.when(kind == "BOOLEAN", as_type)
    if type_name == "array<string>":
        return F.when(kind.isin(*TEXTS), as_type)
    number = F.try_variant_get(value, "$", "double")
    if type_name == "double":
        # A number beyond the range of doubles would become infinite.
        return F.when(kind.rlike(NUMBER) & (F.abs(number) < float("inf")), number)
    exact = F.try_variant_get(value, "$", "decimal(38,18)")
    whole = F.coalesce(exact == F.floor(exact), number == F.floor(number))
    return F.when(kind.rlike(NUMBER) & whole & number.between(-2**31, 2**31 - 1), number.cast("int"))


def typed_records(items: DataFrame) -> DataFrame:
    """Each JSON object as a raw row, with ``unfit_fields`` and ``rejected``.

    ``items`` comes from ``json_items`` with unreadable files.  A missing key and a null give null; any other
    value that doesn't fit its column gives null too, and the column's name is in ``unfit_fields``.
    ``rejected`` is ``file`` for files that hold no JSON array or object, ``record`` for records that are no objects.
    """
    fields = [f for f in RAW_SCHEMA_WITH_DT if f.name != "dt"]
    kind = F.schema_of_variant("item")
    parsed = items.select(
        "*", F.when(F.col("pos").isNull(), "file").when(~F.coalesce(kind.startswith("OBJECT"), F.lit(False)), "record").alias("rejected"),
        F.struct(*(F.try_variant_get("item", f"$.{f.name}", "variant").alias(f.name) for f in fields)).alias("_values"))
    values = {f.name: F.col(f"_values.{f.name}") for f in fields}
    typed = {f.name: _fitting(values[f.name], F.schema_of_variant(values[f.name]), f.dataType.simpleString()) for f in fields}
    parsed = parsed.select("*", F.struct(*(c.alias(name) for name, c in typed.items())).alias("_typed"))
    unfit = F.array_sort(F.array_compact(F.array(*(
        F.when(v.isNotNull() & ~F.is_variant_null(v) & F.col(f"_typed.{name}").isNull(), F.lit(name)) for name, v in values.items()))))
    return parsed.select("file_path", "pos", "dataset", "_typed.*", "dt", unfit.alias("unfit_fields"), "record", "rejected")


def load_batches(files: DataFrame, raw_path: str, rejected_path: str) -> None:
    """Load landed files (``file_path``, ``content``) into the raw table, and what can't be loaded into another.

    Both tables are partitioned by ``dt`` and take over the days of the given files, so a rerun leaves the same
    rows.  Rejected rows have ``file_path``, ``pos``, ``dataset``, ``record`` and ``rejected``.
    """
    shared_dir(files.sparkSession)
    rows = typed_records(json_items(files, unreadable=True)).checkpoint(eager=True)
    days = [r.dt for r in files.select(batch_date_of("file_path").alias("dt")).distinct().collect()]
    replace_days(rows.where("rejected is null").select(*ROW_COLUMNS), raw_path, days)
    replace_days(rows.where("rejected is not null").select("file_path", "pos", "dataset", "record", "rejected", "dt"), rejected_path, days)
