"""Batch monitoring: null counts, inferred types, schema drift, freshness and volume.

A batch is one dataset's files for one day.  Every monitor takes the whole table of
files or records and groups by batch, so one job covers all datasets and days.
Per-batch results are small (one row per batch or per batch and field), and the
look-back windows run over those aggregated rows, never over records.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.json_types import json_type, json_type_sql, merge_types
from shelfscope.sources.json_records import batch_date_of, dataset_of

CRITICAL_FIELDS = ("product_id", "name", "price", "brand")
# The declared raw contract as JSON types, the baseline for drift.
BASELINE_TYPES = {
    "url": "string", "scrape_date": "string", "product_id": "string", "name": "string",
    "description": "string", "brand": "string", "price": "number", "rating": "number",
    "num_reviews": "integer", "in_stock": "boolean", "categories": "array", "image_urls": "array",
}
EXPECTED_DATASETS = ("shopnorth", "gadgetbarn", "cartwheel", "megamart", "pixelhut", "homefront")
MAX_DELAY_HOURS = 24.0
ANOMALY_THRESHOLD = 0.5
HISTORY_DAYS = 7
MICROS_PER_HOUR = 3_600_000_000


def record_value(records: DataFrame) -> Column:
    """Each record as a variant: the parsed ``item`` when present, else its text parsed."""
    return F.col("item") if "item" in records.columns else F.try_parse_json("record")


def record_fields(records: DataFrame, keep=("dataset", "dt")) -> DataFrame:
    """One row per object record and key: ``(keep..., column, json_type)``.

    Keys are classified inside the record (a transform over its entries) before the
    explode, so the exploded rows carry only the key and its type.  The as-written
    text is consulted only for the rare unscaled decimals.
    """
    keep = [c for c in keep if c in records.columns]
    entry_type = json_type_sql("e.value", "from_json(record, 'map<string,string>')[e.key]")
    typed = records.select(*keep, "record", record_value(records).alias("_v")).select(
        *keep, F.expr("transform(map_entries(try_variant_get(_v, '$', 'map<string,variant>')), "
                      f"e -> named_struct('column', e.key, 'json_type', {entry_type}))").alias("_fields"))
    fields = (typed.select(*keep, F.explode_outer("_fields").alias("_f")).where(F.col("_f").isNotNull()))
    return fields.select(*keep, "_f.column", "_f.json_type")


def infer_field_types(records: DataFrame, batch_cols=("dataset", "dt")) -> DataFrame:
    """The JSON type of every key seen in each batch's object records."""
    fields = record_fields(records, keep=batch_cols)
    typed = fields.groupBy(*batch_cols, "column").agg(
        F.array_sort(F.collect_set(F.when(F.col("json_type") != "null", F.col("json_type")))).alias("_types"))
    return typed.select(*batch_cols, "column", merge_types(F.col("_types")).alias("json_type"))


def _baseline_map() -> Column:
    return F.create_map(*[F.lit(x) for kv in sorted(BASELINE_TYPES.items()) for x in kv])


def _drift_from(seen: Column) -> list:
    """Added, removed and retyped keys of a ``key -> JSON type`` map, and whether any changed."""
    base = _baseline_map()
    base_keys = F.array(*[F.lit(k) for k in sorted(BASELINE_TYPES)])
    keys = F.map_keys(seen)
    common = F.array_intersect(keys, base_keys)
    changed = F.filter(common, lambda k: (seen[k] != base[k]) & ~((base[k] == "number") & (seen[k] == "integer")))
    modified = F.array_sort(F.transform(changed, lambda k: F.struct(
        k.alias("column"), base[k].alias("from_type"), seen[k].alias("to_type"))))
    added = F.array_sort(F.array_except(keys, base_keys))
    removed = F.array_sort(F.array_except(base_keys, keys))
    return [added.alias("added_columns"), removed.alias("removed_columns"), modified.alias("modified_columns"),
            ((F.size(added) > 0) | (F.size(removed) > 0) | (F.size(modified) > 0)).alias("has_drift")]


def schema_drift(field_types: DataFrame, batch_cols=("dataset", "dt")) -> DataFrame:
    """Added, removed and retyped keys of each batch against the declared contract.

    Keys seen only as null count as absent.  An integer where a number is declared
    is not a change.  All comparisons are array functions on one row per batch.
    """
    entry = F.when(F.col("json_type") != "null", F.struct("column", "json_type"))
    observed = field_types.groupBy(*batch_cols).agg(
        F.map_from_entries(F.collect_list(entry)).alias("_seen"))
    return observed.select(*batch_cols, *_drift_from(F.col("_seen")))


def record_type_check(records: DataFrame, expected=(("product_id", "string"), ("price", "number"),
                                                     ("in_stock", "boolean"))) -> DataFrame:
    """Per batch date and key: records with a value, and values of the wrong JSON type.

    ``number`` accepts integers.  Non-object records count as rows without the key.
    """
    parsed = records.select("dt", "record", record_value(records).alias("_v"))
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, (key, want) in enumerate(expected):
        value = F.try_variant_get(F.col("_v"), f"$.{key}", "variant")
        kind = json_type(value, F.from_json(F.col("record"), "map<string,string>")[key])
        has_value = value.isNotNull() & (kind != "null")
        wrong = ~kind.isin("integer", "number") if want == "number" else kind != want
        aggs += [F.count_if(has_value).alias(f"_e{i}"), F.count_if(has_value & wrong).alias(f"_u{i}")]
    totals = parsed.groupBy("dt").agg(*aggs)
    entries = [F.struct(F.lit(key).alias("column"), F.col("_rows").alias("element_count"),
                        F.col(f"_e{i}").alias("evaluated_count"), F.col(f"_u{i}").alias("unexpected_count"),
                        ((F.col(f"_e{i}") == 0) | (F.col(f"_u{i}") == 0)).alias("success"))
               for i, (key, _) in enumerate(expected)]
    return totals.select("dt", F.inline(F.array(*entries)))


def record_null_counts(records: DataFrame, fields=CRITICAL_FIELDS, batch_cols=("dataset", "dt")) -> DataFrame:
    """Per batch: object records whose critical field is absent or null."""
    parsed = records.select(*batch_cols, record_value(records).alias("_v"))
    is_object = F.schema_of_variant("_v").startswith("OBJECT")
    aggs = []
    for f in fields:
        value = F.try_variant_get(F.col("_v"), f"$.{f}", "variant")
        aggs.append(F.count_if(is_object & (value.isNull() | F.is_variant_null(value))).cast("bigint")
                    .alias(f"{f}_nulls"))
    return parsed.groupBy(*batch_cols).agg(*aggs)


def batch_record_counts(files: DataFrame, records: DataFrame) -> DataFrame:
    """Records per batch for every batch that has at least one file (0 when all are empty)."""
    batches = (files.select(dataset_of("file_path").alias("dataset"), batch_date_of("file_path").alias("dt"))
               .where(F.col("dataset").isNotNull() & F.col("dt").isNotNull()).distinct())
    counts = records.groupBy("dataset", "dt").agg(F.count(F.lit(1)).alias("_n"))
    return (batches.join(counts, ["dataset", "dt"], "left")
            .select("dataset", "dt", F.coalesce("_n", F.lit(0)).cast("bigint").alias("record_count")))


def historical_counts(counts: DataFrame, days: int = HISTORY_DAYS) -> DataFrame:
    """For each batch, the counts of the same dataset's batches 1..``days`` days earlier.

    Each batch is offered to the ``days`` later dates that may look back at it, and
    those offers are equi-joined to the batches: no range or cross join, and the
    expansion is a fixed factor of the (small) batch table.
    """
    offers = counts.select(
        "dataset", F.col("dt").alias("history_dt"), F.col("record_count").alias("history_count"),
        F.explode(F.sequence(F.date_add("dt", 1), F.date_add("dt", days))).alias("dt"))
    return (counts.select("dataset", "dt").join(offers, ["dataset", "dt"])
            .select("dataset", "dt", "history_dt", "history_count"))


def record_count_anomaly(counts: DataFrame, days: int = HISTORY_DAYS,
                         threshold: float = ANOMALY_THRESHOLD, direction: str = "drop") -> DataFrame:
    """Compare each batch's count with the mean of the previous ``days`` calendar days.

    change = (count - mean) / mean.  By default only a drop below ``-threshold`` is an
    anomaly; ``direction="both"`` also flags rises above ``threshold``.  Without
    history the change is 0 and nothing is flagged; with a zero mean the change is 0
    and only a zero count is flagged.
    """
    w = (Window.partitionBy("dataset").orderBy(F.unix_date("dt"))
         .rangeBetween(-days, -1))
    with_mean = counts.select("dataset", "dt", F.col("record_count").alias("current_count"),
                              F.avg("record_count").over(w).alias("avg_historical_count"),
                              F.count(F.lit(1)).over(w).alias("_history"))
    mean, cur = F.col("avg_historical_count"), F.col("current_count")
    change = (F.when(F.col("_history") == 0, F.lit(0.0)).when(mean == 0, F.lit(0.0))
              .otherwise((cur - mean) / mean))
    flagged = change < -threshold
    if direction == "both":
        flagged = flagged | (change > threshold)
    anomaly = (F.when(F.col("_history") == 0, F.lit(False)).when(mean == 0, cur == 0)
               .otherwise(flagged))
    return with_mean.select("dataset", "dt", "current_count", "avg_historical_count",
                            change.alias("percent_change"), anomaly.alias("is_anomaly"))


def data_freshness(files: DataFrame, as_of: _dt.datetime, expected=EXPECTED_DATASETS,
                   max_delay_hours: float = MAX_DELAY_HOURS) -> DataFrame:
    """Hours since each expected dataset's newest file; late when strictly over the limit.

    A dataset with no file has no time and is late.  The expected list is a handful
    of names and is broadcast.
    """
    spark = files.sparkSession
    wanted = spark.createDataFrame([(d,) for d in expected], "dataset string")
    newest = (files.select(dataset_of("file_path").alias("dataset"), "modified_at")
              .groupBy("dataset").agg(F.max("modified_at").alias("last_modified")))
    joined = wanted.join(newest, "dataset", "left")
    hours = (F.lit(int(as_of.timestamp() * 1_000_000)) - F.unix_micros("last_modified")) / MICROS_PER_HOUR
    return joined.select("dataset", "last_modified", hours.alias("hours_since_update"),
                         F.coalesce(hours > F.lit(max_delay_hours), F.lit(True)).alias("is_delayed"))


def file_arrival_status(expected: DataFrame, files: DataFrame, max_delay_hours: float = MAX_DELAY_HOURS) -> DataFrame:
    """Each scheduled file's delivery: hours after it was due, and whether that is too late.

    A file that never landed has no time and is delayed; what a landed file holds doesn't matter.
    """
    landed = files.select("file_path", F.col("modified_at").alias("last_modified"))
    hours = (F.unix_micros("last_modified") - F.unix_micros("due_at")) / MICROS_PER_HOUR
    return expected.join(landed, "file_path", "left").select(
        "file_path", dataset_of("file_path").alias("dataset"), "due_at", "last_modified", hours.alias("hours_late"),
        F.coalesce(hours > F.lit(max_delay_hours), F.lit(True)).alias("is_delayed"))


def batch_delivery_delay(files: DataFrame, max_delay_hours: float = MAX_DELAY_HOURS) -> DataFrame:
    """Per batch: hours from the start of its day to its newest file, and whether that is late."""
    per_batch = (files.select(dataset_of("file_path").alias("dataset"), batch_date_of("file_path").alias("dt"),
                              "modified_at")
                 .where(F.col("dataset").isNotNull() & F.col("dt").isNotNull())
                 .groupBy("dataset", "dt").agg(F.max("modified_at").alias("last_modified")))
    start = F.unix_date("dt").cast("bigint") * F.lit(86_400_000_000)
    hours = (F.unix_micros("last_modified") - start) / MICROS_PER_HOUR
    return per_batch.select("dataset", "dt", "last_modified", hours.alias("hours_after_batch_start"),
                            (hours > F.lit(max_delay_hours)).alias("is_delayed"))


def batch_profiles(records: DataFrame) -> DataFrame:
    """Per batch, from one parse of each record: record count, critical null counts, key types.

    Every record emits a marker row (its null flags) and one row per key (its JSON
    type); a single aggregation on ``(dataset, dt, column)`` then a small one per batch
    produce ``(dataset, dt, record_count, <field>_nulls..., field_types map)``.  Keys that are always
    null have the type ``null``.
    """
    v = record_value(records)
    entry_type = json_type_sql("e.value", "from_json(record, 'map<string,string>')[e.key]")
    flags = {f: f"(is_object AND (try_variant_get(_v, '$.{f}', 'variant') IS NULL "
                f"OR is_variant_null(try_variant_get(_v, '$.{f}', 'variant'))))" for f in CRITICAL_FIELDS}
    marker = ("named_struct('column', CAST(NULL AS STRING), 'json_type', CAST(NULL AS STRING), "
              + ", ".join(f"'{f}', {flags[f]}" for f in CRITICAL_FIELDS) + ")")
    key_row = ("named_struct('column', e.key, 'json_type', " + entry_type + ", "
               + ", ".join(f"'{f}', false" for f in CRITICAL_FIELDS) + ")")
    rows = (records.select("dataset", "dt", "record", v.alias("_v"))
            .withColumn("is_object", F.schema_of_variant("_v").startswith("OBJECT"))
            .select("dataset", "dt", F.expr(
                f"concat(array({marker}), coalesce(transform(map_entries("
                f"try_variant_get(_v, '$', 'map<string,variant>')), e -> {key_row}), array()))").alias("_rows")))
    exploded = rows.select("dataset", "dt", F.explode_outer("_rows").alias("_r")).where(F.col("_r").isNotNull())
    per_key = exploded.groupBy("dataset", "dt", F.col("_r.column").alias("column")).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(f"_r.{f}")).alias(f"_{f}") for f in CRITICAL_FIELDS],
        F.array_sort(F.collect_set(F.when(F.col("_r.json_type") != "null", F.col("_r.json_type")))).alias("_types"))
    marker_row = F.col("column").isNull()
    entry = F.when(~marker_row, F.struct(F.col("column"), merge_types(F.col("_types")).alias("json_type")))
    return per_key.groupBy("dataset", "dt").agg(
        F.max(F.when(marker_row, F.col("_n"))).cast("bigint").alias("record_count"),
        *[F.max(F.when(marker_row, F.col(f"_{f}"))).cast("bigint").alias(f"{f}_nulls") for f in CRITICAL_FIELDS],
        F.map_from_entries(F.collect_list(entry)).alias("field_types"))


def monitor_batches(files: DataFrame, records: DataFrame, allowed=()) -> DataFrame:
    """One row per landed batch with null counts, drift, delivery delay and volume anomaly.

    Every batch is reported whether or not its suite passed; an empty batch still
    gets a volume row (count 0), so total data loss raises an anomaly.  Records are
    parsed once (``batch_profiles``); only file paths and times are read besides.  ``allowed``
    keys never count as drift.
    """
    keys = ["dataset", "dt"]
    batches = (files.select(dataset_of("file_path").alias("dataset"), batch_date_of("file_path").alias("dt"))
               .where(F.col("dataset").isNotNull() & F.col("dt").isNotNull()).distinct())
    profiles = batch_profiles(records)
    counted = batches.join(profiles, keys, "left")
    volume = record_count_anomaly(counted.select(*keys, F.coalesce("record_count", F.lit(0)).cast("bigint")
                                                 .alias("record_count")))
    joined = volume.join(counted, keys).join(batch_delivery_delay(files), keys, "left")
    drift = _drift_from(F.map_filter("field_types", lambda key, kind: (kind != "null") & ~key.isin(*allowed)))
    has_records = F.col("field_types").isNotNull() & (F.size(F.map_keys("field_types")) > 0)
    return joined.select(
        *keys, F.format_string("landing/%s/dt=%s", F.col("dataset"), F.col("dt").cast("string")).alias("data_path"),
        "current_count", "avg_historical_count", "percent_change", "is_anomaly",
        *[F.coalesce(F.col(f"{f}_nulls"), F.lit(0)).alias(f"{f}_nulls") for f in CRITICAL_FIELDS],
        F.when(has_records, drift[3]).otherwise(F.lit(False)).alias("has_drift"),
        F.when(has_records, drift[0]).alias("added_columns"),
        F.when(has_records, drift[1]).alias("removed_columns"),
        F.when(has_records, drift[2]).alias("modified_columns"),
        "last_modified", "hours_after_batch_start", "is_delayed")


def _document(kind: str, data_path: Column, as_of, fields: list[Column]) -> Column:
    from shelfscope.functions.times import RUN_STAMP_PATTERN, utc_stamp
    stamp = utc_stamp(F.lit(as_of).cast("timestamp"), RUN_STAMP_PATTERN)
    metadata = F.struct(stamp.alias("timestamp"), data_path.alias("data_path"), F.lit(kind).alias("metrics_type"))
    return F.to_json(F.struct(*fields, metadata.alias("metadata")))


def metric_documents(monitor: DataFrame, summaries: DataFrame | None, as_of, keep=()) -> DataFrame:
    """Monitoring results as stored documents: ``(source_file, metrics_type, modified_at, body)``.

    ``monitor`` is the output of ``monitor_batches``; ``summaries`` (optional) has one
    suite summary per batch with ``dataset, dt, success, failure_rate, failed_rules``.
    Every batch gets a document of each kind, so the reports see passing runs too.  ``keep``
    names columns of the batches to keep beside them.
    """
    path = F.col("data_path")
    stamp_name = F.format_string("%s_%s_%s", F.col("dataset"), F.date_format("dt", "yyyyMMdd"),
                                 F.lit(as_of.strftime("%Y%m%d_%H%M%S")))
    modified = F.lit(as_of).cast("timestamp")
    modified_columns = F.map_from_entries(F.transform(
        F.coalesce(F.col("modified_columns"),
                   F.array().cast("array<struct<column:string,from_type:string,to_type:string>>")),
        lambda m: F.struct(m["column"], F.struct(m["from_type"].alias("from_type"), m["to_type"].alias("to_type")))))
    kinds = {
        "null_counts": [F.col(f"{f}_nulls").alias(f) for f in CRITICAL_FIELDS],
        "schema_drift": [F.coalesce("added_columns", F.array().cast("array<string>")).alias("added_columns"),
                         F.coalesce("removed_columns", F.array().cast("array<string>")).alias("removed_columns"),
                         modified_columns.alias("modified_columns"), F.col("has_drift")],
        "data_arrival": [path.alias("file_path"), F.col("last_modified").cast("string").alias("last_modified"),
                         F.col("hours_after_batch_start").alias("hours_since_update"), F.col("is_delayed")],
        "record_count": [F.col("is_anomaly"), F.col("percent_change"), F.col("current_count"),
                         F.col("avg_historical_count")],
    }
    docs = [monitor.select(
        F.concat(F.lit(f"metrics/{kind}/{kind}_"), stamp_name, F.lit(".json")).alias("source_file"),
        F.lit(kind).alias("metrics_type"), modified.alias("modified_at"),
        _document(kind, path, as_of, fields).alias("body"), *keep) for kind, fields in kinds.items()]
    if summaries is not None:
        kind = "validation_failure"
        failed = F.transform("failed_rules", lambda r: F.struct(
            F.substring_index(r, ":", 1).alias("expectation_type"),
            F.struct(F.nullif(F.substring_index(r, ":", -1), F.lit("")).alias("column")).alias("kwargs")))
        spath = F.format_string("landing/%s/dt=%s", F.col("dataset"), F.col("dt").cast("string"))
        docs.append(summaries.select(
            F.concat(F.lit(f"metrics/{kind}/{kind}_"), stamp_name, F.lit(".json")).alias("source_file"),
            F.lit(kind).alias("metrics_type"), modified.alias("modified_at"),
            _document(kind, spath, as_of, [F.col("success").alias("validation_success"),
                                           F.col("failure_rate"), failed.alias("failed_expectations")])
            .alias("body"), *keep))
    return reduce(DataFrame.unionByName, docs)
