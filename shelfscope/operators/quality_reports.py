"""Reports over stored monitoring documents (one JSON document per check).

Bodies are parsed once as variants; each report reads the keys it needs, so
documents of one kind may differ in their keys.  Unparsable bodies and bodies that
are not JSON objects are left out.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.text import last_path_segment
from shelfscope.functions.times import normalize_metric_time
from shelfscope.sources.days import append_new

# A time already in display form; only these can be "newest".
DISPLAY_TIME_SHAPE = "^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}$"
ALERT_KINDS = {
    "schema_drift": ("has_drift", True),
    "data_arrival": ("is_delayed", True),
    "record_count": ("is_anomaly", True),
    "validation_failure": ("validation_success", False),
}


def _get(path: str, type_name: str) -> Column:
    return F.try_variant_get(F.col("_body"), path, type_name)


def parse_documents(docs: DataFrame, kind: str | None = None) -> DataFrame:
    """Documents of one kind whose body is a JSON object, with the body as ``_body``.

    The body is parsed inside a one-element generator: filters on the parsed value
    then stay above it, so each body is parsed once.
    """
    if kind is not None:
        docs = docs.where(F.col("metrics_type") == kind)
    parsed = docs.select("*", F.explode_outer(F.array(F.try_parse_json("body"))).alias("_body"))
    return parsed.where(F.schema_of_variant("_body").startswith("OBJECT"))


def metric_time(docs: DataFrame) -> DataFrame:
    """Each document's stored time and its display form."""
    parsed = docs.select("*", F.explode_outer(F.array(F.try_parse_json("body"))).alias("_body"))
    raw = F.try_variant_get(F.col("_body"), "$.metadata.timestamp", "string")
    return parsed.select("source_file", raw.alias("raw_timestamp"),
                         normalize_metric_time(raw).alias("timestamp"))


def _time() -> Column:
    return normalize_metric_time(_get("$.metadata.timestamp", "string")).alias("timestamp")


def _path_tail(path: str) -> Column:
    return last_path_segment(_get(path, "string"))


def failure_rate_series(docs: DataFrame) -> DataFrame:
    d = parse_documents(docs, "validation_failure")
    return d.select("source_file", _time(), _path_tail("$.metadata.data_path").alias("file_name"),
                    _get("$.validation_success", "boolean").alias("validation_success"),
                    _get("$.failure_rate", "double").alias("failure_rate"))


def failed_rule_log(docs: DataFrame) -> DataFrame:
    """One row per recorded failed rule, newest first; a missing type is ``unknown``."""
    d = parse_documents(docs, "validation_failure")
    items = F.coalesce(_get("$.failed_expectations", "array<variant>"), F.array().cast("array<variant>"))
    rows = d.select("source_file", _time(), _path_tail("$.metadata.data_path").alias("data_path"),
                    F.posexplode(items).alias("pos", "_item"))
    return rows.select(
        "source_file", F.col("pos").cast("int"), "timestamp", "data_path",
        F.coalesce(F.try_variant_get("_item", "$.expectation_type", "string"), F.lit("unknown"))
        .alias("expectation_type"),
        F.to_json(F.try_variant_get("_item", "$.kwargs", "variant")).alias("details"),
    ).orderBy(F.col("timestamp").desc_nulls_last())


def null_count_series(docs: DataFrame) -> DataFrame:
    """Per-field null counts in long form: one row per integer top-level key."""
    d = parse_documents(docs, "null_counts")
    entries = F.try_variant_get(F.col("_body"), "$", "map<string,variant>")
    long = d.select("source_file", _time(), _path_tail("$.metadata.data_path").alias("data_path"),
                    F.from_json("body", "map<string,string>").alias("_t"),
                    F.explode_outer(entries).alias("column", "_value")).where(F.col("column").isNotNull())
    is_int = (F.schema_of_variant("_value").isin("BIGINT", "INT", "SMALLINT", "TINYINT")
              | (F.schema_of_variant("_value").startswith("DECIMAL")
                 & F.col("_t")[F.col("column")].rlike("^-?[0-9]+$")))
    return (long.where((F.col("column") != "metadata") & is_int)
            .select("source_file", "timestamp", "data_path", "column",
                    F.try_variant_get("_value", "$", "bigint").alias("null_count")))


def _newest_only(df: DataFrame) -> DataFrame:
    """Rows at the single newest display time (a scalar subquery; nothing collected)."""
    valid = F.col("timestamp").rlike(DISPLAY_TIME_SHAPE)
    newest = df.where(valid).select(F.max("timestamp")).scalar()
    return df.where(valid & (F.col("timestamp") == newest))


def latest_null_counts(docs: DataFrame) -> DataFrame:
    return _newest_only(null_count_series(docs))


def drift_change_counts(docs: DataFrame) -> DataFrame:
    d = parse_documents(docs, "schema_drift")

    def size_of(path):
        return F.coalesce(F.size(_get(path, "array<variant>")), F.lit(0))

    modified = F.coalesce(F.size(F.map_keys(_get("$.modified_columns", "map<string,variant>"))), F.lit(0))
    return d.select("source_file", _time(), _path_tail("$.metadata.data_path").alias("data_path"),
                    _get("$.has_drift", "boolean").alias("has_drift"),
                    size_of("$.added_columns").cast("int").alias("added"),
                    size_of("$.removed_columns").cast("int").alias("removed"),
                    modified.cast("int").alias("modified")).orderBy(F.col("timestamp").desc_nulls_last())


def drift_change_series(docs: DataFrame) -> DataFrame:
    counts = drift_change_counts(docs)
    return counts.select("source_file", "timestamp", "data_path", "has_drift",
                         F.expr("stack(3, 'added', added, 'removed', removed, 'modified', modified)")
                         .alias("change_type", "changes"))


def latest_drift_details(docs: DataFrame) -> DataFrame:
    """Column-level changes of the newest document that found drift (ties: greatest file)."""
    d = parse_documents(docs, "schema_drift").select("source_file", "_body", _time())
    drifted = d.where(_get("$.has_drift", "boolean") & F.col("timestamp").rlike(DISPLAY_TIME_SHAPE))
    newest = drifted.orderBy(F.col("timestamp").desc(), F.col("source_file").desc()).limit(1)
    added = newest.select("source_file", F.lit("added").alias("change_type"),
                          F.explode(_get("$.added_columns", "array<string>")).alias("column"),
                          F.lit(None).cast("string").alias("from_type"), F.lit(None).cast("string").alias("to_type"))
    removed = newest.select("source_file", F.lit("removed").alias("change_type"),
                            F.explode(_get("$.removed_columns", "array<string>")).alias("column"),
                            F.lit(None).cast("string").alias("from_type"), F.lit(None).cast("string").alias("to_type"))
    changed = newest.select("source_file", F.explode(_get("$.modified_columns", "map<string,variant>"))
                            .alias("column", "_change"))
    modified = changed.select("source_file", F.lit("modified").alias("change_type"), "column",
                              F.try_variant_get("_change", "$.from_type", "string").alias("from_type"),
                              F.try_variant_get("_change", "$.to_type", "string").alias("to_type"))
    return added.unionByName(removed).unionByName(modified)


def arrival_delay_series(docs: DataFrame) -> DataFrame:
    d = parse_documents(docs, "data_arrival")
    return d.select("source_file", _time(), _path_tail("$.file_path").alias("file_name"),
                    _get("$.hours_since_update", "double").alias("hours_since_update"),
                    _get("$.is_delayed", "boolean").alias("is_delayed"),
                    _get("$.error", "string").alias("error"))


def latest_arrival_status(docs: DataFrame) -> DataFrame:
    """Newest arrival check per file base name; times that did not normalise rank last.

    A ``max_by`` aggregation per file name (ties: greatest source file), reduced on
    each map task before the shuffle.
    """
    series = arrival_delay_series(docs)
    valid = F.coalesce(F.col("timestamp").rlike(DISPLAY_TIME_SHAPE), F.lit(False))
    rank = F.struct(valid.alias("_valid"), F.when(valid, F.col("timestamp")).alias("_ts"),
                    F.col("source_file").alias("_file"))
    row = F.struct(*[F.col(c) for c in series.columns])
    best = series.groupBy("file_name").agg(F.max_by(row, rank).alias("_row"))
    return best.select(*[F.col(f"_row.{c}").alias(c) for c in series.columns])


def record_count_series(docs: DataFrame) -> DataFrame:
    d = parse_documents(docs, "record_count")
    return d.select("source_file", _time(), _path_tail("$.metadata.data_path").alias("data_path"),
                    _get("$.current_count", "bigint").alias("current_count"),
                    _get("$.avg_historical_count", "double").alias("avg_historical_count"),
                    _get("$.percent_change", "double").alias("percent_change"),
                    _get("$.is_anomaly", "boolean").alias("is_anomaly"))


def recent_anomalies(docs: DataFrame) -> DataFrame:
    return (record_count_series(docs).where(F.col("is_anomaly"))
            .orderBy(F.col("timestamp").desc_nulls_last(), F.col("source_file").desc()))


def _share_without(docs: DataFrame, kind: str, flag: str, bad_value: bool, name: str) -> DataFrame:
    d = parse_documents(docs, kind)
    hit = F.coalesce(_get(f"$.{flag}", "boolean") == F.lit(bad_value), F.lit(False))
    return d.agg((100.0 * (1.0 - F.try_divide(F.count_if(hit).cast("double"),
                                              F.count(F.lit(1)).cast("double")))).alias(name))


def validation_success_rate(docs: DataFrame) -> DataFrame:
    return _share_without(docs, "validation_failure", "validation_success", False, "success_rate")


def schema_stability(docs: DataFrame) -> DataFrame:
    return _share_without(docs, "schema_drift", "has_drift", True, "stability")


def record_count_stability(docs: DataFrame) -> DataFrame:
    return _share_without(docs, "record_count", "is_anomaly", True, "stability")


def files_on_schedule(docs: DataFrame) -> DataFrame:
    """Share of files never reported late in the period (any late check counts)."""
    s = arrival_delay_series(docs).where(F.col("file_name").isNotNull())
    late = F.count_distinct(F.when(F.coalesce(F.col("is_delayed"), F.lit(False)), F.col("file_name")))
    files = F.count_distinct("file_name")
    return s.agg((100.0 * (1.0 - F.try_divide(late.cast("double"), files.cast("double")))).alias("on_schedule"))


def read_recent(docs: DataFrame, kind: str, as_of, days: int = 7) -> DataFrame:
    """Documents of one kind modified in the last ``days`` days, tagged with their file name."""
    since = as_of - _dt.timedelta(days=days)
    recent = docs.where((F.col("metrics_type") == kind) & (F.col("modified_at") >= F.lit(since)))
    return parse_documents(recent).withColumn("source_file", last_path_segment("source_file"))


# Top-level fields of each document kind and their column types.
FIELDS_BY_KIND = {
    "record_count": [("is_anomaly", "boolean"), ("percent_change", "double"), ("current_count", "bigint"),
                     ("avg_historical_count", "double")],
    "validation_failure": [("validation_success", "boolean"), ("failure_rate", "double"),
                           ("failed_expectations", "string")],
    "schema_drift": [("added_columns", "array<string>"), ("removed_columns", "array<string>"),
                     ("modified_columns", "string"), ("has_drift", "boolean")],
    "data_arrival": [("file_path", "string"), ("last_modified", "string"), ("hours_since_update", "double"),
                     ("is_delayed", "boolean"), ("error", "string")],
    "null_counts": [("product_id", "bigint"), ("name", "bigint"), ("price", "bigint"), ("brand", "bigint")],
}


def read_recent_metrics(docs: DataFrame, kind: str, as_of, days: int = 7, fields=None) -> DataFrame:
    """Recent documents of one kind, flattened: the kind's top-level fields and ``metadata_*``.

    Nested values that are not plain types (lists of rules, maps of changes) come
    back as JSON text.  Missing keys are null.
    """
    d = read_recent(docs, kind, as_of, days)
    spec = fields or FIELDS_BY_KIND.get(kind, [])

    def field(name, type_name):
        if type_name == "string":
            value = _get(f"$.{name}", "variant")
            return F.when(F.schema_of_variant(value) == "STRING", _get(f"$.{name}", "string")) \
                .otherwise(F.to_json(value)).alias(name)
        return _get(f"$.{name}", type_name).alias(name)
    return d.select("source_file", *[field(n, t) for n, t in spec],
                    _get("$.metadata.timestamp", "string").alias("metadata_timestamp"),
                    _get("$.metadata.data_path", "string").alias("metadata_data_path"),
                    _get("$.metadata.metrics_type", "string").alias("metadata_metrics_type"))


def read_recent_record_counts(docs: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Recent volume documents flattened: top-level values and ``metadata_*`` fields."""
    return read_recent_metrics(docs, "record_count", as_of, days)


def quality_alerts(docs: DataFrame) -> DataFrame:
    """One alert per document that signals drift, late delivery, a volume drop or a failed run."""
    d = parse_documents(docs)
    conditions = [(F.col("metrics_type") == kind) & F.coalesce(_get(f"$.{flag}", "boolean") == F.lit(value),
                                                               F.lit(False))
                  for kind, (flag, value) in ALERT_KINDS.items()]
    signalled = d.where(reduce(lambda a, b: a | b, conditions))
    path = _get("$.metadata.data_path", "string")
    subject = (F.when(F.col("metrics_type") == "schema_drift", F.lit("Schema drift detected"))
               .when(F.col("metrics_type") == "data_arrival", F.lit("Data arrival delayed"))
               .when(F.col("metrics_type") == "record_count", F.lit("Record count anomaly"))
               .otherwise(F.lit("Validation failed")))
    message = F.format_string("%s: %s for %s", subject, F.col("metrics_type"),
                              F.coalesce(path, F.lit("unknown path")))
    return signalled.select("source_file", F.col("metrics_type").alias("kind"), path.alias("data_path"),
                            F.concat(subject, F.lit(" - "), F.coalesce(path, F.lit("unknown path"))).alias("subject"),
                            message.alias("message"))


def store_alerts(alerts: DataFrame, outbox: str, run_date) -> None:
    """Add alerts to an outbox table, each document's alert once, with the date of the run that found it.

    Delivery to chat or e-mail reads the outbox; keeping alerts as a table means a
    failed delivery can be retried and nothing is lost when a sender is down.
    """
    append_new(alerts.withColumn("run_date", F.lit(run_date).cast("date")), outbox, ["source_file"])
