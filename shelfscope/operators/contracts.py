"""Record-level checks of landed JSON against the declared product contract.

Each record is parsed once as a variant; every keyword becomes a Column condition
and the violated ``(field, keyword)`` pairs are exploded into rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.json_types import json_type_sql

REQUIRED = ("url", "scrape_date", "product_id", "name", "price", "in_stock", "brand", "categories")
# Declared JSON type of every allowed field.
FIELD_TYPES = {
    "url": "string", "scrape_date": "string", "product_id": "string", "name": "string",
    "price": "number", "description": "string", "rating": "number", "num_reviews": "integer",
    "in_stock": "boolean", "brand": "string", "categories": "array", "image_urls": "array",
}
# An absolute URI: a scheme, a colon, and no white space.
URI_PATTERN = "^[A-Za-z][A-Za-z0-9+.-]*:[^\\s]*$"
# A date-time: yyyy-MM-ddTHH:mm:ss with optional fraction and optional Z or offset.
DATE_TIME_PATTERN = "^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}:\\d{2})?$"
NAME_MIN_LENGTH, NAME_MAX_LENGTH = 1, 500


def _violation(field: str, keyword: str, condition: Column) -> Column:
    return F.when(condition, F.struct(F.lit(field).alias("field"), F.lit(keyword).alias("keyword")))


def contract_violations(records: DataFrame) -> DataFrame:
    """One row per record and distinct (field, keyword) it violates; clean records give none.

    A record that is not a JSON object yields ``('', 'type')``.  Bounds and formats
    apply only to values of the right type.
    """
    v = F.col("item") if "item" in records.columns else F.try_parse_json("record")
    parsed = records.select("file_path", "pos", "record", v.alias("_v"))
    # One projection classifies every field (value and JSON type), so later checks
    # refer to plain columns.
    typed = [F.col("file_path"), F.col("pos"), F.col("_v")]
    for field in FIELD_TYPES:
        value_sql = f"try_variant_get(_v, '$.{field}', 'variant')"
        text_sql = f"from_json(record, 'map<string,string>')['{field}']"
        typed += [F.expr(value_sql).alias(f"_val_{field}"),
                  F.expr(json_type_sql(value_sql, text_sql)).alias(f"_kind_{field}")]
    base = parsed.select(*typed)
    is_object = F.schema_of_variant(F.col("_v")).startswith("OBJECT")
    keys = F.map_keys(F.coalesce(F.try_variant_get(F.col("_v"), "$", "map<string,variant>"),
                                 F.create_map().cast("map<string,variant>")))
    checks = []
    kinds = {}
    values = {}
    for field, want in FIELD_TYPES.items():
        value, kind = F.col(f"_val_{field}"), F.col(f"_kind_{field}")
        values[field], kinds[field] = value, kind
        if want == "number":
            ok = kind.isin("integer", "number")
        elif want == "integer":
            whole = F.try_variant_get(value, "$", "decimal(38,10)")
            ok = (kind == "integer") | ((kind == "number") & (whole == F.floor(whole)))
        else:
            ok = kind == want
        checks.append(_violation(field, "type", value.isNotNull() & ~ok))
        kinds[field + ":ok"] = value.isNotNull() & ok
    for field in REQUIRED:
        checks.append(_violation(field, "required", ~F.array_contains(keys, field)))
    allowed = F.array(*[F.lit(k) for k in FIELD_TYPES])
    extras = F.transform(F.array_except(keys, allowed), lambda k: F.struct(
        k.alias("field"), F.lit("additionalProperties").alias("keyword")))

    def text(field):
        return F.try_variant_get(values[field], "$", "string")

    def number(field):
        return F.try_variant_get(values[field], "$", "double")

    checks.append(_violation("url", "format", kinds["url:ok"] & ~text("url").rlike(URI_PATTERN)))
    stamp = text("scrape_date")
    real_time = F.regexp_replace(stamp, "Z$", "+00:00").try_cast("timestamp").isNotNull()
    checks.append(_violation("scrape_date", "format",
                             kinds["scrape_date:ok"] & ~(stamp.rlike(DATE_TIME_PATTERN) & real_time)))
    name_len = F.length(text("name"))
    checks.append(_violation("name", "minLength", kinds["name:ok"] & (name_len < NAME_MIN_LENGTH)))
    checks.append(_violation("name", "maxLength", kinds["name:ok"] & (name_len > NAME_MAX_LENGTH)))
    for field in ("price", "rating", "num_reviews"):
        checks.append(_violation(field, "minimum", kinds[field + ":ok"] & (number(field) < 0)))
    checks.append(_violation("rating", "maximum", kinds["rating:ok"] & (number("rating") > 5)))
    categories = F.try_variant_get(values["categories"], "$", "array<variant>")
    images = F.try_variant_get(values["image_urls"], "$", "array<variant>")
    checks.append(_violation("categories", "minItems", kinds["categories:ok"] & (F.size(categories) == 0)))

    def non_string(item):
        return F.coalesce(F.schema_of_variant(item), F.lit("VOID")) != "STRING"

    checks.append(_violation("categories", "items_type",
                             kinds["categories:ok"] & F.exists(categories, non_string)))
    checks.append(_violation("image_urls", "items_type",
                             kinds["image_urls:ok"] & F.exists(images, non_string)))
    checks.append(_violation("image_urls", "format", kinds["image_urls:ok"] & F.exists(
        images, lambda item: (F.schema_of_variant(item) == "STRING")
        & ~F.try_variant_get(item, "$", "string").rlike(URI_PATTERN))))
    per_record = F.when(~is_object | F.col("_v").isNull(),
                        F.array(F.struct(F.lit("").alias("field"), F.lit("type").alias("keyword"))))\
        .otherwise(F.concat(F.array_compact(F.array(*checks)), extras))
    return (base.select("file_path", "pos", F.explode_outer(F.array_distinct(per_record)).alias("_x"))
            .where(F.col("_x").isNotNull())
            .select("file_path", "pos", "_x.field", "_x.keyword"))
