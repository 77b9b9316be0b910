"""Declarative data-quality rules evaluated as aggregates.

A suite is a list of ``Rule`` values.  All row rules of a suite share one
aggregation per batch; uniqueness rules add one grouped count each.  Results come
back as one row per batch and rule:

``(batch keys..., rule_no, rule_type, column, element_count, evaluated_count,
unexpected_count, success)``

Semantics: bounds are inclusive; a pattern is searched, not fully matched; value
rules skip nulls (a NaN counts as null) and judge the non-null values; ``not_null``
judges all rows.  A rule passes when the passing share is at least ``mostly``,
compared exactly, and passes when nothing was evaluated.  Table rules (column
order, row and column counts) report no evaluated or unexpected counts.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, ByteType, DoubleType, FloatType,
                               IntegerType, LongType, ShortType, StringType)

from shelfscope.functions.nulls import is_missing
from shelfscope.functions.times import conforms_to_scraper_time

TABLE_RULES = ("order", "row_count", "column_count")
UNIQUENESS_RULES = ("unique", "compound_unique")

# Python type names used by rule suites, and the Spark types that satisfy them.
TYPE_NAMES = {
    "str": (StringType,),
    "float": (DoubleType, FloatType),
    "int": (IntegerType, LongType, ShortType, ByteType),
    "bool": (BooleanType,),
    "list": (ArrayType,),
}


@dataclass(frozen=True)
class Rule:
    rule_type: str
    column: str | None = None
    columns: tuple = ()
    mostly: str = "1"
    min_value: float | None = None
    max_value: float | None = None
    pattern: str | None = None
    type_name: str | None = None
    value_set: tuple | None = None

    @property
    def label(self) -> str | None:
        if self.rule_type == "compound_unique":
            return ",".join(self.columns)
        return self.column


def _mostly(rule: Rule) -> Decimal:
    return Decimal(rule.mostly)


def passes(evaluated: Column, unexpected: Column, mostly: Decimal) -> Column:
    """(evaluated - unexpected) / evaluated >= mostly, without division; true when empty."""
    m = F.lit(mostly).cast("decimal(10,6)")
    return F.when(evaluated == 0, F.lit(True)).otherwise(
        (evaluated - unexpected).cast("decimal(20,0)") >= evaluated.cast("decimal(20,0)") * m)


def _passes_sql(evaluated: str, unexpected: str, mostly: Decimal) -> str:
    """SQL text of ``passes`` for two bigint expressions."""
    return (f"CASE WHEN {evaluated} IS NULL THEN false WHEN {evaluated} = 0 THEN true "
            f"ELSE CAST({evaluated} - {unexpected} AS DECIMAL(20,0)) >= "
            f"CAST({evaluated} AS DECIMAL(20,0)) * CAST('{mostly}' AS DECIMAL(10,6)) END")


def _sql_text(value) -> str:
    if value is None:
        return "CAST(NULL AS STRING)"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _row_counts(df: DataFrame, rule: Rule):
    """Aggregate Columns (evaluated, unexpected) for a row-level rule."""
    t = rule.rule_type
    if t == "not_null":
        return F.count(F.lit(1)), F.count_if(is_missing(df, rule.column))
    keep = ~is_missing(df, rule.column)
    evaluated = F.count_if(keep)
    c = F.col(rule.column)
    if t == "type":
        wanted = TYPE_NAMES[rule.type_name]
        ok = isinstance(df.schema[rule.column].dataType, wanted)
        return evaluated, (F.lit(0).cast("bigint") if ok else evaluated)
    if t == "between":
        bad = F.lit(False)
        if rule.min_value is not None:
            bad = bad | (c < F.lit(rule.min_value))
        if rule.max_value is not None:
            bad = bad | (c > F.lit(rule.max_value))
        return evaluated, F.count_if(keep & bad)
    if t == "regex":
        return evaluated, F.count_if(keep & ~c.rlike(rule.pattern))
    if t == "not_regex":
        return evaluated, F.count_if(keep & c.rlike(rule.pattern))
    if t == "time_format":
        return evaluated, F.count_if(keep & ~conforms_to_scraper_time(c))
    if t == "in_set":
        return evaluated, F.count_if(keep & ~c.isin(list(rule.value_set)))
    if t == "distinct_in_set":
        if rule.value_set is None:
            return evaluated, F.lit(0).cast("bigint")
        return evaluated, F.count_if(keep & ~c.isin(list(rule.value_set)))
    raise ValueError(f"unknown rule type {t}")


def _uniqueness_counts(df: DataFrame, rule: Rule, by: list[str], i: int) -> DataFrame:
    """Per batch: rows evaluated and rows whose value (or tuple) repeats.

    Every row of a repeated value is unexpected.  Single columns skip nulls; tuples
    skip only rows where every member is null, and nulls compare equal.
    """
    cols = list(rule.columns) if rule.rule_type == "compound_unique" else [rule.column]
    if rule.rule_type == "unique":
        kept = df.where(~is_missing(df, rule.column))
    else:
        kept = df.where(~reduce(lambda a, b: a & b, [F.col(c).isNull() for c in cols]))
    counted = kept.groupBy(*by, *cols).agg(F.count(F.lit(1)).alias("_n"))
    return counted.groupBy(*by).agg(
        F.sum("_n").alias(f"_e{i}"),
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias(f"_u{i}"))


def evaluate_rules(df: DataFrame, rules: list[Rule], by=("dt",)) -> DataFrame:
    """Evaluate a suite per batch and return one row per batch and rule."""
    by = list(by)
    if not by:
        return evaluate_rules(df.withColumn("_table", F.lit(0)), rules, ["_table"]).drop("_table")
    view_columns = [c for c in df.columns if c not in by]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, rule in enumerate(rules):
        if rule.rule_type in TABLE_RULES or rule.rule_type in UNIQUENESS_RULES:
            continue
        if rule.column not in df.columns:
            aggs += [F.lit(None).cast("bigint").alias(f"_e{i}"), F.lit(None).cast("bigint").alias(f"_u{i}")]
            continue
        evaluated, unexpected = _row_counts(df, rule)
        aggs += [evaluated.cast("bigint").alias(f"_e{i}"), unexpected.cast("bigint").alias(f"_u{i}")]
    totals = df.groupBy(*by).agg(*aggs)
    counted = {}
    for i, rule in enumerate(rules):
        if rule.rule_type in UNIQUENESS_RULES:
            cols = list(rule.columns) if rule.rule_type == "compound_unique" else [rule.column]
            if all(c in df.columns for c in cols):
                totals = totals.join(_uniqueness_counts(df, rule, by, i), by, "left")
                counted[i] = True
            else:
                counted[i] = False
    entries = []
    for i, rule in enumerate(rules):
        if rule.rule_type in TABLE_RULES:
            evaluated = unexpected = "CAST(NULL AS BIGINT)"
            if rule.rule_type == "order":
                success = str(view_columns == list(rule.columns)).lower()
            elif rule.rule_type == "row_count":
                success = f"_rows BETWEEN {int(rule.min_value)} AND {int(rule.max_value)}"
            else:
                success = str(rule.min_value <= len(view_columns) <= rule.max_value).lower()
        else:
            if counted.get(i) is False:
                evaluated = unexpected = "CAST(NULL AS BIGINT)"
            elif counted.get(i):
                evaluated, unexpected = f"CAST(coalesce(_e{i}, 0) AS BIGINT)", f"CAST(coalesce(_u{i}, 0) AS BIGINT)"
            else:
                evaluated, unexpected = f"_e{i}", f"_u{i}"
            success = _passes_sql(evaluated, unexpected, _mostly(rule))
        entries.append(
            f"named_struct('rule_no', {i + 1}, 'rule_type', {_sql_text(rule.rule_type)}, "
            f"'column', {_sql_text(rule.label)}, 'element_count', _rows, 'evaluated_count', {evaluated}, "
            f"'unexpected_count', {unexpected}, 'success', {success})")
    return totals.select(*by, F.expr(f"inline(array({', '.join(entries)}))"))


def distinct_values_report(df: DataFrame, columns, by=("dt",)) -> DataFrame:
    """Per batch and column: the sorted distinct non-null values, reported without a verdict.

    A rule with no allowed set only reports, so ``success`` is always true.
    """
    sets = df.groupBy(*by).agg(*[F.sort_array(F.collect_set(c)).alias(f"_d_{c}") for c in columns])
    entries = [F.struct(F.lit(c).alias("column"), F.col(f"_d_{c}").alias("distinct_values"),
                        F.lit(True).alias("success")) for c in columns]
    return sets.select(*by, F.inline(F.array(*entries)))


# Reference SQL (DuckDB dialect, ``raw_products`` as a view) for single-rule checks.
RAW_UNIQUE_SQL = """
WITH t AS (SELECT dt, 'product_id' AS "column", product_id AS v FROM raw_products
           UNION ALL SELECT dt, 'url', url FROM raw_products),
c AS (SELECT dt, "column", v, COUNT(*) AS n FROM t WHERE v IS NOT NULL GROUP BY ALL),
e AS (SELECT dt, COUNT(*) AS rows FROM raw_products GROUP BY dt),
agg AS (SELECT dt, "column", SUM(n) AS evaluated_count, COALESCE(SUM(n) FILTER (WHERE n > 1), 0) AS unexpected_count
        FROM c GROUP BY ALL)
SELECT e.dt, k."column", e.rows AS element_count, COALESCE(a.evaluated_count, 0) AS evaluated_count,
       COALESCE(a.unexpected_count, 0) AS unexpected_count, COALESCE(a.unexpected_count, 0) = 0 AS success
FROM e CROSS JOIN (VALUES ('product_id'), ('url')) k("column")
LEFT JOIN agg a ON a.dt = e.dt AND a."column" = k."column"
"""

RAW_BETWEEN_SQL = """
SELECT dt, "column", element_count, evaluated_count, unexpected_count,
       evaluated_count = 0 OR (evaluated_count - unexpected_count) >= mostly * evaluated_count AS success
FROM (
  SELECT dt, 'price' AS "column", COUNT(*) AS element_count, COUNT(price) FILTER (WHERE NOT isnan(price)) AS evaluated_count,
         COUNT(*) FILTER (WHERE NOT isnan(price) AND (price < 0 OR price > 10000)) AS unexpected_count,
         1.0 AS mostly FROM raw_products GROUP BY dt
  UNION ALL
  SELECT dt, 'rating', COUNT(*), COUNT(rating) FILTER (WHERE NOT isnan(rating)),
         COUNT(*) FILTER (WHERE NOT isnan(rating) AND (rating < 0 OR rating > 5)), 0.99
  FROM raw_products GROUP BY dt)
"""

RAW_ROW_COUNT_SQL = """
SELECT dt, COUNT(*) AS row_count, COUNT(*) BETWEEN 1 AND 10000 AS success FROM raw_products GROUP BY dt
"""

CRITICAL_NULL_COUNTS_SQL = """
SELECT dt, COUNT(*) FILTER (WHERE product_id IS NULL) AS product_id_nulls,
       COUNT(*) FILTER (WHERE name IS NULL) AS name_nulls,
       COUNT(*) FILTER (WHERE price IS NULL OR isnan(price)) AS price_nulls,
       COUNT(*) FILTER (WHERE brand IS NULL) AS brand_nulls
FROM raw_products GROUP BY dt
"""

# Java's Unicode white space (``(?U)\s``) spelled out for engines without that flag.
UNICODE_SPACE_CLASS = r"[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _value_check_sql(table: str, column: str, bad: str, mostly: str, present: str | None = None) -> str:
    present = present or f"{column} IS NOT NULL"
    return f"""
SELECT dt, '{column}' AS "column", COUNT(*) AS element_count,
       COUNT(*) FILTER (WHERE {present}) AS evaluated_count,
       COUNT(*) FILTER (WHERE {present} AND ({bad})) AS unexpected_count,
       COUNT(*) FILTER (WHERE {present}) = 0
         OR (COUNT(*) FILTER (WHERE {present}) - COUNT(*) FILTER (WHERE {present} AND ({bad})))
            >= {mostly} * COUNT(*) FILTER (WHERE {present}) AS success
FROM {table} GROUP BY dt"""


CHECK_REGEX_SQL = _value_check_sql("raw_products", "url", "NOT regexp_matches(url, '^https?://')", "0.99")
CHECK_NOT_REGEX_SQL = _value_check_sql("silver_history", "name",
                                       f"regexp_matches(name, '{UNICODE_SPACE_CLASS}{{2,}}')", "0.99")
CHECK_TIME_FORMAT_SQL = _value_check_sql(
    "raw_products", "scrape_date",
    r"NOT (regexp_full_match(scrape_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}') "
    r"AND try_strptime(scrape_date, '%Y-%m-%dT%H:%M:%S.%f') IS NOT NULL)", "0.95")
CHECK_IN_SET_SQL = _value_check_sql("silver_history", "data_source", "data_source <> 'web_scraper'", "1")

CHECK_NOT_NULL_SQL = " UNION ALL ".join(f"""
SELECT dt, '{c}' AS "column", COUNT(*) AS element_count, COUNT(*) AS evaluated_count,
       COUNT(*) FILTER (WHERE {c} IS NULL{' OR isnan(price)' if c == 'price' else ''}) AS unexpected_count,
       (COUNT(*) - COUNT(*) FILTER (WHERE {c} IS NULL{' OR isnan(price)' if c == 'price' else ''}))
         >= {m} * COUNT(*) AS success
FROM raw_products GROUP BY dt""" for c, m in (("product_id", "1"), ("name", "1"), ("price", "1"),
                                             ("brand", "1"), ("in_stock", "1"), ("categories", "0.95")))

CHECK_COMPOUND_UNIQUE_SQL = """
WITH e AS (SELECT dt, COUNT(*) AS element_count FROM raw_products GROUP BY dt),
k AS (SELECT dt, name, brand, COUNT(*) AS n FROM raw_products
      WHERE name IS NOT NULL OR brand IS NOT NULL GROUP BY ALL),
a AS (SELECT dt, SUM(n) AS evaluated_count, coalesce(SUM(n) FILTER (WHERE n > 1), 0) AS unexpected_count
      FROM k GROUP BY dt)
SELECT e.dt, 'name,brand' AS "column", element_count, coalesce(evaluated_count, 0) AS evaluated_count,
       coalesce(unexpected_count, 0) AS unexpected_count, coalesce(unexpected_count, 0) = 0 AS success
FROM e LEFT JOIN a USING (dt)
"""
