"""JSON value types of parsed records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_INTEGER_TEXT = "^-?[0-9]+$"


INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
# A variant decimal without scale: either a long integer literal or a zero fraction (4.0).
UNSCALED_DECIMAL = "^DECIMAL\\([0-9]+,0\\)$"


def json_type(value: Column, text: Column) -> Column:
    """JSON type name of a variant value: string, integer, number, boolean, array, object or null.

    A number is an integer only when written without a fraction or exponent (``4``,
    not ``4.0``).  The variant keeps that apart except for unscaled decimals, and
    only for those is ``text`` (the value as written) consulted, so the extra parse
    runs for those values alone.
    """
    kind = F.schema_of_variant(value)
    return (F.when(value.isNull(), F.lit(None))
            .when(kind == "VOID", F.lit("null"))
            .when(kind == "STRING", F.lit("string"))
            .when(kind == "BOOLEAN", F.lit("boolean"))
            .when(kind.startswith("ARRAY"), F.lit("array"))
            .when(kind.startswith("OBJECT"), F.lit("object"))
            .when(kind.isin(*INTEGER_KINDS), F.lit("integer"))
            .when(kind.rlike(UNSCALED_DECIMAL) & text.rlike(JSON_INTEGER_TEXT), F.lit("integer"))
            .otherwise(F.lit("number")))


def json_type_sql(value: str, text: str) -> str:
    """SQL text of ``json_type`` for a variant expression and its as-written text expression.

    Building the classification as one SQL expression keeps plan construction to a
    single call, which matters when many fields are classified at once.
    """
    kind = f"schema_of_variant({value})"
    return (f"CASE WHEN {value} IS NULL THEN NULL WHEN {kind} = 'VOID' THEN 'null' "
            f"WHEN {kind} = 'STRING' THEN 'string' WHEN {kind} = 'BOOLEAN' THEN 'boolean' "
            f"WHEN {kind} LIKE 'ARRAY%' THEN 'array' WHEN {kind} LIKE 'OBJECT%' THEN 'object' "
            f"WHEN {kind} IN ('BIGINT', 'INT', 'SMALLINT', 'TINYINT') THEN 'integer' "
            f"WHEN {kind} RLIKE '^DECIMAL[(][0-9]+,0[)]$' AND {text} RLIKE '^-?[0-9]+$' THEN 'integer' "
            f"ELSE 'number' END")


def merge_types(types: Column) -> Column:
    """Combine the distinct non-null types seen for one key.

    No type gives ``null``; integer with number gives ``number``; any other mix gives
    ``mixed``.
    """
    n = F.size(types)
    return (F.when(n == 0, F.lit("null"))
            .when(n == 1, F.get(types, 0))
            .when((n == 2) & F.array_contains(types, "integer") & F.array_contains(types, "number"),
                  F.lit("number"))
            .otherwise(F.lit("mixed")))
