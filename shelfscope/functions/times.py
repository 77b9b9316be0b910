"""Timestamp parsing and formatting rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscope.functions.text import col_of

# ISO-8601 date-time with 'T' or a space, optional fraction and optional zone.
ISO_DATETIME = (
    "^\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}(:\\d{2}(\\.\\d{1,9})?)?"
    "(Z|[+-]\\d{2}(:?\\d{2})?)?$"
)
ZONE_SUFFIX = "(Z|[+-]\\d{2}(:?\\d{2})?)$"
# The scraper's own format: yyyy-MM-ddTHH:mm:ss plus 1 to 6 fraction digits, nothing else.
SCRAPER_TIME_SHAPE = "^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}\\.\\d{1,6}$"
SCRAPER_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Display format of monitoring timestamps.
DISPLAY_PATTERN = "yyyy-MM-dd HH:mm:ss"
# Compact run stamp written into monitoring documents.
RUN_STAMP_PATTERN = "yyyyMMdd_HHmmss"


def parse_iso_timestamp(c) -> Column:
    """Read ISO-8601 text as a UTC instant; an offset is applied, no zone means UTC.

    Anything else (``n/a``, ``dd/MM/yyyy HH:mm``, blanks) gives null instead of an error.
    """
    text = col_of(c)
    zoned = F.when(text.rlike(ZONE_SUFFIX), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_DATETIME), zoned.try_cast("timestamp"))


def conforms_to_scraper_time(c) -> Column:
    """True when the text is exactly the scraper's time format and a real calendar time."""
    text = col_of(c)
    return text.rlike(SCRAPER_TIME_SHAPE) & \
        F.try_to_timestamp(text, F.lit(SCRAPER_TIME_PATTERN)).isNotNull()


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(col_of(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def utc_stamp(ts, pattern: str) -> Column:
    """Format an instant in UTC."""
    wall_clock = F.convert_timezone(F.current_timezone(), F.lit("UTC"), col_of(ts).cast("timestamp_ntz"))
    return F.date_format(wall_clock, pattern)


def normalize_metric_time(c) -> Column:
    """Bring a stored monitoring time to ``yyyy-MM-dd HH:mm:ss``.

    Text with an underscore is read as ``yyyyMMdd_HHmmss``; other text as ISO-8601,
    whose zone offset is dropped, not applied.  Text that does not read is returned
    unchanged, and null stays null.
    """
    text = col_of(c)
    compact = F.try_to_timestamp(text, F.lit("yyyyMMdd_HHmmss"))
    iso = F.regexp_extract(
        text,
        "^(\\d{4}-\\d{2}-\\d{2})[T ](\\d{2}:\\d{2}(:\\d{2})?)(\\.\\d+)?(Z|[+-]\\d{2}(:?\\d{2}(:?\\d{2})?)?)?$",
        0)
    iso_local = F.when(iso != "", F.regexp_replace(
        F.regexp_replace(iso, "(\\.\\d+)?(Z|[+-]\\d{2}(:?\\d{2}(:?\\d{2})?)?)$", ""), "T", " "))
    iso_ts = F.try_to_timestamp(iso_local, F.lit("yyyy-MM-dd HH:mm[:ss]"))
    parsed = F.when(text.contains("_"), compact).otherwise(iso_ts)
    return F.coalesce(F.date_format(parsed.cast("timestamp_ntz"), DISPLAY_PATTERN), text)
