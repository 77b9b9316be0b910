"""String clean-up rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace as Java's and Python's ASCII ``\s`` know it: space, tab, LF, VT, FF, CR.
ASCII_WHITESPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"
# Any Unicode white space, including the no-break space.
UNICODE_WHITESPACE = "(?U)\\s"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_name(c) -> Column:
    """Trim spaces at both ends, then collapse each ASCII whitespace run to one space.

    Only the space character is trimmed, so a leading tab survives as one space.
    """
    return F.regexp_replace(F.trim(col_of(c)), ASCII_WHITESPACE_RUN, " ")


def normalize_brand(c, unknown: str = "Unknown") -> Column:
    """Trim spaces and lower-case; a missing brand becomes ``unknown``."""
    return F.coalesce(F.lower(F.trim(col_of(c))), F.lit(unknown))


def first_space_token(c) -> Column:
    """Text before the first space (the whole text when it has none)."""
    return F.substring_index(col_of(c), " ", 1)


def last_path_segment(c) -> Column:
    """Part after the last ``/``; the whole text when there is none."""
    return F.substring_index(col_of(c), "/", -1)


def strip_unicode(c) -> Column:
    """Remove Unicode white space at both ends."""
    return F.regexp_replace(col_of(c), "^(?U)\\s+|(?U)\\s+$", "")
