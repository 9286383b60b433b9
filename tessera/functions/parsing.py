"""Column expressions that read dirty text as typed values, never raising.

All of them stay JVM-side (no Python UDF) and work with ANSI mode on: bad input
becomes NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space (space, tab, newline, CR, FF, VT).
_EDGE_SPACE = r"^\s+|\s+$"
_SIGNED_INT = r"^[+-]?[0-9]+$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove surrounding white space of any kind (``trim`` only removes spaces)."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def whole_number(c: Column | str) -> Column:
    """Stripped text read as an int when it is an optionally signed integer, else NULL."""
    s = strip(c)
    return F.when(s.rlike(_SIGNED_INT), s.try_cast("int"))


def is_blank(c: Column | str) -> Column:
    """True for NULL or text that is empty after stripping white space."""
    c = col_of(c)
    return c.isNull() | (strip(c) == "")


def first_date(c: Column | str, *patterns: str) -> Column:
    """The first of ``patterns`` that reads the whole text as a real calendar date."""
    c = col_of(c)
    return F.coalesce(*[F.try_to_date(c, p) for p in patterns])


def calendar_date(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """A date from its parts, NULL when they do not form a real calendar day."""
    text = F.format_string("%04d-%02d-%02d", col_of(year), col_of(month), col_of(day))
    return F.try_to_date(text, "yyyy-MM-dd")


def utc_text(ts: Column | str, fmt: str, session_tz: str) -> Column:
    """Format a timestamp in UTC whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(col_of(ts), session_tz), fmt)
