"""Text cleanup expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White-space characters stripped from both ends of text: space, tab, line
# feed, vertical tab, form feed, carriage return (Spark's trim() alone only
# removes the space, and source text carries tabs and other separators).
WHITESPACE = " \t\n\x0b\f\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove white space from both ends (a character set, no regex)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def clean_text(c: Column | str) -> Column:
    """Trim white space of any kind; blank becomes null."""
    trimmed = strip(c)
    return F.when(trimmed != "", trimmed)


def blank_to_null(c: Column | str) -> Column:
    """Null for an empty string, the value otherwise (no trimming)."""
    col = _col(c)
    return F.when(col != "", col)


def collapse_spaces(c: Column | str) -> Column:
    """Turn each run of white space into one space, then trim."""
    return F.btrim(F.regexp_replace(_col(c), r"\s+", " "), F.lit(" "))


def strip_trailing_slashes(c: Column | str) -> Column:
    """A URL without any trailing '/'."""
    return F.regexp_replace(_col(c), "/+$", "")
