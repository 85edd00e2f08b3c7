"""Date parsing expressions.

Dates arrive as English text in several layouts.  Instead of leaning on
locale-dependent datetime patterns, the month is looked up in an explicit
table and the date is assembled as ISO text, which ``try_to_date`` rejects
when it is impossible (February 30 and the like).
"""

from __future__ import annotations

import calendar

from pyspark.sql import Column
from pyspark.sql import functions as F

from ringledger.functions.text import clean_text, collapse_spaces

# English month names and their three-letter abbreviations, lower case.
_MONTHS: dict[str, int] = {}
for _i in range(1, 13):
    _MONTHS[calendar.month_name[_i].lower()] = _i
    _MONTHS[calendar.month_abbr[_i].lower()] = _i



def _month_map() -> Column:
    return F.create_map(*[x for k, v in _MONTHS.items() for x in (F.lit(k), F.lit(v))])

_NAMED = r"^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})$"
_SLASHED = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
_ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"


def _assemble(year: Column, month: Column, day: Column) -> Column:
    """A date from its parts; null when impossible (February 30 and the like)."""
    return F.try_to_date(F.concat_ws("-", year.cast("string"), month.cast("string"), day.cast("string")),
                         "y-M-d")


def parse_month_date(text: Column) -> Column:
    """``<month name or abbreviation> d, yyyy`` (any case) to a date.

    One anchored pattern test; the parts are then taken by splitting.
    """
    parts = F.split(text, " ", 3)
    month = F.try_element_at(_month_map(), F.lower(F.get(parts, 0)))
    day = F.rtrim(F.get(parts, 1), F.lit(",")).try_cast("int")
    year = F.get(parts, 2).try_cast("int")
    return F.when(text.rlike(_NAMED) & month.isNotNull(), _assemble(year, month, day))


def parse_event_date(c: Column | str) -> Column:
    """Event dates: full or short month name; white-space runs count as one space."""
    col = F.col(c) if isinstance(c, str) else c
    return parse_month_date(collapse_spaces(col))


def parse_birth_date(c: Column | str) -> Column:
    """Birth dates: month-name forms, then ``m/d/yyyy``; only trimmed."""
    t = clean_text(c)
    pieces = F.split(t, "/", 3)
    slashed = _assemble(F.get(pieces, 2).try_cast("int"), F.get(pieces, 0).try_cast("int"),
                        F.get(pieces, 1).try_cast("int"))
    return F.coalesce(parse_month_date(t), F.when(t.rlike(_SLASHED), slashed))


def parse_schedule_date(c: Column | str) -> Column:
    """Announced dates: month-name forms, else an ISO date in the first ten characters."""
    col = F.col(c) if isinstance(c, str) else c
    head = F.substring(clean_text(col), 1, 10)
    pieces = F.split(head, "-", 3)
    iso = _assemble(F.get(pieces, 0).try_cast("int"), F.get(pieces, 1).try_cast("int"),
                    F.get(pieces, 2).try_cast("int"))
    return F.coalesce(parse_event_date(col), F.when(head.rlike(_ISO), iso))
