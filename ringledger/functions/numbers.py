"""Numeric parsing and rounding expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ringledger.functions.text import clean_text


def round_half_up(x: Column, places: int) -> Column:
    """``floor(x * 10^d + 0.5) / 10^d`` in double precision.

    Used everywhere a rounded ratio is stored, so that Spark and any SQL
    engine that evaluates the same IEEE arithmetic agree exactly.
    """
    scale = float(10 ** places)
    return F.floor(x * F.lit(scale) + F.lit(0.5)).cast("double") / F.lit(scale)


def parse_whole(c: Column | str) -> Column:
    """Trimmed text made only of digits, as an int; anything else is null."""
    t = clean_text(c)
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("int"))


def parse_clock(c: Column | str) -> Column:
    """Anchored ``M:SS`` (one or two second digits) to whole seconds."""
    t = clean_text(c)
    parts = F.split(t, ":", 2)
    return F.when(t.rlike(r"^[0-9]+:[0-9]{1,2}$"),
                  F.get(parts, 0).try_cast("int") * 60 + F.get(parts, 1).try_cast("int"))


PAIR_PATTERN = r"[0-9]+ of [0-9]+"


def pair_parts(c: Column | str) -> Column:
    """The first ``digits of digits`` in the text split into its two numbers
    (as text); null when there is none.  One regex evaluation per value."""
    col = F.col(c) if isinstance(c, str) else c
    return F.split(F.regexp_substr(col, F.lit(PAIR_PATTERN)), " of ", 2)


def pair_number(parts: Column, i: int) -> Column:
    """Landed (0) or attempted (1) from :func:`pair_parts`; 0 when missing."""
    return F.coalesce(F.get(parts, i).try_cast("int"), F.lit(0))


def parse_pair(c: Column | str) -> tuple[Column, Column]:
    """First ``digits of digits`` in the text as (landed, attempted); else 0, 0."""
    parts = pair_parts(c)
    return pair_number(parts, 0), pair_number(parts, 1)


def safe_ratio(num: Column, den: Column, places: int | None = None) -> Column:
    """num / den when den > 0, optionally rounded half up; else null."""
    r = num.cast("double") / den.cast("double")
    if places is not None:
        r = round_half_up(r, places)
    return F.when(den > 0, r)
