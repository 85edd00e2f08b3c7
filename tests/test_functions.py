"""Worked examples of the cleaning expressions on small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from ringledger.functions import (
    parse_birth_date, parse_clock, parse_event_date, parse_schedule_date, round_half_up,
)
from ringledger.operators.profiles import clean_profiles


def _one(spark, expr, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_profile_measurements(spark):
    rows = [(1, "u1", "A", "5' 10\"", "155 lbs.", "72\"", "Orthodox", "Jul 04, 1990"),
            (2, "u2", "B", "6'0", "155LBS", "72", "", ""),
            (3, "u3", "C", "6'", "155", "72.5\"", None, None),
            (4, "u4", "D", "--", None, "--", "Switch", "7/4/1990")]
    df = spark.createDataFrame(rows, "seq long, fighter_url string, full_name string, height string, "
                                     "weight string, reach string, stance string, date_of_birth string")
    out = {r["seq"]: r for r in clean_profiles(df).collect()}
    assert [out[i]["height"] for i in (1, 2, 3, 4)] == [70, 72, None, None]
    assert [out[i]["weight"] for i in (1, 2, 3, 4)] == [155, 155, None, None]
    assert [out[i]["reach"] for i in (1, 2, 3, 4)] == [72, 72, None, None]


def test_event_dates(spark):
    got = _one(spark, parse_event_date,
               ["February 07, 2026", "Feb 7, 2026", "February 7 2026", "February 30, 2026",
                "june  27,\t2007", "", None])
    assert got == [dt.date(2026, 2, 7), dt.date(2026, 2, 7), None, None, dt.date(2007, 6, 27), None, None]


def test_birth_and_schedule_dates(spark):
    assert _one(spark, parse_birth_date, ["Jul 4, 1990", "7/4/1990", " July 04, 1990 ", "1990-07-04"]) == [
        dt.date(1990, 7, 4)] * 3 + [None]
    assert _one(spark, parse_schedule_date, ["2026-09-29", "2026-09-29T20:00:00", "TBA", "October 07, 2026"]) == [
        dt.date(2026, 9, 29), dt.date(2026, 9, 29), None, dt.date(2026, 10, 7)]


def test_clock(spark):
    assert _one(spark, parse_clock, ["4:07", "4:7", "1:02:03", "--", None]) == [247, 247, None, None, None]


def test_round_half_up(spark):
    got = _one(spark, lambda c: round_half_up(c, 2), [0.125, 33.333333, -1.005, 2.675], "double")
    assert got[0] == 0.13 and got[1] == 33.33
