"""Order-insensitive comparison of a Spark result with reference SQL run
by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["raw_bouts", "fighter_profiles", "scheduled_bouts", "web_pages",
          "matchup_requests", "prediction_log"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return 0.0 if v == 0 else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(x) for x in r) for r in df.collect()]


def compare(df, sql: str, folder: str, show: int = 5) -> list[str]:
    """Empty list when equal as multisets with equal column names; otherwise
    a short description of the differences."""
    scols, srows = spark_rows(df)
    dcols, drows = duckdb_rows(sql, folder)
    problems = []
    if scols != dcols:
        problems.append(f"columns differ: spark {scols} vs sql {dcols}")
        return problems
    cs, cd = Counter(srows), Counter(drows)
    if cs != cd:
        only_s = list((cs - cd).elements())
        only_d = list((cd - cs).elements())
        problems.append(f"rows: spark {len(srows)} sql {len(drows)}; "
                        f"only in spark {len(only_s)}, only in sql {len(only_d)}")
        for r in sorted(only_s, key=repr)[:show]:
            problems.append(f"  spark: {r}")
        for r in sorted(only_d, key=repr)[:show]:
            problems.append(f"  sql:   {r}")
    return problems
