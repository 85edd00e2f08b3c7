"""History semantics: chunked running aggregates against a sequential model,
worked examples and the no-leakage property."""

import datetime as dt
import random

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from ringledger.operators.bouts import clean_bouts
from ringledger.operators.history import split_histories
from ringledger.operators.running import NULL_ENTITY, RunningSpec, running_before
from ringledger.sources.tables import SCHEMAS


def _sequential(rows):
    """Per entity, in (date nulls last, seq, key) order: earlier count, sum,
    last position of a flagged row, first position of a flagged row."""
    out = {}
    by_entity = {}
    for r in rows:
        by_entity.setdefault(r[0], []).append(r)
    for ent, rs in by_entity.items():
        rs.sort(key=lambda r: (r[1] is None, r[1] or dt.date.min, r[2], r[3]))
        total, last, first = 0, None, None
        for pos, r in enumerate(rs, start=1):
            out[r[3]] = (pos, total, last, first)
            total += r[4]
            if r[5]:
                last = pos
                first = first or pos
    return out


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]),
              st.one_of(st.none(), st.dates(dt.date(2000, 1, 1), dt.date(2000, 1, 20))),
              st.integers(0, 300000),
              st.integers(-5, 50),
              st.booleans()),
    min_size=1, max_size=60)


@settings(max_examples=15, deadline=None)
@given(rows_strategy)
def test_running_before_matches_sequential(spark, rows):
    data = [(e, d, s, i, v, f) for i, (e, d, s, v, f) in enumerate(rows)]
    df = spark.createDataFrame(data, "entity string, d date, seq long, k long, v int, f boolean")
    rs = RunningSpec(sums={"s": F.col("v")}, last_rank={"last": F.col("f")}, first_rank={"first": F.col("f")},
                     mins={"m": F.when(F.col("f"), F.col("v"))})
    got = {r["k"]: (r["history_rank"], r["s"], r["last"], r["first"])
           for r in running_before(df, "entity", "d", "seq", "k", rs).collect()}
    want = _sequential(data)
    assert got == want


def test_hot_entity_spread_over_chunks(spark):
    """A single busy entity spread over many days is summed exactly."""
    rng = random.Random(7)
    data = [("hot", dt.date(2001, 1, 1) + dt.timedelta(days=rng.randrange(400)), i, i, 1, False)
            for i in range(3000)]
    df = spark.createDataFrame(data, "entity string, d date, seq long, k long, v int, f boolean")
    out = running_before(df, "entity", "d", "seq", "k", RunningSpec(sums={"s": F.col("v")}))
    ranks = sorted(r["history_rank"] for r in out.collect())
    assert ranks == list(range(1, 3001))
    assert out.where(F.col("s") != F.col("history_rank") - 1).count() == 0


def test_busy_histories_continue_earlier_totals(spark):
    """Histories cut by day and whole ones agree, also behind totals of earlier bouts."""
    rng = random.Random(3)
    day = lambda: rng.choice([None, dt.date(1899, 12, 30) + dt.timedelta(days=rng.randrange(6))])
    data = [(rng.choice(["a", "b", None]), day(), rng.randrange(99), i, rng.randrange(9), rng.random() < 0.3) for i in range(300)]
    df = spark.createDataFrame(data, "entity string, d date, seq long, k long, v int, f boolean")
    rs = RunningSpec(sums={"s": F.col("v")}, last_rank={"last": F.col("f")}, first_rank={"first": F.col("f")})
    carried = spark.createDataFrame([("a", 7, 40, 3, 2)], "_ekey string, _n long, s long, last int, first int")
    for earlier in (None, carried):
        want = _sequential(data)
        if earlier:
            for e, _, _, k, _, _ in data:
                if e == "a":
                    n, total, last, first = want[k]
                    want[k] = (n + 7, total + 40, last + 7 if last else 3, 2)
        for busy in ([], ["a"], ["a", "b", NULL_ENTITY]):
            out = running_before(df, "entity", "d", "seq", "k", rs, carried=earlier, busy=busy).collect()
            assert {r["k"]: (r["history_rank"], r["s"], r["last"], r["first"]) for r in out} == want


def test_short_histories_take_one_shuffle_of_the_rows(spark):
    df = spark.range(100).selectExpr("cast(id % 9 as string) entity", "date'2020-01-01' d", "id seq", "id k", "id v")
    out = running_before(df, "entity", "d", "seq", "k", RunningSpec(sums={"s": F.col("v")}))
    assert out._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_wide_bout_rows_are_not_sorted_for_profiles(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        raw, profiles = (spark.createDataFrame([], SCHEMAS[t]) for t in ("raw_bouts", "fighter_profiles"))
        plan = clean_bouts(raw, profiles)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" in plan


def test_histories_split_over_identities(spark):
    rows = [("u/a", "Ann", 5), ("u/a/", "Ann", 2), ("Ann", "Ann", 1), ("u/b/", "Bo", 3), ("Bo", "Bo", 4), ("u/b//", "Bo B", 1), ("Bo B", "Bo B", 1),
            ("u/c", "Cy", 1), ("u/d", "Cy", 1), ("Cy", "Cy", 9), ("u/e//", "Di", 2), ("Di", "Di", 1), ("Nobody", "Nobody", 1), (None, None, 7)]
    found = split_histories(spark.createDataFrame(rows, "entity_id string, name string, n long"))
    assert {r["fighter_url"]: (r["entity_ids"], r["n_bouts"], r["n_overlooked"]) for r in found.collect()} == {
        "u/a": (["Ann", "u/a", "u/a/"], 8, 3), "u/b": (["Bo", "Bo B", "u/b/", "u/b//"], 9, 6), "u/e": (["Di", "u/e//"], 3, 2)}
