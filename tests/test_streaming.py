"""Streaming ingestion: arrival order, duplicates and restarts (rows are made up)."""

import datetime as dt
import random

from ringledger.operators.bouts import clean_bouts
from ringledger.operators.features import entity_snapshot
from ringledger.sources.tables import SCHEMAS, conform
from ringledger.streaming import ingest as SI


def _bouts(spark, rows):
    data = [{"seq": s, "ingested_at": dt.datetime(2020, 1, 1) + dt.timedelta(hours=h), "bout_url": u,
             "event_url": "e", "fighter_1": "A", "fighter_2": "B", "event_date": d} for s, h, u, d in rows]
    return conform(spark.createDataFrame(data), SCHEMAS["raw_bouts"])


def test_insert_only_keeps_earliest_across_restarts(spark, tmp_path):
    landing, target, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    arrivals = [
        [(1, 0, "b1", "first"), (2, 0, "b2", "first"), (2, 0, "b2", "first"), (3, 1, "b1", "again")],
        [(4, 2, "b3", "first"), (5, 3, "b2", "rescrape")],
        [(6, 4, "b0", "late event")],
    ]
    for i, rows in enumerate(arrivals):
        _bouts(spark, rows).write.mode("overwrite").parquet(f"{landing}/arrival={i}")
        SI.ingest_bouts(spark, landing, target, ckpt)
    SI.ingest_bouts(spark, landing, target, ckpt)  # a restart with nothing new adds nothing
    stored = SI.stored_keys(spark, target, "bout_url", SCHEMAS["raw_bouts"], spark.createDataFrame([("b2",), ("b9",)], "bout_url string"))
    assert {r[0] for r in stored.collect()} & {"b2", "b9"} == {"b2"}
    plan = stored._jdf.queryExecution().toString()
    assert "PartitionFilters: [bucket" in plan and "PushedFilters: [In(bout_url" in plan  # other buckets are not read
    got = {r["bout_url"]: (r["seq"], r["event_date"]) for r in spark.read.parquet(target).collect()}
    assert got == {"b1": (1, "first"), "b2": (2, "first"), "b3": (4, "first"), "b0": (6, "late event")}


def test_profiles_skip_blank_names_and_never_update(spark, tmp_path):
    landing, target, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    def prof(rows):
        data = [{"seq": s, "scraped_at": dt.datetime(2021, 1, 1, h), "fighter_url": u, "full_name": n,
                 "weight": w} for s, h, u, n, w in rows]
        return conform(spark.createDataFrame(data), SCHEMAS["fighter_profiles"])
    prof([(1, 0, "u1", "  ", "155"), (2, 1, "u2", "Bo", "170")]).write.parquet(f"{landing}/a=0")
    SI.ingest_profiles(spark, landing, target, ckpt)
    prof([(3, 2, "u1", "Al", "155"), (4, 3, "u2", "Bo", "185")]).write.parquet(f"{landing}/a=1")
    SI.ingest_profiles(spark, landing, target, ckpt)
    got = {r["fighter_url"]: (r["seq"], r["weight"]) for r in spark.read.parquet(target).collect()}
    assert got == {"u1": (3, "155"), "u2": (2, "170")}


def _card(rng, seq):
    """A made-up bout: few fighters, many catch weights, repeated and undated rows."""
    a, b = rng.sample("ABCDEFG", 2)
    date = rng.choice([f"March {rng.randint(1, 28):02d}, 20{rng.randint(10, 25)}"] * 9 + [""])
    return {"seq": seq, "ingested_at": dt.datetime(2026, 1, 1), "bout_url": f"b{seq}", "event_url": "e", "event_date": date,
            "fighter_1": a, "fighter_2": b, "fighter_1_url": f"u/{a}", "fighter_2_url": "" if b == "G" else f"u/{b}", "winner": rng.choice([a, a, b, ""]),
            "weight_class": rng.choice(["Lightweight", "Flyweight", "Catch Weight", "Open Weight", "unknown"]),
            "method": rng.choice(["U-DEC", "KO/TKO Punch", "SUB Choke", "CNC"]), "round": "2", "time": "3:10", "number_of_rounds": "3", "fighter1_sig_str": "5 of 9"}


def _written(df):
    return sorted(map(str, df.collect()))
