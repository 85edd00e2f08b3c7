"""Inputs beyond the usual sizes, and values at the edge of a rounding rule."""

import random
import statistics

from ringledger.operators import modeling
from ringledger.plans import ingest, models


def test_exact_medians(spark):
    rng = random.Random(3)
    rows = [(rng.gauss(0, 1), float(rng.randrange(4)), None, rng.random() if i % 3 else None) for i in range(3001)]
    found = modeling.exact_medians(spark.createDataFrame(rows, "a double, b double, c double, d double"), list("abcd"), accuracy=100)
    assert found == {n: statistics.median(r[i] for r in rows if r[i] is not None) for i, n in enumerate("abcd") if n != "c"}


def test_every_fetch_of_a_listing_counts(spark):
    page = "<a href='http://x.test/fighter-details/{0}'>x</a>".format
    url = "http://x.test/statistics/fighters?char=a"
    stored = spark.createDataFrame([(1, url, "2026-01-01", page("old")), (2, url, "2026-02-01", page("new"))],
                                   "page_id long, url string, fetched_at string, html string")
    assert {r["fighter_url"][-3:] for r in ingest.candidate_links(stored).collect()} == {"old", "new"}
    assert [r["page_id"] for r in ingest.look_up(stored, stored.select("url")).collect()] == [2]


def test_raw_counts_read_back(spark, data_root):
    root = f"{data_root}/sf0.001"
    sums = {(r["page_id"], r["side"]): r for r in ingest.X.sum_round_statistics(spark.read.parquet(f"{root}/archived_pages.parquet")).collect()}
    rows = ingest.export_raw_counts(spark, root).collect()
    assert rows and None not in {v for r in rows for v in r}
    for r in rows:
        for n in (1, 2):
            own = sums.get((r["page_id"], n))
            assert r[f"fighter{n}_kd"] == ("" if own is None else str(own["kd"]))
            assert r[f"fighter{n}_td"] == ("" if own is None else f"{own['td_landed']} of {own['td_attempted']}")
            if own is not None:
                minutes, seconds = r[f"fighter{n}_ctrl"].split(":")
                assert len(seconds) == 2 and int(minutes) * 60 + int(seconds) == max(0, own["ctrl_seconds"])


def test_stored_model_is_loaded_and_not_trained_again(spark, tmp_path, monkeypatch):
    spark.conf.set("spark.ringledger.models", str(tmp_path))
    try:
        trained = []
        monkeypatch.setattr(models.Bundle, "load", staticmethod(lambda path: path))
        monkeypatch.setattr(models, "tuned_bundle", lambda *a, **k: trained.append(a))
        path = models.saved_bundle(spark, "/tables")
        assert path.startswith(str(tmp_path)) and len(trained) == 1  # none stored yet
        spark.range(1).write.parquet(f"{path}/bundle")
        assert models.saved_bundle(spark, "/tables") == path and len(trained) == 1
    finally:
        spark.conf.unset("spark.ringledger.models")
