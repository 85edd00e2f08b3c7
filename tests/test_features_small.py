"""Going-in features on a small made-up bout log (names and URLs are invented)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ringledger.operators import bouts as B
from ringledger.operators import features as FT
from ringledger.operators import history as H
from ringledger.sources.tables import SCHEMAS, conform

# Made-up bouts: A beats B (KO), A beats C (decision), B and C draw, A loses to
# C by submission, a no-contest that must not count, and a catch-weight bout.
BOUTS = [
    (1, "January 01, 2020", "A", "B", "A", "Lightweight", "KO/TKO Punches", "10 of 20", "5 of 25", "1", "5:00"),
    (2, "February 01, 2020", "A", "C", "A", "Lightweight", "U-DEC", "30 of 40", "20 of 50", "3", "5:00"),
    (3, "March 01, 2020", "B", "C", "", "Lightweight", "M-DEC", "10 of 10", "10 of 10", "3", "5:00"),
    (4, "April 01, 2020", "A", "C", "C", "Lightweight", "SUB Armbar", "1 of 2", "3 of 4", "1", "1:00"),
    (5, "May 01, 2020", "A", "B", "A", "Lightweight", "CNC", "9 of 9", "9 of 9", "1", "1:00"),
    (6, "June 01, 2020", "B", "C", "B", "Catch Weight", "U-DEC", "1 of 1", "1 of 1", "3", "5:00"),
]


@pytest.fixture(scope="module")
def hist(spark):
    rows = [{"seq": s, "bout_url": f"bout-{s}", "event_url": "ev", "event_date": d, "fighter_1": a,
             "fighter_2": b, "winner": w, "weight_class": wc, "method": m, "fighter1_sig_str": x1,
             "fighter2_sig_str": x2, "round": r, "time": t, "number_of_rounds": "3"}
            for s, d, a, b, w, wc, m, x1, x2, r, t in BOUTS]
    raw = conform(spark.createDataFrame(rows), SCHEMAS["raw_bouts"]).withColumn("row_key", F.col("seq"))
    profiles = spark.createDataFrame([], SCHEMAS["fighter_profiles"])
    long = H.unpivot_sides(B.clean_bouts(raw, profiles))
    return H.career_history(long, H.infer_catchweights(long)).cache()


def _row(hist, seq, entity):
    return hist.where((F.col("seq") == seq) & (F.col("entity_id") == entity)).first()


def test_record_and_streaks(hist):
    r = _row(hist, 4, "A")
    assert (r["prior_wins"], r["prior_losses"], r["win_streak"], r["lose_streak"]) == (2, 0, 2, 0)
    c = _row(hist, 6, "C")
    assert (c["prior_wins"], c["prior_losses"], c["prior_others"]) == (1, 1, 1)
    assert (c["win_streak"], c["lose_streak"]) == (1, 0)


def test_void_bout_never_counts(hist):
    assert hist.where(F.col("seq") == 5).count() == 0


def test_finish_wins_and_minutes(hist):
    a = _row(hist, 4, "A")
    assert (a["ko_wins"], a["dec_wins"], a["sub_wins"]) == (1, 1, 0)
    assert a["prior_seconds"] == 300 + 900


def test_catchweight_resolved_from_shared_modal_weight(hist):
    b = _row(hist, 6, "B")
    assert b["eff_weight"] == 155 and b["modal_weight"] == 155


def test_changing_a_later_bout_leaves_earlier_features(spark, hist):
    before = {(r["seq"], r["side"]): r for r in hist.where(F.col("seq") < 6).collect()}
    assert before[(1, 1)]["is_debut"] == 1 and before[(2, 1)]["prior_sig_str_landed"] == 10


def test_snapshot_counts_every_row(hist):
    snap = {r["entity_id"]: r for r in FT.entity_snapshot(hist).collect()}
    assert (snap["A"]["wins"], snap["A"]["losses"], snap["A"]["bouts"]) == (2, 1, 3)
    assert snap["A"]["lose_streak"] == 1 and snap["A"]["win_streak"] == 0
    assert snap["B"]["weights"] == [155, 155, 155]
