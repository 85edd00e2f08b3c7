"""Per-bout feature table, entity snapshots and side pairing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger import spec
from ringledger.operators.history import prior_rates, total_fight_minutes

FEATURE_TABLE_COLUMNS: list[str] = [
    "bout_url", "seq", "event_date", "division", "weight_class", "number_of_rounds",
    "fighter_1", "fighter_2", "fighter1_stance", "fighter2_stance",
    "fighter1_is_debut", "fighter2_is_debut", "fighter1_features", "fighter2_features",
    "differentials", "winner", "finish_type", "finish_technique",
]

SNAPSHOT_COLUMNS: list[str] = (
    ["entity_id", "last_name", "last_event_date", "bouts", "wins", "losses", "others",
     "win_streak", "lose_streak", "dec_wins", "ko_wins", "sub_wins", "total_fight_minutes",
     "weights"]
    + [f"sum_{m}" for m in spec.MEASURES] + ["sum_sig_str_absorbed", "sum_sub_absorbed"]
)


def feature_values() -> Column:
    """The 41 going-in values of one side as an array of doubles, over a
    ``career_history`` frame."""
    record = ["prior_wins", "prior_losses", "win_streak", "lose_streak",
              "dec_wins", "ko_wins", "sub_wins", "age", "height", "reach"]
    vals = [F.col(c).cast("double") for c in record]
    vals.append(total_fight_minutes(F.col("prior_seconds")))
    vals += [c.cast("double") for c in prior_rates()]
    return F.array(*vals)


def differentials(f1: Column, f2: Column, zero_filled: list[str] | None = None) -> Column:
    """Side 1 minus side 2 per feature, null if either is null.  Features in
    ``zero_filled`` treat one missing side as 0 and are null only when both
    are missing or 0."""
    zero_filled = spec.ZERO_FILLED_DIFFERENTIALS if zero_filled is None else zero_filled
    out = []
    for i, name in enumerate(spec.FEATURES):
        a, b = f1[i], f2[i]
        if name in zero_filled:
            za, zb = F.coalesce(a, F.lit(0.0)), F.coalesce(b, F.lit(0.0))
            out.append(F.when((za != 0.0) | (zb != 0.0), za - zb))
        else:
            out.append(a - b)
    return F.array(*out)


# What a bout's two participant rows have in common and only the table of bouts needs.
_BOUT_TEXT = ["bout_url", "division", "number_of_rounds", "fighter_1", "fighter_2", "winner", "finish_technique"]


def text_once(long: DataFrame) -> DataFrame:
    """Participant rows with the bout's own texts on side 1 only, so that jobs which
    pair the sides again do not move every text twice."""
    return long.withColumns({c: F.when(F.col("side") == 1, F.col(c)) for c in _BOUT_TEXT})


def pair_sides(hist: DataFrame) -> DataFrame:
    """Both participants' going-in values on one row per bout row.

    Grouping by the row identity is a shuffle with at most two rows per
    key, so it cannot skew.  Rows are moved with their counts, and the
    values are derived from these behind the shuffle.
    """
    s = F.col("side")
    own = ["seq", "event_date", "finish_type", "eff_weight"]
    per_side = hist.repartition("row_key").sortWithinPartitions("row_key").select(
        "row_key", "side", *own, *_BOUT_TEXT, "stance", "is_debut", feature_values().alias("features"))
    return per_side.groupBy("row_key").agg(
        *[F.first(c).alias(c) for c in own],
        *[F.first(F.when(s == 1, F.col(c)), ignorenulls=True).alias(c) for c in _BOUT_TEXT],
        *[F.first(F.when(s == n, F.col(c)), ignorenulls=True).alias(f"fighter{n}_{c}")
          for n in (1, 2) for c in ("stance", "is_debut", "features")],
    )


def feature_table(hist: DataFrame) -> DataFrame:
    """Training rows: bouts with a known (or inferred) weight and a winner,
    with each side's 41 going-in values and the differentials.  The
    filter runs after history, so dropped bouts still count in it."""
    paired = pair_sides(hist).where(
        F.col("eff_weight").isNotNull() & F.col("winner").isNotNull())
    return paired.select(
        "bout_url", "seq", "event_date", "division",
        F.col("eff_weight").cast("int").alias("weight_class"),
        "number_of_rounds", "fighter_1", "fighter_2", "fighter1_stance", "fighter2_stance",
        F.col("fighter1_is_debut").cast("int").alias("fighter1_is_debut"),
        F.col("fighter2_is_debut").cast("int").alias("fighter2_is_debut"),
        "fighter1_features", "fighter2_features",
        differentials(F.col("fighter1_features"), F.col("fighter2_features"))
        .alias("differentials"),
        "winner", "finish_type", "finish_technique",
    )


def entity_snapshot(hist: DataFrame, as_of: str | None = None) -> DataFrame:
    """Each entity's state after its latest counted row (the snapshot columns)."""
    return entity_state(hist, as_of).select(*SNAPSHOT_COLUMNS)


def entity_state(hist: DataFrame, as_of: str | None = None, with_weights: bool = True) -> DataFrame:
    """Each entity's state after its latest counted row.

    The state at a row is its going-in history plus the row itself; the
    latest row is picked with ``max_by`` (partially aggregated, so a busy
    entity does not gather in one task).  The weight history is collected
    per entity in history order where it is part of the answer, and left out
    ``with_weights=False``, as scoring needs none.
    """
    rows = hist if as_of is None else hist.where(F.col("event_date") <= F.to_date(F.lit(as_of)))
    r, ft = F.col("result"), F.col("finish_type")
    win, loss = r == "win", r == "loss"
    after = {
        "last_name": F.col("name"),
        "last_event_date": F.col("event_date"),
        "bouts": F.col("history_rank"),
        "wins": F.col("prior_wins") + win.cast("int"),
        "losses": F.col("prior_losses") + loss.cast("int"),
        "others": F.col("prior_others") + (r == "other").cast("int"),
        "win_streak": F.when(win, F.col("win_streak") + 1).otherwise(0),
        "lose_streak": F.when(loss, F.col("lose_streak") + 1).otherwise(0),
        "dec_wins": F.col("dec_wins") + (win & F.coalesce(ft == "DEC", F.lit(False))).cast("int"),
        "ko_wins": F.col("ko_wins")
        + (win & F.coalesce(ft.isin(*spec.KO_FINISHES), F.lit(False))).cast("int"),
        "sub_wins": F.col("sub_wins") + (win & F.coalesce(ft == "SUB", F.lit(False))).cast("int"),
        "total_fight_minutes": total_fight_minutes(F.col("prior_seconds") + F.col("exposure_seconds")),
        "sum_seconds": F.col("prior_seconds") + F.col("exposure_seconds"),
    }
    for m in spec.MEASURES:
        after[f"sum_{m}"] = F.col(f"prior_{m}") + F.col(m)
    after["sum_sig_str_absorbed"] = F.col("prior_sig_str_absorbed") + F.col("opp_sig_str_landed")
    after["sum_sub_absorbed"] = F.col("prior_sub_absorbed") \
        + (loss & F.coalesce(ft == "SUB", F.lit(False))).cast("int")
    state = F.struct(*[v.alias(k) for k, v in after.items()])
    hist_w = F.when(F.col("eff_weight").isNotNull(), F.struct("history_rank", "eff_weight"))
    weights = [F.transform(F.sort_array(F.collect_list(hist_w)), lambda x: x["eff_weight"])
               .cast("array<int>").alias("weights")] if with_weights else []
    last = rows.groupBy("entity_id").agg(F.max_by(state, F.col("history_rank")).alias("s"), *weights)
    out = last.select("entity_id", *[F.col(f"s.{k}").alias(k) for k in after], *["weights" for _ in weights])
    int_cols = {"bouts", "wins", "losses", "others", "win_streak", "lose_streak",
                "dec_wins", "ko_wins", "sub_wins"}
    return out.select(*[
        F.col(c).cast("int").alias(c) if c in int_cols
        else F.col(c).cast("long").alias(c) if c.startswith("sum_")
        else F.col(c) for c in SNAPSHOT_COLUMNS + ["sum_seconds"] if c in out.columns])
