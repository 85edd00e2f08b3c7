"""Participant rows and each entity's history going into every bout.

A bout is unpivoted into two participant rows (one per side), every
history measure is an aggregate over the entity's strictly earlier rows
(see :mod:`ringledger.operators.running`), and catch-weight bouts are
resolved by a fixed-point iteration because an inferred weight feeds later
inferences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger import spec
from ringledger.functions import round_half_up, safe_ratio, strip_trailing_slashes
from ringledger.operators.running import RunningSpec, busy_entities, running_before
from ringledger.session import cut_lineage

PARTICIPANT_COLUMNS: list[str] = (
    ["seq", "bout_url", "side", "event_date", "entity_id", "name", "opponent_id",
     "result", "finish_type", "weight_lbs", "is_catch", "minutes"]
    + spec.MEASURES + ["opp_sig_str_landed", "history_rank"]
)

# Bout-level and side-level columns carried along for the feature table.
_CARRIED = ["row_key", "division", "number_of_rounds", "winner", "finish_technique",
            "fighter_1", "fighter_2", "stance", "age", "height", "reach", "exposure_seconds"]

WEIGHTS = sorted(set(spec.WEIGHT_LIMITS.values()))


def drop_void_bouts(clean: DataFrame) -> DataFrame:
    """Remove bouts whose finish voids them (no contest, disqualification,
    other, overturned; any case).  A missing finish stays."""
    ft = F.upper(F.col("finish_type"))
    return clean.where(ft.isNull() | ~ft.isin(*spec.VOID_FINISHES))


def weight_limit(weight_class: Column) -> Column:
    """Pounds of one of the nine standard classes (exact name), else null."""
    m = F.create_map(*[x for k, v in spec.WEIGHT_LIMITS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, weight_class)


def is_catch_class(weight_class: Column) -> Column:
    low = F.lower(weight_class)
    hit = F.lit(False)
    for marker in spec.CATCH_MARKERS:
        hit = hit | F.coalesce(low.contains(marker), F.lit(False))
    return hit


def canonical_finish(finish_type: Column) -> Column:
    return F.when(F.upper(finish_type).isin(*spec.DECISION_VARIANTS), F.lit("DEC")) \
        .otherwise(finish_type)


def unpivot_sides(clean: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per non-void bout row and side, with identity, result,
    canonical finish, weight, minutes, own measures and the opponent's
    significant strikes landed (without history columns).  Profile attributes
    are null if the bouts have none.  With ``columns`` only these are made, and texts
    behind others are not parsed."""
    bouts = drop_void_bouts(clean)
    attributes = {"stance": "string", "age": "int", "height": "int", "reach": "int"}
    bouts = bouts.withColumns({c: F.lit(None).cast(t) for n in (1, 2) for k, t in attributes.items() if (c := f"fighter{n}_{k}") not in bouts.columns})
    if "row_key" not in bouts.columns:
        bouts = bouts.withColumn("row_key", F.monotonically_increasing_id())
    w1 = F.col("winner") == F.col("fighter_1")
    w2 = F.col("winner") == F.col("fighter_2")
    side1_result = F.when(F.coalesce(w1, F.lit(False)), "win") \
        .when(F.coalesce(w2, F.lit(False)), "loss").otherwise("other")
    side2_result = F.when(F.coalesce(w1, F.lit(False)), "loss") \
        .when(F.coalesce(w2, F.lit(False)), "win").otherwise("other")

    def side(n: int, o: int, result: Column) -> Column:
        idx = {name: i for i, (_, name, _) in enumerate(spec.ATTEMPT_PAIRS)}
        fields = {
            "side": F.lit(n),
            "entity_id": F.coalesce(F.col(f"fighter_{n}_url"), F.col(f"fighter_{n}")),
            "name": F.col(f"fighter_{n}"),
            "opponent_id": F.coalesce(F.col(f"fighter_{o}_url"), F.col(f"fighter_{o}")),
            "result": result,
            "kd": F.coalesce(F.col(f"fighter{n}_kd"), F.lit(0)),
        }
        for prefix, i in idx.items():
            fields[f"{prefix}_landed"] = F.col(f"fighter{n}_landed")[i]
            fields[f"{prefix}_attempted"] = F.col(f"fighter{n}_attempted")[i]
        fields |= {
            "sub_att": F.coalesce(F.col(f"fighter{n}_sub_att"), F.lit(0)),
            "rev": F.coalesce(F.col(f"fighter{n}_rev"), F.lit(0)),
            "ctrl_seconds": F.coalesce(F.col(f"fighter{n}_ctrl_seconds"), F.lit(0)),
            "opp_sig_str_landed": F.col(f"fighter{o}_landed")[0],
            "stance": F.col(f"fighter{n}_stance"),
            "age": F.col(f"fighter{n}_age"),
            "height": F.col(f"fighter{n}_height"),
            "reach": F.col(f"fighter{n}_reach"),
        }
        return F.struct(*[value.alias(c) for c, value in fields.items() if columns is None or c in columns])

    long = bouts.select(
        "seq", "row_key", "bout_url", "event_date", "division", "number_of_rounds", "winner",
        "finish_technique", "fighter_1", "fighter_2",
        canonical_finish(F.col("finish_type")).alias("finish_type"),
        weight_limit(F.col("weight_class")).alias("weight_lbs"),
        is_catch_class(F.col("weight_class")).alias("is_catch"),
        F.coalesce(F.col("total_fight_time_seconds"), F.col("number_of_rounds") * 300, F.lit(0))
        .cast("long").alias("exposure_seconds"),
        F.inline(F.array(side(1, 2, side1_result), side(2, 1, side2_result))),
    )
    ordered = [c for c in PARTICIPANT_COLUMNS if c not in ("history_rank", "minutes")]
    made = [*ordered[:11], "minutes", *ordered[11:], *_CARRIED]
    minutes = (F.col("exposure_seconds") / F.lit(60.0)).alias("minutes")
    return long.select(*[minutes if c == "minutes" else c for c in made if columns is None or c in columns])


def participant_names(clean: DataFrame) -> DataFrame:
    """Identity and name of both sides of every bout that enters history."""
    return drop_void_bouts(clean).select(F.inline(F.array(*[
        F.struct(F.coalesce(F.col(f"fighter_{n}_url"), F.col(f"fighter_{n}")).alias("entity_id"), F.col(f"fighter_{n}").alias("name"))
        for n in (1, 2)])))


def split_histories(identities: DataFrame) -> DataFrame:
    """Fighters with several identities, from counts ``n`` by ``entity_id`` and ``name``.

    A fighter is a URL without trailing slashes.  Every spelling of it is an
    identity, and so is a bare name that bouts under URLs give to this fighter
    alone.  Scoring looks up the URL, then the URL with a slash, then the name.
    """
    entity, fighter = F.col("entity_id"), F.col("fighter_url")
    known = identities.where(entity.isNotNull())
    named = entity.eqNullSafe(F.col("name"))
    urls = known.where(~named).withColumn("fighter_url", strip_trailing_slashes("entity_id"))
    owners = urls.where("name is not null").groupBy("name").agg(
        F.min("fighter_url").alias("fighter_url"), F.max("fighter_url").alias("other")).where("fighter_url = other").drop("other")
    rows = urls.withColumn("rank", F.when(entity == fighter, 0).when(entity == F.concat(fighter, F.lit("/")), 1).otherwise(3)).unionByName(
        known.where(named).join(owners, "name").withColumn("rank", F.lit(2)))
    merged = rows.groupBy("fighter_url", "entity_id").agg(F.sum("n").alias("n"), F.min("rank").alias("rank"))
    used = F.min(F.when(F.col("rank") < 3, F.struct("rank", "entity_id", "n")))["n"]
    return merged.groupBy("fighter_url").agg(
        F.sort_array(F.collect_list("entity_id")).alias("entity_ids"), F.sum("n").alias("n_bouts"),
        (F.sum("n") - F.coalesce(used, F.lit(0))).alias("n_overlooked")).where(F.size("entity_ids") > 1)


def record_spec(weight: Column | None, tallied: list[str] | None = None) -> RunningSpec:
    """What a history adds up: results, weights if given, and those of the
    ``tallied`` figures (all if None) that bouts are counted with."""
    has = lambda c: tallied is None or c in tallied
    r = F.col("result")
    ft = F.col("finish_type")
    win = r == "win"
    sums: dict[str, Column] = {
        "prior_wins": win.cast("int"),
        "prior_losses": (r == "loss").cast("int"),
        "prior_others": (r == "other").cast("int"),
        "dec_wins": (win & F.coalesce(ft == "DEC", F.lit(False))).cast("int"),
        "ko_wins": (win & F.coalesce(ft.isin(*spec.KO_FINISHES), F.lit(False))).cast("int"),
        "sub_wins": (win & F.coalesce(ft == "SUB", F.lit(False))).cast("int"),
        "prior_seconds": F.col("exposure_seconds"),
        **({"prior_sig_str_absorbed": F.col("opp_sig_str_landed")} if has("opp_sig_str_landed") else {}),
        "prior_sub_absorbed": ((r == "loss") & F.coalesce(ft == "SUB", F.lit(False))).cast("int"),
    }
    for m in filter(has, spec.MEASURES):
        sums[f"prior_{m}"] = F.col(m)
    last = {"_last_nonwin": r != "win", "_last_nonloss": r != "loss"}
    first: dict[str, Column] = {}
    if weight is not None:
        for w in WEIGHTS:
            sums[f"_wc_{w}"] = F.coalesce(weight == w, F.lit(False)).cast("int")
            first[f"_wf_{w}"] = F.coalesce(weight == w, F.lit(False))
    return RunningSpec(sums=sums, last_rank=last, first_rank=first)


def _weight_spec(weight: Column) -> RunningSpec:
    sums = {f"_wc_{w}": F.coalesce(weight == w, F.lit(False)).cast("int") for w in WEIGHTS}
    first = {f"_wf_{w}": F.coalesce(weight == w, F.lit(False)) for w in WEIGHTS}
    return RunningSpec(sums=sums, first_rank=first)


def _modal_from_counts() -> Column:
    """Most frequent earlier weight; a tie goes to the one seen first."""
    cands = [
        F.when(F.col(f"_wc_{w}") > 0,
               F.struct(F.col(f"_wc_{w}").alias("n"), (0 - F.col(f"_wf_{w}")).alias("f"),
                        F.lit(w).alias("w")))
        for w in WEIGHTS
    ]
    return F.array_max(F.array(*cands)).getField("w")


def _run(long: DataFrame, rs: RunningSpec, carried: DataFrame | None, busy: list[str]) -> DataFrame:
    return running_before(long, "entity_id", "event_date", "seq", "row_key", rs, carried=carried, busy=busy)


def effective_weight(long: DataFrame, inferred: DataFrame | None) -> DataFrame:
    """Add ``eff_weight``: the standard weight, or for a catch bout its
    inferred weight when one is known.  Only catch bouts are shuffled for it."""
    if inferred is None:
        return long.withColumn("eff_weight", F.col("weight_lbs"))
    needs = needs_inference()
    settled = long.where(~needs).withColumn("eff_weight", F.col("weight_lbs"))
    caught = long.where(needs).join(inferred.select("row_key", F.col("inferred_lbs").alias("eff_weight")), "row_key", "left")
    return settled.unionByName(caught)


def needs_inference() -> Column:
    """Whether a participant row belongs to a catch or open-weight bout (never null)."""
    return F.col("weight_lbs").isNull() & F.coalesce("is_catch", F.lit(False))


def infer_catchweights(long: DataFrame, carried: DataFrame | None = None) -> DataFrame:
    """Resolve catch and open-weight bouts to a standard weight.

    A bout needing inference (no standard weight, catch marker) takes side
    1's modal earlier weight when both sides' modal weights are equal.
    Resolved values join both histories and can enable later resolutions;
    dependencies point only backward in time, so recomputing every bout
    from the previous pass until nothing changes reaches the unique
    sequential answer.

    Only the catch bouts change between passes, so one pass over the full
    history gives each catch row its counts of standard weights (and the
    history position of each weight's first appearance); the passes then
    run over the catch rows alone, adding what earlier inferred catch rows
    of the same entity contribute.  Every pass settles the earliest bouts that
    were still open, so the passes end by themselves.

    ``carried`` holds totals of earlier histories (:mod:`ringledger.operators.totals`).
    Returns one row per such bout row: seq, bout_url, row_key, inferred_lbs.
    """
    if carried is not None:
        carried = carried.select("_ekey", "_n", *[F.col(f"_w{kind}_{w}").alias(f"_b{kind}_{w}") for kind in "cf" for w in WEIGHTS])
    needs = needs_inference()
    narrow = long.select("row_key", "seq", F.when(needs, F.col("bout_url")).alias("bout_url"), "side", "entity_id", "event_date",
                         "weight_lbs", "is_catch")
    busy = busy_entities(narrow)
    base = _run(narrow, RunningSpec(
        sums={f"_bc_{w}": F.coalesce(F.col("weight_lbs") == w, F.lit(False)).cast("int") for w in WEIGHTS},
        first_rank={f"_bf_{w}": F.coalesce(F.col("weight_lbs") == w, F.lit(False)) for w in WEIGHTS}), carried, busy)
    catch = cut_lineage(base.where(needs))
    current = None
    while True:
        if current is None:
            rows = catch.withColumn("eff", F.lit(None).cast("int"))
        else:
            rows = catch.join(current.select("row_key", F.col("inferred_lbs").alias("eff")), "row_key", "left")
        contrib = running_before(
            rows, "entity_id", "event_date", "seq", "row_key",
            RunningSpec(sums={f"_cc_{w}": F.coalesce(F.col("eff") == w, F.lit(False)).cast("int") for w in WEIGHTS},
                        mins={f"_cf_{w}": F.when(F.col("eff") == w, F.col("history_rank")) for w in WEIGHTS}),
            rank_name="_catch_rank", busy=busy)
        totals = contrib.select(
            "row_key", "seq", "bout_url", "side",
            *[(F.col(f"_bc_{w}") + F.col(f"_cc_{w}")).alias(f"_wc_{w}") for w in WEIGHTS],
            *[F.least(F.col(f"_bf_{w}"), F.col(f"_cf_{w}")).alias(f"_wf_{w}") for w in WEIGHTS])
        modal = totals.select("row_key", "seq", "bout_url", "side", _modal_from_counts().alias("modal"))
        nxt = modal.groupBy("row_key").agg(
            F.first("seq").alias("seq"), F.first("bout_url").alias("bout_url"),
            F.max(F.when(F.col("side") == 1, F.col("modal"))).alias("m1"),
            F.max(F.when(F.col("side") == 2, F.col("modal"))).alias("m2"),
        ).select("row_key", "seq", "bout_url",
                 F.when(F.col("m1") == F.col("m2"), F.col("m1")).cast("int").alias("inferred_lbs"))
        nxt = cut_lineage(nxt)
        if current is None:
            changed = nxt.where(F.col("inferred_lbs").isNotNull()).limit(1).count()
        else:
            changed = (nxt.alias("n").join(current.alias("c"), "row_key", "full_outer")
                       .where(~F.col("n.inferred_lbs").eqNullSafe(F.col("c.inferred_lbs")))
                       .limit(1).count())
        current = nxt
        if changed == 0:
            return current


def career_history(long: DataFrame, inferred: DataFrame | None = None,
                   with_weights: bool = True, facts: DataFrame | None = None) -> DataFrame:
    """Add every history column to the participant rows.

    ``history_rank``; ``prior_wins`` / ``losses`` / ``others``; finish wins;
    ``prior_<measure>`` sums, conceded strikes and submission losses; earlier
    seconds; streaks; ``is_debut``; and, with ``with_weights``, the modal
    earlier weight using inferred catch weights.  Measures and conceded strikes that
    the rows lack are left out.  ``facts`` are further columns by
    entity (see :func:`ringledger.operators.running.running_before`).
    """
    base = effective_weight(long, inferred) if with_weights else long
    rs = record_spec(F.col("eff_weight") if with_weights else None, base.columns)
    hist = running_before(base, "entity_id", "event_date", "seq", "row_key", rs, busy=busy_entities(long), facts=facts)
    cols = [
        "*",
        (F.col("history_rank") - 1 - F.coalesce(F.col("_last_nonwin"), F.lit(0)))
        .cast("int").alias("win_streak"),
        (F.col("history_rank") - 1 - F.coalesce(F.col("_last_nonloss"), F.lit(0)))
        .cast("int").alias("lose_streak"),
        (F.col("history_rank") == 1).cast("int").alias("is_debut"),
    ]
    if with_weights:
        cols.append(_modal_from_counts().cast("int").alias("modal_weight"))
    out = hist.select(*cols)
    return out.drop(*[c for c in out.columns if c.startswith("_")])


def prior_rates() -> list[Column]:
    """The 30 rate and share columns from earlier sums, as expressions over
    a ``career_history`` frame (all null on debut, or when no minutes and no
    significant, total or takedown attempts were recorded)."""
    secs = F.col("prior_seconds")
    minutes = secs.cast("double") / F.lit(60.0)
    void = (F.col("is_debut") == 1) | (
        (secs == 0) & (F.col("prior_sig_str_attempted") == 0)
        & (F.col("prior_total_str_attempted") == 0) & (F.col("prior_td_attempted") == 0))

    def per_min(num: Column) -> Column:
        return F.when(secs > 0, round_half_up(num.cast("double") / minutes, 6))

    named: list[tuple[str, Column]] = []
    for _, prefix, stem in spec.ATTEMPT_PAIRS:
        named.append((f"avg_{stem}_pct", safe_ratio(
            F.col(f"prior_{prefix}_landed"), F.col(f"prior_{prefix}_attempted"), 6)))
    for _, prefix, stem in spec.ATTEMPT_PAIRS:
        named.append((f"avg_{stem}_per_min", per_min(F.col(f"prior_{prefix}_landed"))))
    for c in ("kd", "sub_att", "rev", "ctrl_seconds"):
        named.append((f"avg_{c}_per_min", per_min(F.col(f"prior_{c}"))))
    named.append(("avg_sig_str_absorbed_per_min", per_min(F.col("prior_sig_str_absorbed"))))
    named.append(("avg_sub_absorbed_per_min", per_min(F.col("prior_sub_absorbed"))))
    for group in spec.SHARE_GROUPS:
        parts = [F.col(f"prior_{z}_sig_str_landed").cast("double") for z in group]
        total = parts[0] + parts[1] + parts[2]
        u0 = parts[0] / total * F.lit(100.0)
        u1 = parts[1] / total * F.lit(100.0)
        for z, v in zip(group, [u0, u1, F.lit(100.0) - u0 - u1]):
            named.append((f"{z}_sig_landed_pct", F.when(total > 0, round_half_up(v, 2))))
    return [F.when(~void, expr).alias(name) for name, expr in named]


def total_fight_minutes(seconds: Column) -> Column:
    return round_half_up(seconds.cast("double") / F.lit(60.0), 6)
