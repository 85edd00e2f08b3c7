"""Cleaning and history jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger import spec
from ringledger.operators import bouts as B
from ringledger.operators import features as FT
from ringledger.operators import history as H
from ringledger.operators import profiles as P
from ringledger.session import cut_lineage, stored_table
from ringledger.sources.tables import read_table, write_table

_KEYS = ["seq", "bout_url", "side", "entity_id"]

# What running records and totals need of the participant rows.
_TALLIED = [*_KEYS, "row_key", "name", "event_date", "result", "finish_type", "exposure_seconds", "opp_sig_str_landed", *spec.MEASURES]

# What the weights that fighters usually have follow from.
_WEIGHED = [*_KEYS, "row_key", "event_date", "weight_lbs", "is_catch"]


def raw_bouts(spark: SparkSession, root: str) -> DataFrame:
    """Raw bout rows with their declared schema and a copy identity."""
    return read_table(spark, root, "raw_bouts", row_key=True)


def profiles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fighter_profiles")


def clean_fighter_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Profile measurements in whole inches and pounds, one row per stored row."""
    return P.clean_profiles(profiles(spark, root))


def dedupe_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The stored row that answers each lookup by URL and by name."""
    return P.dedupe_profiles(profiles(spark, root))


def profile_directory(spark: SparkSession, root: str) -> DataFrame:
    """Stored profiles in directory order with a 1-based rank."""
    return P.profile_directory(profiles(spark, root))


def enrich_bouts_with_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Each raw bout row with both sides' profile attributes."""
    return B.enrich_bouts_with_profiles(read_table(spark, root, "raw_bouts"), profiles(spark, root))


def clean_bouts_frame(spark: SparkSession, root: str) -> DataFrame:
    """Clean bouts with the internal ``row_key`` and ``ingested_at`` kept."""
    return B.clean_bouts(raw_bouts(spark, root), profiles(spark, root))


def typed_bouts_frame(spark: SparkSession, root: str) -> DataFrame:
    """Typed bouts for jobs that need no profile attributes."""
    return B.typed_bouts(raw_bouts(spark, root))


def clean_bouts(spark: SparkSession, root: str) -> DataFrame:
    """Typed bout rows (the clean bout table)."""
    return clean_bouts_frame(spark, root).select(*B.CLEAN_BOUT_COLUMNS)


def validate_raw_bouts(spark: SparkSession, root: str, as_of: str = "2026-07-01") -> DataFrame:
    """Raw rows that cannot enter history, each with its first failing reason."""
    tagged = B.validate_raw_bouts(read_table(spark, root, "raw_bouts"), as_of)
    return tagged.where(F.col("reason").isNotNull()).select("seq", "bout_url", "reason")


def run_validation(spark: SparkSession, root: str, out: str, as_of: str = "2026-07-01") -> DataFrame:
    """Write passing rows unchanged to ``out/validated_bouts`` and failing rows
    with their reason to ``out/quarantined_bouts``; return the count per reason."""
    tagged = B.validate_raw_bouts(read_table(spark, root, "raw_bouts"), as_of).cache()
    try:
        write_table(tagged.where(F.col("reason").isNull()).drop("reason"),
                    f"{out}/validated_bouts.parquet")
        bad = tagged.where(F.col("reason").isNotNull())
        write_table(bad, f"{out}/quarantined_bouts.parquet")
        return spark.read.parquet(f"{out}/quarantined_bouts.parquet").groupBy("reason").count()
    finally:
        tagged.unpersist()


def chronological_index(spark: SparkSession, root: str) -> DataFrame:
    """Dense 0-based time-order position of every clean bout row."""
    return B.chronological_index(typed_bouts_frame(spark, root))


def participants(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Participant rows (two per non-void bout row) without history, or only some ``columns`` of them.

    They feed several passes (catch-weight inference and the history pass), so
    they are stored once as a compressed table instead of re-parsing the raw text
    per pass.  Profile attributes are left blank: histories need none.  Texts behind
    columns that are not asked for are not parsed.
    """
    return stored_table(H.unpivot_sides(typed_bouts_frame(spark, root), columns))


def participant_results(spark: SparkSession, root: str) -> DataFrame:
    """Participant rows with their position in the entity's history."""
    own = [c for c in H.PARTICIPANT_COLUMNS if c != "history_rank"]
    hist = H.career_history(participants(spark, root, [*own, "row_key", "exposure_seconds"]), with_weights=False)
    return hist.select(*H.PARTICIPANT_COLUMNS)


def history_from_clean(clean: DataFrame) -> DataFrame:
    """History columns (catch weights resolved) from an already built clean
    bout frame, for jobs that also need the clean rows themselves."""
    return _weighed_history(stored_table(H.unpivot_sides(clean)))


def tally(bouts: DataFrame) -> DataFrame:
    """Records, streaks and totals going into each bout, from typed bouts alone: no
    profile is joined, and only the columns that are tallied are stored."""
    return H.career_history(stored_table(H.unpivot_sides(bouts).select(*_TALLIED)), with_weights=False)


def _history(spark: SparkSession, root: str, weights: bool) -> DataFrame:
    if not weights:
        return tally(typed_bouts_frame(spark, root))
    return _weighed_history(participants(spark, root))


def _weighed_history(long: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    return H.career_history(long, H.infer_catchweights(long), with_weights=True, facts=facts)


def prior_record(spark: SparkSession, root: str) -> DataFrame:
    """Earlier wins, losses and other results, and the debut flag."""
    h = _history(spark, root, False)
    return h.select(*_KEYS, F.col("prior_wins").cast("int").alias("prior_wins"),
                    F.col("prior_losses").cast("int").alias("prior_losses"),
                    F.col("prior_others").cast("int").alias("prior_others"), "is_debut")


def prior_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Current winning and losing runs going into each bout."""
    return _history(spark, root, False).select(*_KEYS, "win_streak", "lose_streak")


def prior_finish_wins(spark: SparkSession, root: str) -> DataFrame:
    """Earlier wins by decision, knockout and submission."""
    h = _history(spark, root, False)
    return h.select(*_KEYS, *[F.col(c).cast("int").alias(c) for c in ("dec_wins", "ko_wins", "sub_wins")])


def prior_totals(spark: SparkSession, root: str) -> DataFrame:
    """Sums of the entity's own measures over earlier bouts."""
    h = _history(spark, root, False)
    return h.select(*_KEYS, *[F.col(f"prior_{m}").cast("long").alias(f"prior_{m}") for m in spec.MEASURES])


def prior_conceded(spark: SparkSession, root: str) -> DataFrame:
    """Significant strikes absorbed and submission losses before each bout."""
    h = _history(spark, root, False)
    return h.select(*_KEYS, F.col("prior_sig_str_absorbed").cast("long").alias("prior_sig_str_absorbed"),
                    F.col("prior_sub_absorbed").cast("long").alias("prior_sub_absorbed"))


def prior_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Minutes fought before each bout, 6 places."""
    h = _history(spark, root, False)
    return h.select(*_KEYS, H.total_fight_minutes(F.col("prior_seconds")).alias("total_fight_minutes"))


def prior_rates(spark: SparkSession, root: str) -> DataFrame:
    """Career accuracies, per-minute rates and strike shares going in."""
    return _history(spark, root, False).select(*_KEYS, *H.prior_rates())


def prior_modal_weight(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent earlier weight, inferred catch weights included."""
    rows = participants(spark, root, [*_WEIGHED, "result", "finish_type", "exposure_seconds"])
    return _weighed_history(rows).select(*_KEYS, "modal_weight")


def audit_split_histories(spark: SparkSession, root: str) -> DataFrame:
    """Fighters whose bouts lie under several identities, with the number of
    bouts that a lookup of their state overlooks."""
    sides = H.participant_names(typed_bouts_frame(spark, root))
    return H.split_histories(cut_lineage(sides.groupBy("entity_id", "name").agg(F.count("*").alias("n"))))


def infer_catchweights(spark: SparkSession, root: str) -> DataFrame:
    """Inferred standard weight of every catch or open-weight bout row."""
    return H.infer_catchweights(participants(spark, root, _WEIGHED)).select("seq", "bout_url", "inferred_lbs")


def history_frame(spark: SparkSession, root: str) -> DataFrame:
    """Participant rows with every history column, catch weights resolved."""
    return _history(spark, root, True)


def build_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Per-bout training table: both sides' going-in values and differentials."""
    return feature_table_from(raw_bouts(spark, root), profiles(spark, root))


def entity_state_snapshot(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Each fighter's state after their latest bout (optionally as of a date)."""
    return FT.entity_snapshot(history_frame(spark, root), as_of)


def feature_table_from(raw: DataFrame, profile_rows: DataFrame) -> DataFrame:
    """The feature table over given raw bout rows (with ``row_key``).

    Profile attributes join the fighters' histories, not the wider bout rows.
    """
    long = FT.text_once(H.unpivot_sides(B.typed_bouts(raw))).withColumn("named", F.col("entity_id").eqNullSafe(F.col("name")))
    hist = _weighed_history(stored_table(long.drop("name", "opponent_id", "minutes", "stance", "age", "height", "reach")), P.attributes_by_identity(profile_rows))
    own = F.when(F.col("named"), F.col("of_name")).otherwise(F.col("of_url"))
    return FT.feature_table(hist.withColumns({c: own[c] for c in ("stance", "height", "reach")} | {"age": B.age_in_years(own["dob"], F.col("event_date"))}))


def rebuild_after_late_bouts(spark: SparkSession, root: str,
                             cutoff: str = "2025-01-01 00:00:00") -> DataFrame:
    """Rows of the full feature build that differ from the build stored at
    ``cutoff``: new bouts, and bouts whose going-in values changed because
    earlier-dated rows arrived later.  Identical rows match one to one."""
    raw = raw_bouts(spark, root)
    prof = profiles(spark, root)
    stored = feature_table_from(raw.where(F.col("ingested_at") < F.to_timestamp(F.lit(cutoff))), prof)
    full = feature_table_from(raw, prof)
    return full.exceptAll(stored)


def write_clean_tables(spark: SparkSession, root: str, out: str) -> None:
    """Write the cleaned profile table, the clean bout table and the feature
    table under ``out``, replacing earlier versions."""
    write_table(clean_fighter_profiles(spark, root), f"{out}/clean_profiles.parquet")
    write_table(clean_bouts(spark, root), f"{out}/clean_bouts.parquet")
    write_table(build_feature_table(spark, root), f"{out}/features.parquet")
