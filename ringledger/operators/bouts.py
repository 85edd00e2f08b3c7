"""Raw bout text to typed bout rows, validation and the time-order index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger import spec
from ringledger.functions import (
    clean_text, pair_number, pair_parts, parse_clock, parse_event_date, parse_whole,
    round_half_up,
)
from ringledger.operators.profiles import profile_lookups

_WOMEN = "Women's "

# Columns of the clean bout table, in order.
CLEAN_BOUT_COLUMNS: list[str] = [
    "seq", "bout_url", "event_url", "event_name", "event_date", "event_location",
    "division", "weight_class", "winner", "finish_type", "finish_technique",
    "round", "total_fight_time_seconds", "number_of_rounds",
    "fighter_1", "fighter_2", "fighter_1_url", "fighter_2_url",
    "fighter1_stance", "fighter2_stance", "fighter1_dob", "fighter2_dob",
    "fighter1_age", "fighter2_age", "fighter1_height", "fighter2_height",
    "fighter1_reach", "fighter2_reach", "fighter1_kd", "fighter2_kd",
    "fighter1_sub_att", "fighter2_sub_att", "fighter1_rev", "fighter2_rev",
    "fighter1_ctrl_seconds", "fighter2_ctrl_seconds",
    "fighter1_landed", "fighter2_landed", "fighter1_attempted", "fighter2_attempted",
    "fighter1_pct", "fighter2_pct",
]

ENRICH_COLUMNS: list[str] = [
    "seq", "bout_url",
    "fighter1_dob", "fighter1_age", "fighter1_height", "fighter1_reach", "fighter1_stance",
    "fighter2_dob", "fighter2_age", "fighter2_height", "fighter2_reach", "fighter2_stance",
]


def age_in_years(dob: Column, on: Column) -> Column:
    """Whole years as ``days // 365``; null if either date is missing or the
    birth date is later than the event."""
    days = F.datediff(on, dob)
    return F.when(days >= 0, F.floor(days / F.lit(365)).cast("int"))


def _lookup_key(url: Column, name: Column) -> Column:
    """One join key per side: the trimmed URL when there is one, otherwise
    the trimmed name.  A URL miss does not fall back to the name."""
    u, n = clean_text(url), clean_text(name)
    return F.when(u.isNotNull(), F.concat(F.lit("u|"), u)).otherwise(F.concat(F.lit("n|"), n))


def attach_profiles(bouts: DataFrame, profiles: DataFrame, date_col: str = "event_date") -> DataFrame:
    """Add each side's dob, age, height, reach and stance.

    ``bouts`` needs ``fighter_N`` / ``fighter_N_url`` text and a parsed date
    column.  Both lookups are folded into one keyed table, so the fact table
    is joined once per side; each key has one row, so the joins are
    many-to-one and AQE can split a hot fighter's partition.  The short lookup
    rows are hashed, so the wide bout rows need no sorting and do not spill.
    """
    by_url, by_name = profile_lookups(profiles)
    lookup = by_url.select(F.concat(F.lit("u|"), "url_key").alias("_pkey"), "dob", "height",
                           "reach", "stance").unionByName(
        by_name.select(F.concat(F.lit("n|"), "name_key").alias("_pkey"), "dob", "height",
                       "reach", "stance"))
    keyed = bouts.select(
        "*", *[_lookup_key(F.col(f"fighter_{n}_url"), F.col(f"fighter_{n}")).alias(f"_k{n}")
               for n in (1, 2)])
    sides = [lookup.select(
        F.col("_pkey").alias(f"_k{n}"),
        F.struct(*[F.col(c).alias(c) for c in ("dob", "height", "reach", "stance")]).alias(f"_p{n}"))
        for n in (1, 2)]
    joined = keyed.join(sides[0].hint("shuffle_hash"), "_k1", "left").join(sides[1].hint("shuffle_hash"), "_k2", "left")
    extra = []
    for n in (1, 2):
        p = F.col(f"_p{n}")
        extra += [p["dob"].alias(f"fighter{n}_dob"), p["height"].alias(f"fighter{n}_height"),
                  p["reach"].alias(f"fighter{n}_reach"), p["stance"].alias(f"fighter{n}_stance"),
                  age_in_years(p["dob"], F.col(date_col)).alias(f"fighter{n}_age")]
    out = joined.select(*bouts.columns, *extra)
    return out


def _nth_number(i: int):
    def number(parts: Column) -> Column:
        return pair_number(parts, i)
    return number


def typed_bouts(raw: DataFrame) -> DataFrame:
    """Typed bout rows without profile attributes: one per raw row, exact copies kept."""
    return _with_ratios(_parsed_bouts(raw))


def _with_ratios(bouts: DataFrame) -> DataFrame:
    """Add the 4-place ratios of landed to attempted."""
    return bouts.withColumns({f"fighter{n}_pct": F.zip_with(f"fighter{n}_landed", f"fighter{n}_attempted", lambda l, a: F.when(
        a > 0, round_half_up(l.cast("double") / a.cast("double"), 4))) for n in (1, 2)})


def _parsed_bouts(raw: DataFrame) -> DataFrame:
    """Typed bout rows before ratios are derived.

    Texts are trimmed with blank as null; dates parsed; ``Women's`` moved
    from the class into ``division``; the method split into finish type and
    technique; the nine ``X of Y`` statistics expanded into landed
    and attempted arrays; counters and control time parsed;
    and the bout length derived.
    Extra columns ``row_key`` (copy identity) and ``ingested_at`` are kept
    when present for history and incremental jobs.
    """
    extra = [c for c in ("row_key", "ingested_at") if c in raw.columns]
    # Layer 1: every text field trimmed and every pattern extracted once.
    pair_cols = []
    for n in (1, 2):
        texts_n = F.array(*[F.col(f"fighter{n}_{r}") for r, _, _ in spec.ATTEMPT_PAIRS])
        pair_cols.append(F.transform(texts_n, pair_parts).alias(f"_parts{n}"))
    texts = raw.select(
        "seq", *extra,
        *[clean_text(c).alias(c) for c in (
            "bout_url", "event_url", "event_name", "event_location", "weight_class",
            "winner", "method", "fighter_1", "fighter_2", "fighter_1_url", "fighter_2_url")],
        parse_event_date("event_date").alias("event_date"),
        parse_whole("round").alias("round"),
        parse_clock("time").alias("_clock"),
        parse_whole("number_of_rounds").alias("number_of_rounds"),
        *[parse_whole(f"fighter{n}_{c}").alias(f"fighter{n}_{c}")
          for n in (1, 2) for c in ("kd", "sub_att", "rev")],
        *[parse_clock(f"fighter{n}_ctrl").alias(f"fighter{n}_ctrl_seconds") for n in (1, 2)],
        *pair_cols,
    )

    # Layer 2: derived columns from the parsed values.
    wc, method, rnd, clock = (F.col("weight_class"), F.col("method"), F.col("round"),
                              F.col("_clock"))
    women = F.coalesce(wc.startswith(_WOMEN), F.lit(False))
    parts = F.split(method, " ", 2)
    numbers = texts.select(
        *[c for c in texts.columns if not c.startswith("_parts")],
        *[F.transform(f"_parts{n}", _nth_number(i)).alias(f"fighter{n}_{tag}")
          for n in (1, 2) for i, tag in ((0, "landed"), (1, "attempted"))])
    per_side = []
    for n in (1, 2):
        per_side += [
            F.col(f"fighter{n}_kd"), F.col(f"fighter{n}_sub_att"), F.col(f"fighter{n}_rev"),
            F.col(f"fighter{n}_ctrl_seconds"), F.col(f"fighter{n}_landed"),
            F.col(f"fighter{n}_attempted"),
        ]
    return numbers.select(
        "seq", *extra, "bout_url", "event_url", "event_name", "event_date", "event_location",
        F.when(women, F.lit("Women")).otherwise(F.lit("Men")).alias("division"),
        clean_text(F.when(women, F.substr(wc, F.lit(len(_WOMEN) + 1))).otherwise(wc))
        .alias("weight_class"),
        "winner",
        clean_text(F.get(parts, 0)).alias("finish_type"),
        clean_text(F.get(parts, 1)).alias("finish_technique"),
        "round",
        F.when(clock.isNotNull(), F.coalesce((rnd - 1) * 300 + clock, clock))
        .otherwise(F.col("number_of_rounds") * 300).alias("total_fight_time_seconds"),
        "number_of_rounds", "fighter_1", "fighter_2", "fighter_1_url", "fighter_2_url",
        *per_side,
    )


def clean_bouts(raw: DataFrame, profiles: DataFrame) -> DataFrame:
    """Typed bout rows with each side's profile attributes.  Ratios are derived
    behind the joins, which would otherwise move them."""
    extra = [c for c in ("row_key", "ingested_at") if c in raw.columns]
    enriched = _with_ratios(attach_profiles(_parsed_bouts(raw), profiles))
    return enriched.select(*CLEAN_BOUT_COLUMNS[:1], *extra, *CLEAN_BOUT_COLUMNS[1:])


def enrich_bouts_with_profiles(raw: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each raw row with both sides' birth date, age, height, reach and stance."""
    base = raw.select(
        "seq", clean_text("bout_url").alias("bout_url"),
        parse_event_date("event_date").alias("event_date"),
        "fighter_1", "fighter_2", "fighter_1_url", "fighter_2_url")
    return attach_profiles(base, profiles).select(*ENRICH_COLUMNS)


def validate_raw_bouts(raw: DataFrame, as_of: str = "2026-07-01") -> DataFrame:
    """Every raw row tagged with the first reason it cannot enter history,
    or a null ``reason`` when it passes: missing name, unparseable event
    date, event after ``as_of``."""
    date = parse_event_date("event_date")
    reason = (F.when(clean_text("fighter_1").isNull() | clean_text("fighter_2").isNull(),
                     F.lit("missing_name"))
              .when(date.isNull(), F.lit("bad_event_date"))
              .when(date > F.to_date(F.lit(as_of)), F.lit("future_event")))
    return raw.withColumn("reason", reason)


def chronological_index(clean: DataFrame) -> DataFrame:
    """0-based position of every bout row by event date (undated last),
    then stored order."""
    from ringledger.operators.ordering import dense_positions

    base = clean.select("seq", "bout_url", "event_date")
    ranked = dense_positions(
        base,
        [F.col("event_date").isNull(), F.col("event_date"), F.col("seq")],
        "chrono_index")
    return ranked.select("chrono_index", "seq", "bout_url", "event_date")
