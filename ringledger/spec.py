"""Declarative description of the contest statistics.

Everything that depends on the particular sport lives here: the attempt
pairs recorded per bout, the plain counters, the share groups, the finish
classes and the weight limits.  Operators generate their expressions from
these lists instead of naming columns by hand.
"""

from __future__ import annotations

# Statistics recorded as "landed of attempted", in the order used by the
# clean bout table's landed / attempted / pct arrays.  Each entry is
# (raw column suffix, long-table prefix, rate stem).
ATTEMPT_PAIRS: list[tuple[str, str, str]] = [
    ("sig_str", "sig_str", "sig_str"),
    ("total_str", "total_str", "total_str"),
    ("td", "td", "td"),
    ("head_sig_str", "head_sig_str", "head_str"),
    ("body_sig_str", "body_sig_str", "body_str"),
    ("leg_sig_str", "leg_sig_str", "leg_str"),
    ("distance_sig_str", "distance_sig_str", "distance_str"),
    ("clinch_sig_str", "clinch_sig_str", "clinch_str"),
    ("ground_sig_str", "ground_sig_str", "ground_str"),
]

# Plain per-bout counters (raw suffix -> long-table name).
COUNTERS: list[str] = ["kd", "sub_att", "rev"]

# The 22 per-side measures summed over a career, in the order of the
# history sums: knockdowns, significant / total / takedown pairs,
# submission attempts, reversals, control seconds, then the target and
# position pairs.
MEASURES: list[str] = [
    "kd",
    "sig_str_landed", "sig_str_attempted",
    "total_str_landed", "total_str_attempted",
    "td_landed", "td_attempted",
    "sub_att", "rev", "ctrl_seconds",
    "head_sig_str_landed", "head_sig_str_attempted",
    "body_sig_str_landed", "body_sig_str_attempted",
    "leg_sig_str_landed", "leg_sig_str_attempted",
    "distance_sig_str_landed", "distance_sig_str_attempted",
    "clinch_sig_str_landed", "clinch_sig_str_attempted",
    "ground_sig_str_landed", "ground_sig_str_attempted",
]

# Shares of significant strikes landed within each trio.
SHARE_GROUPS: list[list[str]] = [
    ["head", "body", "leg"],
    ["distance", "clinch", "ground"],
]

# Finish types that void a bout: it never enters anybody's history.
VOID_FINISHES: list[str] = ["CNC", "DQ", "OTHER", "OVERTURNED"]

# Decision variants folded into one finish type.
DECISION_VARIANTS: list[str] = ["M-DEC", "S-DEC", "U-DEC"]
KO_FINISHES: list[str] = ["KO", "TKO", "KO/TKO"]

# Upper weight limits in pounds of the nine standard classes, by exact name.
WEIGHT_LIMITS: dict[str, int] = {
    "Strawweight": 115,
    "Flyweight": 125,
    "Bantamweight": 135,
    "Featherweight": 145,
    "Lightweight": 155,
    "Welterweight": 170,
    "Middleweight": 185,
    "Light Heavyweight": 205,
    "Heavyweight": 265,
}

# Class labels that announce a bout on a fight card page.
CARD_CLASS_LABELS: list[str] = [
    "Strawweight", "Flyweight", "Bantamweight", "Featherweight", "Lightweight",
    "Welterweight", "Middleweight", "Light Heavyweight", "Heavyweight",
    "Women's Strawweight", "Women's Flyweight", "Women's Bantamweight",
    "Women's Featherweight", "Catch Weight",
]

# Substrings (any case) that mark a catch or open-weight bout.
CATCH_MARKERS: list[str] = ["catchweight", "catch weight", "open weight"]

# Rate columns derived from career sums, in feature order.
PCT_RATES: list[str] = [f"avg_{stem}_pct" for _, _, stem in ATTEMPT_PAIRS]
PER_MIN_RATES: list[str] = [f"avg_{stem}_per_min" for _, _, stem in ATTEMPT_PAIRS]
COUNTER_RATES: list[str] = [
    "avg_kd_per_min", "avg_sub_att_per_min", "avg_rev_per_min",
    "avg_ctrl_seconds_per_min",
]
ABSORBED_RATES: list[str] = [
    "avg_sig_str_absorbed_per_min", "avg_sub_absorbed_per_min",
]
SHARE_COLUMNS: list[str] = [
    f"{z}_sig_landed_pct" for group in SHARE_GROUPS for z in group
]
RATE_COLUMNS: list[str] = (
    PCT_RATES + PER_MIN_RATES + COUNTER_RATES + ABSORBED_RATES + SHARE_COLUMNS
)

# The 41 paired features, in the order of the feature arrays.
FEATURES: list[str] = [
    "total_wins", "total_losses", "win_streak", "lose_streak",
    "dec_wins", "ko_wins", "sub_wins", "age", "height", "reach",
    "total_fight_minutes",
] + RATE_COLUMNS

# Features whose differential treats one missing side as 0 in training.
ZERO_FILLED_DIFFERENTIALS: list[str] = ["height", "reach"]

# Names of the differential model inputs (record differentials keep their
# historical short names).
DIFFERENTIAL_NAMES: list[str] = [
    "win_differential" if f == "total_wins"
    else "loss_differential" if f == "total_losses"
    else f"{f}_differential"
    for f in FEATURES
]

CATEGORICALS: list[str] = ["division", "fighter1_stance", "fighter2_stance"]
