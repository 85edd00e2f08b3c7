"""Reference SQL (DuckDB dialect) for the cleaning and history jobs.

Each constant states, over the raw tables registered as views under their
own names, what the matching job in :mod:`ringledger.plans.history`
returns.  They are used as independent checks of the Spark plans: the SQL
evaluates the history with plain per-entity windows, the Spark jobs with
chunked, skew-safe ones.  The texts are assembled from the same statistic
lists as the operators.
"""

from __future__ import annotations

import calendar

from ringledger import spec

_PAIRS = [raw for raw, _, _ in spec.ATTEMPT_PAIRS]
_LONG = [long for _, long, _ in spec.ATTEMPT_PAIRS]
_WEIGHTS = sorted(set(spec.WEIGHT_LIMITS.values()))


def _trim(c: str) -> str:
    return f"nullif(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '')"


def _rnd(x: str, d: int) -> str:
    return f"(floor(({x}) * {10.0 ** d} + 0.5) / {10.0 ** d})"


def _month_case(m: str) -> str:
    whens = []
    for i in range(1, 13):
        whens.append(f"WHEN '{calendar.month_name[i].lower()}' THEN {i}")
        whens.append(f"WHEN '{calendar.month_abbr[i].lower()}' THEN {i}")
    return f"(CASE lower({m}) {' '.join(whens)} END)"


def _ymd(y: str, m: str, d: str) -> str:
    return (f"CAST(try_strptime(printf('%04d-%02d-%02d', {y}, {m}, {d}), '%Y-%m-%d') AS DATE)")


_NAMED = "'^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})$'"


def _month_date(t: str) -> str:
    m = _month_case(f"regexp_extract({t}, {_NAMED}, 1)")
    return (f"(CASE WHEN regexp_matches({t}, {_NAMED}) AND {m} IS NOT NULL THEN "
            + _ymd(f"try_cast(regexp_extract({t}, {_NAMED}, 3) AS INTEGER)", m,
                   f"try_cast(regexp_extract({t}, {_NAMED}, 2) AS INTEGER)") + " END)")


def event_date_sql(c: str) -> str:
    collapsed = f"regexp_replace(regexp_replace({c}, '\\s+', ' ', 'g'), '^ | $', '', 'g')"
    return _month_date(collapsed)


def birth_date_sql(c: str) -> str:
    t = f"coalesce({_trim(c)}, '')"
    sl = "'^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$'"
    slashed = _ymd(f"try_cast(regexp_extract({t}, {sl}, 3) AS INTEGER)",
                   f"try_cast(regexp_extract({t}, {sl}, 1) AS INTEGER)",
                   f"try_cast(regexp_extract({t}, {sl}, 2) AS INTEGER)")
    return f"coalesce({_month_date(t)}, CASE WHEN regexp_matches({t}, {sl}) THEN {slashed} END)"


def _whole(c: str) -> str:
    t = _trim(c)
    return f"(CASE WHEN regexp_matches({t}, '^[0-9]+$') THEN try_cast({t} AS INTEGER) END)"


def _clock(c: str) -> str:
    t = _trim(c)
    p = "'^([0-9]+):([0-9]{1,2})$'"
    return (f"(CASE WHEN regexp_matches({t}, {p}) THEN try_cast(regexp_extract({t}, {p}, 1) AS INTEGER) * 60"
            f" + try_cast(regexp_extract({t}, {p}, 2) AS INTEGER) END)")


def _pair(c: str, g: int) -> str:
    p = "'([0-9]+) of ([0-9]+)'"
    return (f"coalesce(CASE WHEN regexp_matches({c}, {p}) THEN try_cast(regexp_extract({c}, {p}, {g}) AS INTEGER) END, 0)")


PROFILE_CTES = f"""
prof AS (
  SELECT seq, fighter_url, full_name,
    {_trim('fighter_url')} AS url_key, {_trim('full_name')} AS name_key,
    {birth_date_sql('date_of_birth')} AS dob,
    CASE WHEN regexp_matches(regexp_replace(height, '^\\s+|\\s+$', '', 'g'), '^([0-9]+)\\s*''\\s*([0-9]+)"?\\s*$')
      THEN try_cast(regexp_extract(regexp_replace(height, '^\\s+|\\s+$', '', 'g'), '^([0-9]+)\\s*''\\s*([0-9]+)"?\\s*$', 1) AS INTEGER) * 12
         + try_cast(regexp_extract(regexp_replace(height, '^\\s+|\\s+$', '', 'g'), '^([0-9]+)\\s*''\\s*([0-9]+)"?\\s*$', 2) AS INTEGER) END AS height,
    CASE WHEN regexp_matches(regexp_replace(weight, '^\\s+|\\s+$', '', 'g'), '^([0-9]+)\\s*[lL][bB][sS]\\.?$')
      THEN try_cast(regexp_extract(regexp_replace(weight, '^\\s+|\\s+$', '', 'g'), '^([0-9]+)\\s*[lL][bB][sS]\\.?$', 1) AS INTEGER) END AS weight,
    CASE WHEN regexp_matches(regexp_replace(reach, '^\\s+|\\s+$', '', 'g'), '^([0-9]+)"?$')
      THEN try_cast(regexp_extract(regexp_replace(reach, '^\\s+|\\s+$', '', 'g'), '^([0-9]+)"?$', 1) AS INTEGER) END AS reach,
    stance, {_trim('stance')} AS stance_clean, date_of_birth
  FROM fighter_profiles
),
plook AS (
  SELECT 'u|' || url_key AS pkey, dob, height, reach, stance_clean AS stance FROM prof
  WHERE url_key IS NOT NULL AND seq = (SELECT max(seq) FROM prof p2 WHERE p2.url_key = prof.url_key)
  UNION ALL
  SELECT 'n|' || name_key, dob, height, reach, stance_clean FROM prof
  WHERE name_key IS NOT NULL AND seq = (SELECT min(seq) FROM prof p2 WHERE p2.name_key = prof.name_key)
)"""


def _side_key(n: int) -> str:
    u, nm = _trim(f"fighter_{n}_url"), _trim(f"fighter_{n}")
    return f"CASE WHEN {u} IS NOT NULL THEN 'u|' || {u} ELSE 'n|' || {nm} END"


_pair_cols = ",\n    ".join(
    f"{_pair(f'fighter{n}_{r}', 1)} AS l{n}_{r}, {_pair(f'fighter{n}_{r}', 2)} AS a{n}_{r}"
    for n in (1, 2) for r in _PAIRS)

CLEAN_CTES = f"""
raw AS MATERIALIZED (SELECT *, row_number() OVER () AS rk FROM raw_bouts),
{PROFILE_CTES.strip()},
t AS (
  SELECT seq, rk, {_trim('bout_url')} AS bout_url, {_trim('event_url')} AS event_url,
    {_trim('event_name')} AS event_name, {event_date_sql('event_date')} AS event_date,
    {_trim('event_location')} AS event_location, {_trim('weight_class')} AS wc,
    {_trim('winner')} AS winner, {_trim('method')} AS method,
    {_whole('round')} AS round, {_clock('time')} AS clock, {_whole('number_of_rounds')} AS number_of_rounds,
    {_trim('fighter_1')} AS fighter_1, {_trim('fighter_2')} AS fighter_2,
    {_trim('fighter_1_url')} AS fighter_1_url, {_trim('fighter_2_url')} AS fighter_2_url,
    {_side_key(1)} AS k1, {_side_key(2)} AS k2,
    {', '.join(f"{_whole(f'fighter{n}_{c}')} AS fighter{n}_{c}" for n in (1, 2) for c in ('kd', 'sub_att', 'rev'))},
    {_clock('fighter1_ctrl')} AS fighter1_ctrl_seconds, {_clock('fighter2_ctrl')} AS fighter2_ctrl_seconds,
    {_pair_cols}
  FROM raw
),
clean AS (
  SELECT t.seq, t.rk, t.bout_url, t.event_url, t.event_name, t.event_date, t.event_location,
    CASE WHEN starts_with(wc, 'Women''s ') THEN 'Women' ELSE 'Men' END AS division,
    CASE WHEN starts_with(wc, 'Women''s ') THEN {_trim("substr(wc, 9)")} ELSE wc END AS weight_class,
    winner,
    {_trim("split_part(method, ' ', 1)")} AS finish_type,
    {_trim("CASE WHEN strpos(method, ' ') > 0 THEN substr(method, strpos(method, ' ') + 1) END")} AS finish_technique,
    round,
    CASE WHEN clock IS NOT NULL THEN coalesce((round - 1) * 300 + clock, clock) ELSE number_of_rounds * 300 END AS total_fight_time_seconds,
    number_of_rounds, fighter_1, fighter_2, fighter_1_url, fighter_2_url,
    p1.stance AS fighter1_stance, p2.stance AS fighter2_stance, p1.dob AS fighter1_dob, p2.dob AS fighter2_dob,
    CASE WHEN date_diff('day', p1.dob, t.event_date) >= 0 THEN CAST(floor(date_diff('day', p1.dob, t.event_date) / 365.0) AS INTEGER) END AS fighter1_age,
    CASE WHEN date_diff('day', p2.dob, t.event_date) >= 0 THEN CAST(floor(date_diff('day', p2.dob, t.event_date) / 365.0) AS INTEGER) END AS fighter2_age,
    p1.height AS fighter1_height, p2.height AS fighter2_height, p1.reach AS fighter1_reach, p2.reach AS fighter2_reach,
    fighter1_kd, fighter2_kd, fighter1_sub_att, fighter2_sub_att, fighter1_rev, fighter2_rev,
    fighter1_ctrl_seconds, fighter2_ctrl_seconds,
    {', '.join(f"[{', '.join(f'l{n}_{r}' for r in _PAIRS)}] AS fighter{n}_landed" for n in (1, 2))},
    {', '.join(f"[{', '.join(f'a{n}_{r}' for r in _PAIRS)}] AS fighter{n}_attempted" for n in (1, 2))},
    {', '.join("[" + ', '.join(f"CASE WHEN a{n}_{r} > 0 THEN {_rnd(f'l{n}_{r} / a{n}_{r}', 4)} END" for r in _PAIRS) + f"]::DOUBLE[] AS fighter{n}_pct" for n in (1, 2))}
  FROM t LEFT JOIN plook p1 ON p1.pkey = t.k1 LEFT JOIN plook p2 ON p2.pkey = t.k2
)"""

CLEAN_BOUTS_SQL = f"""WITH {CLEAN_CTES.strip()}
SELECT seq, bout_url, event_url, event_name, event_date, event_location, division, weight_class, winner,
  finish_type, finish_technique, round, total_fight_time_seconds, number_of_rounds, fighter_1, fighter_2,
  fighter_1_url, fighter_2_url, fighter1_stance, fighter2_stance, fighter1_dob, fighter2_dob,
  fighter1_age, fighter2_age, fighter1_height, fighter2_height, fighter1_reach, fighter2_reach,
  fighter1_kd, fighter2_kd, fighter1_sub_att, fighter2_sub_att, fighter1_rev, fighter2_rev,
  fighter1_ctrl_seconds, fighter2_ctrl_seconds, fighter1_landed, fighter2_landed,
  fighter1_attempted, fighter2_attempted, fighter1_pct, fighter2_pct
FROM clean"""

CLEAN_FIGHTER_PROFILES_SQL = f"""WITH {PROFILE_CTES.strip()}
SELECT seq, fighter_url, full_name, height, weight, reach, stance, date_of_birth FROM prof"""

DEDUPE_PROFILES_SQL = f"""WITH {PROFILE_CTES.strip()}
SELECT 'url' AS lookup, url_key AS lookup_key, max(seq) AS seq FROM prof WHERE url_key IS NOT NULL GROUP BY url_key
UNION ALL
SELECT 'name', name_key, min(seq) FROM prof WHERE name_key IS NOT NULL GROUP BY name_key"""

ENRICH_BOUTS_WITH_PROFILES_SQL = f"""WITH {CLEAN_CTES.strip()}
SELECT seq, bout_url, fighter1_dob, fighter1_age, fighter1_height, fighter1_reach, fighter1_stance,
  fighter2_dob, fighter2_age, fighter2_height, fighter2_reach, fighter2_stance FROM clean"""

CHRONOLOGICAL_INDEX_SQL = f"""WITH {CLEAN_CTES.strip()}
SELECT row_number() OVER (ORDER BY event_date NULLS LAST, seq, rk) - 1 AS chrono_index, seq, bout_url, event_date
FROM clean"""

PROFILE_DIRECTORY_SQL = """SELECT row_number() OVER (ORDER BY lower(coalesce(full_name, '')), seq) AS rank,
  seq, fighter_url, full_name FROM fighter_profiles"""


def _weight_case(c: str) -> str:
    return "(CASE " + " ".join(f"WHEN {c} = '{k}' THEN {v}" for k, v in spec.WEIGHT_LIMITS.items()) + " END)"


def _side_sql(n: int, o: int) -> str:
    res = (f"CASE WHEN winner = fighter_1 THEN '{'win' if n == 1 else 'loss'}' "
           f"WHEN winner = fighter_2 THEN '{'loss' if n == 1 else 'win'}' ELSE 'other' END")
    meas = []
    for i, lp in enumerate(_LONG):
        meas.append(f"fighter{n}_landed[{i + 1}] AS {lp}_landed, fighter{n}_attempted[{i + 1}] AS {lp}_attempted")
    return f"""SELECT seq, rk, bout_url, {n} AS side, event_date,
    coalesce(fighter_{n}_url, fighter_{n}) AS entity_id, fighter_{n} AS name,
    coalesce(fighter_{o}_url, fighter_{o}) AS opponent_id, {res} AS result,
    CASE WHEN upper(finish_type) IN ('M-DEC', 'S-DEC', 'U-DEC') THEN 'DEC' ELSE finish_type END AS finish_type,
    {_weight_case('weight_class')} AS weight_lbs,
    coalesce(contains(lower(weight_class), 'catchweight') OR contains(lower(weight_class), 'catch weight')
             OR contains(lower(weight_class), 'open weight'), false) AS is_catch,
    CAST(coalesce(total_fight_time_seconds, number_of_rounds * 300, 0) AS BIGINT) AS secs,
    coalesce(fighter{n}_kd, 0) AS kd, {', '.join(meas)},
    coalesce(fighter{n}_sub_att, 0) AS sub_att, coalesce(fighter{n}_rev, 0) AS rev,
    coalesce(fighter{n}_ctrl_seconds, 0) AS ctrl_seconds, fighter{o}_landed[1] AS opp_sig_str_landed,
    division, number_of_rounds, winner, finish_technique, fighter_1, fighter_2,
    fighter{n}_stance AS stance, fighter{n}_age AS age, fighter{n}_height AS height, fighter{n}_reach AS reach
  FROM clean WHERE finish_type IS NULL OR upper(finish_type) NOT IN ('CNC', 'DQ', 'OTHER', 'OVERTURNED')"""


_PRIOR = "OVER (PARTITION BY entity_id ORDER BY event_date NULLS LAST, seq, rk ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_ORD = "OVER (PARTITION BY entity_id ORDER BY event_date NULLS LAST, seq, rk)"

PARTICIPANT_CTES = f"""{CLEAN_CTES.strip()},
part AS (
  {_side_sql(1, 2)}
  UNION ALL
  {_side_sql(2, 1)}
),
ranked AS (SELECT *, row_number() {_ORD} AS history_rank FROM part)"""

PARTICIPANT_RESULTS_SQL = f"""WITH {PARTICIPANT_CTES.strip()}
SELECT seq, bout_url, side, event_date, entity_id, name, opponent_id, result, finish_type, weight_lbs, is_catch,
  secs / 60.0 AS minutes, {', '.join(spec.MEASURES)}, opp_sig_str_landed, CAST(history_rank AS INTEGER) AS history_rank
FROM ranked"""


def _sum(expr: str) -> str:
    return f"coalesce(sum({expr}) {_PRIOR}, 0)"


_WIN = "CASE WHEN result = 'win' THEN 1 ELSE 0 END"
_LOSS = "CASE WHEN result = 'loss' THEN 1 ELSE 0 END"
_OTHER = "CASE WHEN result = 'other' THEN 1 ELSE 0 END"
_DEC = "CASE WHEN result = 'win' AND finish_type = 'DEC' THEN 1 ELSE 0 END"
_KO = "CASE WHEN result = 'win' AND finish_type IN ('KO', 'TKO', 'KO/TKO') THEN 1 ELSE 0 END"
_SUBW = "CASE WHEN result = 'win' AND finish_type = 'SUB' THEN 1 ELSE 0 END"
_SUBL = "CASE WHEN result = 'loss' AND finish_type = 'SUB' THEN 1 ELSE 0 END"

_HIST_COLS = ",\n  ".join([
    f"{_sum(_WIN)} AS prior_wins",
    f"{_sum(_LOSS)} AS prior_losses",
    f"{_sum(_OTHER)} AS prior_others",
    f"history_rank - 1 - coalesce(max(CASE WHEN result <> 'win' THEN history_rank END) {_PRIOR}, 0) AS win_streak",
    f"history_rank - 1 - coalesce(max(CASE WHEN result <> 'loss' THEN history_rank END) {_PRIOR}, 0) AS lose_streak",
    f"{_sum(_DEC)} AS dec_wins",
    f"{_sum(_KO)} AS ko_wins",
    f"{_sum(_SUBW)} AS sub_wins",
    f"{_sum('secs')} AS prior_seconds",
    f"{_sum('opp_sig_str_landed')} AS prior_sig_str_absorbed",
    f"{_sum(_SUBL)} AS prior_sub_absorbed",
    *[f"{_sum(m)} AS prior_{m}" for m in spec.MEASURES],
])

HISTORY_CTES = f"""{PARTICIPANT_CTES.strip()},
hist AS (SELECT *, CASE WHEN history_rank = 1 THEN 1 ELSE 0 END AS is_debut,
  {_HIST_COLS}
  FROM ranked)"""

_KEYS = "seq, bout_url, side, entity_id"

PRIOR_RECORD_SQL = f"""WITH {HISTORY_CTES.strip()}
SELECT {_KEYS}, CAST(prior_wins AS INTEGER) AS prior_wins, CAST(prior_losses AS INTEGER) AS prior_losses,
  CAST(prior_others AS INTEGER) AS prior_others, is_debut FROM hist"""

PRIOR_STREAKS_SQL = f"""WITH {HISTORY_CTES.strip()}
SELECT {_KEYS}, CAST(win_streak AS INTEGER) AS win_streak, CAST(lose_streak AS INTEGER) AS lose_streak FROM hist"""

PRIOR_FINISH_WINS_SQL = f"""WITH {HISTORY_CTES.strip()}
SELECT {_KEYS}, CAST(dec_wins AS INTEGER) AS dec_wins, CAST(ko_wins AS INTEGER) AS ko_wins,
  CAST(sub_wins AS INTEGER) AS sub_wins FROM hist"""

PRIOR_TOTALS_SQL = f"""WITH {HISTORY_CTES.strip()}
SELECT {_KEYS}, {', '.join(f'CAST(prior_{m} AS BIGINT) AS prior_{m}' for m in spec.MEASURES)} FROM hist"""

PRIOR_CONCEDED_SQL = f"""WITH {HISTORY_CTES.strip()}
SELECT {_KEYS}, CAST(prior_sig_str_absorbed AS BIGINT) AS prior_sig_str_absorbed,
  CAST(prior_sub_absorbed AS BIGINT) AS prior_sub_absorbed FROM hist"""

PRIOR_MINUTES_SQL = f"""WITH {HISTORY_CTES.strip()}
SELECT {_KEYS}, {_rnd('prior_seconds / 60.0', 6)} AS total_fight_minutes FROM hist"""


def _rates_sql() -> list[str]:
    m = "(prior_seconds / 60.0)"
    void = ("(is_debut = 1 OR (prior_seconds = 0 AND prior_sig_str_attempted = 0 "
            "AND prior_total_str_attempted = 0 AND prior_td_attempted = 0))")
    out = []
    for _, lp, stem in spec.ATTEMPT_PAIRS:
        out.append((f"avg_{stem}_pct", f"CASE WHEN prior_{lp}_attempted > 0 THEN "
                    f"{_rnd(f'CAST(prior_{lp}_landed AS DOUBLE) / prior_{lp}_attempted', 6)} END"))
    pm = lambda num: f"CASE WHEN prior_seconds > 0 THEN {_rnd(f'CAST({num} AS DOUBLE) / {m}', 6)} END"
    for _, lp, stem in spec.ATTEMPT_PAIRS:
        out.append((f"avg_{stem}_per_min", pm(f"prior_{lp}_landed")))
    for c in ("kd", "sub_att", "rev", "ctrl_seconds"):
        out.append((f"avg_{c}_per_min", pm(f"prior_{c}")))
    out.append(("avg_sig_str_absorbed_per_min", pm("prior_sig_str_absorbed")))
    out.append(("avg_sub_absorbed_per_min", pm("prior_sub_absorbed")))
    for g in spec.SHARE_GROUPS:
        tot = " + ".join(f"CAST(prior_{z}_sig_str_landed AS DOUBLE)" for z in g)
        u = [f"(CAST(prior_{z}_sig_str_landed AS DOUBLE) / ({tot}) * 100.0)" for z in g[:2]]
        vals = [u[0], u[1], f"(100.0 - {u[0]} - {u[1]})"]
        for z, v in zip(g, vals):
            out.append((f"{z}_sig_landed_pct", f"CASE WHEN ({tot}) > 0 THEN {_rnd(v, 2)} END"))
    return [f"CASE WHEN NOT {void} THEN {e} END AS {n}" for n, e in out]


RATE_EXPRS = _rates_sql()

PRIOR_RATES_SQL = f"""WITH {HISTORY_CTES.strip()}
SELECT {_KEYS}, {', '.join(RATE_EXPRS)} FROM hist"""


def _modal_sql(src: str, eff: str) -> str:
    """Select list computing the modal earlier weight over ``src``."""
    cnt = [f"sum(CASE WHEN {eff} = {w} THEN 1 ELSE 0 END) {_PRIOR} AS c{w}" for w in _WEIGHTS]
    fst = [f"min(CASE WHEN {eff} = {w} THEN history_rank END) {_PRIOR} AS f{w}" for w in _WEIGHTS]
    return f"SELECT *, {', '.join(cnt)}, {', '.join(fst)} FROM {src}"


def _modal_pick() -> str:
    keys = [f"CASE WHEN c{w} > 0 THEN c{w} * 100000000 + (99999999 - f{w}) END" for w in _WEIGHTS]
    best = "greatest(" + ", ".join(f"coalesce({k}, -1)" for k in keys) + ")"
    cases = " ".join(f"WHEN {best} = coalesce({k}, -1) THEN {w}" for k, w in zip(keys, _WEIGHTS))
    return f"CASE WHEN {best} < 0 THEN NULL {cases} END"


def _catch_passes(passes: int) -> str:
    """Unrolled catch-weight passes; pass i sees the inferences of pass i-1."""
    ctes = ["inf0 AS (SELECT rk, CAST(NULL AS INTEGER) AS inferred_lbs FROM ranked WHERE false)"]
    for i in range(1, passes + 1):
        ctes.append(f"""w{i} AS ({_modal_sql(f"(SELECT r.*, coalesce(r.weight_lbs, p.inferred_lbs) AS eff FROM ranked r LEFT JOIN inf{i - 1} p ON p.rk = r.rk)", 'eff')}),
m{i} AS (SELECT rk, side, seq, bout_url, {_modal_pick()} AS modal FROM w{i} WHERE weight_lbs IS NULL AND is_catch),
inf{i} AS (SELECT rk, any_value(seq) AS seq, any_value(bout_url) AS bout_url,
  CASE WHEN max(CASE WHEN side = 1 THEN modal END) = max(CASE WHEN side = 2 THEN modal END)
       THEN max(CASE WHEN side = 1 THEN modal END) END AS inferred_lbs FROM m{i} GROUP BY rk)""")
    return ",\n".join(ctes)


CATCH_PASSES = 8

INFER_CATCHWEIGHTS_SQL = f"""WITH {PARTICIPANT_CTES.strip()},
{_catch_passes(CATCH_PASSES)}
SELECT seq, bout_url, CAST(inferred_lbs AS INTEGER) AS inferred_lbs FROM inf{CATCH_PASSES}"""

WEIGHT_CTES = f"""{HISTORY_CTES.strip()},
{_catch_passes(CATCH_PASSES)},
wfinal AS ({_modal_sql(f"(SELECT h.*, coalesce(h.weight_lbs, p.inferred_lbs) AS eff FROM hist h LEFT JOIN inf{CATCH_PASSES} p ON p.rk = h.rk)", 'eff')}),
full_hist AS (SELECT *, {_modal_pick()} AS modal_weight FROM wfinal)"""

PRIOR_MODAL_WEIGHT_SQL = f"""WITH {WEIGHT_CTES.strip()}
SELECT {_KEYS}, CAST(modal_weight AS INTEGER) AS modal_weight FROM full_hist"""


def _features_sql() -> str:
    vals = ["prior_wins", "prior_losses", "win_streak", "lose_streak", "dec_wins", "ko_wins", "sub_wins",
            "age", "height", "reach"]
    items = [f"CAST({v} AS DOUBLE)" for v in vals]
    items.append(_rnd("prior_seconds / 60.0", 6))
    items += [e.rsplit(" AS ", 1)[0] for e in RATE_EXPRS]
    return "[" + ", ".join(items) + "]::DOUBLE[]"


def _diff_sql() -> str:
    out = []
    for i, name in enumerate(spec.FEATURES, start=1):
        a, b = f"s1.f[{i}]", f"s2.f[{i}]"
        if name in spec.ZERO_FILLED_DIFFERENTIALS:
            za, zb = f"coalesce({a}, 0.0)", f"coalesce({b}, 0.0)"
            out.append(f"CASE WHEN {za} <> 0.0 OR {zb} <> 0.0 THEN {za} - {zb} END")
        else:
            out.append(f"{a} - {b}")
    return "[" + ", ".join(out) + "]::DOUBLE[]"


FEATURE_CTES = f"""{WEIGHT_CTES.strip()},
sidef AS (SELECT *, {_features_sql()} AS f FROM full_hist),
feat AS (
  SELECT s1.bout_url, s1.seq, s1.event_date, s1.division, CAST(s1.eff AS INTEGER) AS weight_class,
    s1.number_of_rounds, s1.fighter_1, s1.fighter_2, s1.stance AS fighter1_stance, s2.stance AS fighter2_stance,
    s1.is_debut AS fighter1_is_debut, s2.is_debut AS fighter2_is_debut,
    s1.f AS fighter1_features, s2.f AS fighter2_features, {_diff_sql()} AS differentials,
    s1.winner, s1.finish_type, s1.finish_technique
  FROM sidef s1 JOIN sidef s2 ON s1.rk = s2.rk AND s1.side = 1 AND s2.side = 2
  WHERE s1.eff IS NOT NULL AND s1.winner IS NOT NULL
)"""

BUILD_FEATURE_TABLE_SQL = f"""WITH {FEATURE_CTES.strip()}
SELECT * FROM feat"""


def _snapshot_sql(as_of: str | None) -> str:
    flt = "" if as_of is None else f"WHERE event_date <= DATE '{as_of}'"
    win = "result = 'win'"
    loss = "result = 'loss'"
    sums = ", ".join(f"CAST(prior_{m} + {m} AS BIGINT) AS sum_{m}" for m in spec.MEASURES)
    return f"""WITH {WEIGHT_CTES.strip()},
rows_ AS (SELECT * FROM full_hist {flt}),
last_ AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY history_rank DESC) AS rn FROM rows_) WHERE rn = 1),
wts AS (SELECT entity_id, list(CAST(eff AS INTEGER) ORDER BY history_rank) FILTER (WHERE eff IS NOT NULL) AS weights FROM rows_ GROUP BY entity_id)
SELECT l.entity_id, name AS last_name, event_date AS last_event_date, CAST(history_rank AS INTEGER) AS bouts,
  CAST(prior_wins + CASE WHEN {win} THEN 1 ELSE 0 END AS INTEGER) AS wins,
  CAST(prior_losses + CASE WHEN {loss} THEN 1 ELSE 0 END AS INTEGER) AS losses,
  CAST(prior_others + CASE WHEN result = 'other' THEN 1 ELSE 0 END AS INTEGER) AS others,
  CAST(CASE WHEN {win} THEN win_streak + 1 ELSE 0 END AS INTEGER) AS win_streak,
  CAST(CASE WHEN {loss} THEN lose_streak + 1 ELSE 0 END AS INTEGER) AS lose_streak,
  CAST(dec_wins + CASE WHEN {win} AND finish_type = 'DEC' THEN 1 ELSE 0 END AS INTEGER) AS dec_wins,
  CAST(ko_wins + CASE WHEN {win} AND finish_type IN ('KO', 'TKO', 'KO/TKO') THEN 1 ELSE 0 END AS INTEGER) AS ko_wins,
  CAST(sub_wins + CASE WHEN {win} AND finish_type = 'SUB' THEN 1 ELSE 0 END AS INTEGER) AS sub_wins,
  {_rnd('(prior_seconds + secs) / 60.0', 6)} AS total_fight_minutes,
  coalesce(w.weights, []::INTEGER[]) AS weights, {sums},
  CAST(prior_sig_str_absorbed + coalesce(opp_sig_str_landed, 0) AS BIGINT) AS sum_sig_str_absorbed,
  CAST(prior_sub_absorbed + CASE WHEN {loss} AND finish_type = 'SUB' THEN 1 ELSE 0 END AS BIGINT) AS sum_sub_absorbed
FROM last_ l LEFT JOIN wts w ON w.entity_id IS NOT DISTINCT FROM l.entity_id"""


ENTITY_STATE_SNAPSHOT_SQL = _snapshot_sql(None)

VALIDATE_RAW_BOUTS_SQL = f"""SELECT seq, bout_url,
  CASE WHEN {_trim('fighter_1')} IS NULL OR {_trim('fighter_2')} IS NULL THEN 'missing_name'
       WHEN {event_date_sql('event_date')} IS NULL THEN 'bad_event_date'
       WHEN {event_date_sql('event_date')} > DATE '2026-07-01' THEN 'future_event' END AS reason
FROM raw_bouts
WHERE {_trim('fighter_1')} IS NULL OR {_trim('fighter_2')} IS NULL OR {event_date_sql('event_date')} IS NULL
   OR {event_date_sql('event_date')} > DATE '2026-07-01'"""


def _as_of_ingest(sql: str, cutoff: str) -> str:
    return sql.replace("FROM raw_bouts)", f"FROM raw_bouts WHERE ingested_at < TIMESTAMP '{cutoff}')", 1)


REBUILD_AFTER_LATE_BOUTS_SQL = f"""SELECT * FROM ({BUILD_FEATURE_TABLE_SQL})
EXCEPT ALL
SELECT * FROM ({_as_of_ingest(BUILD_FEATURE_TABLE_SQL, '2025-01-01 00:00:00')})"""
