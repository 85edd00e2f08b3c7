"""Reference SQL (DuckDB dialect) for the roster and request jobs; see
:mod:`ringledger.plans.history_sql` for the shared clean-bout CTEs."""

from __future__ import annotations

from ringledger.plans.history_sql import CLEAN_CTES, _rnd, _trim, _snapshot_sql

ROSTER_CTES = f"""{CLEAN_CTES.strip()},
sides AS (
  SELECT seq, event_date, coalesce(division, 'Men') AS division, fighter_1 AS name,
    coalesce(regexp_replace(fighter_1_url, '/+$', ''), fighter_1) AS url FROM clean WHERE fighter_1 IS NOT NULL
  UNION ALL
  SELECT seq, event_date, coalesce(division, 'Men'), fighter_2,
    coalesce(regexp_replace(fighter_2_url, '/+$', ''), fighter_2) FROM clean WHERE fighter_2 IS NOT NULL
),
cut AS (SELECT max(event_date) - INTERVAL (5 * 365) DAY AS cutoff FROM clean),
active AS (SELECT DISTINCT name FROM sides, cut WHERE event_date >= cutoff),
firsts AS (
  SELECT name, url, division FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY event_date IS NULL, event_date, seq DESC) AS rn
    FROM sides) WHERE rn = 1 AND name IN (SELECT name FROM active)
),
roster AS (
  SELECT row_number() OVER (ORDER BY division <> 'Men', division, name) AS list_order, name, url, division
  FROM firsts
)"""

ACTIVE_ROSTER_SQL = f"""WITH {ROSTER_CTES.strip()}
SELECT list_order, name, url, division FROM roster"""

VALIDATE_CTES = f"""{ROSTER_CTES.strip()},
req AS (
  SELECT request_id, {_trim('fighter1')} AS fighter1, {_trim('fighter2')} AS fighter2,
    coalesce({_trim('weight_class')}, 'Middleweight') AS weight_class,
    CAST(coalesce(number_of_rounds, 3) AS INTEGER) AS number_of_rounds
  FROM matchup_requests
),
validated AS (
  SELECT request_id, fighter1, fighter2, weight_class, number_of_rounds,
    CASE WHEN fighter1 IS NULL OR fighter2 IS NULL THEN 'blank_name'
         WHEN fighter1 = fighter2 THEN 'same_fighter'
         WHEN fighter1 NOT IN (SELECT name FROM roster) OR fighter2 NOT IN (SELECT name FROM roster)
           THEN 'unknown_fighter' END AS reject_reason
  FROM req
)"""

VALIDATE_MATCHUP_REQUESTS_SQL = f"""WITH {VALIDATE_CTES.strip()}
SELECT * FROM validated"""

LOOKUP_CTES = f"""{VALIDATE_CTES.strip()},
latest AS (
  SELECT {_trim('fighter_1')} AS a, {_trim('fighter_2')} AS b, predicted_winner, confidence
  FROM prediction_log WHERE run_date = (SELECT max(run_date) FROM prediction_log)
),
pairs AS (
  SELECT least(a, b) AS k1, greatest(a, b) AS k2,
    max({{'predicted_winner': predicted_winner, 'confidence': confidence}}) AS p
  FROM latest WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY 1, 2
),
looked AS (
  SELECT request_id, p.predicted_winner AS predicted_winner, p.confidence AS confidence
  FROM validated v JOIN pairs ON pairs.k1 = least(v.fighter1, v.fighter2) AND pairs.k2 = greatest(v.fighter1, v.fighter2)
  WHERE v.reject_reason IS NULL
)"""

LOOKUP_PAIR_PREDICTIONS_SQL = f"""WITH {LOOKUP_CTES.strip()}
SELECT * FROM looked"""

PREDICTION_BOARD_SQL = f"""SELECT event_name, event_date, location, fighter_1, fighter_2, weight_class, predicted_winner,
  printf('%.1f%%', {_rnd('confidence * 100.0', 1)}) AS confidence_pct
FROM prediction_log WHERE run_date = (SELECT max(run_date) FROM prediction_log)"""


_SNAP = _snapshot_sql(None)
_SNAP_HEAD, _SNAP_TAIL = _SNAP.split("\nSELECT l.entity_id", 1)

PROFILE_CARDS_SQL = f"""{_SNAP_HEAD},
snap AS (SELECT l.entity_id{_SNAP_TAIL}),
{ROSTER_CTES.strip().split(CLEAN_CTES.strip(), 1)[1].lstrip(',').strip()},
pr AS (
  SELECT regexp_replace(fighter_url, '/+$', '') AS url, arg_max({{'height': height, 'reach': reach, 'stance': stance}}, seq) AS p
  FROM prof GROUP BY 1
),
st AS (
  SELECT r.name, r.url,
    coalesce(CASE WHEN s0.entity_id IS NOT NULL THEN {{'w': s0.wins, 'l': s0.losses, 'o': s0.others}} END,
             CASE WHEN s1.entity_id IS NOT NULL THEN {{'w': s1.wins, 'l': s1.losses, 'o': s1.others}} END,
             CASE WHEN s2.entity_id IS NOT NULL THEN {{'w': s2.wins, 'l': s2.losses, 'o': s2.others}} END) AS s
  FROM roster r LEFT JOIN snap s0 ON s0.entity_id = r.url LEFT JOIN snap s1 ON s1.entity_id = r.url || '/'
  LEFT JOIN snap s2 ON s2.entity_id = r.name
)
SELECT st.name,
  CASE WHEN s IS NULL THEN '0-0-0' ELSE printf('%d-%d-0', s.w, s.l) || CASE WHEN s.o > 0 THEN printf(', %dNC', s.o) ELSE '' END END AS record,
  CASE WHEN pr.p.height IS NULL THEN '' ELSE printf('%d''%d"', pr.p.height // 12, pr.p.height % 12) END AS height,
  CASE WHEN pr.p.reach IS NULL THEN '' ELSE printf('%d in', pr.p.reach) END AS reach,
  coalesce({_trim('pr.p.stance')}, 'Unknown') AS stance
FROM st LEFT JOIN pr ON pr.url = st.url"""
