"""Reference SQL (DuckDB dialect) for the training preparation jobs, built
on the feature-table CTEs of :mod:`ringledger.plans.history_sql`."""

from __future__ import annotations

from ringledger.plans.history_sql import FEATURE_CTES, _trim

_SWAP = "substr(md5(concat_ws('|', bout_url, CAST(seq AS VARCHAR))), 32, 1) IN ('1','3','5','7','9','b','d','f')"

BALANCE_CTES = f"""{FEATURE_CTES.strip()},
flagged AS (SELECT *, {_SWAP} AS sw FROM feat WHERE event_date >= DATE '2000-01-01'),
swapped AS (
  SELECT bout_url, seq, event_date, division, weight_class, number_of_rounds,
    CASE WHEN sw THEN fighter_2 ELSE fighter_1 END AS fighter_1,
    CASE WHEN sw THEN fighter_1 ELSE fighter_2 END AS fighter_2,
    CASE WHEN sw THEN fighter2_stance ELSE fighter1_stance END AS fighter1_stance,
    CASE WHEN sw THEN fighter1_stance ELSE fighter2_stance END AS fighter2_stance,
    CASE WHEN sw THEN fighter2_is_debut ELSE fighter1_is_debut END AS fighter1_is_debut,
    CASE WHEN sw THEN fighter1_is_debut ELSE fighter2_is_debut END AS fighter2_is_debut,
    CASE WHEN sw THEN fighter2_features ELSE fighter1_features END AS fighter1_features,
    CASE WHEN sw THEN fighter1_features ELSE fighter2_features END AS fighter2_features,
    CASE WHEN sw THEN list_transform(differentials, lambda x: 0.0 - x) ELSE differentials END AS differentials,
    winner, finish_type, finish_technique, sw AS swapped
  FROM flagged
),
labelled AS (
  SELECT * FROM (
    SELECT *, CASE WHEN {_trim('winner')} = {_trim('fighter_1')} THEN CAST(1.0 AS DOUBLE)
                   WHEN {_trim('winner')} = {_trim('fighter_2')} THEN CAST(0.0 AS DOUBLE) END AS label
    FROM swapped) WHERE label IS NOT NULL
)"""

BALANCE_SIDES_SQL = f"""WITH {BALANCE_CTES.strip()}
SELECT * FROM labelled"""

SPLIT_CTES = f"""{BALANCE_CTES.strip()},
ordered AS (
  SELECT seq, bout_url, event_date, row_number() OVER (ORDER BY event_date, seq) - 1 AS row_index,
    CAST(count(*) OVER () AS DOUBLE) AS n
  FROM labelled
),
split AS (
  SELECT seq, bout_url, event_date, row_index,
    CASE WHEN row_index < floor(n * 0.7) THEN 'train'
         WHEN row_index < floor(n * (0.7 + 0.15)) THEN 'val' ELSE 'test' END AS split
  FROM ordered
)"""

TEMPORAL_SPLIT_SQL = f"""WITH {SPLIT_CTES.strip()}
SELECT * FROM split"""

TIME_SERIES_FOLDS_SQL = f"""WITH {SPLIT_CTES.strip()},
tr AS (SELECT *, count(*) OVER () AS n FROM split WHERE split = 'train'),
folds AS (SELECT CAST(range AS INTEGER) AS fold FROM range(3)),
spans AS (SELECT DISTINCT n, CAST(floor(n * 0.15) AS BIGINT) AS t FROM tr)
SELECT f.fold, tr.row_index, tr.seq, tr.bout_url,
  CASE WHEN tr.row_index < s.n - (3 - f.fold) * s.t THEN 'train' ELSE 'test' END AS role
FROM tr CROSS JOIN folds f CROSS JOIN spans s
WHERE tr.row_index < s.n - (3 - f.fold) * s.t + s.t"""


def _width_sql() -> str:
    """Number of model inputs: numerics with a training value, plus one
    indicator per training category beyond the first of each categorical."""
    from ringledger import spec

    nums = [f"differentials[{i + 1}]" for i in range(len(spec.DIFFERENTIAL_NAMES))] + [
        "weight_class", "number_of_rounds"]
    has = " + ".join(f"CASE WHEN count({c}) > 0 THEN 1 ELSE 0 END" for c in nums)
    cats = " + ".join(f"count(DISTINCT coalesce({_trim(c)}, 'Unknown')) - 1" for c in spec.CATEGORICALS)
    return f"""SELECT CAST({has} + {cats} AS INTEGER) AS w
  FROM labelled l JOIN split s USING (seq, bout_url, event_date) WHERE s.split = 'train'"""


SPLIT_SUMMARY_SQL = f"""WITH {SPLIT_CTES.strip()},
width AS ({_width_sql()}),
names AS (SELECT * FROM (VALUES ('train'), ('val'), ('test'), ('all')) t(split)),
stats AS (
  SELECT split, count(*) AS n_rows, min(event_date) AS first_date, max(event_date) AS last_date FROM split GROUP BY split
  UNION ALL
  SELECT 'all', count(*), min(event_date), max(event_date) FROM split
)
SELECT names.split, CAST(coalesce(stats.n_rows, 0) AS BIGINT) AS n_rows, stats.first_date, stats.last_date,
  (SELECT w FROM width) AS n_features
FROM names LEFT JOIN stats USING (split)"""
