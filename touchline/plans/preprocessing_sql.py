"""DuckDB reference queries for the exact (non-approximate) results of ``preprocessing``."""

from collections.abc import Sequence

from touchline.columns import SELECTED_ODDS_COLUMNS
from touchline.plans.features import FEATURES
from touchline.plans.features_sql import FEATURE_ROWS, SPLIT, unpivot_sql
from touchline.plans.form_sql import LABEL_EXPR
from touchline.plans.lineups import LINEUP_FEATURES
from touchline.plans.lineups_sql import LINEUP_DEMOGRAPHICS, PLAYER_FEATURES
from touchline.plans.preprocessing import MODEL_FEATURES
from touchline.plans.tactics import SIDE_TACTICS
from touchline.plans.tactics_sql import PREVIOUS_SEASON_TACTICS

_AVERAGE_FEATURES = [name for name in FEATURES if name[4:9] == "_avg_"]
_UNPREFIXED_LINEUP_FEATURES = [
    name.removeprefix("home_") for name in LINEUP_FEATURES if name.startswith("home_")
]
_DIFFERENCES = """
    coalesce(home_buildupplayspeed - away_buildupplayspeed, 0) AS diff_speed,
    coalesce(home_chancecreationshooting - away_chancecreationshooting, 0) AS diff_shooting,
    coalesce(home_defencepressure - away_defencepressure, 0) AS diff_pressure"""


def _with_split_sql(relation: str) -> str:
    return f"(SELECT * FROM (SELECT *, {SPLIT} AS split FROM {relation}) WHERE split IS NOT NULL)"


def _train_median_sql(column: str, partition_by: str) -> str:
    partition_clause = f"PARTITION BY {partition_by}" if partition_by else ""
    return (
        f"median(CASE WHEN split = 'train' THEN {column} END) OVER ({partition_clause})"
    )


def _impute_sql(columns: Sequence[str], *groups: str) -> str:
    return ", ".join(
        f"coalesce({column}, {', '.join(_train_median_sql(column, g) for g in groups)}) AS {column}"
        for column in columns
    )


def _missing_flags_sql(columns: Sequence[str], suffix: str) -> str:
    return ", ".join(
        f"({column} IS NULL)::INT AS {column}{suffix}" for column in columns
    )


_SPLIT_MATCHES = _with_split_sql("league_matches")
_TRAIN_MATCHES = f"(SELECT * FROM {_SPLIT_MATCHES} WHERE split = 'train')"
_SPLIT_FEATURES = _with_split_sql(f"({FEATURE_ROWS})")

SEASON_SPLIT = f"""
SELECT id, match_api_id, season, split, ({LABEL_EXPR})::TINYINT AS label FROM {_SPLIT_MATCHES}
"""

CLASS_WEIGHTS = f"""
WITH labelled AS (SELECT match_api_id, ({LABEL_EXPR})::TINYINT AS label FROM {_TRAIN_MATCHES}),
shares AS (
    SELECT label, count(*)::DOUBLE / sum(count(*)) OVER () AS label_share
    FROM labelled GROUP BY label
)
SELECT * FROM labelled
JOIN (SELECT *, 1 / label_share / avg(1 / label_share) OVER () AS class_weight FROM shares)
USING (label)
"""

EXPANDING_FOLDS = f"""
SELECT fold, id, row_no,
       CASE WHEN row_no <= n - (4 - fold) * (n // 4) THEN 'fit' ELSE 'holdout' END AS fold_role
FROM (
    SELECT *, unnest([1, 2, 3]) AS fold
    FROM (SELECT id, row_number() OVER (ORDER BY id) AS row_no, count(*) OVER () AS n
          FROM {_TRAIN_MATCHES})
)
WHERE row_no <= n - (3 - fold) * (n // 4)
"""

ODDS_MEDIANS = f"""
WITH odds AS (SELECT league_id, season, {unpivot_sql(SELECTED_ODDS_COLUMNS)} FROM {_TRAIN_MATCHES})
SELECT *
FROM (SELECT league_id, season, column_name, count(value) AS group_count,
             median(value) AS group_median FROM odds GROUP BY ALL)
JOIN (SELECT column_name, count(value) AS overall_count, median(value) AS overall_median
      FROM odds GROUP BY ALL) USING (column_name)
"""

IMPUTED_ODDS = f"""
SELECT match_api_id, split, {_impute_sql(SELECTED_ODDS_COLUMNS, "league_id, season", "")},
       {_missing_flags_sql(SELECTED_ODDS_COLUMNS, "_odds_missing")}
FROM {_SPLIT_MATCHES}
"""

IMPUTED_TACTICS = f"""
SELECT *, {_DIFFERENCES}
FROM (
    SELECT match_api_id, split, {_impute_sql(SIDE_TACTICS, "league_id, prev_season", "")},
           {_missing_flags_sql(SIDE_TACTICS, "_tactics_missing")}
    FROM {_SPLIT_MATCHES} JOIN ({PREVIOUS_SEASON_TACTICS}) USING (match_api_id)
)
"""

IMPUTED_LINEUP_FEATURES = f"""
SELECT match_api_id, side, split, {_impute_sql(_UNPREFIXED_LINEUP_FEATURES, "side")},
       {_missing_flags_sql(_UNPREFIXED_LINEUP_FEATURES, "_player_attr_missing")}
FROM (
    SELECT match_api_id, split, unnest(['home', 'away']) AS side,
           {", ".join(f"unnest([home_{name}, away_{name}]) AS {name}" for name in _UNPREFIXED_LINEUP_FEATURES)}
    FROM {_with_split_sql(f"({PLAYER_FEATURES})")} JOIN ({LINEUP_DEMOGRAPHICS}) USING (match_api_id)
)
"""

IMPUTATION_TIERS = f"""
SELECT split, column_name, count(*) AS row_count, count(value) AS present,
       count(in_group) FILTER (value IS NULL) AS from_group,
       count(overall) FILTER (coalesce(value, in_group) IS NULL) AS from_overall,
       count(*) FILTER (coalesce(value, in_group, overall) IS NULL) AS still_null
FROM (
    SELECT *, {_train_median_sql("value", "column_name")} AS overall,
           CASE WHEN NOT contains(column_name, '_avg_')
                THEN {_train_median_sql("value", "column_name, league_id, season")} END AS in_group
    FROM (SELECT split, league_id, season, {unpivot_sql([*SELECTED_ODDS_COLUMNS, *SIDE_TACTICS, *_AVERAGE_FEATURES])}
          FROM {_SPLIT_FEATURES})
)
GROUP BY split, column_name
"""

MATRIX_ROWS = f"""
SELECT * REPLACE ({_DIFFERENCES}),
       (list_position(['Loss', 'Draw', 'Win'], outcome) - 1)::TINYINT AS label
FROM (
    SELECT * REPLACE ({_impute_sql(SELECTED_ODDS_COLUMNS, "league_id, season", "")},
                      {_impute_sql(SIDE_TACTICS, "league_id, prev_season", "")},
                      {_impute_sql(_AVERAGE_FEATURES, "")}),
           {_missing_flags_sql(SELECTED_ODDS_COLUMNS, "_odds_missing")}, {_missing_flags_sql(SIDE_TACTICS, "_tactics_missing")},
           {_missing_flags_sql(_AVERAGE_FEATURES, "_player_attr_missing")}
    FROM {_SPLIT_FEATURES}
)
"""

MATRIX_VALUES = f"""
SELECT id, feature_name, split, label, feature_value
FROM (SELECT id, split, label, {unpivot_sql(MODEL_FEATURES, "feature_name", "feature_value")}
      FROM ({MATRIX_ROWS}))
"""

_SCALING_STATS_SELECT = """
SELECT feature_name, feature_role,
       CASE WHEN feature_role = 'numeric' THEN avg(feature_value) ELSE 0 END AS centre,
       CASE WHEN feature_role <> 'numeric' OR count(DISTINCT feature_value) = 1 THEN 1
            ELSE stddev_pop(feature_value) END AS spread
FROM (
    SELECT *, CASE WHEN suffix(feature_name, '_missing') THEN 'flag'
                   WHEN feature_name IN ('stage', 'match_phase') THEN 'ordinal'
                   ELSE 'numeric' END AS feature_role
    FROM cells WHERE split = 'train'
)
GROUP BY feature_name, feature_role
"""

FEATURE_SCALES = f"WITH cells AS ({MATRIX_VALUES}) {_SCALING_STATS_SELECT}"

STANDARDIZED_VALUES = f"""
WITH cells AS ({MATRIX_VALUES})
SELECT id, feature_name, split, label, (feature_value - centre) / spread AS feature_value
FROM cells JOIN ({_SCALING_STATS_SELECT}) USING (feature_name)
"""
