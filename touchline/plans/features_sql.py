"""DuckDB reference SQL for ``features``."""

from collections.abc import Sequence

from touchline.plans.features import (
    FEATURE_TABLE_COLUMNS,
    FEATURES,
    MATCH_FEATURE_COLUMNS,
)
from touchline.plans.form_sql import (
    MATCH_OUTCOME_LABELS,
    MATCHES_WITH_FORM,
    build_head_to_head_sql,
)
from touchline.plans.lineups_sql import LINEUP_DEMOGRAPHICS, PLAYER_FEATURES
from touchline.plans.season_progress_sql import build_importance_sql, build_phase_sql
from touchline.plans.tactics_sql import PREVIOUS_SEASON_TACTICS

SPLIT = """CASE
    WHEN season IN ('2008/2009', '2009/2010', '2010/2011', '2011/2012', '2012/2013', '2013/2014')
        THEN 'train'
    WHEN season = '2014/2015' THEN 'val'
    WHEN season = '2015/2016' THEN 'test' END"""


def unpivot_sql(
    columns: Sequence[str],
    name: str = "column_name",
    value: str = "value",
    of: str = "{}::DOUBLE",
) -> str:
    """Build SELECT expressions that unpivot ``columns`` into name/value rows.

    ``of`` is the SQL template applied to each column to produce its value.
    """
    name_literals = ", ".join(f"'{column}'" for column in columns)
    return f"unnest([{name_literals}]) AS {name}, unnest([{', '.join(map(of.format, columns))}]) AS {value}"


MATCH_FEATURES = f"""
WITH kept AS (
    SELECT f.*, id, league_id, season, stage, home_team_goal, away_team_goal
    FROM ({MATCHES_WITH_FORM}) f JOIN league_matches USING (match_api_id)
)
SELECT {", ".join(MATCH_FEATURE_COLUMNS)}
FROM kept
JOIN ({MATCH_OUTCOME_LABELS}) USING (match_api_id)
JOIN ({build_head_to_head_sql("kept")}) USING (match_api_id)
JOIN ({PREVIOUS_SEASON_TACTICS}) USING (match_api_id)
JOIN ({LINEUP_DEMOGRAPHICS}) USING (match_api_id)
JOIN (SELECT match_api_id, match_importance FROM ({build_importance_sql("kept")})) USING (match_api_id)
JOIN (SELECT match_api_id, match_phase FROM ({build_phase_sql("kept")})) USING (match_api_id)
"""

KEYED_FEATURE_ROWS = f"""
SELECT match_api_id,
       {", ".join(f"f.{c}" if c in MATCH_FEATURE_COLUMNS else c for c in FEATURE_TABLE_COLUMNS)}
FROM ({MATCH_FEATURES}) f
JOIN league_matches USING (match_api_id)
JOIN ({PLAYER_FEATURES}) USING (match_api_id)
"""

FEATURE_ROWS = f"SELECT * EXCLUDE (match_api_id) FROM ({KEYED_FEATURE_ROWS})"

FEATURE_VALUES = f"""
SELECT id, feature_name, league_id, season, prev_season, home_team_api_id, away_team_api_id,
       outcome, feature_value
FROM (SELECT *, {unpivot_sql(FEATURES, "feature_name", "feature_value")} FROM ({FEATURE_ROWS}))
"""

FEATURE_NULL_PROFILE = f"""
SELECT column_name, count(*) AS row_count, count(*) FILTER (is_null) AS null_count,
       count(*) FILTER (split = 'train') AS train_rows,
       count(*) FILTER (split = 'train' AND is_null) AS train_null_count,
       (row_number() OVER (ORDER BY count(*) FILTER (is_null) DESC, column_name))::INT AS null_rank
FROM (SELECT {SPLIT} AS split,
             {unpivot_sql(FEATURE_TABLE_COLUMNS, value="is_null", of="{} IS NULL")}
      FROM ({FEATURE_ROWS}))
GROUP BY column_name
"""

_AS_TEXT = unpivot_sql(
    [c for c in FEATURE_TABLE_COLUMNS if c != "id"], of="{}::VARCHAR"
)
_EARLY_FEATURE_ROWS = (
    FEATURE_ROWS.replace("league_matches", "early_matches")
    .replace("team_attributes", "early_tactics")
    .replace("player_attributes", "early_ratings")
)

FEATURE_LEAK_AUDIT = f"""
WITH early_matches AS (SELECT * FROM league_matches WHERE match_date < '2015-01-01'),
     early_tactics AS (SELECT * FROM team_attributes WHERE attr_date < '2015-01-01'),
     early_ratings AS (SELECT * FROM player_attributes WHERE attr_date < '2015-01-01')
SELECT column_name, count(*) AS compared_rows,
       count(*) FILTER (coalesce(
           abs(try_cast(a.value AS DOUBLE) - try_cast(b.value AS DOUBLE)) > 1e-9,
           a.value IS DISTINCT FROM b.value
       )) AS changed_rows
FROM (SELECT id, {_AS_TEXT} FROM ({FEATURE_ROWS})) a
JOIN (SELECT id, {_AS_TEXT} FROM ({_EARLY_FEATURE_ROWS})) b USING (id, column_name)
GROUP BY column_name
"""
