"""DuckDB batch queries that compute the streaming jobs' final tables from the full input."""

from touchline.columns import RATING_COLUMNS
from touchline.plans.forecasts_sql import SETTLED_PICKS
from touchline.plans.form_sql import build_appearances_sql
from touchline.plans.lineups_sql import (
    LINEUP_DEMOGRAPHICS,
    PLAYER_FEATURES,
    RATINGS_FORWARD_FILL,
)
from touchline.plans.maintenance_sql import LATEST_VERSIONS
from touchline.plans.player_files_sql import PARSED_PLAYER_LINES
from touchline.plans.tactics_sql import LAST_TACTICS_PER_SEASON

_COMPLETED_MATCHES = """(SELECT * FROM league_matches
               WHERE home_team_goal IS NOT NULL AND away_team_goal IS NOT NULL)"""


def _weighted_last_five_sql(column: str) -> str:
    return f"CASE WHEN count(*) >= 5 THEN sum((6 - age) * {column}) FILTER (age <= 5) / 15 END"


MATCH_VERSIONS = LATEST_VERSIONS
SEASON_TACTICS = LAST_TACTICS_PER_SEASON

LINES_PER_FILE = f"""
SELECT file_name, count(*) AS line_count, count(*) FILTER (status = 'ok') AS ok_lines,
       count(*) FILTER (status = 'bad') AS bad_lines,
       count(*) FILTER (status = 'header') AS header_lines,
       count(*) FILTER (status = 'blank') AS blank_lines
FROM player_lines JOIN ({PARSED_PLAYER_LINES}) USING (line_id)
GROUP BY file_name
"""

CURRENT_FORM = f"""
SELECT team_id, count(*) AS appearances, max(match_date) AS last_match_date,
       {_weighted_last_five_sql("is_win")} AS wins_last5, {_weighted_last_five_sql("goals_for")} AS avg_gs_last5,
       {_weighted_last_five_sql("goals_against")} AS avg_gc_last5
FROM (SELECT *, row_number() OVER (PARTITION BY team_id
                                   ORDER BY match_date DESC, match_api_id DESC, side) AS age
      FROM ({build_appearances_sql(_COMPLETED_MATCHES)}))
GROUP BY team_id
"""

CURRENT_HEAD_TO_HEAD = f"""
SELECT team_low, team_high, count(*) AS meetings,
       (count(*) FILTER (age <= 3 AND home_team_goal > away_team_goal))::INT AS h2h_wins_last3,
       least(count(*), 3)::INT AS h2h_nobs,
       (h2h_wins_last3 + 1)::DOUBLE / (h2h_nobs + 2) AS h2h_win_rate_last3
FROM (
    SELECT *, row_number() OVER (PARTITION BY team_low, team_high
                                 ORDER BY match_date DESC, match_api_id DESC) AS age
    FROM (SELECT *, least(home_team_api_id, away_team_api_id) AS team_low,
                 greatest(home_team_api_id, away_team_api_id) AS team_high FROM {_COMPLETED_MATCHES})
)
GROUP BY team_low, team_high
"""

LATEST_RATINGS = f"""
SELECT player_api_id, count(*) OVER (PARTITION BY player_api_id) AS snapshots,
       attr_date AS last_attr_date, {", ".join(RATING_COLUMNS)}
FROM ({RATINGS_FORWARD_FILL})
QUALIFY row_number() OVER (PARTITION BY player_api_id ORDER BY attr_date DESC, id DESC) = 1
"""

LINEUP_FEATURES = f"""
SELECT * EXCLUDE (id, season)
FROM ({LINEUP_DEMOGRAPHICS}) JOIN ({PLAYER_FEATURES}) USING (match_api_id)
"""

WEEKLY_ACCURACY = f"""
SELECT model_name, date_trunc('week', scored_at)::DATE AS week_start, count(*) AS forecast_count,
       count(*) FILTER (pick = truth) AS correct_count, avg((pick = truth)::INT) AS accuracy
FROM {SETTLED_PICKS}
GROUP BY ALL
"""
