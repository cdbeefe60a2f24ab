"""DuckDB SQL equivalents of the ``tactics`` plans."""

from touchline.columns import SIDES, TACTIC_COLUMNS

_SIDE_TACTICS = ", ".join(
    f"{side}.{name} AS {side}_{name}" for side in SIDES for name in TACTIC_COLUMNS
)

LAST_TACTICS_PER_SEASON = f"""
SELECT team_api_id, first_year || '/' || (first_year + 1) AS season, id, attr_date,
       {", ".join(TACTIC_COLUMNS)}
FROM (SELECT *, year(attr_date - INTERVAL 6 MONTH) AS first_year FROM team_attributes)
QUALIFY row_number() OVER (PARTITION BY team_api_id, first_year
                           ORDER BY attr_date DESC, id DESC) = 1
"""

PREVIOUS_SEASON_TACTICS = f"""
WITH closing AS ({LAST_TACTICS_PER_SEASON})
SELECT match_api_id, prev_season, {_SIDE_TACTICS},
       home.buildupplayspeed - away.buildupplayspeed AS diff_speed,
       home.chancecreationshooting - away.chancecreationshooting AS diff_shooting,
       home.defencepressure - away.defencepressure AS diff_pressure
FROM (
    SELECT match_api_id, home_team_api_id, away_team_api_id,
           CASE WHEN regexp_full_match(season, '[0-9]{{4}}/[0-9]{{4}}')
                THEN (left(season, 4)::INT - 1) || '/' || (right(season, 4)::INT - 1)
           END AS prev_season
    FROM league_matches
)
LEFT JOIN closing home ON home.team_api_id = home_team_api_id AND home.season = prev_season
LEFT JOIN closing away ON away.team_api_id = away_team_api_id AND away.season = prev_season
"""
