"""DuckDB SQL equivalents of the ``quality`` plans."""

from touchline.columns import BOOKMAKERS
from touchline.plans.features_sql import unpivot_sql
from touchline.plans.lineups_sql import LINEUP_SLOTS
from touchline.sources.schemas import SCHEMAS, SOURCE_TABLES


def _null_counts_sql(table: str) -> str:
    null_counts = unpivot_sql(
        SCHEMAS[table].names, value="null_count", of="count(*) - count({})"
    )
    return f"SELECT '{table}' AS table_name, count(*) AS row_count, {null_counts} FROM {table}"


RAW_NULL_PROFILE = f"""
SELECT table_name, column_name, row_count, null_count,
       null_count::DOUBLE / nullif(row_count, 0) AS null_share,
       (row_number() OVER (PARTITION BY table_name ORDER BY null_count DESC, column_name))::INT
           AS null_rank
FROM ({" UNION ALL ".join(map(_null_counts_sql, SOURCE_TABLES))})
"""

_BOOKMAKER_ODDS_COUNTS = unpivot_sql(
    BOOKMAKERS, "bookmaker", "priced", of="list_count([{0}h, {0}d, {0}a])"
)

ODDS_COVERAGE = f"""
SELECT season, bookmaker, count(*) AS match_count, count(*) FILTER (priced = 3) AS fully_priced,
       count(*) FILTER (priced IN (1, 2)) AS partly_priced, avg((priced = 3)::INT) AS coverage
FROM (SELECT season, {_BOOKMAKER_ODDS_COUNTS} FROM league_matches)
GROUP BY season, bookmaker
"""


def _build_check_sql(name: str, table: str, failure_condition: str) -> str:
    return f"""SELECT '{name}' AS check_name, count(*) AS checked_rows,
                      count(*) FILTER (failed) AS failed_rows
               FROM (SELECT {failure_condition} AS failed FROM {table})"""


def _repeats(keys: str) -> str:
    return f"id > min(id) OVER (PARTITION BY {keys})"


def _has_slots_sql(clause: str) -> str:
    return f"match_api_id IN (SELECT match_api_id FROM ({LINEUP_SLOTS}) {clause})"


_IS_UNKNOWN_TEAM = "team_api_id NOT IN (SELECT team_api_id FROM teams)"
_IS_UNKNOWN_PLAYER = "player_api_id NOT IN (SELECT player_api_id FROM players)"
_CHECKS = {
    "league_matches": {
        "match_unknown_country": "country_id NOT IN (SELECT id FROM countries)",
        "match_unknown_league": "league_id NOT IN (SELECT id FROM leagues)",
        "match_unknown_team": f"home_{_IS_UNKNOWN_TEAM} OR away_{_IS_UNKNOWN_TEAM}",
        "match_unknown_player": _has_slots_sql(f"WHERE {_IS_UNKNOWN_PLAYER}"),
        "match_missing_goals": "home_team_goal IS NULL OR away_team_goal IS NULL",
        "match_repeated_player": _has_slots_sql(
            "GROUP BY 1, player_api_id HAVING count(*) > 1"
        ),
        "match_repeated_fixture": _repeats(
            "match_date, home_team_api_id, away_team_api_id"
        ),
    },
    "player_attributes": {
        "rating_unknown_player": _IS_UNKNOWN_PLAYER,
        "rating_repeated_date": _repeats("player_api_id, attr_date"),
    },
    "team_attributes": {
        "tactics_unknown_team": _IS_UNKNOWN_TEAM,
        "tactics_repeated_date": _repeats("team_api_id, attr_date"),
    },
}

RAW_INTEGRITY = " UNION ALL ".join(
    _build_check_sql(name, table, failure_condition)
    for table, checks in _CHECKS.items()
    for name, failure_condition in checks.items()
)
