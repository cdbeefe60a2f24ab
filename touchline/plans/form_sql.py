"""DuckDB SQL equivalents of the plans in ``form``."""

LABEL_EXPR = """CASE WHEN home_team_goal > away_team_goal THEN 2
                WHEN home_team_goal = away_team_goal THEN 1 ELSE 0 END"""

MATCH_OUTCOME_LABELS = f"""
SELECT match_api_id, year(match_date)::INT AS match_year, month(match_date)::INT AS match_month,
       ['Loss', 'Draw', 'Win'][code + 1] AS outcome, code::TINYINT AS label,
       (code = 0)::INT AS is_loss, (code = 1)::INT AS is_draw, (code = 2)::INT AS is_win
FROM (SELECT match_api_id, match_date, {LABEL_EXPR} AS code FROM league_matches)
"""


def build_appearances_sql(matches_table: str) -> str:
    """Build a query that unpivots each match into one row per team."""
    return " UNION ALL ".join(
        f"""SELECT match_api_id, '{side}' AS side, match_date, {side}_team_api_id AS team_id,
                   {side}_team_goal AS goals_for, {opponent}_team_goal AS goals_against,
                   coalesce({side}_team_goal > {opponent}_team_goal, false)::INT AS is_win
            FROM {matches_table}"""
        for side, opponent in (("home", "away"), ("away", "home"))
    )


def _weighted_lag_sql(column: str) -> str:
    terms = (
        f"{weight} * lag({column}::DOUBLE, {6 - weight}) OVER w"
        for weight in range(1, 6)
    )
    return f"({' + '.join(terms)}) / 15"


def build_form_sql(matches_table: str) -> str:
    """Build a query that computes both teams' form for each match."""
    return f"""
    SELECT match_api_id, side, team_id, match_date, {_weighted_lag_sql("is_win")} AS wins_last5,
           {_weighted_lag_sql("goals_for")} AS avg_gs_last5,
           {_weighted_lag_sql("goals_against")} AS avg_gc_last5
    FROM ({build_appearances_sql(matches_table)})
    WINDOW w AS (PARTITION BY team_id ORDER BY match_date, match_api_id, side DESC)
    """


def build_head_to_head_sql(matches_table: str) -> str:
    """Build a query that computes the head-to-head metrics for each match."""
    return f"""
    SELECT *, (h2h_wins_last3 + 1)::DOUBLE / (h2h_nobs + 2) AS h2h_win_rate_last3
    FROM (
        SELECT match_api_id, team_low, team_high,
               coalesce(sum((home_team_goal > away_team_goal)::INT) OVER w, 0)::INT
                   AS h2h_wins_last3,
               (count(*) OVER w)::INT AS h2h_nobs
        FROM (SELECT *, least(home_team_api_id, away_team_api_id) AS team_low,
                     greatest(home_team_api_id, away_team_api_id) AS team_high FROM {matches_table})
        WINDOW w AS (PARTITION BY team_low, team_high ORDER BY match_date, match_api_id
                     ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
    )
    """


TEAM_MATCH_ROWS = build_appearances_sql("league_matches")
TEAM_FORM_LAST5 = build_form_sql("league_matches")
HEAD_TO_HEAD_LAST3 = build_head_to_head_sql("league_matches")

MATCHES_WITH_FORM = f"""
WITH known AS (
    SELECT * FROM ({TEAM_FORM_LAST5}) WHERE avg_gs_last5 IS NOT NULL AND avg_gc_last5 IS NOT NULL
)
SELECT h.match_api_id, h.match_date, h.team_id AS home_team_api_id, a.team_id AS away_team_api_id,
       h.wins_last5 AS home_wins_last5, h.avg_gs_last5 AS home_avg_gs_last5,
       h.avg_gc_last5 AS home_avg_gc_last5, a.wins_last5 AS away_wins_last5,
       a.avg_gs_last5 AS away_avg_gs_last5, a.avg_gc_last5 AS away_avg_gc_last5
FROM known h JOIN known a ON h.match_api_id = a.match_api_id
WHERE h.side = 'home' AND a.side = 'away'
"""

EVENTS_WEIGHTED_LAG = f"""
SELECT *, {_weighted_lag_sql("value")} AS weighted_mean
FROM (SELECT event_id, user_id, ts, CASE WHEN isfinite(value) THEN value END AS value
      FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL)
WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id, value NULLS FIRST)
"""
