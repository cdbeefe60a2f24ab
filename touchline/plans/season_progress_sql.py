"""DuckDB SQL equivalents of the exact ``season_progress`` plans."""


def build_importance_sql(matches_table: str) -> str:
    """Build a query for the importance of each match in ``matches_table``."""
    return f"""
    SELECT *, stage::DOUBLE / nullif(max_stage, 0) AS match_importance
    FROM (SELECT match_api_id, league_id, season, stage,
                 max(stage) OVER (PARTITION BY league_id, season) AS max_stage FROM {matches_table})
    """


def build_phase_sql(matches_table: str) -> str:
    """Build a query for the stage rank and phase of each match in ``matches_table``."""
    return f"""
    WITH ranked AS (
        SELECT match_api_id, league_id, season, stage,
               (rank() OVER by_stage + count(*) OVER by_stage)::DOUBLE / 2
                   / count(*) OVER (PARTITION BY league_id, season) AS pct_stage
        FROM {matches_table}
        WINDOW by_stage AS (PARTITION BY league_id, season ORDER BY stage)
    ),
    placed AS (
        SELECT *, rank() OVER (ORDER BY pct_stage) - 1 AS place, count(*) OVER () - 1 AS last_place
        FROM ranked
    )
    SELECT * EXCLUDE (place, last_place),
           CASE WHEN 100 * place <= 33 * last_place THEN 1
                WHEN 100 * place <= 66 * last_place THEN 2 ELSE 3 END AS match_phase
    FROM placed
    """


MATCH_IMPORTANCE = build_importance_sql("league_matches")
MATCH_PHASE = build_phase_sql("league_matches")
