"""DuckDB SQL equivalents of the plans in ``lineups``."""

from collections.abc import Sequence

from touchline.columns import RATING_COLUMNS, SIDES, SLOTS
from touchline.plans.lineups import SKILL_FEATURES

_RATING_COLUMNS = ", ".join(RATING_COLUMNS)
_FORWARD_FILLED_RATINGS = ", ".join(
    f"last_value({name} IGNORE NULLS) OVER w AS {name}" for name in RATING_COLUMNS
)


def _side_averages_sql(metrics: Sequence[str]) -> str:
    return ", ".join(
        f"avg({metric}) FILTER (side = '{side}') AS {side}_avg_{metric}"
        for side in SIDES
        for metric in metrics
    )


def _composite_skills_sql(prefix: str) -> str:
    tackle_expr = f"list_avg([{prefix}standing_tackle, {prefix}sliding_tackle])"
    return f"""
        list_avg([{prefix}acceleration, {prefix}sprint_speed]) AS {prefix}pace,
        {tackle_expr} AS {prefix}tackle,
        list_avg([{prefix}short_passing, {prefix}long_passing, {prefix}ball_control]) AS {prefix}passing_skill,
        list_avg([{prefix}dribbling, {prefix}ball_control]) AS {prefix}dribbling_skill,
        list_avg([{prefix}long_shots, {prefix}shot_power, {prefix}curve, {prefix}free_kick_accuracy, {prefix}volleys])
            AS {prefix}shooting_skill,
        list_avg([{prefix}strength, {prefix}stamina]) AS {prefix}physical,
        list_avg([{prefix}interceptions, {tackle_expr}]) AS {prefix}defensive_skill"""


LINEUP_SLOTS = " UNION ALL ".join(f"""SELECT * FROM (
            SELECT match_api_id, '{side}' AS side, unnest(range(1, 12))::INT AS slot, match_date,
                   unnest([{", ".join(f"{side}_player_{slot}" for slot in SLOTS)}]) AS player_api_id
            FROM league_matches
        ) WHERE player_api_id IS NOT NULL""" for side in SIDES)

LINEUP_DEMOGRAPHICS = f"""
SELECT match_api_id, {_side_averages_sql(["height", "weight", "age"])}
FROM league_matches LEFT JOIN (
    SELECT match_api_id, side, height, weight,
           floor(floor((epoch_us(match_date) - epoch_us(birthday)) / 86400e6) / 365) AS age
    FROM ({LINEUP_SLOTS}) JOIN players USING (player_api_id)
) USING (match_api_id)
GROUP BY match_api_id
"""

PLAYER_EVENT_TIMELINE = f"""
SELECT player_api_id,
       row_number() OVER (PARTITION BY player_api_id ORDER BY event_date, kind DESC, attribute_id,
                          match_api_id, side DESC, slot) AS event_no,
       event_date, kind, attribute_id, match_api_id, side, slot, {_RATING_COLUMNS}
FROM (
    SELECT player_api_id, attr_date AS event_date, 'rating' AS kind, id AS attribute_id, {_RATING_COLUMNS}
    FROM player_attributes
    UNION ALL BY NAME
    SELECT *, match_date AS event_date, 'match' AS kind FROM ({LINEUP_SLOTS})
)
"""

RATINGS_FORWARD_FILL = f"""
SELECT id, player_api_id, attr_date, {_FORWARD_FILLED_RATINGS}
FROM player_attributes
WINDOW w AS (PARTITION BY player_api_id ORDER BY attr_date, id)
"""

LINEUP_RATINGS_AS_OF = f"""
SELECT match_api_id, side, slot, s.player_api_id, match_date, {_RATING_COLUMNS}
FROM ({LINEUP_SLOTS}) s
ASOF LEFT JOIN (
    SELECT * FROM ({RATINGS_FORWARD_FILL})
    QUALIFY id = max(id) OVER (PARTITION BY player_api_id, attr_date)
) r ON s.player_api_id = r.player_api_id AND s.match_date >= r.attr_date
"""

PLAYER_STATS = f"""
SELECT match_api_id, {_side_averages_sql(RATING_COLUMNS)} FROM ({LINEUP_RATINGS_AS_OF}) GROUP BY match_api_id
"""

COMPOSITE_SKILLS = f"""
SELECT match_api_id, {_composite_skills_sql("home_avg_")}, {_composite_skills_sql("away_avg_")} FROM ({PLAYER_STATS})
"""

PLAYER_FEATURES = f"""
SELECT match_api_id, id, season, {", ".join(SKILL_FEATURES)}
FROM league_matches
LEFT JOIN (SELECT *, {_composite_skills_sql("home_avg_")}, {_composite_skills_sql("away_avg_")} FROM ({PLAYER_STATS}))
USING (match_api_id)
"""

LINEUP_RATING_COVERAGE = f"""
SELECT league_id, season, 22 * count(DISTINCT match_api_id) AS slot_count,
       count(slot) AS filled_slots, count(age) AS rated_slots, avg(age) AS mean_age_days,
       max(age)::INT AS max_age_days
FROM league_matches LEFT JOIN (
    SELECT match_api_id, slot, match_date::DATE - attr_date::DATE AS age
    FROM ({LINEUP_SLOTS}) s
    ASOF LEFT JOIN (SELECT * FROM player_attributes WHERE overall_rating IS NOT NULL) r
    ON s.player_api_id = r.player_api_id AND s.match_date >= r.attr_date
) USING (match_api_id)
GROUP BY league_id, season
"""
