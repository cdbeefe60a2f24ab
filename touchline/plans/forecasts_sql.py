"""DuckDB SQL equivalents of the exact (non-approximate) plans in ``forecasts``."""

from touchline.columns import SELECTED_BOOKMAKERS
from touchline.plans.features_sql import SPLIT, unpivot_sql
from touchline.plans.form_sql import LABEL_EXPR

_PLAYED_MATCHES = f"""(SELECT *, {LABEL_EXPR} AS truth FROM league_matches
               WHERE home_team_goal IS NOT NULL AND away_team_goal IS NOT NULL)"""
_HAS_PICK = "pick IN (0, 1, 2)"
_HAS_PROBABILITIES = "p_loss + p_draw + p_win IS NOT NULL"


def _settled_forecasts_sql(condition: str) -> str:
    return f"""(SELECT f.*, league_id, season, truth FROM (SELECT DISTINCT * FROM forecasts) f
                JOIN {_PLAYED_MATCHES} USING (match_api_id) WHERE {condition})"""


SETTLED_PICKS = _settled_forecasts_sql(_HAS_PICK)
_SETTLED_PROBABILITIES = _settled_forecasts_sql(_HAS_PROBABILITIES)
_SETTLED_IN_FULL = _settled_forecasts_sql(f"{_HAS_PICK} AND {_HAS_PROBABILITIES}")


def _per_label_metrics_sql(relation: str, keys: str) -> str:
    return f"""(
        SELECT *, coalesce(hits / nullif(picked, 0), 0) AS precision_score,
               coalesce(hits / nullif(support, 0), 0) AS recall_score,
               2 * hits / (support + picked) AS f1_score
        FROM (
            SELECT {keys}, label, count(*) FILTER (truth = label) AS support,
                   count(*) FILTER (pick = label) AS picked, count(*) FILTER (truth = pick) AS hits
            FROM (SELECT *, unnest(list_distinct([truth, pick])) AS label FROM {relation})
            GROUP BY ALL
        )
    )"""


def _auc_sql(relation: str) -> str:
    return f"""
    SELECT model_name, label, count(*) FILTER (truth = label) AS positives,
           count(*) FILTER (truth <> label) AS negatives,
           (sum(mid_rank) FILTER (truth = label) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) AS auc
    FROM (
        SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank
        FROM (SELECT model_name, truth, unnest([0, 1, 2]) AS label,
                     unnest([p_loss, p_draw, p_win]) AS score FROM {relation})
        WINDOW w AS (PARTITION BY model_name, label ORDER BY score)
    )
    GROUP BY model_name, label
    """


FORECAST_SCORES = f"""
SELECT *
FROM (SELECT model_name, count(*) AS forecast_count, avg((pick = truth)::INT) AS accuracy
      FROM {_SETTLED_IN_FULL} GROUP BY ALL)
JOIN (SELECT model_name, avg(f1_score) AS macro_f1
      FROM {_per_label_metrics_sql(_SETTLED_IN_FULL, "model_name")} GROUP BY ALL) USING (model_name)
JOIN (SELECT model_name, CASE WHEN min(positives) > 0 THEN avg(auc) END AS macro_auc
      FROM ({_auc_sql(_SETTLED_IN_FULL)}) GROUP BY ALL) USING (model_name)
"""

CONFUSION_MATRIX = f"""
SELECT model_name, (cell // 3)::INT AS true_label, mod(cell, 3)::INT AS pick,
       count(*) FILTER (cell = own_cell) AS forecast_count
FROM (SELECT model_name, 3 * truth + pick AS own_cell, unnest(range(9)) AS cell
      FROM {SETTLED_PICKS})
GROUP BY model_name, cell
"""

CLASSIFICATION_REPORT = f"""
WITH scores AS {_per_label_metrics_sql(SETTLED_PICKS, "model_name")}
SELECT model_name, ['Loss', 'Draw', 'Win'][label + 1] AS report_line, precision_score,
       recall_score, f1_score, support
FROM scores
UNION ALL
SELECT model_name, 'macro_avg', avg(precision_score), avg(recall_score), avg(f1_score),
       sum(support)::BIGINT
FROM scores GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted_avg', sum(precision_score * support) / sum(support),
       sum(recall_score * support) / sum(support), sum(f1_score * support) / sum(support),
       sum(support)::BIGINT
FROM scores GROUP BY model_name
UNION ALL
SELECT model_name, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT
FROM scores GROUP BY model_name
"""

AUC_ONE_VS_REST = _auc_sql(_SETTLED_PROBABILITIES)

_LOG_LOSS = "avg(-ln(least(greatest([p_loss, p_draw, p_win][truth + 1], 1e-15), 1)))"

MULTICLASS_LOG_LOSS = f"""
SELECT model_name, season, count(*) AS forecast_count, {_LOG_LOSS} AS log_loss
FROM {_SETTLED_PROBABILITIES}
GROUP BY model_name, season
"""

ACCURACY_BY_LEAGUE_SEASON = f"""
SELECT model_name, league_id, season, league_name, country_name, count(*) AS forecast_count,
       avg((pick = truth)::INT) AS accuracy, avg((truth = 2)::INT) AS home_win_share
FROM {SETTLED_PICKS}
LEFT JOIN leagues ON leagues.id = league_id
LEFT JOIN countries ON countries.id = leagues.country_id
GROUP BY ALL
"""

BEST_MODEL = f"""
SELECT model_name, val_count, val_accuracy, is_best,
       CASE WHEN is_best THEN test_count END AS test_count,
       CASE WHEN is_best THEN test_accuracy END AS test_accuracy
FROM (
    SELECT *, row_number() OVER (ORDER BY val_accuracy DESC, model_name) = 1 AS is_best
    FROM (
        SELECT model_name, count(*) FILTER (season = '2014/2015') AS val_count,
               avg((pick = truth)::INT) FILTER (season = '2014/2015') AS val_accuracy,
               count(*) FILTER (season = '2015/2016') AS test_count,
               avg((pick = truth)::INT) FILTER (season = '2015/2016') AS test_accuracy
        FROM {SETTLED_PICKS} GROUP BY model_name
    )
    WHERE val_count > 0
)
"""

_BOOKMAKER_ODDS = unpivot_sql(
    SELECTED_BOOKMAKERS, "bookmaker", "odds", of="[{0}a, {0}d, {0}h]"
)

BOOKMAKER_BASELINE = f"""
WITH favourites AS (
    SELECT *, list_position(odds, list_min(odds)) - 1 AS pick
    FROM (SELECT {SPLIT} AS split, truth, {_BOOKMAKER_ODDS} FROM {_PLAYED_MATCHES})
    WHERE split IS NOT NULL AND list_count(odds) = 3 AND list_min(odds) > 0
)
SELECT *
FROM (SELECT bookmaker, split, count(*) AS match_count, avg((pick = truth)::INT) AS accuracy
      FROM favourites GROUP BY ALL)
JOIN (SELECT bookmaker, split, avg(f1_score) AS macro_f1
      FROM {_per_label_metrics_sql("favourites", "bookmaker, split")} GROUP BY ALL) USING (bookmaker, split)
"""

FORECAST_CALIBRATION = f"""
SELECT model_name, label, least(greatest(floor(probability * 10), 0), 9)::INT + 1 AS band,
       count(*) AS forecast_count, avg(probability) AS mean_probability,
       avg((truth = label)::INT) AS observed_share
FROM (SELECT model_name, truth, unnest([0, 1, 2]) AS label,
             unnest([p_loss, p_draw, p_win]) AS probability FROM {_SETTLED_PROBABILITIES})
GROUP BY ALL
"""

FORECASTS_VS_MARKET = f"""
WITH market AS (
    SELECT match_api_id,
           sum(1 / odds[truth + 1]) / sum(1 / odds[1] + 1 / odds[2] + 1 / odds[3]) AS given
    FROM (SELECT match_api_id, truth, {_BOOKMAKER_ODDS} FROM {_PLAYED_MATCHES})
    WHERE list_count(odds) = 3 AND list_min(odds) > 0
    GROUP BY match_api_id
)
SELECT model_name, season, count(*) AS forecast_count, {_LOG_LOSS} AS log_loss,
       avg(-ln(given)) AS market_log_loss, market_log_loss - log_loss AS edge
FROM {_SETTLED_PROBABILITIES} JOIN market USING (match_api_id)
GROUP BY model_name, season
"""
