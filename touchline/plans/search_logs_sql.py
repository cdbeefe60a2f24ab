"""DuckDB SQL equivalents of the ``search_logs`` plans."""

_CONFIG_SCORES = """
SELECT search_id, model_name, config_no, arg_max(params, trial_id) AS params,
       CASE WHEN count(score) FILTER (fold IN (1, 2, 3)) = 3
            THEN ((sum(round(score * 1e12)::HUGEINT) FILTER (fold IN (1, 2, 3)) + 1500000)
                  // 3000000)::DOUBLE / 1e6
       END AS mean_score
FROM (SELECT * FROM search_trials
      QUALIFY trial_id = max(trial_id) OVER (PARTITION BY search_id, model_name, config_no, fold))
GROUP BY search_id, model_name, config_no
"""

RANKED_CONFIGS = f"""
SELECT *, (rank() OVER (PARTITION BY search_id, model_name
                        ORDER BY mean_score DESC NULLS LAST))::INT AS config_rank
FROM ({_CONFIG_SCORES})
"""

TOP_FIVE_CONFIGS = f"""
SELECT search_id, model_name,
       (row_number() OVER (PARTITION BY search_id, model_name
                           ORDER BY mean_score DESC, config_no))::INT AS place,
       config_no, params, mean_score
FROM ({_CONFIG_SCORES}) WHERE mean_score IS NOT NULL
QUALIFY place <= 5
"""

BEST_PARAMS = f"SELECT * EXCLUDE (place) FROM ({TOP_FIVE_CONFIGS}) WHERE place = 1"
