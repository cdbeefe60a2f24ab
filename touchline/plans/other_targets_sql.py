"""DuckDB reference query for ``other_targets``, using dense class scores and pairwise AUC."""

from touchline.plans.features_sql import SPLIT


def build_class_scores_sql(target: str) -> str:
    """Build the query for classification metrics per split and class, for any match column."""
    return f"""
    WITH known AS (
        SELECT * FROM (
            SELECT id, {SPLIT} AS split, home_team_api_id AS team, {target} AS truth
            FROM league_matches)
        WHERE split IS NOT NULL AND truth IS NOT NULL
    ), train AS (FROM known WHERE split = 'train'),
    classes AS (SELECT DISTINCT truth AS class FROM known),
    own AS (
        SELECT team, class, avg((truth = class)::INT) AS share FROM train, classes GROUP BY ALL
    ), overall AS (
        SELECT class, avg((truth = class)::INT) AS share FROM train, classes GROUP BY ALL
    ), scored AS (
        SELECT split, id, class, truth = class AS is_true,
               coalesce(own.share, overall.share) AS score,
               row_number() OVER (PARTITION BY id ORDER BY score DESC, class) = 1 AS is_picked
        FROM known CROSS JOIN overall LEFT JOIN own USING (team, class)
        WHERE split <> 'train'
    ), pairs AS (
        SELECT split, class, avg((sign(a.score - b.score) + 1) / 2) AS auc
        FROM scored a JOIN scored b USING (split, class)
        WHERE a.is_true AND NOT b.is_true GROUP BY ALL
    ), counted AS (
        SELECT split, class, sum(is_true::INT)::BIGINT AS support,
               sum(is_picked::INT)::BIGINT AS picked_count,
               sum((is_true AND is_picked)::INT)::DOUBLE AS hits
        FROM scored GROUP BY ALL HAVING support + picked_count > 0
    )
    SELECT split, class::VARCHAR AS class_name, support, picked_count,
           hits / greatest(picked_count, 1) AS precision_score,
           hits / greatest(support, 1) AS recall_score,
           2 * hits / (support + picked_count) AS f1_score, auc,
           sum(hits) OVER whole / sum(support) OVER whole AS accuracy,
           avg(f1_score) OVER whole AS macro_f1, avg(auc) OVER whole AS macro_auc
    FROM counted LEFT JOIN pairs USING (split, class)
    WINDOW whole AS (PARTITION BY split)
    """


HOME_GOAL_CLASS_SCORES = build_class_scores_sql("home_team_goal")
