"""DuckDB reference SQL for the drift report in ``exploration``."""

from touchline.plans.preprocessing_sql import MATRIX_VALUES

FEATURE_DRIFT = f"""
WITH moments AS (
    SELECT feature_name, split, avg(feature_value) AS mean,
           CASE WHEN count(DISTINCT feature_value) > 1 THEN stddev_pop(feature_value) END AS spread
    FROM ({MATRIX_VALUES}) GROUP BY feature_name, split
)
SELECT feature_name, later.split, train.mean AS train_mean, later.mean AS split_mean,
       (later.mean - train.mean) / train.spread AS shift
FROM moments train JOIN moments later USING (feature_name)
WHERE train.split = 'train' AND later.split <> 'train'
"""
