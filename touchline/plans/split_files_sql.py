"""DuckDB SQL equivalents of the ``split_files`` plans, without the CSV round trip."""

from touchline.plans.features_sql import unpivot_sql
from touchline.plans.preprocessing import MODEL_FEATURES
from touchline.plans.preprocessing_sql import MATRIX_ROWS, MATRIX_VALUES

_WRITTEN_COLUMNS = [
    *MODEL_FEATURES,
    "id",
    "league_id",
    "home_team_api_id",
    "away_team_api_id",
    "outcome",
]

VALUES_BY_POSITION = f"""
SELECT split, dense_rank() OVER (PARTITION BY split ORDER BY id) AS row_no,
       feature_name, label, feature_value
FROM ({MATRIX_VALUES})
"""

SPLIT_FILE_PROFILE = f"""
SELECT if(column_name = 'outcome', 'y_', 'X_') || split AS data_set, column_name,
       count(*) AS row_count, count(*) - count(value) AS null_count,
       min(value) AS min_value, max(value) AS max_value, sum(value) AS value_sum
FROM (SELECT split, {unpivot_sql(_WRITTEN_COLUMNS)}
      FROM (SELECT * REPLACE (label AS outcome) FROM ({MATRIX_ROWS})))
GROUP BY ALL
"""
