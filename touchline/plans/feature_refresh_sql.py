"""DuckDB reference SQL for ``feature_refresh``, computed by diffing two full builds."""

from touchline.columns import CORE_MATCH_COLUMNS
from touchline.plans.feature_refresh import COMPARED_COLUMNS
from touchline.plans.features_sql import KEYED_FEATURE_ROWS, unpivot_sql
from touchline.plans.maintenance_sql import UPSERTED_MATCHES

REFRESHED_ROWS = f"""
WITH updated_matches AS MATERIALIZED (
    SELECT * FROM ({UPSERTED_MATCHES})
    LEFT JOIN (SELECT * EXCLUDE ({", ".join(CORE_MATCH_COLUMNS[1:])}) FROM league_matches)
    USING (match_api_id)
)
{KEYED_FEATURE_ROWS.replace("league_matches", "updated_matches")}
"""


def _values(query: str) -> str:
    encoded_outcome = "list_position(['Loss', 'Draw', 'Win'], outcome) - 1 AS outcome"
    return f"""(
        SELECT match_api_id, true AS present, {unpivot_sql(COMPARED_COLUMNS)}
        FROM (SELECT * REPLACE ({encoded_outcome}) FROM ({query}))
    )"""


CHANGED_FEATURE_VALUES = f"""
SELECT match_api_id, column_name,
       CASE WHEN a.present IS NULL THEN 'added' WHEN b.present IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       a.value AS old_value, b.value AS new_value
FROM {_values(KEYED_FEATURE_ROWS)} a
FULL JOIN {_values(REFRESHED_ROWS)} b USING (match_api_id, column_name)
WHERE change_kind <> 'changed'
   OR coalesce(abs(a.value - b.value) > 1e-9, a.value IS DISTINCT FROM b.value)
"""
