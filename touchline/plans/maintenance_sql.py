"""DuckDB reference queries for ``maintenance``, each using a full recompute."""

from touchline.columns import CORE_MATCH_COLUMNS
from touchline.plans.form_sql import TEAM_FORM_LAST5, build_form_sql

_CORE_COLUMNS = ", ".join(CORE_MATCH_COLUMNS)

LATEST_VERSIONS = f"""
SELECT {_CORE_COLUMNS}, update_id, changed_at FROM match_updates
QUALIFY row_number() OVER (PARTITION BY match_api_id ORDER BY changed_at DESC, update_id DESC) = 1
"""

UPSERTED_MATCHES = f"""
SELECT *, CASE WHEN match_api_id IN (SELECT match_api_id FROM league_matches)
               THEN 'updated' ELSE 'inserted' END AS origin
FROM ({LATEST_VERSIONS})
UNION ALL
SELECT {_CORE_COLUMNS}, NULL, NULL, 'untouched' FROM league_matches
WHERE match_api_id NOT IN (SELECT match_api_id FROM match_updates)
"""

FORM_CHANGES = f"""
WITH upserted AS ({UPSERTED_MATCHES})
SELECT *, CASE WHEN match_api_id IN (SELECT match_api_id FROM league_matches)
               THEN 'changed' ELSE 'added' END AS change_kind
FROM (({build_form_sql("upserted")}) EXCEPT ({TEAM_FORM_LAST5}))
"""

FORM_BY_YEAR = f"""
SELECT match_api_id, side, year(match_date - INTERVAL 6 MONTH)::INT AS period_year,
       * EXCLUDE (match_api_id, side)
FROM ({TEAM_FORM_LAST5})
"""
