"""DuckDB SQL equivalents of the ``raw_tables`` plans, querying the source tables directly."""

from touchline.columns import (
    ODDS_COLUMNS,
    PLAYER_POSITION_COLUMNS,
    MATCH_REPORT_COLUMNS,
)
from touchline.sources.schemas import SCHEMAS, SOURCE_TABLES, TEXT


def _table_summary_sql(table: str) -> str:
    stats = (
        f"""{{'column_name': '{field.name}', 'column_no': {column_no}, 'row_count': count(*),
              'filled_count': count(nullif({field.name}::VARCHAR, '')),
              'text_chars': CASE WHEN {field.dataType == TEXT}
                            THEN coalesce(sum(length({field.name}::VARCHAR)), 0)::BIGINT END}}"""
        for column_no, field in enumerate(SCHEMAS[table], 1)
    )
    return f"""SELECT '{table}' AS table_name, unnest([{", ".join(stats)}], recursive := true)
               FROM {table}"""


EXPORTED_TABLE_SUMMARY = " UNION ALL ".join(map(_table_summary_sql, SOURCE_TABLES))

LOADED_MATCHES = f"""
SELECT * EXCLUDE ({", ".join([*PLAYER_POSITION_COLUMNS, *ODDS_COLUMNS])})
         REPLACE (date_trunc('second', match_date) AS match_date,
                  {", ".join(f"nullif({column}, '') AS {column}" for column in ("season", *MATCH_REPORT_COLUMNS))}),
       list_count([{", ".join(PLAYER_POSITION_COLUMNS)}])::INT AS place_count,
       coalesce(list_sum([{", ".join(PLAYER_POSITION_COLUMNS)}]), 0) AS place_sum,
       list_count([{", ".join(ODDS_COLUMNS)}])::INT AS odds_count,
       coalesce(list_sum([{", ".join(ODDS_COLUMNS)}]), 0) AS odds_sum
FROM league_matches
"""
