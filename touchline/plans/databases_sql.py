"""DuckDB reference SQL for the catalog export profile, computed directly from the source tables."""

from touchline.plans.databases import CATALOG_TABLES
from touchline.sources.schemas import SCHEMAS, TEXT, TIME_TYPE


def _table_content_sql(table: str) -> str:
    def build_stats_sql(ordinal: int, name: str, dtype: object) -> str:
        value_expr = f"nullif({name}, '')" if dtype == TEXT else name
        numeric_expr = "NULL" if dtype in (TEXT, TIME_TYPE) else value_expr
        return f"""{{
            'column_name': '{name}', 'column_no': {ordinal}, 'row_count': count(*),
            'filled_count': count({value_expr}), 'distinct_count': count(DISTINCT {value_expr}),
            'value_sum': sum({numeric_expr}::DOUBLE),
            'text_chars': sum(length({value_expr if dtype == TEXT else "NULL::VARCHAR"}))::BIGINT,
            'last_time': max({value_expr if dtype == TIME_TYPE else "NULL::TIMESTAMP"})}}"""

    column_stats = (
        build_stats_sql(n, field.name, field.dataType)
        for n, field in enumerate(SCHEMAS[table], 1)
    )
    return f"""SELECT '{table}' AS table_name, unnest([{", ".join(column_stats)}], recursive := true)
               FROM {table}"""


CATALOG_CONTENT = f"""
SELECT * FROM (VALUES ('csv'), ('parquet')) AS formats(file_format),
    ({" UNION ALL ".join(_table_content_sql(name) for name in CATALOG_TABLES if name != "search_trials")})
"""
