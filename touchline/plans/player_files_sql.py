"""DuckDB reference queries for ``player_files``."""

_FIELD_PATTERN = """("(?:[^"]|"")*"|[^",]*),"""

_SPLIT_LINES = f"""
SELECT *, [CASE WHEN text NOT IN ('', 'NA', 'NaN') THEN text END FOR text IN texts] AS f
FROM (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(?:{_FIELD_PATTERN})+') THEN [
                  CASE WHEN prefix(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
                  FOR field IN regexp_extract_all(line_text || ',', '{_FIELD_PATTERN}', 1)
              ] END AS texts
    FROM player_lines
)
"""

_IS_VALID_LINE = r"""len(f) = 6
    AND regexp_full_match(f[1], '[0-9]{1,18}(\.0)?')
    AND regexp_full_match(f[2], '[0-9]{1,18}(\.0)?')
    AND (f[4] IS NULL OR (
        regexp_full_match(f[4], '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
        AND year(try_cast(f[4] AS TIMESTAMP)) > 0))
    AND regexp_full_match(coalesce(f[5], '0'), '[0-9]+(\.[0-9]+)?')
    AND regexp_full_match(coalesce(f[6], '0'), '[0-9]+(\.[0-9]+)?')"""

PARSED_PLAYER_LINES = f"""
SELECT line_id, status, split_part(v[1], '.', 1)::BIGINT AS id,
       split_part(v[2], '.', 1)::BIGINT AS player_api_id, v[3] AS player_name,
       v[4]::TIMESTAMP AS birthday, v[5]::DOUBLE AS height, v[6]::DOUBLE AS weight
FROM (
    SELECT line_id,
           CASE WHEN line_text = '' THEN 'blank'
                WHEN line_text = 'id,player_api_id,player_name,birthday,height,weight' THEN 'header'
                WHEN {_IS_VALID_LINE} THEN 'ok' ELSE 'bad' END AS status,
           CASE WHEN status = 'ok' THEN f END AS v
    FROM ({_SPLIT_LINES})
)
"""

_INFERRED_TYPE_EXPR = r"""CASE WHEN count(value) = 0 THEN 'double'
    WHEN bool_and(regexp_full_match(value, '-?[0-9]{1,18}')) THEN 'bigint'
    WHEN bool_and(regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
    ELSE 'string' END"""

CSV_COLUMN_TYPES = f"""
WITH lines AS (SELECT * FROM ({_SPLIT_LINES}) WHERE line_text <> '' AND f IS NOT NULL),
cells AS (
    SELECT file_name, len(f) AS width, unnest(range(1, len(f) + 1))::INT AS column_no,
           unnest(texts) AS text, unnest(f) AS value,
           line_id IN (SELECT min(line_id) FROM player_lines WHERE line_no = 1 GROUP BY file_name)
               AS is_header
    FROM lines
)
SELECT file_name, column_no, column_name, {_INFERRED_TYPE_EXPR} AS inferred_type,
       count(value) AS value_count
FROM (SELECT file_name, width, column_no, text AS column_name FROM cells WHERE is_header)
LEFT JOIN (SELECT * FROM cells WHERE NOT is_header) USING (file_name, width, column_no)
GROUP BY file_name, column_no, column_name
"""
