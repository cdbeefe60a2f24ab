"""DuckDB reference queries that define the expected output of the exact corpus jobs."""

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

TOP_K_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings
    WHERE len(embedding) > 0 AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors AS q JOIN vectors AS c ON len(q.v) = len(c.v) AND q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 10
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE lowered AS (
    SELECT doc_id,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), split AS (
    SELECT doc_id, {_WORDS_EXPR} AS words FROM lowered
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[start:start + 2], ' ') AS shingle
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 2, 1))) AS start FROM split)
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
    FROM shingles AS x JOIN shingles AS y USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM common JOIN sizes AS x ON x.doc_id = a JOIN sizes AS y ON y.doc_id = b
    WHERE 100 * shared >= 90 * (x.n_shingles + y.n_shingles - shared)
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reachable USING (doc_id) GROUP BY ALL
"""

WORDS_AFTER_SUBSTRING_DEDUP = f"""
WITH split AS (
    SELECT doc_id, {_WORDS_EXPR} AS words FROM documents
), windows AS (
    SELECT doc_id, start, array_to_string(words[start:start + 49], ' ') AS content
    FROM (SELECT *, unnest(generate_series(1, len(words) - 49)) AS start FROM split)
), removed AS (
    SELECT DISTINCT doc_id, unnest(generate_series(start, start + 49)) AS place
    FROM (SELECT * FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content))
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS content
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(content, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""
