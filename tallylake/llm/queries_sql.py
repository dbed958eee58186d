"""DuckDB SQL reference implementations of the ``queries`` that have a single exact result."""

from tallylake.llm.symbols import WORD_PATTERN


def _build_repeat_flags_sql(symbols_expr: str, separator: str) -> str:
    """Build SQL that flags each symbol covered by a 50-symbol window that also occurs in an earlier document."""
    return f"""
    WITH lists AS (SELECT doc_id, {symbols_expr} AS symbols FROM documents),
    places AS (SELECT doc_id, generate_subscripts(symbols, 1) AS place, unnest(symbols) AS symbol FROM lists),
    windows AS (
        SELECT *, CASE WHEN count(*) OVER ahead = 50 THEN string_agg(symbol, '{separator}') OVER ahead END AS run
        FROM places WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    ), repeats AS (
        SELECT *, run IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY run) AS repeated FROM windows
    )
    SELECT doc_id, place, symbol,
        bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM repeats
    """


REPEATED_WORD_RUNS = f"""
SELECT doc_id, count(place) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(symbol, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN ({_build_repeat_flags_sql(f"regexp_extract_all(text, '{WORD_PATTERN}')", " ")}) USING (doc_id) GROUP BY doc_id
"""

REPEATED_BYTE_RUNS = f"""
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(symbol, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM ({_build_repeat_flags_sql("regexp_extract_all(hex(encode(text)), '..')", "")})
) USING (doc_id) GROUP BY doc_id
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors AS q, vectors AS v WHERE q.vec_id % 50 = 0 AND q.vec_id <> v.vec_id
)
QUALIFY rank <= 5
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER (PARTITION BY doc_id ORDER BY place)) AS shingle
    FROM (
        SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word
        FROM (SELECT doc_id, regexp_extract_all(text, '{WORD_PATTERN}') AS words FROM lowered)
    )
    QUALIFY place < n_words OR n_words = 1
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT a, b FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
        FROM shingles AS x JOIN shingles AS y USING (shingle) GROUP BY 1, 2
    ) JOIN sizes AS x ON x.doc_id = a JOIN sizes AS y ON y.doc_id = b
    WHERE 100 * common >= 80 * (x.n_shingles + y.n_shingles - common)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""
