"""DuckDB reference SQL for ``queries.changelog``."""

from tallylake.queries.values_sql import whole

# Single quotes are escaped by doubling because these patterns are embedded in SQL string literals.
_FIELD_PATTERN = r"""([A-Za-z0-9_]+|"(?:[^"]|"")*")\[([^\[\]]*(?:\[\])?)\]:(''(?:[^'']|'''')*''|[^\s''"]+)"""
_FIELDS_PATTERN = f"{_FIELD_PATTERN}(?: {_FIELD_PATTERN})*"
_HEADER_PATTERN = r"table (\S+): ([A-Z]+): "

_LINES = rf"""(
    SELECT min(line_no) AS line_no, xid, data, count(*) - 1 AS repeats,
        regexp_full_match(data, '(?s){_HEADER_PATTERN}({_FIELDS_PATTERN}|old-key: {_FIELDS_PATTERN} new-tuple: {_FIELDS_PATTERN}|\(.*\))')
            AS well_formed,
        regexp_extract(data, '^{_HEADER_PATTERN}', 1) AS source_table, regexp_extract(data, '^{_HEADER_PATTERN}', 2) AS operacao,
        regexp_replace(data, '^{_HEADER_PATTERN}', '') AS body
    FROM change_log GROUP BY lsn, xid, data
)"""

IS_COMMITTED = "xid IN (SELECT xid FROM change_log WHERE data LIKE 'COMMIT%')"

CHANGELOG_DECODE = f"""
WITH split AS (
    SELECT *, regexp_extract_all(body, '{_FIELD_PATTERN}') AS fields,
        len(regexp_extract_all(regexp_extract(body, '^old-key: {_FIELDS_PATTERN} new-tuple: '), '{_FIELD_PATTERN}')) AS old_fields
    FROM {_LINES} WHERE well_formed
), parts AS (
    SELECT *, regexp_extract(fields[field_no], '^{_FIELD_PATTERN}$', ['name', 'type', 'written']) AS part
    FROM (SELECT *, generate_subscripts(fields, 1) AS field_no FROM split WHERE body NOT LIKE '(%')
)
SELECT line_no, field_no, xid, source_table, operacao, field_no <= old_fields AS old_key,
    CASE WHEN part.name[1] = '"' THEN replace(part.name[2:-2], '""', '"') ELSE part.name END AS column_name,
    part.type AS column_type,
    CASE
        WHEN part.written[1] = '''' THEN replace(part.written[2:-2], '''''', '''')
        WHEN part.written NOT IN ('null', 'unchanged-toast-datum') THEN part.written
    END AS value,
    part.written = 'unchanged-toast-datum' AS unchanged
FROM parts
UNION ALL
SELECT line_no, 0, xid, source_table, operacao, false, NULL, NULL, NULL, false FROM split WHERE body LIKE '(%'
"""

CHANGELOG_ROUTE = f"""
WITH fields AS ({CHANGELOG_DECODE}),
changes AS (
    SELECT DISTINCT source_table, line_no, old_key,
        CASE
            WHEN old_key THEN 'DELETE'
            WHEN bool_or(old_key) OVER (PARTITION BY line_no) THEN 'INSERT'
            ELSE operacao
        END AS operation
    FROM fields
), cells AS (
    SELECT source_table, column_name, value FROM fields WHERE column_name <> 'operacao'
    QUALIFY row_number() OVER (PARTITION BY line_no, old_key, column_name ORDER BY field_no DESC) = 1
    UNION ALL SELECT source_table, 'operacao', operation FROM changes
)
SELECT source_table, column_name,
    (SELECT count(*) FROM changes WHERE changes.source_table = cells.source_table) AS row_count,
    count(value) AS filled, count(DISTINCT value) AS distinct_values,
    coalesce(sum(length(value)), 0)::BIGINT AS total_length
FROM cells GROUP BY source_table, column_name
"""

_DOCUMENT_FIELDS = [
    "operacao",
    "id",
    "cliente_id",
    "nome",
    "cidade",
    "data_movimento",
    "valor",
    "modificado_em",
]

CHANGE_DOCS_MERGE = f"""
SELECT doc_path, source_table, {", ".join(f"doc ->> '$.{name}' AS {name}" for name in _DOCUMENT_FIELDS)},
    len([name FOR name IN list_distinct(json_keys(doc)) IF name NOT IN {_DOCUMENT_FIELDS}]) AS other_members
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM change_docs)
WHERE json_type(doc) = 'OBJECT'
"""

CHANGELOG_TRANSACTIONS = f"""
SELECT xid, min(line_no) AS first_line, max(line_no) AS last_line, bool_or(data LIKE 'COMMIT%') AS committed,
    count(*) FILTER (well_formed AND operacao = 'INSERT') AS inserts,
    count(*) FILTER (well_formed AND operacao = 'UPDATE') AS updates,
    count(*) FILTER (well_formed AND operacao = 'DELETE') AS deletes,
    count(*) FILTER (well_formed) - inserts - updates - deletes AS other_changes,
    count(*) FILTER (data LIKE 'table %' AND NOT well_formed) AS malformed,
    count(DISTINCT source_table) FILTER (well_formed) AS tables_touched, sum(repeats)::BIGINT AS resent_lines
FROM {_LINES} WHERE data LIKE 'BEGIN%' OR data LIKE 'COMMIT%' OR data LIKE 'table %' GROUP BY xid
"""

CHANGELOG_SCHEMA_DRIFT = f"""
WITH seen AS (
    SELECT source_table, column_name, column_type, min(line_no) AS first_line, max(line_no) AS last_line,
        count(*) AS fields, count(*) FILTER (value IS NULL AND NOT unchanged) AS null_fields
    FROM ({CHANGELOG_DECODE}) WHERE operacao IN ('INSERT', 'UPDATE') AND NOT old_key AND field_no > 0
    GROUP BY 1, 2, 3
)
SELECT s.source_table, s.column_name, s.column_type,
    CASE
        WHEN count(e.first_line) = 0 THEN 'original'
        WHEN bool_or(e.column_name = s.column_name) THEN 'retyped'
        ELSE 'added'
    END AS status,
    s.first_line, s.last_line, s.fields, s.null_fields
FROM seen AS s LEFT JOIN seen AS e ON e.source_table = s.source_table AND e.first_line < s.first_line
GROUP BY ALL
"""

# Fields of committed customer changes, keeping the last occurrence of each column in the old key and in the new tuple.
CUSTOMER_FIELDS = f"""
SELECT * FROM ({CHANGELOG_DECODE}) WHERE source_table = 'financeiro.clientes' AND {IS_COMMITTED}
QUALIFY row_number() OVER (PARTITION BY line_no, old_key, column_name ORDER BY field_no DESC) = 1
"""

CUSTOMER_IDS = f"""
SELECT line_no, operacao, max(id) FILTER (old_key) AS old_id, max(id) FILTER (NOT old_key) AS new_id
FROM (SELECT *, {whole("value")} AS id FROM ({CUSTOMER_FIELDS}) WHERE column_name = 'cliente_id')
GROUP BY 1, 2
"""

KEY_CHANGE_CHAINS = f"""
WITH RECURSIVE moves AS MATERIALIZED (
    SELECT * FROM ({CUSTOMER_IDS}) WHERE operacao = 'UPDATE' AND old_id <> new_id
), linked AS MATERIALIZED (
    SELECT *, (SELECT min(n.line_no) FROM moves AS n WHERE n.line_no > m.line_no AND n.old_id = m.new_id)
        AS successor
    FROM moves AS m
), walk AS (
    SELECT line_no, old_id, new_id, new_id AS final_id, 1::BIGINT AS hops, successor FROM linked
    UNION ALL
    SELECT w.line_no, w.old_id, w.new_id, n.new_id, hops + 1, n.successor
    FROM walk AS w JOIN linked AS n ON n.line_no = w.successor
)
SELECT * EXCLUDE (successor) FROM walk WHERE successor IS NULL
"""

STALE_CUSTOMER_REFERENCES = f"""
WITH fields AS (
    SELECT *, {whole("value")} AS number FROM ({CHANGELOG_DECODE})
    WHERE source_table = 'financeiro.movimentos_financeiros' AND operacao IN ('INSERT', 'UPDATE', 'DELETE')
        AND {IS_COMMITTED}
    QUALIFY row_number() OVER (PARTITION BY line_no, old_key, column_name ORDER BY field_no DESC) = 1
), writes AS MATERIALIZED (
    SELECT line_no, operacao, max(number) FILTER (column_name = 'id' AND NOT old_key) AS id,
        max(number) FILTER (column_name = 'id' AND old_key) AS former_id,
        max(number) FILTER (column_name = 'cliente_id' AND NOT old_key) AS written_id
    FROM fields GROUP BY 1, 2 HAVING id IS NOT NULL
), live AS (
    SELECT * FROM writes AS w WHERE operacao <> 'DELETE'
        AND NOT EXISTS (SELECT 1 FROM writes AS later WHERE later.id = w.id AND later.line_no > w.line_no)
        AND NOT EXISTS (SELECT 1 FROM writes AS later WHERE later.former_id = w.id AND later.line_no > w.line_no)
)
SELECT id, live.line_no, written_id, final_id AS current_id
FROM live ASOF JOIN ({KEY_CHANGE_CHAINS}) AS move ON move.old_id = written_id AND live.line_no < move.line_no
WHERE final_id <> written_id
"""
