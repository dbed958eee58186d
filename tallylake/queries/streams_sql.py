"""DuckDB SQL equivalents of ``queries.streams``, independent of batch boundaries where possible."""

from tallylake.queries.changelog_sql import (
    CHANGE_DOCS_MERGE,
    CHANGELOG_DECODE,
    IS_COMMITTED,
)
from tallylake.queries.changes_sql import (
    CUSTOMER_CHANGES,
    get_latest_by_commit_order,
    deduplicate_changes,
    apply_movement_changes,
)
from tallylake.queries.landing_sql import STATEMENTS_WITH_ARRIVAL
from tallylake.queries.ledger_sql import GOLD_LEDGER, clean_statements
from tallylake.queries.snapshots_sql import (
    SNAPSHOT_LOAD_CUSTOMERS,
    SNAPSHOT_LOAD_MOVEMENTS,
    select_snapshot,
)
from tallylake.queries.values_sql import amount, date, time, whole

_CUSTOMER_COLUMNS = "cliente_id, nome, cidade, modificado_em"
_MOVEMENT_COLUMNS = "id, data_movimento, valor, cliente_id, modificado_em"
_MOVEMENT_CHANGES = f"""(
    SELECT * REPLACE ({whole("cliente_id")} AS cliente_id, {time("modificado_em")} AS modificado_em)
    FROM movement_changes
)"""
_BATCH_BY_CUTOFF = "(landed_at >= '2025-03-15')::INT"


def _merged(snapshot_sql: str, changes_sql: str, columns: str, batch_expr: str) -> str:
    """Build a query that returns each key's last UPDATE, or else its first INSERT since its last DELETE.

    Only the latest change per key in each batch is applied. The snapshot is treated as an initial batch of updates.
    """
    key = columns.split(",")[0]
    return f"""
    WITH counted AS (
        SELECT {columns}, operacao, {batch_expr} AS batch FROM {changes_sql} WHERE {key} IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY {key}, batch ORDER BY modificado_em DESC NULLS LAST, seq DESC, landed_at DESC
        ) = 1
        UNION ALL SELECT {columns}, 'UPDATE', -1 FROM ({snapshot_sql})
    ), since_reset AS (
        SELECT * FROM counted QUALIFY batch >= coalesce(
            max(batch) FILTER (operacao IN ('UPDATE', 'DELETE')) OVER (PARTITION BY {key}), batch
        )
    )
    SELECT {columns} FROM since_reset WHERE operacao IN ('INSERT', 'UPDATE')
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY batch) = 1
    """


CDC_UPSERT_STREAM = _merged(
    f"SELECT * FROM {_MOVEMENT_CHANGES} WHERE false",
    _MOVEMENT_CHANGES,
    _MOVEMENT_COLUMNS,
    "yearweek(landed_at)",
)

REPLICATE_CUSTOMERS = _merged(
    SNAPSHOT_LOAD_CUSTOMERS, CUSTOMER_CHANGES, _CUSTOMER_COLUMNS, _BATCH_BY_CUTOFF
)

REPLICATE_MOVEMENTS = _merged(
    SNAPSHOT_LOAD_MOVEMENTS, _MOVEMENT_CHANGES, _MOVEMENT_COLUMNS, _BATCH_BY_CUTOFF
)

REPLICATE_IN_SOURCE_ORDER = apply_movement_changes(
    select_snapshot("movement_snapshots", "max"), "movement_changes"
)

_CAPTURE_TIME = time("""regexp_replace(
        regexp_extract(doc_path, '(?:^|/)((?:[0-9]{2}-){6}[0-9]{6})[.]json$', 1),
        '(.{8})-(..)-(..)-(..)-', '20\\1 \\2:\\3:\\4.'
    )""")

REPLICATE_CHANGE_DOCS = f"""
WITH documents AS (
    SELECT * FROM (SELECT *, {_CAPTURE_TIME} AS captured_at FROM ({CHANGE_DOCS_MERGE}))
    WHERE source_table = 'financeiro.movimentos_financeiros' AND captured_at IS NOT NULL AND id IS NOT NULL
        AND operacao IN ('INSERT', 'UPDATE', 'DELETE')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY captured_at DESC, doc_path DESC) = 1
)
SELECT id, {date("data_movimento")} AS data_movimento, {amount("valor")} AS valor,
    {whole("cliente_id")} AS cliente_id, {time("modificado_em")} AS modificado_em, captured_at
FROM documents WHERE operacao <> 'DELETE'
UNION ALL SELECT {_MOVEMENT_COLUMNS}, NULL FROM ({REPLICATE_IN_SOURCE_ORDER}) WHERE id NOT IN (SELECT id FROM documents)
"""


def _build_log_replay_query(
    table: str, key: str, key_expr: str, columns: list[str]
) -> str:
    """Build a query for a table's final rows as strings, resolving unchanged values recursively from earlier writes."""
    pivot_exprs = ", ".join(
        f"""max(value) FILTER (column_name = '{name}') AS "{name}" """
        for name in columns
    )
    return f"""(
    WITH RECURSIVE all_fields AS MATERIALIZED (
        SELECT * FROM ({CHANGELOG_DECODE}) WHERE source_table = '{table}' AND {IS_COMMITTED}
        QUALIFY row_number() OVER (PARTITION BY line_no, old_key, column_name ORDER BY field_no DESC) = 1
    ), fields AS MATERIALIZED (
        SELECT * FROM all_fields WHERE NOT old_key
    ), lines AS MATERIALIZED (
        SELECT line_no, operacao, max(id) FILTER (old_key) AS old_id, max(id) FILTER (NOT old_key) AS new_id
        FROM (SELECT *, {key_expr} AS id FROM all_fields WHERE column_name = '{key}')
        WHERE operacao IN ('INSERT', 'UPDATE', 'DELETE') GROUP BY 1, 2 HAVING new_id IS NOT NULL
    ), writes AS MATERIALIZED (
        SELECT * FROM (
            SELECT new_id AS id, line_no, operacao <> 'DELETE' AS is_live FROM lines
            UNION ALL SELECT old_id, line_no, false FROM lines WHERE old_id <> new_id
        )
    ), previous AS MATERIALIZED (
        SELECT l.line_no, CASE WHEN w.is_live THEN w.line_no END AS earlier_line
        FROM (SELECT line_no, coalesce(old_id, new_id) AS id FROM lines) AS l
        ASOF JOIN writes AS w ON w.id = l.id AND l.line_no > w.line_no
    ), survivors AS MATERIALIZED (
        SELECT id, max(line_no) AS line_no FROM writes GROUP BY id HAVING arg_max(is_live, line_no)
    ), cells AS (
        SELECT id, line_no, column_name, value, unchanged FROM survivors JOIN fields USING (line_no)
        UNION ALL
        SELECT c.id, f.line_no, f.column_name, f.value, f.unchanged
        FROM cells AS c JOIN previous AS p ON p.line_no = c.line_no
        JOIN fields AS f ON f.line_no = p.earlier_line AND f.column_name = c.column_name
        WHERE c.unchanged
    )
    SELECT id AS {key}, {pivot_exprs} FROM cells GROUP BY id
    )"""


CHANGELOG_TO_REPLICA = f"""
SELECT * REPLACE ({time("modificado_em")} AS modificado_em)
FROM {_build_log_replay_query("financeiro.clientes", "cliente_id", whole("value"), ["nome", "cidade", "modificado_em", "observacao"])}
"""

_MOVEMENT_LOG_COLUMNS = [
    "data_movimento",
    "valor",
    "cliente_id",
    "modificado_em",
    "Já Conferido",
]

CHANGELOG_TO_MOVEMENTS = f"""
SELECT id, data_movimento, valor, {whole("cliente_id")} AS cliente_id, {time("modificado_em")} AS modificado_em,
    CASE "Já Conferido" WHEN 'true' THEN true WHEN 'false' THEN false END AS ja_conferido
FROM {_build_log_replay_query("financeiro.movimentos_financeiros", "id", "value", _MOVEMENT_LOG_COLUMNS)}
"""

ROUTED_LOG_TO_REPLICAS = f"""
SELECT source_table, row_key, cliente_id, nome, cidade, observacao, data_movimento, valor, ja_conferido, modificado_em
FROM (
    SELECT 'financeiro.clientes' AS source_table, cliente_id::VARCHAR AS row_key, * FROM ({CHANGELOG_TO_REPLICA})
    UNION ALL BY NAME
    SELECT 'financeiro.movimentos_financeiros' AS source_table, id AS row_key, * FROM ({CHANGELOG_TO_MOVEMENTS})
)
"""

_LIVE_MOVEMENTS = apply_movement_changes(
    "(SELECT * FROM movement_snapshots WHERE false)", "movement_changes"
)

STREAM_CUSTOMER_TOTALS = f"""
SELECT cliente_id, count(*) AS movements, coalesce(sum(valor * 100), 0)::BIGINT AS total_cents,
    max(data_movimento) AS last_date
FROM ({_LIVE_MOVEMENTS}) WHERE cliente_id IS NOT NULL GROUP BY cliente_id
"""

STREAM_MOVEMENTS_WITH_CUSTOMERS = f"""
SELECT id, data_movimento, valor, m.cliente_id, c.cliente_id IS NOT NULL AS has_customer, nome, cidade
FROM ({_LIVE_MOVEMENTS}) AS m LEFT JOIN {get_latest_by_commit_order(CUSTOMER_CHANGES, "cliente_id")} AS c
    ON c.cliente_id = m.cliente_id AND c.operacao <> 'DELETE'
"""

STREAM_CHANGE_RATES = f"""
SELECT time_bucket(INTERVAL 10 MINUTE, written) AS interval_start,
    count(*) FILTER (NOT late AND operacao = 'INSERT') AS inserts,
    count(*) FILTER (NOT late AND operacao = 'UPDATE') AS updates,
    count(*) FILTER (NOT late) - inserts - updates AS other_changes, count(*) FILTER (late) AS late_changes
FROM (
    SELECT operacao, {time("modificado_em")} AS written, landed_at > written + INTERVAL 1 HOUR AS late
    FROM {deduplicate_changes("movement_changes")}
)
WHERE written IS NOT NULL GROUP BY 1
"""

STREAM_LAND_STATEMENTS = STATEMENTS_WITH_ARRIVAL

STREAM_SILVER_STATEMENT = clean_statements(
    "statement_rows", also=", min(landed_at) AS first_landed_at"
)

STREAM_LEDGER = GOLD_LEDGER
