"""DuckDB SQL equivalents of the queries in ``queries.changes``."""

from tallylake.queries.snapshots_sql import (
    MOVEMENT_VALUES,
    SNAPSHOT_LOAD_CUSTOMERS,
    differing_columns,
    select_snapshot,
    select_cleaned_customers,
)
from tallylake.queries.values_sql import amount, date, month, time, whole

_IS_VALID_OPERATION = "operacao IN ('INSERT', 'UPDATE', 'DELETE')"
_PARSERS = {
    "id": whole,
    "data_movimento": date,
    "valor": amount,
    "cliente_id": whole,
    "modificado_em": time,
}
_TYPED_COLUMNS = ", ".join(
    f"{_PARSERS[name](name)} AS {name}" for name in MOVEMENT_VALUES
)

CUSTOMER_CHANGES = f"""(
    SELECT * REPLACE ({whole("cliente_id")} AS cliente_id, {time("modificado_em")} AS modificado_em)
    FROM customer_changes
)"""


def deduplicate_changes(changes: str) -> str:
    """Return SQL that deduplicates changes by ``seq``, keeping the earliest arrival."""
    return f"(SELECT * FROM {changes} QUALIFY row_number() OVER (PARTITION BY seq ORDER BY landed_at) = 1)"


def get_latest_by_commit_order(changes: str, key: str) -> str:
    """Return SQL that selects the latest valid change per key in commit order."""
    return f"""(
        SELECT * FROM {changes} WHERE {key} IS NOT NULL AND {_IS_VALID_OPERATION}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY seq DESC, landed_at DESC) = 1
    )"""


def apply_movement_changes(snapshot: str, changes: str) -> str:
    """Return SQL that applies changes to a movement snapshot and casts the value columns."""
    return f"""
    WITH latest AS {get_latest_by_commit_order(changes, "id")}
    SELECT id, {_TYPED_COLUMNS}, seq AS last_seq FROM latest WHERE operacao <> 'DELETE'
    UNION ALL SELECT id, {_TYPED_COLUMNS}, NULL FROM {snapshot} WHERE id NOT IN (SELECT id FROM latest)
    """


def _build_quality_query(source: str, changes: str, key: str, column: str) -> str:
    is_valid = (
        _IS_VALID_OPERATION
        if column == "operacao"
        else f"{_PARSERS[column](column)} IS NOT NULL"
    )
    should_check = (
        "true" if column in (key, "operacao") else "operacao IS DISTINCT FROM 'DELETE'"
    )
    return f"""
    SELECT '{source}' AS source, landed_at::DATE AS day, '{column}' AS column_name,
        count(*) FILTER ({should_check}) AS checked, count(*) FILTER ({should_check} AND {column} IS NULL) AS missing,
        count({column}) FILTER ({should_check} AND NOT ({is_valid})) AS unreadable
    FROM {changes} GROUP BY 2
    """


_VALID_MOVEMENT_CHANGES = f"(SELECT * FROM {deduplicate_changes('movement_changes')} WHERE id IS NOT NULL AND {_IS_VALID_OPERATION})"
_FAILED_COLUMNS = ", ".join(
    f"CASE WHEN c.{name} IS NOT NULL AND {parser(f'c.{name}')} IS NULL THEN '{name}' END"
    for name, parser in _PARSERS.items()
)

CONFORM_TYPES = f"""
SELECT seq, {whole("id")} AS id, {_TYPED_COLUMNS}, operacao, landed_at, concat_ws(',', {_FAILED_COLUMNS}) AS failed_columns
FROM movement_changes AS c
"""

LATEST_CHANGE_PER_KEY = f"""
SELECT cliente_id, nome, cidade, modificado_em, operacao, seq FROM {CUSTOMER_CHANGES}
WHERE cliente_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY cliente_id ORDER BY modificado_em DESC NULLS LAST, seq DESC, landed_at DESC
) = 1
"""

_MERGED_COLUMNS = ", ".join(
    f"CASE WHEN outcome IN ('updated', 'inserted') THEN c.{name} WHEN outcome <> 'deleted' THEN t.{name} END"
    f" AS {name}"
    for name in ("nome", "cidade", "modificado_em")
)

MERGE_OUTCOMES = f"""
SELECT cliente_id, t.cliente_id IS NOT NULL AND c.cliente_id IS NOT NULL AS matched,
    CASE
        WHEN c.cliente_id IS NULL THEN 'untouched'
        WHEN t.cliente_id IS NOT NULL AND operacao = 'DELETE' THEN 'deleted'
        WHEN t.cliente_id IS NOT NULL AND operacao = 'UPDATE' THEN 'updated'
        WHEN t.cliente_id IS NULL AND operacao IN ('INSERT', 'UPDATE') THEN 'inserted'
        ELSE 'ignored'
    END AS outcome,
    {_MERGED_COLUMNS}
FROM ({SNAPSHOT_LOAD_CUSTOMERS}) AS t FULL JOIN ({LATEST_CHANGE_PER_KEY}) AS c USING (cliente_id)
"""

CUSTOMER_HISTORY = f"""
WITH events AS (
    SELECT * FROM {deduplicate_changes(CUSTOMER_CHANGES)} WHERE cliente_id IS NOT NULL AND {_IS_VALID_OPERATION}
    WINDOW w AS (PARTITION BY cliente_id ORDER BY seq)
    QUALIFY operacao = 'DELETE' OR coalesce(lag(operacao) OVER w, 'DELETE') = 'DELETE'
        OR nome IS DISTINCT FROM lag(nome) OVER w OR cidade IS DISTINCT FROM lag(cidade) OVER w
), closed AS (
    SELECT *, lead(seq) OVER w AS to_seq, lead(operacao) OVER w AS closed_by FROM events
    WINDOW w AS (PARTITION BY cliente_id ORDER BY seq)
)
SELECT cliente_id, row_number() OVER (PARTITION BY cliente_id ORDER BY seq) AS version_no, nome, cidade,
    seq AS from_seq, to_seq, modificado_em AS valid_from,
    CASE WHEN to_seq IS NULL THEN 'current' WHEN closed_by = 'DELETE' THEN 'deleted' ELSE 'replaced' END AS state
FROM closed WHERE operacao <> 'DELETE'
"""

CHANGE_BEFORE_AFTER = f"""
SELECT *, ((coalesce(valor_after, 0) - coalesce(valor_before, 0)) * 100)::BIGINT AS delta_cents
FROM (
    SELECT seq, id, operacao, lag(seq) OVER w AS previous_seq, lag(valor_after) OVER w AS valor_before,
        valor_after, lag(cliente_after) OVER w AS cliente_before, cliente_after
    FROM (
        SELECT *, CASE WHEN operacao <> 'DELETE' THEN {amount("valor")} END AS valor_after,
            CASE WHEN operacao <> 'DELETE' THEN {whole("cliente_id")} END AS cliente_after
        FROM {_VALID_MOVEMENT_CHANGES}
    )
    WINDOW w AS (PARTITION BY id ORDER BY seq)
)
"""

_LAST_VALUES = ", ".join(
    f"CASE WHEN k.operacao <> 'DELETE' THEN {name} END AS {name}"
    for name in MOVEMENT_VALUES
)

CHANGE_COMPACTION = f"""
SELECT id,
    CASE
        WHEN k.operacao = 'DELETE' THEN 'DELETE'
        WHEN first_value(k.operacao) OVER w = 'INSERT' THEN 'INSERT'
        ELSE 'UPDATE'
    END AS operacao,
    {_LAST_VALUES}, min(seq) OVER w AS first_seq, seq AS last_seq, count(*) OVER w AS changes
FROM {_VALID_MOVEMENT_CHANGES} AS k WINDOW w AS (PARTITION BY id ORDER BY seq) QUALIFY lead(seq) OVER w IS NULL
"""

CHANGE_QUALITY_REPORT = " UNION ALL ".join(
    [
        _build_quality_query("customers", "customer_changes", "cliente_id", c)
        for c in ("cliente_id", "modificado_em", "operacao")
    ]
    + [
        _build_quality_query("movements", "movement_changes", "id", c)
        for c in (*_PARSERS, "operacao")
    ]
)

LATE_AND_RESENT_CHANGES = """
WITH deliveries AS (SELECT DISTINCT seq, landed_at, id, operacao FROM movement_changes)
SELECT seq, landed_at, id, operacao, CASE WHEN resent THEN 'resent' ELSE 'overtaken' END AS problem, newer_seq
FROM (
    SELECT *,
        EXISTS (SELECT 1 FROM deliveries AS e WHERE e.seq = d.seq AND e.landed_at < d.landed_at) AS resent,
        (SELECT max(e.seq) FROM deliveries AS e
         WHERE e.id = d.id AND e.seq > d.seq AND e.landed_at < d.landed_at) AS newer_seq
    FROM deliveries AS d
)
WHERE resent OR newer_seq IS NOT NULL
"""

CHANGE_SEQUENCE_FAULTS = f"""
SELECT seq, id, operacao, previous_seq,
    CASE
        WHEN operacao = 'INSERT' AND previous IN ('INSERT', 'UPDATE') THEN 'insert_of_live_row'
        WHEN operacao <> 'INSERT' AND previous = 'DELETE' THEN 'change_of_deleted_row'
        WHEN operacao <> 'INSERT' AND previous IS NULL AND id NOT IN (SELECT id FROM movement_snapshots)
            THEN 'unknown_row'
    END AS fault
FROM (
    SELECT *, lag(seq) OVER w AS previous_seq, lag(operacao) OVER w AS previous FROM {_VALID_MOVEMENT_CHANGES}
    WINDOW w AS (PARTITION BY id ORDER BY seq)
)
WHERE fault IS NOT NULL
"""

REPLICATION_LAG = f"""
WITH timed AS (
    SELECT 'customers' AS source, landed_at, modificado_em AS written FROM {deduplicate_changes(CUSTOMER_CHANGES)}
    UNION ALL
    SELECT 'movements', landed_at, {time("modificado_em")} FROM {deduplicate_changes("movement_changes")}
), days AS (
    SELECT source, landed_at::DATE AS day, count(*) AS changes,
        list_sort(list(floor((epoch_us(landed_at) - epoch_us(written)) / 1e6)::BIGINT)) AS lags
    FROM timed WHERE written IS NOT NULL GROUP BY 1, 2
)
SELECT source, day, changes, lags[(changes + 1) // 2] AS median_seconds,
    lags[(99 * changes + 99) // 100] AS p99_seconds, lags[-1] AS max_seconds,
    len([seconds FOR seconds IN lags IF seconds > 600]) AS overdue
FROM days
"""

_STATE_AS_OF = apply_movement_changes(
    select_snapshot(
        "(SELECT * FROM movement_snapshots WHERE taken_at <= '2025-03-08')", "max"
    ),
    "(SELECT * FROM movement_changes WHERE landed_at <= '2025-03-08')",
)

MOVEMENTS_AS_OF = f"""
SELECT * EXCLUDE (last_seq), CASE WHEN last_seq IS NULL THEN 'snapshot' ELSE 'change' END AS origin
FROM ({_STATE_AS_OF})
"""

_LATEST_SNAPSHOT = select_snapshot("movement_snapshots", "max")
_CHANGES_UP_TO_CUTOFF = """(
    SELECT * FROM movement_changes WHERE seq <= (
        SELECT max(seq) FROM movement_changes WHERE landed_at <= (SELECT max(taken_at) FROM movement_snapshots)
    )
)"""

REPLICA_RECONCILIATION = f"""
SELECT id, CASE WHEN r.id IS NULL THEN 'missing' WHEN s.id IS NULL THEN 'extra' ELSE 'different' END AS finding,
    CASE WHEN finding = 'different' THEN {differing_columns("r", "s")} END AS differing_columns
FROM ({apply_movement_changes(select_snapshot("movement_snapshots", "min"), _CHANGES_UP_TO_CUTOFF)}) AS r
FULL JOIN (SELECT id, {_TYPED_COLUMNS} FROM {_LATEST_SNAPSHOT}) AS s USING (id)
WHERE differing_columns IS DISTINCT FROM ''
"""

_ENTRY_COLUMNS = f"id, {month('data_movimento')} AS month, valor"
_IS_ENTRY = "data_movimento IS NOT NULL AND valor IS NOT NULL"

MONTH_RESTATEMENTS = f"""
WITH b AS (SELECT {_ENTRY_COLUMNS} FROM (SELECT id, {_TYPED_COLUMNS} FROM {_LATEST_SNAPSHOT}) WHERE {_IS_ENTRY}),
a AS (SELECT {_ENTRY_COLUMNS} FROM ({apply_movement_changes(_LATEST_SNAPSHOT, "movement_changes")}) WHERE {_IS_ENTRY})
SELECT month, coalesce(sum(b.valor * 100), 0)::BIGINT AS before_cents,
    coalesce(sum(a.valor * 100), 0)::BIGINT AS after_cents, count(*) - count(b.id) AS added,
    count(*) - count(a.id) AS removed, count(*) FILTER (a.valor <> b.valor) AS revalued
FROM b FULL JOIN a USING (id, month) GROUP BY month
"""

MOVEMENT_CITY_AT_TIME = f"""
WITH m AS (
    SELECT seq, id, {whole("cliente_id")} AS cliente_id FROM {deduplicate_changes("movement_changes")}
    WHERE operacao = 'INSERT'
), c AS (SELECT * FROM {deduplicate_changes(CUSTOMER_CHANGES)} WHERE {_IS_VALID_OPERATION})
SELECT m.*, c.seq AS customer_seq,
    CASE
        WHEN c.operacao = 'DELETE' THEN 'deleted'
        WHEN c.seq IS NOT NULL THEN 'live'
        WHEN s.cliente_id IS NOT NULL THEN 'snapshot'
        ELSE 'unseen'
    END AS customer_state,
    CASE customer_state WHEN 'live' THEN c.cidade WHEN 'snapshot' THEN s.cidade END AS cidade
FROM m ASOF LEFT JOIN c ON c.cliente_id = m.cliente_id AND m.seq > c.seq
LEFT JOIN ({select_cleaned_customers("min")}) AS s ON s.cliente_id = m.cliente_id
"""
