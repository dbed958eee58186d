"""DuckDB SQL equivalents of ``queries.snapshots``."""

from tallylake.queries.values_sql import amount, date, month, time, whole
from tallylake.sources.registry import SALES_TABLES

MOVEMENT_VALUES = ("data_movimento", "valor", "cliente_id", "modificado_em")


def select_snapshot(archive_table: str, agg_func: str) -> str:
    """Build a subquery that selects the earliest ('min') or latest ('max') snapshot."""
    return f"(SELECT * FROM {archive_table} WHERE taken_at = (SELECT {agg_func}(taken_at) FROM {archive_table}))"


def differing_columns(left: str, right: str) -> str:
    """Build an expression for the comma-separated names of the columns that differ between two movements."""
    case_exprs = [
        f"CASE WHEN {left}.{name} IS DISTINCT FROM {right}.{name} THEN '{name}' END"
        for name in MOVEMENT_VALUES
    ]
    return f"concat_ws(',', {', '.join(case_exprs)})"


def select_cleaned_customers(agg_func: str) -> str:
    """Build a query for the cleaned customers in the earliest ('min') or latest ('max') snapshot."""
    return f"""
    SELECT id AS cliente_id, {_normalize_nulls("nome")}, {_normalize_nulls("cidade")},
        {time("modificado_em")} AS modificado_em
    FROM (SELECT *, {whole("cliente_id")} AS id FROM {select_snapshot("customer_snapshots", agg_func)}) AS s
    WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY s.cliente_id) = 1
    """


def _normalize_nulls(column: str) -> str:
    return f"CASE WHEN {column} NOT IN ('None', 'NaT', 'nan') THEN {column} END AS {column}"


SNAPSHOT_LOAD_FOLDER = f"""
SELECT {whole("cliente_id")} AS cliente_id, nome, cidade, {time("modificado_em")} AS modificado_em
FROM customer_snapshots
"""

SNAPSHOT_LOAD_CUSTOMERS = select_cleaned_customers("max")

SNAPSHOT_LOAD_MOVEMENTS = f"""
SELECT id, {_normalize_nulls("data_movimento")}, {_normalize_nulls("valor")},
    {whole("cliente_id")} AS cliente_id, {time("modificado_em")} AS modificado_em
FROM {select_snapshot("movement_snapshots", "max")}
"""

SNAPSHOT_DIFF = f"""
WITH times AS (
    SELECT taken_at, lead(taken_at) OVER (ORDER BY taken_at) AS next_at
    FROM (SELECT DISTINCT taken_at FROM movement_snapshots)
), earlier AS (
    SELECT * REPLACE (next_at AS taken_at) FROM (FROM movement_snapshots JOIN times USING (taken_at))
    WHERE next_at IS NOT NULL
), later AS (
    SELECT * FROM movement_snapshots WHERE taken_at IN (SELECT next_at FROM times)
)
SELECT taken_at, id,
    CASE WHEN earlier.id IS NULL THEN 'INSERT' WHEN later.id IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS operacao,
    CASE WHEN operacao = 'UPDATE' THEN {differing_columns("earlier", "later")} END AS changed_columns,
    later.data_movimento, later.valor, later.cliente_id, later.modificado_em
FROM earlier FULL JOIN later USING (taken_at, id)
WHERE changed_columns IS DISTINCT FROM ''
"""

MOVEMENTS_WITHOUT_CUSTOMER = f"""
SELECT * FROM (SELECT taken_at, id, {whole("cliente_id")} AS cliente_id, valor FROM movement_snapshots) AS m
WHERE cliente_id NOT IN (
    SELECT {whole("c.cliente_id")} FROM customer_snapshots AS c WHERE c.taken_at = m.taken_at
)
"""

SILVER_MOVEMENTS = f"""
SELECT id, {date("data_movimento")} AS data_movimento, {amount("valor")} AS valor, m.cliente_id,
    CASE WHEN m.cliente_id IS NULL THEN 'none' WHEN c.cliente_id IS NULL THEN 'unknown' ELSE 'found' END
        AS customer_status,
    nome, cidade
FROM ({SNAPSHOT_LOAD_MOVEMENTS}) AS m LEFT JOIN ({SNAPSHOT_LOAD_CUSTOMERS}) AS c ON c.cliente_id = m.cliente_id
"""

CITY_MONTHLY_TOTALS = f"""
SELECT *, rank() OVER (PARTITION BY month ORDER BY total_cents DESC) AS place
FROM (
    SELECT coalesce(cidade, '(unknown)') AS city, {month("data_movimento")} AS month, count(*) AS movements,
        count(DISTINCT cliente_id) AS customers, sum(valor * 100)::BIGINT AS total_cents
    FROM ({SILVER_MOVEMENTS}) WHERE data_movimento IS NOT NULL AND valor IS NOT NULL GROUP BY 1, 2
)
"""

FULL_LOAD_TABLES = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS source_table, '{column}' AS column_name, count(*) AS row_count,
        count({column}) AS filled, count(DISTINCT {column}) AS distinct_values
    FROM {table.name}
    """ for table in SALES_TABLES for column in table.schema().names)
