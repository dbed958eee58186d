"""DuckDB SQL equivalents of the queries in ``queries.ledger``."""

from tallylake.queries.landing_sql import LAND_INVOICES, LAND_STATEMENTS
from tallylake.queries.values_sql import (
    cents,
    parse_exact_date,
    merchant,
    month,
    parse_statement_date,
    trim_spaces,
)

DUE_DATE = parse_exact_date("substr(arquivo_origem, 8, 10)")

_COLUMNS = "account_id, data, data_pgto, debitocredito, entidade, tipo, valor"
_PAYMENT_IDS = "(SELECT identificador FROM bank AS p WHERE p.is_matched AND p.account_id = bank.account_id)"
_BANK_FILTER = f"identificador NOT IN {_PAYMENT_IDS}"
_BANK_FILTER_NULL_SAFE = f"NOT is_matched AND ({_BANK_FILTER}) IS NOT FALSE"


def clean_statements(bronze: str, also: str = "") -> str:
    """Return SQL that cleans and deduplicates ``bronze``; ``also`` adds aggregates over each group of duplicates."""
    return f"""
    SELECT account_id, identificador, day AS data, day AS data_pgto, descricao, 'Debito' AS debitocredito,
        CASE WHEN valor < 0 THEN 'PAGO' ELSE 'RECEBIDO' END AS tipo, valor,
        regexp_extract(descricao, ' - ([^-0-9]+)', 1) AS entidade {also}
    FROM (SELECT *, {parse_statement_date("data")} AS day FROM {bronze})
    GROUP BY account_id, identificador, day, descricao, valor
    """


def _clean_invoices(bronze: str) -> str:
    return f"""
    SELECT DISTINCT account_id, date AS data, {DUE_DATE} AS data_pgto, title AS descricao,
        'Credito' AS debitocredito, 'PAGO' AS tipo, 0 - amount AS valor, {merchant("title")} AS entidade
    FROM {bronze}
    """


def _build_silver_ctes(
    statements: str = "statement_rows", invoices: str = "invoice_rows"
) -> str:
    return f"""
    WITH invoices AS ({_clean_invoices(invoices)}),
    card AS (SELECT * FROM invoices WHERE descricao <> 'Pagamento recebido'),
    bank AS (
        SELECT *, descricao IS NOT DISTINCT FROM 'Pagamento de fatura' AND EXISTS (
            SELECT 1 FROM card
            WHERE card.account_id = s.account_id AND {month("card.data_pgto")} = {month("s.data")}
        ) AS is_matched
        FROM ({clean_statements(statements)}) AS s
    )"""


def _build_ledger_query(
    statements: str = "statement_rows",
    invoices: str = "invoice_rows",
    kept: str = _BANK_FILTER,
) -> str:
    return f"""{_build_silver_ctes(statements, invoices)}
    SELECT {_COLUMNS} FROM bank WHERE {kept} UNION ALL SELECT {_COLUMNS} FROM card
    """


SILVER_STATEMENT = clean_statements("statement_rows")

SILVER_INVOICE = _clean_invoices("invoice_rows")

GOLD_LEDGER = _build_ledger_query()

GOLD_LEDGER_NULL_SAFE = _build_ledger_query(kept=_BANK_FILTER_NULL_SAFE)

NULL_SAFE_LEDGER_WITH_IDS = f"""{_build_silver_ctes()}
SELECT {_COLUMNS}, identificador FROM bank WHERE {_BANK_FILTER_NULL_SAFE} UNION ALL SELECT {_COLUMNS}, NULL FROM card
"""

_PAST_STATEMENTS, _PAST_INVOICES = (
    f"(SELECT * FROM {table} WHERE landed_at <= '2024-07-01')"
    for table in ("statement_rows", "invoice_rows")
)


def _is_excluded(statements: str) -> str:
    """Return a SQL predicate for whether a ``past`` row is excluded, given ``statements`` and all invoices."""
    matched_payments = (
        f"({_build_silver_ctes(statements)} SELECT * FROM bank WHERE is_matched)"
    )
    payment_ids = f"SELECT identificador FROM {matched_payments} AS m WHERE m.account_id = past.account_id"
    return f"(identificador NOT IN ({payment_ids})) IS NOT TRUE"


LEDGER_AS_OF = f"""
SELECT *, CASE WHEN debitocredito = 'Credito' THEN 'kept'
    WHEN {_is_excluded(_PAST_STATEMENTS)} THEN 'withdrawn_by_invoice'
    WHEN {_is_excluded("statement_rows")} THEN 'withdrawn_by_statement' ELSE 'kept' END AS status
FROM (
    {_build_silver_ctes(_PAST_STATEMENTS, _PAST_INVOICES)}
    SELECT {_COLUMNS}, identificador, descricao FROM bank WHERE {_BANK_FILTER}
    UNION ALL SELECT {_COLUMNS}, NULL, descricao FROM card
) AS past
"""

EXPORTS_TO_LEDGER = _build_ledger_query(f"({LAND_STATEMENTS})", f"({LAND_INVOICES})")

LEDGER_INCREMENTAL_REFRESH = _build_ledger_query(
    f"(SELECT * FROM statement_rows UNION ALL BY NAME {LAND_STATEMENTS})",
    f"(SELECT * FROM invoice_rows UNION ALL BY NAME {LAND_INVOICES})",
)

INVOICE_PAYMENT_MATCHES = f"""{_build_silver_ctes()}
SELECT account_id, identificador, data, valor, {month("data")} AS month FROM bank WHERE is_matched
"""

LEDGER_EXCLUSIONS = f"""{_build_silver_ctes()}
SELECT account_id, debitocredito, identificador, data, data_pgto, descricao, valor,
    CASE
        WHEN is_matched THEN 'matched_payment'
        WHEN identificador IN {_PAYMENT_IDS} THEN 'shares_payment_id'
        WHEN identificador IS NULL THEN 'no_id'
        ELSE 'payment_without_id'
    END AS reason
FROM bank WHERE ({_BANK_FILTER}) IS NOT TRUE
UNION ALL
SELECT account_id, debitocredito, NULL, data, data_pgto, descricao, valor,
    CASE WHEN descricao IS NULL THEN 'no_description' ELSE 'payment_received' END
FROM invoices WHERE (descricao <> 'Pagamento recebido') IS NOT TRUE
"""

LAYER_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, count(DISTINCT account_id) AS accounts FROM {relation}"
    for name, relation in {
        "bronze_statement": "statement_rows",
        "bronze_invoice": "invoice_rows",
        "silver_statement": f"({SILVER_STATEMENT})",
        "silver_invoice": f"({SILVER_INVOICE})",
        "gold_ledger": f"({GOLD_LEDGER})",
    }.items()
)

_LEDGER_IN_CENTS = f"(SELECT *, {cents('valor')} AS cents FROM ({GOLD_LEDGER}))"

MONTHLY_CASH_FLOW = f"""
WITH months AS (
    SELECT account_id, {month("data_pgto")} AS month, count(*) AS entries,
        sum(greatest(cents, 0))::BIGINT AS in_cents, sum(greatest(-cents, 0))::BIGINT AS out_cents,
        sum(CASE WHEN debitocredito = 'Credito' THEN greatest(-cents, 0) ELSE 0 END)::BIGINT AS card_out_cents,
        sum(cents)::BIGINT AS net_cents
    FROM {_LEDGER_IN_CENTS} WHERE data_pgto IS NOT NULL AND cents IS NOT NULL GROUP BY 1, 2
)
SELECT m.*, m.net_cents - p.net_cents AS change_cents
FROM months AS m LEFT JOIN months AS p
    ON p.account_id = m.account_id AND p.month + INTERVAL 1 MONTH = m.month
"""

LEDGER_SUBTOTALS = f"""
SELECT coalesce(period, 'all') AS month, coalesce(source, 'all') AS debitocredito,
    coalesce(direction, 'all') AS tipo, count(*) AS entries, count(DISTINCT account_id) AS accounts,
    coalesce(sum(cents), 0)::BIGINT AS total_cents, count(*) - count(cents) AS unusable
FROM (
    SELECT account_id, cents, coalesce(strftime(data, '%Y-%m'), 'unknown') AS period,
        debitocredito AS source, tipo AS direction
    FROM {_LEDGER_IN_CENTS}
)
GROUP BY CUBE (period, source, direction) HAVING count(*) > 0
"""

TOP_PAYEES = f"""
SELECT account_id, year,
    row_number() OVER (PARTITION BY account_id, year ORDER BY paid_cents DESC, payee) AS place,
    payee, paid_cents, payments, paid_cents / sum(paid_cents) OVER (PARTITION BY account_id, year) AS share
FROM (
    SELECT account_id, year(data) AS year, lower({trim_spaces("entidade")}) AS payee,
        sum(-cents)::BIGINT AS paid_cents, count(*) AS payments
    FROM {_LEDGER_IN_CENTS} WHERE data IS NOT NULL AND cents < 0 AND payee <> '' GROUP BY 1, 2, 3
)
QUALIFY place <= 5
"""
