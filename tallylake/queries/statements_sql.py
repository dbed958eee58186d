"""DuckDB SQL equivalents of ``queries.statements``."""

from tallylake.queries.ledger_sql import NULL_SAFE_LEDGER_WITH_IDS, SILVER_STATEMENT
from tallylake.queries.values_sql import cents, month, parse_statement_date

_PARSED_STATEMENT_ROWS = f"(SELECT *, {parse_statement_date('data')} AS day, {cents('valor')} AS cents FROM statement_rows)"

FILE_LINEAGE = f"""
WITH files AS (
    SELECT account_id, arquivo_origem, min(landed_at) AS first_landed_at, count(*) AS row_count,
        min(day) AS first_date, max(day) AS last_date
    FROM {_PARSED_STATEMENT_ROWS} GROUP BY 1, 2
), credited AS (
    SELECT account_id, arquivo_origem FROM statement_rows JOIN files USING (account_id, arquivo_origem)
    QUALIFY row_number() OVER (
        PARTITION BY account_id, data, valor, identificador, descricao
        ORDER BY first_landed_at, arquivo_origem
    ) = 1
)
SELECT account_id, arquivo_origem, first_landed_at, row_count,
    (SELECT count(*) FROM credited AS c
     WHERE c.account_id = f.account_id AND c.arquivo_origem = f.arquivo_origem) AS new_entries,
    first_date, last_date
FROM files AS f
"""

STATEMENT_COVERAGE_GAPS = f"""
WITH covered AS (SELECT DISTINCT account_id, {month("day")} AS month FROM {_PARSED_STATEMENT_ROWS})
SELECT a.account_id, (a.month + INTERVAL 1 MONTH)::DATE AS first_month,
    (min(b.month) - INTERVAL 1 MONTH)::DATE AS last_month,
    date_diff('month', a.month, min(b.month)) - 1 AS months
FROM covered AS a JOIN covered AS b ON a.account_id = b.account_id AND a.month < b.month
GROUP BY a.account_id, a.month HAVING months > 0
"""

STATEMENT_CORRECTIONS_UPSERT = """
SELECT account_id, identificador, data, valor, descricao, arquivo_origem, first_landed_at, amended
FROM statement_rows JOIN (
    SELECT account_id, identificador, min(landed_at) AS first_landed_at,
        count(DISTINCT (data, valor, descricao)) > 1 AS amended
    FROM statement_rows GROUP BY 1, 2
) USING (account_id, identificador)
QUALIFY row_number() OVER (
    PARTITION BY account_id, identificador
    ORDER BY landed_at DESC, arquivo_origem DESC, data DESC NULLS LAST, valor DESC NULLS LAST,
        descricao DESC NULLS LAST
) = 1
"""

DAILY_BALANCE = f"""
WITH days AS (
    SELECT account_id, data AS day, sum(cents)::BIGINT AS net_cents, sum(greatest(-cents, 0)) AS spent
    FROM (SELECT *, {cents("valor")} AS cents FROM ({SILVER_STATEMENT}))
    WHERE data IS NOT NULL AND cents IS NOT NULL GROUP BY 1, 2
), balances AS (
    SELECT d.account_id, d.day, d.net_cents, sum(e.net_cents)::BIGINT AS balance_cents,
        (sum(e.spent) FILTER (d.day - e.day <= 29))::BIGINT AS out_30d_cents
    FROM days AS d JOIN days AS e ON e.account_id = d.account_id AND e.day <= d.day GROUP BY 1, 2, 3
)
SELECT *, min(balance_cents) OVER (PARTITION BY account_id ORDER BY day) AS lowest_cents FROM balances
"""

INTERNAL_TRANSFERS = f"""
WITH legs AS (
    SELECT * FROM (
        SELECT DISTINCT identificador, account_id, day, cents FROM {_PARSED_STATEMENT_ROWS}
        WHERE day IS NOT NULL AND cents <> 0
    ) QUALIFY count(*) OVER (PARTITION BY identificador) = 2
)
SELECT identificador, s.account_id AS from_account, r.account_id AS to_account,
    s.day AS sent_on, r.day AS received_on, r.cents
FROM legs AS s JOIN legs AS r USING (identificador)
WHERE r.cents > 0 AND s.cents = -r.cents AND s.account_id <> r.account_id
"""

TRANSFER_GROUPS = f"""
WITH RECURSIVE transfers AS MATERIALIZED ({INTERNAL_TRANSFERS}),
links AS (
    SELECT unnest([from_account, to_account]) AS a, unnest([to_account, from_account]) AS b FROM transfers
),
reach (account_id, other) AS (
    SELECT DISTINCT account_id, account_id FROM statement_rows
    UNION SELECT account_id, b FROM reach JOIN links ON a = other
)
SELECT account_id, min(other) AS group_id, count(DISTINCT other) AS group_size,
    coalesce(sum(cents), 0)::BIGINT AS internal_cents
FROM reach LEFT JOIN transfers ON from_account = other GROUP BY account_id
"""

HOUSEHOLD_CASH_FLOW = f"""
SELECT group_id, {month("data_pgto")} AS month, count(DISTINCT account_id) AS accounts,
    coalesce(sum(cents) FILTER (cents > 0 AND NOT internal), 0)::BIGINT AS in_cents,
    coalesce(-sum(cents) FILTER (cents < 0 AND NOT internal), 0)::BIGINT AS out_cents,
    coalesce(-sum(cents) FILTER (cents < 0 AND internal), 0)::BIGINT AS internal_cents
FROM (
    SELECT account_id, data_pgto, {cents("valor")} AS cents, false AS internal FROM ({NULL_SAFE_LEDGER_WITH_IDS})
    WHERE (identificador IN (SELECT identificador FROM ({INTERNAL_TRANSFERS}))) IS NOT TRUE
    UNION ALL
    SELECT unnest([from_account, to_account]), unnest([sent_on, received_on]), unnest([-cents, cents]), true
    FROM ({INTERNAL_TRANSFERS})
) JOIN ({TRANSFER_GROUPS}) USING (account_id)
WHERE data_pgto IS NOT NULL AND cents IS NOT NULL GROUP BY 1, 2
"""

TRANSFER_TRACE = f"""
WITH RECURSIVE transfers AS MATERIALIZED ({INTERNAL_TRANSFERS}),
routes (account_id, arrival, hops) AS (
    (SELECT from_account, DATE '2024-01-01', 0::BIGINT FROM transfers
     GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
    UNION
    SELECT to_account, greatest(sent_on, received_on), hops + 1
    FROM routes JOIN transfers ON from_account = account_id AND sent_on >= arrival
    WHERE hops < (SELECT count(DISTINCT to_account) FROM transfers)
)
SELECT account_id, min(arrival) AS reached_on, min(hops) AS hops FROM routes GROUP BY account_id
"""
