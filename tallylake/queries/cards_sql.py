"""DuckDB reference SQL for ``queries.cards``."""

from tallylake.queries.ledger_sql import DUE_DATE, SILVER_INVOICE, SILVER_STATEMENT
from tallylake.queries.values_sql import cents, merchant, month, trim_spaces

_PARSED_INVOICE_ROWS = (
    f"(SELECT *, {cents('amount')} AS cents, {DUE_DATE} AS due_date FROM invoice_rows)"
)
_IS_PURCHASE = "date IS NOT NULL AND title IS NOT NULL AND cents > 0"
_CHARGES = f"(SELECT *, -{cents('valor')} AS charge FROM ({SILVER_INVOICE}))"

PURCHASES = f"SELECT DISTINCT account_id, date, title, cents FROM {_PARSED_INVOICE_ROWS} WHERE {_IS_PURCHASE}"

COLLAPSED_PURCHASES = f"""
SELECT account_id, due_date, date, title, cents, max(listed) AS purchases,
    cents * (max(listed) - 1) AS hidden_cents
FROM (
    SELECT account_id, due_date, date, title, cents, arquivo_origem, landed_at, count(*) AS listed
    FROM {_PARSED_INVOICE_ROWS} WHERE {_IS_PURCHASE} AND due_date IS NOT NULL GROUP BY ALL
)
GROUP BY 1, 2, 3, 4, 5 HAVING max(listed) > 1
"""

INVOICE_RECONCILIATION = f"""
WITH bills AS (
    SELECT account_id, {month("data_pgto")} AS month, sum(charge)::BIGINT AS billed FROM {_CHARGES}
    WHERE descricao <> 'Pagamento recebido' AND charge IS NOT NULL AND data_pgto IS NOT NULL GROUP BY 1, 2
), paid AS (
    SELECT account_id, {month("data")} AS month, -sum(cents)::BIGINT AS paid, count(*) AS payments
    FROM (SELECT *, {cents("valor")} AS cents FROM ({SILVER_STATEMENT}))
    WHERE descricao = 'Pagamento de fatura' AND cents IS NOT NULL AND data IS NOT NULL GROUP BY 1, 2
)
SELECT account_id, month, coalesce(billed, 0) AS billed_cents, coalesce(paid.paid, 0) AS paid_cents,
    coalesce(payments, 0) AS payments,
    CASE
        WHEN billed IS NULL THEN 'no_invoice'
        WHEN payments IS NULL THEN 'unpaid'
        WHEN paid.paid = billed THEN 'settled'
        WHEN paid.paid < billed THEN 'underpaid'
        ELSE 'overpaid'
    END AS status
FROM bills FULL JOIN paid USING (account_id, month)
"""

CARD_DEBT_BY_MONTH = f"""
WITH charges AS (
    SELECT account_id, charge, {month("data")} AS bought, {month("data_pgto")} AS due FROM {_CHARGES}
    WHERE descricao <> 'Pagamento recebido' AND charge IS NOT NULL
        AND data IS NOT NULL AND data_pgto IS NOT NULL
)
SELECT account_id, month, sum(charge * (bought = month)::INT)::BIGINT AS bought_cents,
    sum(charge * (due = month)::INT)::BIGINT AS due_cents,
    sum(charge * ((bought <= month)::INT - (due <= month)::INT))::BIGINT AS open_cents
FROM (SELECT DISTINCT account_id, unnest([bought, due]) AS month FROM charges)
JOIN charges USING (account_id) GROUP BY 1, 2
"""

INSTALLMENT_PLANS = f"""
WITH ended AS (
    SELECT *, regexp_extract(descricao, ' - [0-9]{{1,2}}/[0-9]{{1,2}}$') AS ending,
        TRY_CAST(string_split(ending[4:], '/')[1] AS BIGINT) AS k,
        TRY_CAST(string_split(ending, '/')[2] AS BIGINT) AS installments
    FROM {_CHARGES} WHERE data_pgto IS NOT NULL AND charge > 0
), parts AS (
    SELECT account_id, descricao[:-length(ending) - 1] AS merchant, installments,
        ({month("data_pgto")} - to_months((k - 1)::INT))::DATE AS first_month, k, charge
    FROM ended WHERE k BETWEEN 1 AND installments
)
SELECT account_id, merchant, installments, first_month, last_number,
    last_number - count(DISTINCT k) AS missing_numbers, sum(charge)::BIGINT AS billed_cents,
    (sum(charge) FILTER (k = last_number) * (installments - last_number))::BIGINT AS remaining_cents
FROM (
    SELECT *, max(k) OVER (PARTITION BY account_id, merchant, installments, first_month) AS last_number
    FROM parts
)
GROUP BY 1, 2, 3, 4, 5
"""

INSTALLMENT_SCHEDULE = f"""
SELECT account_id, month, count(*) AS plans, sum(remaining_cents // (installments - last_number))::BIGINT AS due_cents
FROM (
    SELECT *, (first_month + to_months(unnest(range(last_number, installments))::INT))::DATE AS month
    FROM ({INSTALLMENT_PLANS})
) AS coming
WHERE month > (SELECT max(due_date) FROM {_PARSED_INVOICE_ROWS} AS billed WHERE billed.account_id = coming.account_id)
GROUP BY 1, 2
"""

RECURRING_CHARGES = f"""
SELECT account_id, title, cents, min(date) AS first_date, max(date) AS last_date,
    count(DISTINCT month) AS months, count(*) AS charges
FROM (
    SELECT *, month - dense_rank() OVER (PARTITION BY account_id, title, cents ORDER BY month) AS run
    FROM (SELECT *, year(date) * 12 + month(date) AS month FROM ({PURCHASES}))
    WHERE NOT contains(title, ' - ')
)
GROUP BY account_id, title, cents, run HAVING months >= 3
"""

UNUSUAL_PURCHASES = f"""
SELECT *, count(*) OVER history AS history_purchases, (sum(cents) OVER history)::BIGINT AS history_cents
FROM ({PURCHASES})
WINDOW history AS (
    PARTITION BY account_id ORDER BY date RANGE BETWEEN INTERVAL 90 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY history_purchases >= 10 AND cents * history_purchases > 5 * history_cents
"""

REFUND_MATCHING = f"""
WITH RECURSIVE days AS MATERIALIZED (
    SELECT account_id, {merchant("title")} AS merchant, abs(cents) AS size,
        list_sort(list(DISTINCT date) FILTER (cents < 0)) AS refunds,
        list(DISTINCT date) FILTER (cents > 0) AS bought
    FROM {_PARSED_INVOICE_ROWS} WHERE date IS NOT NULL AND title <> 'Pagamento recebido' GROUP BY 1, 2, 3
), steps AS (
    SELECT *, 0 AS step, NULL::DATE AS taken FROM days
    UNION ALL
    SELECT account_id, merchant, size, refunds, unmatched, step + 1,
        list_max([day FOR day IN unmatched IF refunds[step + 1] - day BETWEEN 0 AND 60])
    FROM (SELECT *, [day FOR day IN bought IF day IS DISTINCT FROM taken] AS unmatched FROM steps)
    WHERE step < len(refunds)
)
SELECT account_id, merchant, size AS cents, refunds[step] AS refund_date, taken AS purchase_date
FROM steps WHERE step > 0
"""

# The merchant directory without its surrogate keys, which are unique but otherwise arbitrary.
MERCHANT_STATS = f"""
WITH spelled AS (
    SELECT *, count(*) OVER (PARTITION BY spelling) AS uses
    FROM (SELECT *, {trim_spaces(merchant("title"))} AS spelling FROM ({PURCHASES})) WHERE spelling <> ''
)
SELECT lower(spelling) AS merchant, first(spelling ORDER BY uses DESC, spelling) AS display_name,
    count(*) AS purchases, count(DISTINCT account_id) AS accounts,
    min(date) AS first_date, max(date) AS last_date
FROM spelled GROUP BY 1
"""

# levenshtein counts bytes (up to four per code point), so it is only a prefilter; the links CTE does the exact check.
MERCHANT_NAME_CLUSTERS = f"""
WITH RECURSIVE names AS MATERIALIZED (
    SELECT lower({trim_spaces(merchant("title"))}) AS name, count(*) AS row_count
    FROM invoice_rows WHERE title <> 'Pagamento recebido' AND name <> '' GROUP BY 1
), near AS MATERIALIZED (
    SELECT x.name AS a, y.name AS b
    FROM (SELECT name, unnest([length(name), length(name) - 1]) AS size FROM names) AS x
    JOIN names AS y ON length(y.name) = size
    WHERE size >= 8 AND levenshtein(x.name, y.name) <= 4
), links AS MATERIALIZED (
    SELECT unnest([a, b]) AS one, unnest([b, a]) AS two
    FROM (SELECT *, unnest(range(1, length(a) + 1)) AS i FROM near)
    WHERE a[:i - 1] || a[i + 1:] = CASE WHEN length(a) = length(b) THEN b[:i - 1] || b[i + 1:] ELSE b END
), reach (name, other) AS (
    SELECT name, name FROM names UNION SELECT name, two FROM reach JOIN links ON one = other
)
SELECT own.name, own.row_count, first(o.name ORDER BY o.row_count DESC, o.name) AS preferred_name,
    count(*) AS cluster_size
FROM names AS own JOIN reach ON reach.name = own.name JOIN names AS o ON o.name = reach.other
GROUP BY 1, 2
"""
