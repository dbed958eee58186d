"""Build the gold ledger by combining bank and card rows without double-counting card spending.

A card purchase appears on its invoice and is also included in the bank payment of that invoice.
When an account has an invoice for a month, the ledger keeps the purchases and drops that month's
invoice payments.

If silver statements are not materialized, pass their bronze rows as ``like``. Skewed accounts and
ids can then be detected without recomputing the silver transformation.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.dates import timestamp_ntz_literal, month_start
from tallylake.operators import membership
from tallylake.operators.skew import join_on, skew_join
from tallylake.plans import silver
from tallylake.storage.scratch import Scratch

# The bank's descriptions for an invoice payment, on the statement and on the next invoice respectively.
INVOICE_PAYMENT = "Pagamento de fatura"
PAYMENT_RECEIVED = "Pagamento recebido"

LEDGER_SCHEMA = "account_id bigint, data date, data_pgto date, debitocredito string, entidade string, tipo string, valor double"
LEDGER_COLUMNS = [column.split()[0] for column in LEDGER_SCHEMA.split(",")]

_ACCOUNT_MONTH_KEY = ["account_id", "month"]
_TRANSACTION_KEY = ["account_id", "identificador"]
_EXCLUSION_REASONS = {
    membership.LISTED: "shares_payment_id",
    membership.NULL_VALUE: "no_id",
    membership.NULL_IN_LIST: "payment_without_id",
}
_AT_THE_TIME, _BY_INVOICE, _BY_STATEMENT = range(3)


def get_card_rows(invoices: DataFrame) -> DataFrame:
    """Return the purchases and refunds in silver invoices that have a non-null description."""
    return invoices.filter(F.col("descricao") != PAYMENT_RECEIVED)


def get_invoice_payments(statements: DataFrame) -> DataFrame:
    """Return the card invoice payments in silver statements, with an added ``month`` column."""
    return statements.filter(F.col("descricao") == INVOICE_PAYMENT).withColumn(
        "month", month_start("data")
    )


def get_invoice_months(invoices: DataFrame) -> DataFrame:
    """Return the distinct (account_id, month) pairs with card rows due."""
    return (
        get_card_rows(invoices)
        .select("account_id", month_start("data_pgto").alias("month"))
        .distinct()
    )


def matched_payments(statements: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return the invoice payments with card rows due for the same account and ``month``."""
    return skew_join(
        get_invoice_payments(statements),
        get_invoice_months(invoices),
        _ACCOUNT_MONTH_KEY,
        "left_semi",
    )


def exclude_matched_payment_ids(
    statements: DataFrame, matched: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Return the bank rows whose id is NOT IN the ids of the account's ``matched`` payments.

    SQL null semantics apply: a single matched payment with a null id excludes all bank rows for its account.
    """
    return membership.not_in(statements, matched, "identificador", ["account_id"], like)


def get_bank_rows(
    statements: DataFrame,
    invoices: DataFrame,
    null_safe: bool = False,
    like: DataFrame | None = None,
) -> DataFrame:
    """Return the silver statement rows to include in the ledger.

    Uses ``exclude_matched_payment_ids`` by default. With ``null_safe``, only the matched payments
    and the rows that share their ids are excluded.
    """
    matched = matched_payments(statements, invoices)
    if not null_safe:
        return exclude_matched_payment_ids(statements, matched, like)
    like = statements if like is None else like
    payment_ids = matched.select(_TRANSACTION_KEY).distinct()
    return skew_join(
        _drop_matched_payments(statements, invoices),
        payment_ids,
        _TRANSACTION_KEY,
        "left_anti",
        like=like,
    )


def build_ledger(
    statements: DataFrame,
    invoices: DataFrame,
    null_safe: bool = False,
    like: DataFrame | None = None,
) -> DataFrame:
    """Build the ledger from silver data as the union of ``get_bank_rows`` and ``get_card_rows``."""
    bank_rows = get_bank_rows(statements, invoices, null_safe, like)
    return bank_rows.select(LEDGER_COLUMNS).union(
        get_card_rows(invoices).select(LEDGER_COLUMNS)
    )


def find_excluded_rows(statements: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return the rows of the materialized silver tables that the default ledger excludes, each with a ``reason``."""
    matched = Scratch(statements.sparkSession).keep_if_large(
        matched_payments(statements, invoices)
    )
    possible_matches = membership.possibly_in_list(
        statements, matched, "identificador", ["account_id"]
    )
    payment_month = F.when(F.col("descricao") == INVOICE_PAYMENT, month_start("data"))
    months = matched.select(
        *_ACCOUNT_MONTH_KEY, F.lit("matched_payment").alias("match")
    ).distinct()
    excluded_bank = join_on(
        possible_matches.withColumn("month", payment_month),
        months,
        _ACCOUNT_MONTH_KEY,
        "left",
    )
    description_is_null = F.isnull("descricao")
    excluded_card = invoices.filter(
        description_is_null | (F.col("descricao") == PAYMENT_RECEIVED)
    )

    columns = [
        "account_id",
        "debitocredito",
        "identificador",
        "data",
        "data_pgto",
        "descricao",
        "valor",
    ]
    card_reason = F.when(description_is_null, "no_description").otherwise(
        "payment_received"
    )
    return (
        excluded_bank.replace(_EXCLUSION_REASONS, subset="doubt")
        .select(*columns, F.coalesce("match", "doubt").alias("reason"))
        .union(
            excluded_card.withColumn("identificador", F.lit(None)).select(
                *columns, card_reason
            )
        )
    )


def build_ledger_as_of(
    statement_rows: DataFrame, invoice_rows: DataFrame, as_of: datetime
) -> DataFrame:
    """Build the ledger from bronze rows landed by ``as_of``, with each row's id, description and current ``status``.

    The set of matched payments only grows: first those known at ``as_of``, then those matched by later invoices,
    then those in later statements. A single pass therefore finds the stage, if any, at which each row is excluded.
    """
    scratch = Scratch(statement_rows.sparkSession)
    is_late = F.col("first_landed_at") > timestamp_ntz_literal(as_of)
    statements = scratch.keep_if_large(
        silver.clean_statements(statement_rows, with_first_landing=True)
    )
    invoices = scratch.keep_if_large(
        silver.clean_invoices(invoice_rows, with_first_landing=True)
    )
    months = get_card_rows(invoices).groupBy(
        "account_id", month_start("data_pgto").alias("month")
    )
    months = months.agg(F.bool_and(is_late).alias("invoiced_late"))
    stage = (
        F.when(is_late, _BY_STATEMENT)
        .when(F.col("invoiced_late"), _BY_INVOICE)
        .otherwise(_AT_THE_TIME)
    )
    matched = skew_join(
        get_invoice_payments(statements), months, _ACCOUNT_MONTH_KEY, "inner"
    ).withColumn("stage", stage)

    bank_rows = membership.add_excluded_since(
        statements.filter(~is_late), matched, "identificador", ["account_id"], "stage"
    )
    status = F.when(F.col("stage") == _BY_INVOICE, "withdrawn_by_invoice")
    status = status.when(
        F.col("stage") == _BY_STATEMENT, "withdrawn_by_statement"
    ).otherwise("kept")
    return (
        bank_rows.filter(~F.col("stage").eqNullSafe(_AT_THE_TIME))
        .unionByName(get_card_rows(invoices).filter(~is_late), allowMissingColumns=True)
        .select(*LEDGER_COLUMNS, "identificador", "descricao", status.alias("status"))
    )


def _drop_matched_payments(statements: DataFrame, invoices: DataFrame) -> DataFrame:
    """Remove matched payments from the statements. Only invoice payment rows go through the join."""
    unmatched = skew_join(
        get_invoice_payments(statements),
        get_invoice_months(invoices),
        _ACCOUNT_MONTH_KEY,
        "left_anti",
    )
    return statements.filter(~F.col("descricao").eqNullSafe(INVOICE_PAYMENT)).union(
        unmatched.drop("month")
    )
