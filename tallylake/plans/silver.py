"""Clean bronze bank statements and card invoices into a common silver schema.

Silver rows have ``data`` (transaction date), ``data_pgto`` (payment date),
``descricao``, ``debitocredito`` (bank or card), ``tipo`` (paid or received), ``valor`` (negative for
outflows) and ``entidade`` (counterparty).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.text import due_date, merchant, other_party
from tallylake.functions.values import day_first_date
from tallylake.operators.incremental import unseen, prune_by_range

# Ledger labels for a transaction's source and direction.
BANK, CARD = "Debito", "Credito"
PAID, RECEIVED = "PAGO", "RECEBIDO"

# Rows that match on all of these columns are duplicates of the same transaction.
STATEMENT_DEDUP_KEY = ("account_id", "identificador", "data", "descricao", "valor")
INVOICE_DEDUP_KEY = ("account_id", "data", "data_pgto", "descricao", "valor")

_COMMON_SCHEMA = (
    "data date, data_pgto date, descricao string, debitocredito string, tipo string, "
    "valor double, entidade string"
)
STATEMENT_SCHEMA = f"account_id bigint, identificador string, {_COMMON_SCHEMA}"
INVOICE_SCHEMA = f"account_id bigint, {_COMMON_SCHEMA}"


def clean_statements(
    bronze_df: DataFrame,
    known: DataFrame | None = None,
    with_first_landing: bool = False,
) -> DataFrame:
    """Return one silver row per bank transaction, deduplicated across exports.

    Transactions already in the silver DataFrame ``known`` are excluded. ``with_first_landing`` adds
    ``first_landed_at``, the earliest landing time among a transaction's duplicates.
    """
    landing_cols = (
        [F.col("landed_at").alias("first_landed_at")] if with_first_landing else []
    )
    parsed_df = bronze_df.withColumn("data", day_first_date("data")).select(
        *STATEMENT_DEDUP_KEY, *landing_cols
    )
    deduped_df = _deduplicate(parsed_df, known, STATEMENT_DEDUP_KEY)
    return deduped_df.select(
        "account_id",
        "identificador",
        "data",
        F.col("data").alias("data_pgto"),
        "descricao",
        F.lit(BANK).alias("debitocredito"),
        F.when(F.col("valor") < 0, PAID).otherwise(RECEIVED).alias("tipo"),
        "valor",
        other_party("descricao").alias("entidade"),
        *[name for name in deduped_df.columns if name not in STATEMENT_DEDUP_KEY],
    )


def clean_invoices(
    bronze_df: DataFrame,
    known: DataFrame | None = None,
    with_first_landing: bool = False,
) -> DataFrame:
    """Return one silver row per distinct invoice charge, using the ledger's sign convention.

    Invoices have no transaction ids, so identical purchases on the same day collapse into one row. Charges already
    in the silver DataFrame ``known`` are excluded. See ``clean_statements`` for ``with_first_landing``.
    """
    landing_cols = (
        [F.col("landed_at").alias("first_landed_at")] if with_first_landing else []
    )
    charges_df = bronze_df.select(
        "account_id",
        F.col("date").alias("data"),
        due_date("arquivo_origem").alias("data_pgto"),
        F.col("title").alias("descricao"),
        # Subtract from zero instead of negating to avoid producing -0.0.
        (0.0 - F.col("amount")).alias("valor"),
        *landing_cols,
    )
    deduped_df = _deduplicate(charges_df, known, INVOICE_DEDUP_KEY)
    return deduped_df.select(
        "account_id",
        "data",
        "data_pgto",
        "descricao",
        F.lit(CARD).alias("debitocredito"),
        F.lit(PAID).alias("tipo"),
        "valor",
        merchant("descricao").alias("entidade"),
        *[name for name in deduped_df.columns if name not in INVOICE_DEDUP_KEY],
    )


def _deduplicate(
    df: DataFrame, known: DataFrame | None, key_cols: tuple[str, ...]
) -> DataFrame:
    """Deduplicate on ``key_cols``, excluding keys in ``known`` and taking the minimum of each non-key column."""
    if known is not None:
        return unseen(df, prune_by_range(known, df, "data"), key_cols)
    min_aggs = [F.min(name).alias(name) for name in df.columns if name not in key_cols]
    return df.groupBy(*key_cols).agg(*min_aggs) if min_aggs else df.distinct()
