"""Build a merchant directory with stable ids from card invoices, and cluster misspelled merchant names."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.text import merchant, normalize_name
from tallylake.operators.graph import connected_components
from tallylake.operators.incremental import bloom_prefilter, unseen
from tallylake.operators.similarity import find_one_edit_edges
from tallylake.operators.skew import skew_join
from tallylake.plans.cards import purchases
from tallylake.plans.ledger import PAYMENT_RECEIVED
from tallylake.storage.keyed_table import KeyedTable
from tallylake.storage.lake import Lake
from tallylake.storage.scratch import Scratch

_ID_BUCKETS = 4096
_PURCHASE_SCHEMA = "account_id bigint, date date, title string, cents bigint"
_DIRECTORY_SCHEMA = (
    "merchant string, merchant_id bigint, display_name string, purchases bigint, accounts bigint, "
    "first_date date, last_date date"
)


def update_directory(lake: Lake, bronze_invoices: DataFrame, label: str) -> KeyedTable:
    """Upsert the merchants from a batch of invoice rows into the directory, preserving existing ids.

    Processed purchases are also stored, so a redelivered invoice is not counted twice.
    Only merchants with new purchases are rewritten.
    """
    purchase_table = lake.keyed("silver.card_purchases", _PURCHASE_SCHEMA)
    directory = lake.keyed("gold.merchants", _DIRECTORY_SCHEMA, key=["merchant"])

    purchase_table.append(
        purchases(bronze_invoices, known=purchase_table.read()), label
    )
    new_purchases = _with_merchant(purchase_table.written(label))
    prior_purchases = _with_merchant(purchase_table.read(without=label))
    existing_merchants = directory.read().select("merchant", "merchant_id", "accounts")
    merchants = (
        _compute_merchant_stats(new_purchases, prior_purchases)
        .join(_count_new_accounts(new_purchases, prior_purchases), "merchant", "left")
        .join(existing_merchants, "merchant", "left")
        .withColumn("accounts", F.zeroifnull("accounts") + F.zeroifnull("new_accounts"))
    )
    directory.upsert(
        _assign_ids(
            merchants,
            F.zeroifnull(existing_merchants.select(F.max("merchant_id")).scalar()),
        ),
        label,
    )
    return lake.publish(directory)


def cluster_merchant_names(
    bronze_invoices: DataFrame, min_length: int = 8
) -> DataFrame:
    """Cluster merchant names connected by single edits, and map each to its cluster's most frequent name.

    Names shorter than ``min_length`` remain singletons, since distinct short names can differ by one letter.
    """
    scratch = Scratch(bronze_invoices.sparkSession)
    names = scratch.keep(
        bronze_invoices.filter(F.col("title") != PAYMENT_RECEIVED)
        .groupBy(normalize_name(merchant("title")).alias("name"))
        .agg(F.count("*").alias("row_count"))
        .filter("name != ''")
        .withColumn("node", F.monotonically_increasing_id())
    )
    edges = find_one_edit_edges(
        names.filter(F.length("name") >= min_length), "node", "name"
    )
    with_components = names.join(connected_components(edges, scratch), "node", "left")
    members = scratch.keep_if_large(
        with_components.selectExpr(
            "name", "row_count", "coalesce(component, node) AS cluster"
        )
    )
    clusters = members.groupBy("cluster").agg(
        _most_frequent("name", "row_count").alias("preferred_name"),
        F.count("*").alias("cluster_size"),
    )
    return skew_join(members, clusters, ["cluster"]).drop("cluster")


def _with_merchant(purchases_df: DataFrame) -> DataFrame:
    with_spelling = purchases_df.select(
        "account_id", "date", F.trim(merchant("title")).alias("spelling")
    )
    return with_spelling.withColumn("merchant", F.lower("spelling")).filter(
        "spelling != ''"
    )


def _compute_merchant_stats(
    new_purchases: DataFrame, prior_purchases: DataFrame
) -> DataFrame:
    """Return the all-time most frequent spelling, purchase count and date range of merchants with new purchases."""
    prior_candidates = bloom_prefilter(
        prior_purchases, new_purchases.select("merchant")
    )
    combined_purchases = new_purchases.withColumn("is_new", F.lit(True)).unionByName(
        prior_candidates, allowMissingColumns=True
    )
    spelling_stats = combined_purchases.groupBy("merchant", "spelling").agg(
        F.count("*").alias("purchases"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.bool_or("is_new").alias("is_new"),
    )
    merchant_stats = spelling_stats.groupBy("merchant").agg(
        _most_frequent("spelling", "purchases").alias("display_name"),
        F.sum("purchases").alias("purchases"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.bool_or("is_new").alias("is_new"),
    )
    return merchant_stats.filter("is_new").drop("is_new")


def _count_new_accounts(
    new_purchases: DataFrame, prior_purchases: DataFrame
) -> DataFrame:
    """Count the accounts making their first purchase at each merchant."""
    key_columns = ["merchant", "account_id"]
    return (
        unseen(new_purchases.select(key_columns), prior_purchases, key_columns)
        .groupBy("merchant")
        .agg(F.count("*").alias("new_accounts"))
    )


def _assign_ids(merchants: DataFrame, max_id: Column) -> DataFrame:
    """Assign ids greater than ``max_id`` to merchants that have none.

    Merchants are hashed into buckets that each allocate ids with a stride of ``_ID_BUCKETS``, so ids
    are unique without a global sort and deterministic across task retries.
    """
    bucket = F.pmod(F.xxhash64("merchant"), F.lit(_ID_BUCKETS))
    row_number = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy("merchant_id", "merchant"))
        .cast("long")
    )
    new_id = max_id + (row_number - 1) * _ID_BUCKETS + bucket + 1
    return merchants.withColumn("merchant_id", F.coalesce("merchant_id", new_id))


def _most_frequent(value_column: str, count_column: str) -> Column:
    """Return the value with the highest count, breaking ties by the smallest value."""
    return F.min_by(value_column, F.struct(-F.col(count_column), value_column))
