"""Entity resolution between bank transfer counterparties and customers in the source database.

Each name is expanded into several match keys, from strict to loose, and matched with an equi-join.
Customers that share a key are aggregated before the join, so a common name never causes fan-out.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.text import SEPARATOR
from tallylake.functions.values import LONG_TYPE, cast_from_text
from tallylake.operators.dedupe import first_per_key, last_per_key
from tallylake.operators.skew import skew_join
from tallylake.sources.snapshots import NULL_STRINGS
from tallylake.storage.scratch import Scratch

# Match types, strictest first: exact match; match ignoring case, accents and punctuation;
# prefix match, where the bank's name is a truncated form of the customer's.
MATCH_TYPES = ("exact", "normalized", "cut")
# A prefix that covers less of a customer's name could just as well be someone else's full name.
MIN_PREFIX_RATIO = 0.8
# Maximum number of top-ranked candidates listed per name for review.
MAX_LISTED_CANDIDATES = 10

_ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñ"
_PLAIN = "aaaaaeeeeiiiiooooouuuucn"
# A truncated name needs this many characters after the first name to be informative.
_MIN_SURNAME_LETTERS = 4
# Weight multiplier for a customer who no longer had the name in the latest snapshot that contains it.
_FORMER_NAME_WEIGHT = 0.2
_JOIN_KEY = ["strictness", "key"]


def resolve_counterparties(
    statements: DataFrame, customer_snapshots: DataFrame
) -> DataFrame:
    """Return one row per account and transfer counterparty, with the matching customer, if any.

    The strictest match type that yields a candidate is used. Each candidate is weighted by the fraction
    of their name that the bank's text covers, with a penalty for former names. ``confidence`` is the top
    candidate's share of the total weight, multiplied by that fraction. The status is 'linked' if one
    candidate clearly outweighs all others combined, 'ambiguous' if none does, and 'doubtful' if the
    name is too heavily truncated. ``candidate_ids`` lists the top-ranked of all ``candidates``.
    """
    scratch = Scratch(statements.sparkSession)
    counterparties = scratch.keep_if_large(_extract_counterparties(statements))
    normalized = _fold_case_and_accents(F.col("party"))
    keys = (
        counterparties.select("party")
        .distinct()
        .select(
            "*",
            F.posexplode(F.array("party", normalized, normalized)).alias(*_JOIN_KEY),
        )
    )
    candidates = scratch.keep(_find_candidate_customers(customer_snapshots, keys))
    best_matches = first_per_key(
        keys.join(_rank_candidates(candidates), _JOIN_KEY), ["party"], ["strictness"]
    )

    top_candidate = F.get("likeliest", 0)
    status = (
        F.when(F.isnull(top_candidate), "unmatched")
        .when(
            top_candidate["weight"]
            <= 2 * (F.col("all_weight") - top_candidate["weight"]),
            "ambiguous",
        )
        .when(top_candidate["kept_share"] < MIN_PREFIX_RATIO, "doubtful")
        .otherwise("linked")
    )
    return skew_join(counterparties, best_matches, ["party"]).select(
        *counterparties.columns,
        status.alias("status"),
        *[
            F.when(status == "linked", top_candidate[name]).alias(name)
            for name in ("cliente_id", "customer_name")
        ],
        F.get(F.lit(list(MATCH_TYPES)), "strictness").alias("match"),
        F.zeroifnull("candidates").alias("candidates"),
        F.array_join(F.col("likeliest.cliente_id").cast("array<string>"), ",").alias(
            "candidate_ids"
        ),
        (
            top_candidate["kept_share"] * top_candidate["weight"] / F.col("all_weight")
        ).alias("confidence"),
    )


def _extract_counterparties(statements: DataFrame) -> DataFrame:
    """Parse counterparties from 'kind - name - bank details' descriptions. Unlike ``entidade``, names keep hyphens.

    Bank details contain an account number, which distinguishes them from a purchase memo.
    """
    return (
        statements.select(
            "account_id", F.split("descricao", SEPARATOR, 4).alias("parts")
        )
        .selectExpr(
            "account_id",
            "trim(get(parts, 1)) AS party",
            "trim(get(parts, 2)) AS bank_details",
        )
        .filter("party != '' AND bank_details RLIKE '[0-9]'")
        .groupBy("account_id", "party", "bank_details")
        .agg(F.count("*").alias("transfers"))
    )


def _find_candidate_customers(snapshots: DataFrame, match_keys: DataFrame) -> DataFrame:
    """Return the latest matching name and its ``kept_share`` for each customer and key in ``match_keys``."""
    names = (
        snapshots.filter(~F.col("nome").isin(*NULL_STRINGS))
        .groupBy(
            cast_from_text("cliente_id", LONG_TYPE).alias("cliente_id"),
            F.col("nome").alias("customer_name"),
        )
        .agg(F.max("taken_at").alias("taken_at"))
        .filter("cliente_id IS NOT NULL")
    )
    prefix_ratio = F.when(
        F.col("strictness") == MATCH_TYPES.index("cut"),
        F.length("key") / F.length("folded"),
    ).otherwise(1.0)
    matches = (
        _explode_name_keys(names)
        .join(match_keys, _JOIN_KEY, "left_semi")
        .withColumn("kept_share", prefix_ratio)
        .drop("folded")
    )
    return last_per_key(
        matches, [*_JOIN_KEY, "cliente_id"], ["taken_at", "customer_name"]
    )


def _rank_candidates(candidates: DataFrame) -> DataFrame:
    """Return each key's count (``candidates``), total weight (``all_weight``) and ranked top list (``likeliest``)."""
    latest = candidates.groupBy(_JOIN_KEY).agg(F.max("taken_at").alias("latest"))
    recency_weight = F.when(F.col("taken_at") == F.col("latest"), 1.0).otherwise(
        _FORMER_NAME_WEIGHT
    )
    weighted = skew_join(candidates, latest, _JOIN_KEY).withColumn(
        "weight", F.col("kept_share") * recency_weight
    )
    totals = weighted.groupBy(_JOIN_KEY).agg(
        F.count("*").alias("candidates"), F.sum("weight").alias("all_weight")
    )
    # Spark also applies the rank limit before the shuffle, so a common name does not overload a task.
    rank = F.row_number().over(
        Window.partitionBy(_JOIN_KEY).orderBy(F.desc("weight"), "cliente_id")
    )
    entry = F.struct("rank", "cliente_id", "customer_name", "weight", "kept_share")
    top_ranked = weighted.withColumn("rank", rank).filter(
        F.col("rank") <= MAX_LISTED_CANDIDATES
    )
    return (
        top_ranked.groupBy(_JOIN_KEY)
        .agg(F.sort_array(F.collect_list(entry)).alias("likeliest"))
        .join(totals, _JOIN_KEY)
    )


def _explode_name_keys(names: DataFrame) -> DataFrame:
    """Explode ``names`` into one row per (strictness, key): exact, normalized, and each long enough prefix."""
    normalized = names.withColumn(
        "folded", _fold_case_and_accents(F.col("customer_name"))
    )
    full_keys = normalized.select(
        "*",
        F.posexplode(F.array(F.trim("customer_name"), "folded")).alias(
            "strictness", "key"
        ),
    )
    min_length = F.instr("folded", " ") + _MIN_SURNAME_LETTERS
    length = F.length("folded")
    prefix_keys = (
        normalized.filter(F.col("folded").contains(" ") & (min_length < length))
        .withColumn("size", F.explode(F.sequence(min_length, length - 1)))
        .select(
            *normalized.columns,
            F.lit(MATCH_TYPES.index("cut")),
            F.left("folded", "size"),
        )
    )
    return full_keys.union(prefix_keys).filter("key != ''")


def _fold_case_and_accents(name: Column) -> Column:
    """Lowercase a name, strip accents and apostrophes, and separate its words with single spaces."""
    unaccented = F.regexp_replace(
        F.translate(F.lower(name), _ACCENTED, _PLAIN), r"[\p{M}'’]", ""
    )
    return F.trim(F.regexp_replace(unaccented, r"\P{L}+", " "))
