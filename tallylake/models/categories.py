"""Classification of merchants into spending categories, trained on account holders' manual labels.

The model is naive Bayes over merchant name features, stored as a (feature, category, weight) table.
Training is one aggregation and scoring is one join, so neither is limited by vocabulary size.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.dates import timestamp_ntz_literal, month_start
from tallylake.functions.text import merchant, normalize_name
from tallylake.operators.skew import skew_join
from tallylake.plans.ledger import PAYMENT_RECEIVED
from tallylake.storage.lake import Lake
from tallylake.storage.scratch import Scratch

MODEL_TABLE = "models.merchant_category_weights"
CATEGORIES_TABLE = "gold.merchant_categories"
ACCURACY_TABLE = "models.merchant_category_accuracy"

UNCATEGORIZED = "(unknown)"

# Weight multiplier per feature kind. Prefixes and suffixes are robust to most misspellings, but they
# are redundant with the full word, so they are down-weighted.
_FEATURE_KIND_WEIGHTS = {"name": 1.0, "word": 1.0, "start": 0.35, "end": 0.35}
_PRIOR = "prior"
# Weights are fixed-point integers (millionths), so sums and ties are deterministic across runs.
_FIXED_POINT_SCALE = 1_000_000


def categorize(
    lake: Lake, labels_df: DataFrame, invoices_df: DataFrame, test_start: datetime
) -> DataFrame:
    """Train on labels created before ``test_start`` and categorize every merchant with the saved model.

    Later labels are held out for evaluation, and the metrics are written to ``ACCURACY_TABLE``.
    """
    examples_df = (
        labels_df.filter("category IS NOT NULL")
        .distinct()
        .withColumn("merchant", _normalize_merchant("merchant"))
    )
    is_test = F.col("labeled_at") >= timestamp_ntz_literal(test_start)
    titles_df = invoices_df.filter(F.col("title") != PAYMENT_RECEIVED).select("title")
    names_df = titles_df.union(labels_df.select("merchant")).select(
        _normalize_merchant("title").alias("merchant")
    )

    model_df = lake.overwrite(MODEL_TABLE, train(examples_df.filter(~is_test)))
    with Scratch(lake.spark) as scratch:
        merchants_df = scratch.keep_if_large(
            names_df.distinct().filter("merchant != ''")
        )
        categories_df = lake.overwrite(
            CATEGORIES_TABLE, predict(model_df, merchants_df)
        )
    lake.report(
        ACCURACY_TABLE, accuracy(categories_df, examples_df.filter(is_test), model_df)
    )
    return categories_df


def train(examples_df: DataFrame) -> DataFrame:
    """Train the model on labeled (merchant, category) examples.

    Each feature's category counts are smoothed with one pseudo-count distributed by the class priors.
    The weight is the log of the factor by which the feature favors a category. It is zero, and therefore
    not stored, for features and categories that never co-occur.
    """
    feature_counts_df = (
        _explode_features(examples_df).groupBy("kind", "feature", "category").count()
    )
    category_counts_df = examples_df.groupBy("category").count()
    priors_df = category_counts_df.select(
        "category",
        (F.col("count") / category_counts_df.select(F.sum("count")).scalar()).alias(
            "share"
        ),
    )
    kind_weight = F.create_map(
        [F.lit(part) for entry in _FEATURE_KIND_WEIGHTS.items() for part in entry]
    )[F.col("kind")]
    weight = F.when(F.col("kind") == _PRIOR, F.log("share")).otherwise(
        kind_weight * F.expr("log1p(count / share)")
    )
    return skew_join(feature_counts_df, priors_df, ["category"]).select(
        "kind",
        "feature",
        "category",
        (weight * _FIXED_POINT_SCALE).cast("long").alias("weight"),
    )


def predict(model_df: DataFrame, merchants_df: DataFrame) -> DataFrame:
    """Return each distinct merchant's most likely category and its probability, or nulls if the model is empty."""
    scores_df = (
        skew_join(_explode_features(merchants_df), model_df, ["kind", "feature"])
        .groupBy("merchant", "category")
        .agg((F.sum("weight") / _FIXED_POINT_SCALE).alias("score"))
    )
    sort_key = F.when(F.isnotnull("score"), F.struct(-F.col("score"), "category"))
    # The collected list holds only one score per category.
    predictions_df = scores_df.groupBy("merchant").agg(
        F.min_by("category", sort_key).alias("category"),
        F.sort_array(F.collect_list("score")).alias("scores"),
    )
    softmax_denominator = F.aggregate(
        "scores",
        F.lit(0.0),
        lambda acc, score: acc + F.exp(score - F.array_max("scores")),
    )
    return predictions_df.select(
        "merchant",
        "category",
        F.try_divide(F.lit(1.0), softmax_denominator).alias("confidence"),
    )


def accuracy(
    categories_df: DataFrame, examples_df: DataFrame, model_df: DataFrame
) -> DataFrame:
    """Compute the accuracy of the predictions and of a majority-class baseline on ``examples_df``."""
    majority_class = (
        model_df.filter(F.col("kind") == _PRIOR)
        .select(F.max(F.struct("weight", "category")))
        .scalar()
    )
    scored_df = skew_join(
        examples_df.selectExpr("merchant", "category AS label"),
        categories_df,
        ["merchant"],
    )
    return scored_df.withColumn("commonest", majority_class["category"]).selectExpr(
        "count(*) AS test_labels",
        "avg(int(label <=> category)) AS accuracy",
        "avg(int(label <=> commonest)) AS baseline_accuracy",
    )


def spending_by_category(
    purchases_df: DataFrame, categories_df: DataFrame
) -> DataFrame:
    """Return the count and total amount of card purchases per account, month and category."""
    group_cols = ["account_id", "month"]
    merchant_totals_df = Scratch(purchases_df.sparkSession).keep_if_large(
        purchases_df.withColumns(
            {"month": month_start("date"), "merchant": _normalize_merchant("title")}
        )
        .groupBy(*group_cols, "merchant")
        .agg(F.count("*").alias("purchases"), F.sum("cents").alias("cents"))
    )
    return (
        skew_join(merchant_totals_df, categories_df, ["merchant"])
        .groupBy(
            *group_cols, F.coalesce("category", F.lit(UNCATEGORIZED)).alias("category")
        )
        .agg(F.sum("purchases").alias("purchases"), F.sum("cents").alias("cents"))
    )


def _normalize_merchant(text_col: str) -> Column:
    return normalize_name(merchant(text_col))


def _explode_features(df: DataFrame) -> DataFrame:
    """Explode each row into one row per distinct (kind, feature) of its merchant name."""

    def build_feature(kind: str, text: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), text.alias("feature"))

    def build_word_features(word: Column) -> Column:
        prefix = F.left(word, F.lit(4))
        suffix = F.right(word, F.lit(4))
        return F.array(
            build_feature("word", word),
            build_feature("start", prefix),
            build_feature("end", suffix),
        )

    words = F.regexp_extract_all("merchant", F.lit(r"[\p{L}\p{M}]+"), 0)
    name_features = F.array(
        build_feature(_PRIOR, F.lit("")), build_feature("name", F.col("merchant"))
    )
    return df.select(
        "*",
        F.inline(
            F.array_distinct(
                F.concat(
                    name_features, F.flatten(F.transform(words, build_word_features))
                )
            )
        ),
    )
