"""Quality rules with adaptive thresholds per language and source, using only DataFrame operations.

Words are longer in German than in English, and code has more symbols than news, so no fixed threshold
suits a whole corpus. Each task builds quantile sketches of the signals per language and source. The
sketches are merged (``percentile_approx``; Greenwald and Khanna, 2001), and outlier fences based on the
interquartile range (IQR) are joined back to the documents. Quartiles are robust to low-quality outliers,
and no documents are dropped from a clean group.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.llm.staging import Staging, temp_column_name
from tallylake.llm.symbols import WORD_PATTERN, let, split_words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOL_PATTERN = "[#*$%&|<>]"

_WINDOW_WORDS = 3
_SKETCH_ACCURACY = 2000


@dataclass(frozen=True)
class Signal:
    """A quality signal defined as a ratio of two counts. Its IQR can be zero, so it is floored at ``min_spread``."""

    name: str
    numerator: str
    denominator: str
    min_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        return F.try_divide(self.numerator, self.denominator)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", min_spread=0.5, two_sided=True),
    Signal("symbols", "n_symbols", "word_chars", min_spread=0.01),
    Signal("capitals", "n_capitals", "word_chars", min_spread=0.05),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", min_spread=0.1),
    Signal("repeated_words", "n_repeat_words", "n_words", min_spread=0.1),
)


def add_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add count metrics over each full text, and a ``base_failed`` flag for short or mostly repetitive texts.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_capitals``,
    ``n_lines`` (lines containing a word), ``n_dup_lines`` (those that duplicate an earlier line) and
    ``n_repeat_words`` (words covered by a 3-gram that occurs more than once in the text). Rows are
    processed independently, and null text is treated as empty.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_counts(words: Column, lines: Column) -> Column:
        return F.array(
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            F.regexp_count(text, F.lit(r"\p{Lu}")),
            F.size(lines),
            F.size(lines) - F.size(F.array_distinct(lines)),
            _count_repeated_words(words),
        )

    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_capitals",
        "n_lines",
        "n_dup_lines",
        "n_repeat_words",
    )
    counts_col = temp_column_name("counts")
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return (
        docs.withColumn(
            counts_col,
            let(
                split_words("text"),
                lambda words: let(lines, lambda lines: compute_counts(words, lines)),
            ),
        )
        .withColumns(
            {
                name: F.col(counts_col)[i].cast("long")
                for i, name in enumerate(metric_names)
            }
        )
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive)
        .drop(counts_col)
    )


def fit_fences(
    metrics_df: DataFrame, iqr_factor: float = 4.0, min_documents: int = 30
) -> DataFrame:
    """Compute each signal's outlier fences per language and source, as (lang, source, fences).

    The ``low`` and ``high`` fences lie ``iqr_factor`` IQRs beyond the quartiles, which are estimated from
    all documents that pass the base rules. A group with fewer than ``min_documents`` such documents falls
    back to the language-level fences, and then to the corpus-level fences.
    """
    quartiles = [
        F.percentile_approx(signal.value(), [0.25, 0.75], _SKETCH_ACCURACY)
        for signal in SIGNALS
    ]
    fences = F.struct(
        [
            _compute_fence(signal, pair, iqr_factor).alias(signal.name)
            for signal, pair in zip(SIGNALS, quartiles)
        ]
    )
    rollup_df = Staging(metrics_df.sparkSession).keep(
        metrics_df.filter(~F.col("base_failed"))
        .rollup("lang", "source")
        .agg(
            F.grouping_id().alias("level"),
            F.count("*").alias("documents"),
            fences.alias("fences"),
        )
    )
    has_min_docs = F.col("documents") >= min_documents
    group_df = rollup_df.filter("level = 0").select(
        "lang", "source", F.when(has_min_docs, F.col("fences")).alias("own")
    )
    lang_df = (
        rollup_df.filter("level = 1")
        .filter(has_min_docs)
        .selectExpr("lang AS language", "fences AS of_language")
    )
    corpus_fences = rollup_df.filter("level = 3").select("fences").scalar()
    joined_df = group_df.join(lang_df, F.equal_null("lang", "language"), "left")
    return joined_df.select(
        "lang",
        "source",
        F.coalesce("own", "of_language", corpus_fences).alias("fences"),
    )


def apply_quality_rules(
    metrics_df: DataFrame, fences_df: DataFrame | None = None
) -> DataFrame:
    """Add ``outliers`` (signals outside their fences) and ``kept`` (no outliers and the base rules pass).

    If ``fences_df`` is omitted, ``metrics_df`` is materialized once and the fences are fitted to it; drop
    the text column first if only the flags are needed. A null language or source forms its own group, and
    a group without fences has no outliers. Fences are inclusive. Rows are not deduplicated, ids are
    ignored, and empty input returns an empty result.
    """
    staging = Staging(metrics_df.sparkSession)
    if fences_df is None:
        metrics_df = staging.keep(metrics_df)
        fences_df = staging.keep(fit_fences(metrics_df))
    lang_col, source_col, fences_col = temp_cols = [
        temp_column_name(name) for name in ("lang", "source", "fences")
    ]
    join_condition = F.equal_null("lang", lang_col) & F.equal_null("source", source_col)

    def label_outlier(signal: Signal) -> Column:
        fence = F.col(fences_col)[signal.name]
        return F.when(
            ~signal.value().between(fence["low"], fence["high"]), F.lit(signal.name)
        )

    return (
        metrics_df.join(
            fences_df.select("lang", "source", "fences").toDF(*temp_cols),
            join_condition,
            "left",
        )
        .withColumn(
            "outliers",
            F.array_compact(F.array([label_outlier(signal) for signal in SIGNALS])),
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("outliers") == 0))
        .drop(*temp_cols)
    )


def _compute_fence(signal: Signal, quartiles: Column, iqr_factor: float) -> Column:
    margin = iqr_factor * F.greatest(
        quartiles[1] - quartiles[0], F.lit(signal.min_spread)
    )
    low = quartiles[0] - margin if signal.two_sided else F.lit(0.0)
    return F.struct(low.alias("low"), (quartiles[1] + margin).alias("high"))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams. The n-grams are sorted so that duplicates are adjacent."""
    n_ngrams = F.size(words) - (_WINDOW_WORDS - 1)

    def build_ngram(pos: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *(words[pos + i] for i in range(_WINDOW_WORDS))).alias(
                "words"
            ),
            pos.alias("at"),
        )

    def count_covered_words(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["words"].isin(
                F.get(ngrams, index - 1)["words"], F.get(ngrams, index + 1)["words"]
            )

        positions = F.transform(
            F.filter(ngrams, is_duplicate)["at"],
            lambda i: F.sequence(i, i + (_WINDOW_WORDS - 1)),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    ngrams = F.sort_array(F.transform(F.sequence(F.lit(0), n_ngrams - 1), build_ngram))
    return F.when(n_ngrams > 0, let(ngrams, count_covered_words)).otherwise(0)
