"""Queries that run the operators on full tables with production settings. Each takes (spark, data_dir).

``data_dir`` contains the Parquet tables documents, labels, embeddings and pages. Where an operator
returns text or token ids, the query reports their sizes and SHA-256 digests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallylake.llm import line_quality, pieces, quality_rules, toxicity
from tallylake.llm.main_text import extract_main_text
from tallylake.llm.minhash import MinHash, group_near_duplicates
from tallylake.llm.mixing import mix_sources, compute_weighted_targets
from tallylake.llm.search import quantize_embedding, top_inner_products
from tallylake.llm.substring_dedup import remove_repeated_words
from tallylake.llm.suffix_dedup import remove_repeated_bytes
from tallylake.llm.symbols import split_words
from tallylake.sources.inputs import read_input

PIECE_MODEL = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (3, 1, 2)


def repeated_word_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 50 or more words that occur in an earlier document, and summarize the remaining text."""
    deduped_df = remove_repeated_words(_read_documents(spark, data_dir), min_words=50)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", _sha256("kept_text").alias("kept_sha256")
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected toxicity severity (0 to 3) and whether it is rejected as toxic."""
    scored_df = toxicity.score_toxicity(
        _read_documents(spark, data_dir), train_severity_model(spark, data_dir)
    )
    return scored_df.select("doc_id", "severity", "toxic")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words taken from each document when sources are mixed with ``rotating_recipe``."""
    sizes_df = _read_documents(spark, data_dir).select(
        "doc_id", "source", F.size(split_words("text")).alias("size")
    )
    usage_df = mix_sources(sizes_df, rotating_recipe, size=F.col("size")).usage()
    return usage_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def adaptive_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is an outlier for its language and source."""
    flagged_df = quality_rules.apply_quality_rules(
        quality_rules.add_quality_metrics(_read_documents(spark, data_dir)).drop("text")
    )
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return flagged_df.select(
        "doc_id",
        *metrics,
        "base_failed",
        "kept",
        F.array_join("outliers", ",").alias("outliers")
    )


def line_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a line quality model trained with the labels of 20% of the documents held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = _read_documents(spark, data_dir)
    model = line_quality.fit_line_model(
        docs, read_input(spark, data_dir, "labels").filter(~held_out), "quality"
    )
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return line_quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, find the top 5 others by inner product, with components quantized to 1/256."""
    vectors = read_input(spark, data_dir, "embeddings").select(
        "vec_id", quantize_embedding("embedding", 256).alias("vector")
    )
    return top_inner_products(
        vectors, vectors.filter("vec_id % 50 = 0"), k=5, skip_own_id=True
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and the digests of its token ids and decoded text."""
    return pieces.round_trip(
        _read_documents(spark, data_dir), piece_model_path()
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.concat_ws(",", F.col("ids").cast("array<string>"))).alias(
            "ids_sha256"
        ),
        _sha256("decoded").alias("decoded_sha256"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = extract_main_text(read_input(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def repeated_byte_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 50 or more bytes that occur in an earlier document, and summarize the remaining bytes."""
    deduped_df = remove_repeated_bytes(_read_documents(spark, data_dir), min_bytes=50)
    n_spans = F.size("spans").cast("long").alias("n_spans")
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        _sha256("kept_bytes").alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 2-word shingles, and flag the document to keep in each group."""
    grouped_df = group_near_duplicates(
        _read_documents(spark, data_dir), MinHash(shingle_words=2, percent=80)
    )
    return grouped_df.select("doc_id", "n_shingles", "component_id", "kept")


def train_severity_model(spark: SparkSession, data_dir: str) -> toxicity.SeverityModel:
    """Train a four-level severity model: 0 for documents labelled clean, and 1 to 3 for terciles of the toxic ones."""
    labels = read_input(spark, data_dir, "labels")
    return toxicity.fit_severity(
        _read_documents(spark, data_dir), labels, "toxic", top_steps=3
    )


def rotating_recipe(sources: DataFrame) -> DataFrame:
    """Weight sources 3, 1, 2, 3, ... in name order, targeting 150% of total words, capped at two epochs per source."""
    weight_index = (
        F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    ) % len(SOURCE_WEIGHTS)
    weighted_df = sources.withColumn(
        "weight", F.get(F.lit(list(SOURCE_WEIGHTS)), weight_index)
    )
    return compute_weighted_targets(weighted_df, total_share=1.5, max_epochs=2)


def piece_model_path(tokenizer_dir: str | None = None) -> str:
    """Return the SentencePiece model path in ``tokenizer_dir`` (default: the TOKENIZER_DIR environment variable)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "documents")


def _sha256(value: Column | str) -> Column:
    return F.sha2(value, 256)
