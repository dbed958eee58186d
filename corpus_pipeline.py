"""Corpus preprocessing pipeline: toxicity filtering, deduplication, source mixing and tokenization.

Each stage takes (spark, docs, sf_dir) and consumes the full output of the previous stage. All but the
last return the columns of ``docs``. ``sf_dir`` is the directory containing the documents and labels tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.llm import pieces
from tallylake.llm.minhash import MinHash, drop_near_duplicates
from tallylake.llm.mixing import mix_sources
from tallylake.llm.queries import (
    piece_model_path,
    rotating_recipe,
    train_severity_model,
)
from tallylake.llm.staging import Staging
from tallylake.llm.suffix_dedup import remove_repeated_bytes
from tallylake.llm.toxicity import score_toxicity
from tallylake.sources.inputs import read_input


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that the severity model flags as toxic. Null and empty texts get the lowest severity."""
    scored_df = score_toxicity(
        _wrap_documents(docs, "text"), train_severity_model(spark, sf_dir)
    )
    return scored_df.filter(~F.col("toxic")).select("document.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by doc_id, and keep the first of any documents that share 80% of their five-word shingles.

    Rows with a null doc_id or no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs, MinHash(shingle_words=5, percent=80))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of at least 50 bytes that occur in an earlier document, and drop fully removed documents.

    Rows with no repeated spans, including null and empty texts, pass through unchanged.
    """
    deduped_df = remove_repeated_bytes(
        _wrap_documents(docs, "doc_id", "text"), min_bytes=50
    )
    is_unchanged = F.col("n_removed") == 0
    retained_df = deduped_df.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_bytes"))
    )
    document = F.col("document")
    text = F.col("kept_text")
    updated = document.withField("text", text).withField(
        "n_chars", F.length(text).cast("long")
    )
    return retained_df.select(
        F.when(is_unchanged, document).otherwise(updated).alias("document")
    ).select("document.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target size. A document may be duplicated, kept, truncated or dropped.

    A null source is treated as a separate source. Texts with no words are excluded.
    """
    mixed_df = mix_sources(docs, rotating_recipe).documents()
    return mixed_df.withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ``ids`` and flag whether it round-trips. Null text is treated as empty."""
    return pieces.round_trip(docs, piece_model_path()).select(
        "doc_id",
        "lang",
        "source",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("mixing", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, staging intermediate results as Parquet in the shared checkpoint directory."""
    staging = Staging(spark)
    (_, first_stage), *middle_stages, (_, last_stage) = STAGES
    docs = staging.keep(
        first_stage(spark, read_input(spark, sf_dir, "documents"), sf_dir)
    )
    for _, stage in middle_stages:
        previous_docs = docs
        docs = staging.keep(stage(spark, docs, sf_dir))
        staging.discard(previous_docs)
    return last_stage(spark, docs, sf_dir)


def _wrap_documents(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as a ``document`` struct, so operators cannot overwrite input columns."""
    return docs.select(*columns, F.struct("*").alias("document"))
