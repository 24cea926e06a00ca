"""Queries that apply each corpus operator to a full table in a dataset directory, using the ``recipe`` settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm import (
    embedding_dedup,
    extraction,
    line_dedup,
    quality,
    recipe,
    simhash,
    substring_dedup,
)
from txnrisk.llm.toxicity import fit_severity_model

# Matches any run of whitespace other than a single space.
IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Configure the session with ``limit_arrow_batch_size`` and read a Parquet table from ``sf_dir``."""
    recipe.limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove three-line passages seen earlier in the corpus, and return each document's text and removal counts."""
    deduped_df = line_dedup.remove_repeated_lines(
        read_table(spark, sf_dir, "documents"), recipe.LINE_WINDOW
    )
    return deduped_df.select(
        "doc_id",
        "text",
        "n_lines_removed",
        F.size("removed_lines").cast("long").alias("n_passages"),
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's neighbor count (cosine similarity >= 0.9), duplicate group and representative flag."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, sf_dir, "embeddings"), recipe.MIN_COSINE
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of documents are ``held_out`` from training to measure accuracy."""
    docs = read_table(spark, sf_dir, "documents")
    predictions = recipe.train_language_filters(docs).identify(docs)
    return predictions.select(
        "doc_id", recipe.held_out().alias("held_out"), "lang_pred", "score"
    )


def deduplicated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's count of words in duplicate 35-word windows and a checksum of the remaining words."""
    deduped_df = substring_dedup.remove_repeated_substrings(
        read_table(spark, sf_dir, "documents"), recipe.SUBSTRING_WORDS
    )
    normalized_text = F.trim(
        F.regexp_replace("text", IRREGULAR_WHITESPACE_PATTERN, " ")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def simhash_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and its connected component at Hamming distance <= 3."""
    docs = read_table(spark, sf_dir, "documents")
    groups = simhash.find_near_duplicate_groups(
        docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, removing per-host boilerplate."""
    extracted_df = extraction.extract_main_text(read_table(spark, sf_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars, "n_repeated_blocks")


def toxicity_severity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's expected severity from 0 (harmless) to 3 (severe) with a model trained on binary labels."""
    docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels")
    model = fit_severity_model(
        docs, labels, grade_col="toxic", escalate_at=recipe.SEVERITY_STEPS
    )
    return model.score(docs).select(
        "doc_id", "toxic", "expected_severity", "grade", "toxic_probability"
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 2048 tokens and return each piece's sequence and offset."""
    return recipe.build_packing_manifest(read_table(spark, sf_dir, "documents"))


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word allocation in a mix sized at 150% of the corpus, capped at two epochs per source."""
    return recipe.plan_source_mix(read_table(spark, sf_dir, "documents")).allocation()


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's metrics, whether it is too short or repetitive, and whether it passes all quality rules."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    quality_df = quality.evaluate_quality(
        read_table(spark, sf_dir, "documents"), report=metric_cols
    )
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < quality.MIN_WORDS) | (
        100 * n_repeat_words > quality.MAX_REPEAT_PERCENT * n_words
    )
    return quality_df.select(
        "doc_id", *metric_cols, base_failed.alias("base_failed"), "kept"
    )
