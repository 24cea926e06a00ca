"""Corpus pipeline that turns raw documents into packed training sequences in five materialized stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm import recipe
from txnrisk.llm.line_dedup import remove_repeated_lines
from txnrisk.llm.queries import read_table
from txnrisk.llm.simhash import drop_near_duplicates
from txnrisk.llm.words import WORD_PATTERN
from txnrisk.sources.scratch import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language filters on the corpus labels and drop documents that match no known language.

    Texts that are null, empty or contain no letters are dropped. A null label only excludes the document from
    training. If all labels are null, all documents are kept.
    """
    recipe.limit_arrow_batch_size(spark)
    docs = docs.select(DOCUMENT_COLUMNS)
    return recipe.train_language_filters(docs).keep_recognized(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all but the first occurrence of each three-line passage and update ``n_chars``.

    Documents that lose all their words are dropped. Those with no removed lines, including null and empty texts,
    pass through unchanged.
    """
    deduped_df = remove_repeated_lines(
        docs.select(DOCUMENT_COLUMNS), recipe.LINE_WINDOW
    )
    is_unchanged = F.col("n_lines_removed") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    filtered_df = deduped_df.filter(is_unchanged | F.col("text").rlike(WORD_PATTERN))
    return filtered_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def deduplicate_by_simhash(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per SimHash cluster, choosing the smallest id. Texts with no words form one cluster."""
    recipe.limit_arrow_batch_size(spark)
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so that every source, including null, meets its target."""
    docs = docs.select(DOCUMENT_COLUMNS)
    return recipe.plan_source_mix(docs).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows, including duplicates, into sequences. A null or empty text yields only EOS."""
    recipe.limit_arrow_batch_size(spark)
    return recipe.build_packing_manifest(docs)


STAGES = [
    ("language_id", filter_known_languages),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_by_simhash),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packing manifest, which is empty for empty input.

    Each stage's output is written as Parquet under ``spark.checkpoint.dir``, so losing an executor recomputes at most
    part of one stage. Every stage drops input columns that are not in ``DOCUMENT_COLUMNS``.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
