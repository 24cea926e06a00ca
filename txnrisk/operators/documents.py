"""Prepare policies and case notes for a vector index: revision deduplication, chunking and change detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.embedding import (
    Embedder,
    embedder_name,
    embed_text,
    hashed_term_counts,
)
from txnrisk.operators.records import get_latest_per_key

REVISION_ORDER = ["revised_at", "revision_id"]
CHUNK_WORDS = 200


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each note, including deletions."""
    return get_latest_per_key(revisions, ["doc_name"], REVISION_ORDER)


def is_active() -> Column:
    return F.col("change_type") != "delete"


def get_active_notes(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each note, excluding deleted notes."""
    return get_latest_revisions(revisions).filter(is_active())


def to_single_chunks(documents: DataFrame) -> DataFrame:
    """Convert each document to a single chunk with its text unchanged."""
    return documents.select(
        "doc_name", _chunk_id(F.lit(0)), F.col("doc_text").alias("chunk_text")
    )


def to_namespaced_chunks(documents: DataFrame, kind: str) -> DataFrame:
    """Apply ``to_single_chunks`` and prefix chunk IDs with ``kind`` to avoid collisions across document kinds."""
    return to_single_chunks(documents).withColumn(
        "chunk_id", F.concat(F.lit(f"{kind}:"), "chunk_id")
    )


def chunk_kind() -> Column:
    return F.substring_index("chunk_id", ":", 1)


def chunk_by_words(documents: DataFrame, max_words: int = CHUNK_WORDS) -> DataFrame:
    """Split each document into consecutive chunks of up to ``max_words`` words. Blank documents produce no chunks."""
    non_blank_docs = documents.filter(F.col("doc_text").rlike(r"\S"))
    tokenized = non_blank_docs.select(
        "doc_name", F.regexp_extract_all("doc_text", F.lit(r"\S+"), 0).alias("words")
    )
    chunk_starts = F.sequence(F.lit(1), F.size("words"), F.lit(max_words))
    word_slices = F.transform(
        chunk_starts, lambda start: F.slice("words", start, max_words)
    )
    return tokenized.select(
        "doc_name", F.posexplode(word_slices).alias("chunk_no", "piece")
    ).select(
        "doc_name",
        "chunk_no",
        _chunk_id(F.col("chunk_no")),
        F.array_join("piece", " ").alias("chunk_text"),
        F.size("piece").alias("n_words"),
    )


def embed_chunks(
    chunks: DataFrame, embedder: Embedder = hashed_term_counts
) -> DataFrame:
    """Build index rows with each chunk's ``embedding`` and a ``fingerprint`` of its text and embedding model."""
    vector = embed_text("chunk_text", embedder).alias("embedding")
    return chunks.select(
        "doc_name",
        "chunk_id",
        "chunk_text",
        vector,
        _fingerprint(embedder).alias("fingerprint"),
    )


def diff_index(
    index: DataFrame, chunks: DataFrame, embedder: Embedder = hashed_term_counts
) -> DataFrame:
    """Assign each chunk in either input a ``sync_action``: ``inserted``, ``updated``, ``deleted`` or ``unchanged``.

    Only fingerprints are compared, so the stored texts and vectors are not read.
    """
    indexed_chunks = index.select(
        "chunk_id", F.col("doc_name").alias("stored_name"), "fingerprint"
    )
    action = (
        F.when(F.col("stored_name").isNull(), "inserted")
        .when(F.col("doc_name").isNull(), "deleted")
        .when(F.col("fingerprint").eqNullSafe(_fingerprint(embedder)), "unchanged")
        .otherwise("updated")
    )
    return chunks.join(indexed_chunks, "chunk_id", "full").select(
        F.coalesce("doc_name", "stored_name").alias("doc_name"),
        "chunk_id",
        "chunk_text",
        action.alias("sync_action"),
    )


def _chunk_id(chunk_no: Column) -> Column:
    return F.sha2(F.concat_ws(":", chunk_no, "doc_name"), 256).alias("chunk_id")


def _fingerprint(embedder: Embedder) -> Column:
    return F.sha2(F.concat(F.lit(f"{embedder_name(embedder)}\n"), "chunk_text"), 256)
