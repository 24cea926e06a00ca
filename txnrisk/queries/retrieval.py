"""Queries that index and search policies and case notes."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.embedding import (
    Embedder,
    WindowedEmbedder,
    embedder_name,
    embed_text,
    hashed_term_counts,
)
from txnrisk.operators.documents import chunk_kind, get_active_notes
from txnrisk.operators.search import hit_rows, with_chunk_text, with_hits
from txnrisk.plans import indexing
from txnrisk.queries.inputs import (
    read_dataset,
    create_scratch_warehouse,
    build_temp_index,
)
from txnrisk.session import EMBEDDER_CONFIG_KEY, load_configured_model

FIRST_SYNC = datetime(2025, 11, 1, tzinfo=UTC)


def build_policy_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the stored vector index of policies and precedents, with one chunk per document."""
    warehouse = create_scratch_warehouse(spark)
    indexing.build_policy_index(
        warehouse, read_dataset(spark, data_dir, "policy_documents")
    )
    return warehouse.policy_index.read().drop("fingerprint")


def sync_note_index(
    spark: SparkSession, data_dir: str, first_sync: datetime = FIRST_SYNC
) -> DataFrame:
    """Build the note index as of ``first_sync``, sync it, and return each note's sync action and stored embedding."""
    warehouse = create_scratch_warehouse(spark)
    revisions = read_dataset(spark, data_dir, "case_notes")
    indexing.sync_note_index(
        warehouse, revisions.filter(F.col("revised_at") < first_sync)
    )
    sync_actions = indexing.sync_note_index(warehouse, revisions)
    return sync_actions.join(
        warehouse.note_index.read().select("doc_name", "embedding"), "doc_name", "left"
    )


def chunk_case_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the active notes into 200-word chunks and store them with IDs that are stable across builds."""
    return indexing.chunk_case_notes(
        create_scratch_warehouse(spark), read_dataset(spark, data_dir, "case_notes")
    )


def search_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three policies and precedents for each query using exact nearest-neighbor search."""
    index = build_temp_index(read_dataset(spark, data_dir, "policy_documents"))
    hits = hit_rows(
        with_hits(
            read_dataset(spark, data_dir, "analyst_searches"), "query_text", index
        ),
        "search_id",
    )
    return with_chunk_text(hits, index).select(
        "search_id", "hit_rank", "doc_name", "chunk_text", "similarity"
    )


def search_case_notes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top three active notes for each query, without a full index scan per query."""
    warehouse = create_scratch_warehouse(spark)
    indexing.sync_note_index(warehouse, read_dataset(spark, data_dir, "case_notes"))
    hits = indexing.search_index(warehouse.note_index, _load_searches(spark, data_dir))
    return hits.select("search_id", "hit_rank", "doc_name", "similarity")


def search_stored_index(
    spark: SparkSession, data_dir: str, first_sync: datetime = FIRST_SYNC
) -> DataFrame:
    """Return the approximate top three policies or notes per query, as of ``first_sync`` and again after a sync."""
    warehouse = create_scratch_warehouse(spark)
    pass_results = []
    policies = read_dataset(spark, data_dir, "policy_documents")
    revisions = read_dataset(spark, data_dir, "case_notes")
    for pass_no, pass_revisions in enumerate(
        [revisions.filter(F.col("revised_at") < first_sync), revisions], start=1
    ):
        indexing.sync_document_index(warehouse, policies, pass_revisions)
        hits = indexing.search_index(
            warehouse.document_index, _load_searches(spark, data_dir)
        )
        pass_results.append(
            with_chunk_text(hits, warehouse.document_index.read()).withColumn(
                "pass_no", F.lit(pass_no)
            )
        )
    all_hits = (
        pass_results[0]
        .unionByName(pass_results[1])
        .withColumn("doc_kind", chunk_kind())
    )
    return all_hits.select(
        "pass_no",
        "search_id",
        "hit_rank",
        "doc_kind",
        "doc_name",
        "chunk_text",
        "similarity",
    )


def embed_notes_with_model(
    spark: SparkSession, data_dir: str, model: Embedder | None = None
) -> DataFrame:
    """Embed the full text of each active note with ``model``, using windows that fit its context length.

    If ``model`` is omitted, use the one configured in ``spark.txnrisk.embedder``. If that is unset, fall back to the
    built-in lexical embedder, which needs no windowing and produces the same vectors as the note index.
    """
    model = (
        model or load_configured_model(spark, EMBEDDER_CONFIG_KEY) or hashed_term_counts
    )
    embedder = model if model is hashed_term_counts else WindowedEmbedder(model)
    return get_active_notes(read_dataset(spark, data_dir, "case_notes")).select(
        "doc_name",
        "revision_id",
        F.lit(embedder_name(model)).alias("model_name"),
        embed_text("doc_text", embedder).alias("embedding"),
    )


def _load_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "analyst_searches").select(
        "search_id", "query_text"
    )
