"""Streaming ingestion of analyst decisions and case notes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.embedding import Embedder, embed_text, hashed_term_counts
from txnrisk.operators.documents import REVISION_ORDER, get_latest_revisions, is_active
from txnrisk.operators.review import current_decisions, merge_decisions
from txnrisk.operators.skew import lookup
from txnrisk.sources.scratch import materialize
from txnrisk.sources.warehouse import Warehouse
from txnrisk.streaming.runner import drain, not_yet_in


def record_decisions(warehouse: Warehouse, submissions: DataFrame) -> None:
    """Append deduplicated submissions to the audit trail and upsert each transaction's current decision."""
    audit_table = warehouse.decision_audit
    decisions_table = warehouse.current_decisions

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_submissions = not_yet_in(
            audit_table,
            batch_df.dropDuplicates(["decision_seq"]),
            batch_id,
            "decision_seq",
        )
        decisions = current_decisions(
            audit_table.append_batch(new_submissions, batch_id)
        )
        if decisions_table.exists():
            existing_decisions = decisions_table.read().join(
                decisions, "transaction_id", "left_semi"
            )
            decisions = merge_decisions(decisions.unionByName(existing_decisions))
        decisions_table.merge_batch(decisions, batch_id)

    drain(submissions, warehouse.checkpoint("decisions"), process_batch)


def sync_case_note_index(
    warehouse: Warehouse, revisions: DataFrame, embedder: Embedder = hashed_term_counts
) -> None:
    """Incrementally update the index of active notes, embedding only the notes changed in each batch.

    The latest revision of every note, including deleted notes, is tracked so late-arriving older revisions are ignored.
    """
    heads_table = warehouse.note_heads
    index_table = warehouse.live_note_index
    revision = F.struct(*REVISION_ORDER)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = get_latest_revisions(batch_df)
        if heads_table.exists():
            changes = lookup(changes, heads_table.read(), ["doc_name"])
            changes = changes.filter(
                F.col("head").isNull() | (revision > F.col("head"))
            )
        changes = materialize(changes)
        embedding = embed_text("doc_text", embedder).alias("embedding")
        active_notes = changes.filter(is_active()).select(
            "doc_name", "revision_id", embedding
        )
        # Head revisions drive change detection, so commit them last to keep retries safe.
        index_table.merge_batch(
            active_notes, batch_id, deleted=changes.filter(~is_active())
        )
        heads_table.merge_batch(
            changes.select("doc_name", revision.alias("head")), batch_id
        )

    drain(revisions, warehouse.checkpoint("case_notes"), process_batch)
