"""Jobs that maintain the bronze, silver, card statistics and enriched transaction tables."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.behavior import (
    behavior_from_moments,
    card_moments,
    enrich_transactions,
    merge_moments,
    with_stddev,
)
from txnrisk.operators.by_card import SPLIT_COL, CardLayout, plan_card_buckets
from txnrisk.operators.quality import (
    HAS_ID,
    TRANSACTION_RULES,
    Rule,
    clean_transactions,
    build_expectation_report,
    deduplicate_deliveries,
    filter_valid_transactions,
)
from txnrisk.operators.sizing import fits_broadcast, is_broadcast_enabled
from txnrisk.operators.skew import lookup
from txnrisk.session import run_concurrently
from txnrisk.sources.scratch import materialize, temp_table_scope
from txnrisk.sources.seen_keys import claim_new_keys
from txnrisk.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Ingestion sources for bronze and silver.
LANDING, FEED, BULK = "landing", "feed", "bulk"
# If cards with new transactions account for more than this fraction of all rows, a rewrite is cheaper than a merge.
REWRITE_FRACTION = 0.5


def rebuild_silver(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Overwrite the silver table with the cleaned ``deliveries`` and return it."""
    return warehouse.silver.overwrite(clean_transactions(deliveries))


def ingest_batch(
    warehouse: Warehouse,
    deliveries: DataFrame,
    source: str,
    batch_id: int,
    rules: Sequence[Rule] = TRANSACTION_RULES,
) -> None:
    """Append a batch to bronze, its deduplicated valid rows to silver, and its rule counts to the quality table.

    A transaction previously delivered by any source counts as a duplicate. Reprocessing a batch is idempotent.
    """
    batch_key = f"{source}-{batch_id}"
    bronze_df = warehouse.bronze.append_batch(
        deliveries.withColumn("source_name", F.lit(source)), batch_key
    )
    existing_keys = claim_new_keys(
        warehouse.bronze, bronze_df, "transaction_id", batch_key
    )
    deduplicated_df = deduplicate_deliveries(bronze_df, taken=existing_keys)
    quality_df = build_expectation_report(deduplicated_df, rules).union(
        build_expectation_report(bronze_df, [HAS_ID]).filter("failed > 0")
    )
    _, report = run_concurrently(
        warehouse.spark,
        lambda: warehouse.silver.append_batch(
            filter_valid_transactions(deduplicated_df, rules), batch_key
        ),
        lambda: warehouse.quality_by_batch.append_batch(
            quality_df, batch_key
        ).collect(),
    )
    for result in report:
        if result.failed:
            log.warning(
                "Batch %s: %d rows fail %s (%s)",
                batch_key,
                result.failed,
                result.rule_name,
                result.on_failure,
            )


def ingest_bulk_delivery(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Run ``ingest_batch`` outside a stream, first completing any bulk batch interrupted after its bronze write."""
    silver_batch_id, bronze_batch_id = (
        table.version()["last_batches"].get(BULK, -1)
        for table in (warehouse.silver, warehouse.bronze)
    )
    if bronze_batch_id > silver_batch_id:
        ingest_batch(warehouse, warehouse.bronze.read().limit(0), BULK, bronze_batch_id)
    ingest_batch(warehouse, deliveries, BULK, max(silver_batch_id, bronze_batch_id) + 1)


def exclude_feed_rows(df: DataFrame) -> DataFrame:
    """Filter out bronze or silver rows that came from the feed."""
    return (
        df.filter(~F.col("source_name").eqNullSafe(FEED))
        if "source_name" in df.columns
        else df
    )


@temp_table_scope()
def update_enriched(warehouse: Warehouse) -> DataFrame:
    """Refresh the card statistics and enriched tables from silver, and return the enriched table.

    Appended rows are merged into the stored statistics incrementally. A new transaction affects all earlier rows for
    its card, so those are upserted again; rows for other cards are unchanged. Both tables are rebuilt if silver has
    been overwritten.
    """
    silver = warehouse.silver
    stats_table = warehouse.card_behavior
    enriched = warehouse.enriched
    silver_version = silver.version()
    if stats_table.built_from() != silver_version:
        if (appended_df := silver.added_since(stats_table.built_from())) is None:
            stats_table.overwrite(
                with_stddev(card_moments(silver.read())), silver_version
            )
        else:
            new_moments = materialize(card_moments(appended_df))
            merged_moments = merge_moments(
                new_moments, stats_table.read().join(new_moments, "card1", "left_semi")
            )
            stats_table.merge(
                with_stddev(merged_moments), built_from=silver_version, check_keys=False
            )

    if enriched.built_from() != silver_version:
        behavior = behavior_from_moments(stats_table.read())
        if (appended_df := silver.added_since(enriched.built_from())) is not None:
            affected_cards = appended_df.select(
                "card1", F.lit(True).alias("touched")
            ).distinct()
            behavior = materialize(behavior.join(affected_cards, "card1", "left"))
            n_affected, n_rows = behavior.selectExpr(
                "sum(if(touched, txn_count, 0))", "sum(txn_count)"
            ).first()
            if n_rows and n_affected <= REWRITE_FRACTION * n_rows:
                updates_df = lookup(
                    silver.read(),
                    behavior.filter("touched").drop("touched"),
                    ["card1"],
                    "inner",
                )
                enriched.merge(updates_df, built_from=silver_version, check_keys=False)
                return enriched.read()
        _rewrite_enriched(warehouse, behavior.drop("touched"), silver_version)
    return enriched.read()


def _rewrite_enriched(
    warehouse: Warehouse, behavior: DataFrame, silver_version: dict
) -> None:
    """Overwrite the enriched table, bucketing by card if the statistics are too large to broadcast.

    When the existing buckets can be reused, only new rows are shuffled.
    """
    silver_df = warehouse.silver.read()
    enriched = warehouse.enriched
    if fits_broadcast(behavior) or not is_broadcast_enabled(behavior):
        enriched.overwrite(enrich_transactions(silver_df, behavior), silver_version)
        return
    existing_buckets = enriched.buckets()
    layout = CardLayout(plan_card_buckets(behavior, existing_buckets), behavior)
    if (
        layout.buckets == existing_buckets
        and (appended_df := warehouse.silver.added_since(enriched.built_from()))
        is not None
    ):
        bucketed_dfs = [enriched.read_buckets(), layout.deal(appended_df)]
    else:
        bucketed_dfs = [layout.deal(silver_df)]
    bucketed_dfs = [enrich_transactions(df, behavior, layout) for df in bucketed_dfs]
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), bucketed_dfs
    )
    stats_columns = behavior.drop("card1").columns
    enriched.overwrite(
        combined_df.select(
            *silver_df.drop(*stats_columns).columns, *stats_columns, SPLIT_COL
        ),
        silver_version,
        layout.buckets,
    )
