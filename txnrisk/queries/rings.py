"""Fraud ring queries over the entity graph of cards, addresses and email domains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import graph, rings
from txnrisk.operators.review import get_confirmed_fraud_cards
from txnrisk.plans import rings as ring_jobs
from txnrisk.queries.inputs import (
    LINK_COLUMNS,
    load_clean_transactions,
    load_current_decisions,
    create_scratch_warehouse,
    materialize_clean_transactions,
)
from txnrisk.sources.scratch import materialize


def entity_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct edges linking cards to addresses and email domains, in both directions."""
    return graph.add_reverse_edges(_load_entity_links(spark, data_dir))


def convergence_trace(
    spark: SparkSession, data_dir: str, max_hops: int = rings.MAX_HOPS
) -> DataFrame:
    """Trace label propagation convergence per hop, to check whether ``max_hops`` is high enough."""
    labels = graph.Graph(_load_entity_links(spark, data_dir)).smallest_within(
        max_hops, keep_history=True
    )
    return graph.convergence_trace(labels, max_hops)


def build_card_graph_features(
    spark: SparkSession, data_dir: str, max_hops: int = rings.MAX_HOPS
) -> DataFrame:
    """Write and return the card graph table: each linked card's component ID and size within the hop limit."""
    target_table = create_scratch_warehouse(spark).card_graph
    ring_jobs.build_card_graph(
        load_clean_transactions(spark, data_dir, *LINK_COLUMNS), target_table, max_hops
    )
    return target_table.read()


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact connected component of each card, address and domain, with no hop limit."""
    return graph.connected_components(_load_entity_links(spark, data_dir))


def component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count components and cards by component size, to show whether hubs have merged unrelated rings."""
    return rings.count_components_by_size(
        rings.find_ring_members(load_clean_transactions(spark, data_dir, *LINK_COLUMNS))
    )


def top_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 largest components containing a card, as candidate fraud rings."""
    return rings.get_top_rings(
        rings.card_graph_features(
            load_clean_transactions(spark, data_dir, *LINK_COLUMNS)
        )
    )


def large_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return components whose size exceeds the 95th percentile."""
    return rings.find_large_components(
        materialize(
            rings.card_graph_features(
                load_clean_transactions(spark, data_dir, *LINK_COLUMNS)
            )
        )
    )


def rings_without_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each card's ring, excluding public domains and high-degree addresses that would link unrelated cards."""
    return rings.find_rings_without_hubs(
        materialize_clean_transactions(spark, data_dir, *LINK_COLUMNS)
    )


def ring_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entity counts, spending and the known fraud rate for each multi-card ring."""
    return rings.build_ring_profiles(
        materialize_clean_transactions(
            spark, data_dir, *LINK_COLUMNS, "transaction_amt", "is_fraud"
        )
    )


def update_components(
    spark: SparkSession, data_dir: str, cutoff_day: int = 150
) -> DataFrame:
    """Return each card's component before and after an incremental update with links delivered after ``cutoff_day``."""
    warehouse = create_scratch_warehouse(spark)
    transactions_df = materialize_clean_transactions(
        spark, data_dir, *LINK_COLUMNS, "delivery_day"
    )
    is_initial_batch = F.col("delivery_day") <= cutoff_day
    ring_jobs.update_components(warehouse, transactions_df.filter(is_initial_batch))
    previous_df = rings.filter_card_vertices(warehouse.components.read()).toDF(
        "card1", "previous_id", "previous_size"
    )
    ring_jobs.update_components(warehouse, transactions_df.filter(~is_initial_batch))
    return previous_df.join(
        rings.filter_card_vertices(warehouse.components.read()), "card1", "right"
    )


def hops_to_confirmed_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cards within the hop limit of a card with analyst-confirmed fraud, with their shortest distance."""
    transactions_df = materialize_clean_transactions(spark, data_dir, *LINK_COLUMNS)
    return rings.compute_hops_to_cards(
        transactions_df,
        get_confirmed_fraud_cards(
            transactions_df, load_current_decisions(spark, data_dir)
        ),
    )


def _load_entity_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return rings.build_entity_links(
        load_clean_transactions(spark, data_dir, *LINK_COLUMNS)
    )
