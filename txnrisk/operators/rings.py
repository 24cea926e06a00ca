"""Fraud ring detection: groups of cards linked by shared addresses and email domains.

The graph is bipartite. Cards that share an address are never linked directly to one another.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.operators.by_card import CardLayout, lookup_by_card
from txnrisk.operators.graph import Graph, connected_components
from txnrisk.operators.skew import lookup
from txnrisk.sources.scratch import materialize

# A vertex ID is an entity type prefix followed by the entity's value.
CARD_PREFIX = "card_"
LINK_PREFIXES = {"addr1": "addr_", "p_emaildomain": "email_"}

MAX_HOPS = 12
HUB_CARD_THRESHOLD = 20


def card_vertex_id() -> Column:
    return F.concat(F.lit(CARD_PREFIX), F.col("card1").cast("string"))


def build_entity_links(
    transactions: DataFrame, prefixes: Mapping[str, str] = LINK_PREFIXES
) -> DataFrame:
    """Build the distinct edges from cards (``src``) to attribute values (``dst``), skipping nulls."""
    dst_ids = [
        F.concat(F.lit(prefix), F.col(column).cast("string"))
        for column, prefix in prefixes.items()
    ]
    pairs = transactions.groupingSets(
        [["card1", column] for column in prefixes], "card1", *prefixes
    ).count()
    non_null_pairs = pairs.dropna(subset="card1").dropna("all", subset=list(prefixes))
    return non_null_pairs.select(
        card_vertex_id().alias("src"), F.coalesce(*dst_ids).alias("dst")
    )


def remove_hubs(links: DataFrame, hub_threshold: int = HUB_CARD_THRESHOLD) -> DataFrame:
    """Remove addresses and domains used by more than ``hub_threshold`` cards, as they are too common to be a signal."""
    links = materialize(links)
    hubs = links.groupBy("dst").count().filter(F.col("count") > hub_threshold)
    return lookup(links, hubs, ["dst"], "left_anti")


def filter_card_vertices(vertices: DataFrame) -> DataFrame:
    """Keep the card vertices, with ``card1`` in place of ``vertex_id``."""
    card_id = F.substr("vertex_id", F.lit(len(CARD_PREFIX) + 1)).try_cast("bigint")
    return vertices.filter(_has_vertex_prefix(CARD_PREFIX)).select(
        card_id.alias("card1"), *vertices.drop("vertex_id").columns
    )


def find_ring_members(transactions: DataFrame, max_hops: int = MAX_HOPS) -> DataFrame:
    """Return each vertex's component, labelled by the smallest vertex ID within ``max_hops``. Longer chains are split.

    ``component_size`` counts vertices of every type: a single card with one address and one domain has size 3.
    """
    graph = Graph(build_entity_links(transactions))
    return graph.components(graph.smallest_within(max_hops))


def card_graph_features(transactions: DataFrame, max_hops: int = MAX_HOPS) -> DataFrame:
    """Return the ``component_id`` and ``component_size`` of every card with at least one edge."""
    return filter_card_vertices(find_ring_members(transactions, max_hops))


def with_component(
    df: DataFrame, card_graph: DataFrame, layout: CardLayout | None = None
) -> DataFrame:
    """Add the card's component. A card without edges gets a null ``component_id`` and a ``component_size`` of 1."""
    return lookup_by_card(df, card_graph, layout).fillna({"component_size": 1})


def count_components_by_size(members: DataFrame) -> DataFrame:
    """Count components and their cards per ``component_size``, given the output of ``find_ring_members``."""
    return members.groupBy("component_size").agg(
        F.expr("count(*) div component_size").alias("n_components"),
        F.count_if(_has_vertex_prefix(CARD_PREFIX)).alias("n_cards"),
    )


def get_top_rings(card_graph: DataFrame, limit: int = 20) -> DataFrame:
    """Return the largest components that contain a card, ranked from 1."""
    order = [F.desc("component_size"), F.asc("component_id")]
    top_components = _get_distinct_components(card_graph).orderBy(*order).limit(limit)
    return top_components.select(
        F.row_number().over(Window.orderBy(*order)).alias("ring_rank"), "*"
    )


def find_large_components(card_graph: DataFrame, quantile: float = 0.95) -> DataFrame:
    """Return components strictly larger than the interpolated size quantile, which is added as ``size_threshold``.

    The exact percentile keeps one counter per distinct size, and n vertices yield at most sqrt(2n) distinct sizes.
    """
    components = _get_distinct_components(card_graph)
    threshold = components.agg(F.percentile("component_size", quantile)).first()[0]
    with_threshold = components.withColumn(
        "size_threshold", F.lit(threshold).cast("double")
    )
    return with_threshold.filter(F.col("component_size") > F.col("size_threshold"))


def find_rings_without_hubs(
    transactions: DataFrame, hub_threshold: int = HUB_CARD_THRESHOLD
) -> DataFrame:
    """Return each card's exact connected component after removing hubs, with the component's card count."""
    components = connected_components(
        remove_hubs(build_entity_links(transactions), hub_threshold)
    )
    linked_cards = materialize(filter_card_vertices(components))
    with_counts = lookup(
        linked_cards,
        linked_cards.groupBy("component_id").agg(F.count("*").alias("n_cards")),
        ["component_id"],
    )
    cards = transactions.select("card1").distinct()
    return cards.join(with_counts, "card1", "left").fillna(
        {"component_size": 1, "n_cards": 1}
    )


def build_ring_profiles(transactions: DataFrame, max_hops: int = MAX_HOPS) -> DataFrame:
    """Compute entity counts, spending and the labelled fraud rate for each component with at least two cards."""
    card_totals = transactions.groupBy("card1").agg(
        F.count("*").alias("txn_count"),
        F.sum("transaction_amt").alias("total_amt"),
        F.count_if(F.col("is_fraud") == 1).alias("fraud_count"),
        F.count_if(F.col("is_fraud").isin(0, 1)).alias("labelled_count"),
    )
    return (
        find_ring_members(transactions, max_hops)
        .join(
            card_totals.withColumn("vertex_id", card_vertex_id()), "vertex_id", "left"
        )
        .groupBy("component_id", "component_size")
        .agg(
            F.count_if(_has_vertex_prefix(CARD_PREFIX)).alias("n_cards"),
            F.count_if(_has_vertex_prefix(LINK_PREFIXES["addr1"])).alias("n_addresses"),
            F.count_if(_has_vertex_prefix(LINK_PREFIXES["p_emaildomain"])).alias(
                "n_domains"
            ),
            *[
                F.sum(name).alias(name)
                for name in ("txn_count", "total_amt", "fraud_count")
            ],
            F.try_divide(F.sum("fraud_count"), F.sum("labelled_count")).alias(
                "fraud_rate"
            ),
        )
        .filter(F.col("n_cards") >= 2)
    )


def compute_hops_to_cards(
    transactions: DataFrame,
    cards: DataFrame,
    max_hops: int = MAX_HOPS,
    hub_threshold: int = HUB_CARD_THRESHOLD,
) -> DataFrame:
    """Return ``nearest_card`` and ``hops`` for each card within ``max_hops`` of any of ``cards``, excluding hubs."""
    sources = cards.select(
        card_vertex_id().alias("vertex_id"), F.col("card1").alias("source")
    ).distinct()
    reachable = Graph(
        remove_hubs(build_entity_links(transactions), hub_threshold)
    ).nearest_source(sources, max_hops)
    return filter_card_vertices(reachable).withColumnRenamed("source", "nearest_card")


def _get_distinct_components(card_graph: DataFrame) -> DataFrame:
    return card_graph.select("component_id", "component_size").distinct()


def _has_vertex_prefix(prefix: str) -> Column:
    return F.col("vertex_id").startswith(prefix)
