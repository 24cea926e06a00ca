"""Jobs that maintain the card ring tables (connected components of linked cards)."""

import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Row

from txnrisk.operators.graph import (
    Graph,
    get_changed_components,
    connected_components,
    convergence_trace,
)
from txnrisk.operators.rings import (
    MAX_HOPS,
    filter_card_vertices,
    build_entity_links,
    get_top_rings,
)
from txnrisk.session import run_concurrently
from txnrisk.sources.scratch import materialize, temp_table_scope
from txnrisk.sources.tables import Table
from txnrisk.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RingReport:
    labels_per_round: list[int]
    settled: bool
    largest: list[Row]


@temp_table_scope()
def store_card_graph(
    source: DataFrame, target: Table, max_hops: int = MAX_HOPS, built_from: Any = None
) -> DataFrame:
    """Overwrite ``target`` with the component of each linked card in ``source`` and return the result.

    ``source`` must hold cleaned transactions. Logs a warning if labels do not converge within ``max_hops``.
    """
    graph = Graph(build_entity_links(source))
    labels = graph.smallest_within(max_hops)
    card_graph, _ = run_concurrently(
        target.spark,
        lambda: target.overwrite(
            filter_card_vertices(graph.components(labels)), [built_from, max_hops]
        ),
        lambda: _check_converged(graph, labels, max_hops),
    )
    return card_graph


def update_card_graph(warehouse: Warehouse) -> None:
    """Rebuild the card graph with its previous hop limit, unless it was built from the current silver version."""
    processed_version, max_hops = warehouse.card_graph.built_from() or (None, MAX_HOPS)
    if processed_version != (silver_version := warehouse.silver.version()):
        store_card_graph(
            warehouse.silver.read(), warehouse.card_graph, max_hops, silver_version
        )


@temp_table_scope()
def build_card_graph(
    source: DataFrame, target: Table, max_hops: int = MAX_HOPS, built_from: Any = None
) -> RingReport:
    """Like ``store_card_graph``, but return a report of label convergence and the largest components."""
    graph = Graph(build_entity_links(source))
    labels = graph.smallest_within(max_hops, keep_history=True)
    trace, converged, top_rings = run_concurrently(
        target.spark,
        lambda: convergence_trace(labels, max_hops).collect(),
        lambda: _check_converged(graph, labels, max_hops),
        lambda: get_top_rings(
            target.overwrite(
                filter_card_vertices(graph.components(labels)), [built_from, max_hops]
            )
        ).collect(),
    )
    report = RingReport([row.n_labels for row in trace], converged, top_rings)
    log.info(
        "Distinct labels after 0 to %d hops: %s", max_hops, report.labels_per_round
    )
    log.info(
        "Largest components: %s",
        {row.component_id: row.component_size for row in top_rings},
    )
    return report


@temp_table_scope()
def update_components(warehouse: Warehouse, transactions: DataFrame) -> None:
    """Incrementally update the exact connected components with edges from new cleaned transactions.

    Creates the components table on the first call.
    """
    table = warehouse.components
    edges = build_entity_links(transactions)
    updates_df = (
        get_changed_components(table.read(), edges)
        if table.exists()
        else connected_components(edges)
    )
    table.merge(materialize(updates_df))


def _check_converged(graph: Graph, labels: DataFrame, max_hops: int) -> bool:
    converged = graph.is_settled(labels)
    if not converged:
        log.warning(
            "Labels have not settled after %d hops: longer chains are split into several components.",
            max_hops,
        )
    return converged
