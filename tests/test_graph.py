"""Tests for the graph algorithms, using breadth-first search as the reference."""

import logging
import random
from collections import Counter, defaultdict
from unittest.mock import Mock

import pyarrow as pa

from tests.support import make_transactions, collect_sorted_rows
from txnrisk.operators import graph, rings, skew
from txnrisk.plans.rings import build_card_graph, store_card_graph, update_components

RNG = random.Random(3)
CHAIN_EDGES = [(f"n{n:03}", f"n{n + 1:03}") for n in range(150)]
STAR_EDGES = [(f"leaf{n}", "star") for n in range(200)]
RANDOM_EDGES = sorted(
    {(f"a{RNG.randrange(60)}", f"é{RNG.randrange(60)}") for _ in range(70)}
)
EDGES = CHAIN_EDGES + STAR_EDGES + RANDOM_EDGES


def make_edges(spark, edges):
    return spark.createDataFrame(
        pa.table(list(zip(*edges, strict=True)), ["src", "dst"])
    )


def shortest_path_lengths(edges):
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    distances_by_source = {}
    for source in adjacency:
        distances, queue = {source: 0}, [source]
        for vertex in queue:
            for neighbour in adjacency[vertex] - distances.keys():
                distances[neighbour] = distances[vertex] + 1
                queue.append(neighbour)
        distances_by_source[source] = distances
    return distances_by_source


DISTANCES = shortest_path_lengths(EDGES)


def smallest_within(hops):
    return {
        vertex: min(other for other in distances if distances[other] <= hops)
        for vertex, distances in DISTANCES.items()
    }


def with_component_sizes(labels):
    sizes = Counter(labels.values())
    return sorted((vertex, label, sizes[label]) for vertex, label in labels.items())


def test_labels_and_convergence_trace_with_salted_hub(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(skew, "MIN_ROWS_PER_SHARE", 10)
    network = graph.Graph(make_edges(spark, EDGES))
    labels_df = network.smallest_within(7, keep_history=True)
    labels_by_hop = [smallest_within(hops) for hops in range(8)]
    change_counts = [0] + [
        len(after.items() - before.items())
        for before, after in zip(labels_by_hop, labels_by_hop[1:], strict=False)
    ]
    assert collect_sorted_rows(network.components(labels_df)) == with_component_sizes(
        labels_by_hop[-1]
    )
    assert collect_sorted_rows(graph.convergence_trace(labels_df, 7)) == [
        (hop, len(set(labels.values())), change_counts[hop])
        for hop, labels in enumerate(labels_by_hop)
    ]


def test_chained_hops_reuse_one_edge_shuffle(
    spark, as_if_large, configure, monkeypatch, capsys
):
    configure("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(skew, "MIN_ROWS_PER_SHARE", 10)
    edges = graph._Edges(
        graph.add_reverse_edges(spark.range(200).selectExpr("id AS src", "0L AS dst"))
    )
    state_df = spark.range(200).selectExpr(
        "id AS src", "id AS label", "id > 0 AS changed"
    )
    for _ in range(3):
        state_df = edges.hop(
            state_df, ["min(label) AS label", "min(label) < max(label) AS changed"]
        )
    state_df.explain()
    assert capsys.readouterr().out.count("FileScan") == 1


def test_trace_covers_all_hops_when_labels_converge_early(spark):
    network = graph.Graph(make_edges(spark, [("a", "b"), ("b", "c")]))
    labels_df = network.smallest_within(12, keep_history=True)
    assert network.is_settled(labels_df)
    converged_rows = [(hop, 1, 0) for hop in range(3, 13)]
    assert collect_sorted_rows(graph.convergence_trace(labels_df, 12)) == [
        (0, 3, 0),
        (1, 2, 2),
        (2, 1, 1),
        *converged_rows,
    ]


def test_late_hops_process_only_active_vertices(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(skew, "MIN_ROWS_PER_SHARE", 10)
    monkeypatch.setattr(graph, "HOPS_PER_CHECKPOINT", 3)
    network = graph.Graph(make_edges(spark, EDGES))
    monkeypatch.setattr(
        network.edges, "hop", full_hop_spy := Mock(wraps=network.edges.hop)
    )
    labels_df = network.smallest_within(8)
    assert full_hop_spy.call_count == 2
    assert collect_sorted_rows(network.components(labels_df)) == with_component_sizes(
        smallest_within(8)
    )
    changed = collect_sorted_rows(
        labels_df.filter("changed").join(network.vertices, "src"), "vertex_id"
    )
    assert changed == sorted(
        (vertex,)
        for vertex, _ in smallest_within(8).items() - smallest_within(7).items()
    )


def test_connected_components_handle_long_chains(spark):
    assert collect_sorted_rows(
        graph.connected_components(make_edges(spark, EDGES))
    ) == with_component_sizes(smallest_within(len(EDGES)))


def test_nearest_source(spark):
    sources = {"n010": 10, "n014": 9, "leaf3": 3, "unlinked": 1}
    expected = [("unlinked", 0, 1)]
    for vertex, distances in DISTANCES.items():
        candidates = [
            (distances[name], source)
            for name, source in sources.items()
            if distances.get(name, 4) <= 3
        ]
        expected += [(vertex, *min(candidates))] if candidates else []
    sources_df = spark.createDataFrame(
        list(sources.items()), "vertex_id string, source bigint"
    )
    assert collect_sorted_rows(
        graph.Graph(make_edges(spark, EDGES)).nearest_source(sources_df, 3)
    ) == sorted(expected)


def test_card_graph_job_reports_components_and_warns_if_not_converged(
    spark, warehouse, caplog
):
    card_attributes = [(1, 10, None), (2, 10, ""), (3, 9, ""), (4, None, None)]
    df = make_transactions(
        spark,
        [
            {"card1": card, "addr1": address, "p_emaildomain": domain}
            for card, address, domain in card_attributes
        ],
    )
    with caplog.at_level(logging.WARNING):
        report = build_card_graph(df, warehouse.card_graph, max_hops=3)
    assert "have not settled" in caplog.text
    assert (report.labels_per_round, report.settled) == ([6, 3, 2, 2], False)
    assert report.largest == [(1, "addr_10", 5)]
    cards_df = rings.with_component(df.select("card1"), warehouse.card_graph.read())
    assert collect_sorted_rows(cards_df) == [
        (1, "addr_10", 5),
        (2, "addr_10", 5),
        (3, "addr_10", 5),
        (4, None, 1),
    ]

    for max_hops, should_warn in [(3, True), (4, False)]:
        caplog.clear()
        store_card_graph(df, warehouse.card_graph, max_hops)
        assert ("have not settled" in caplog.text) == should_warn


def test_new_edges_merge_stored_components_idempotently(spark, warehouse):
    def make_batch(*pairs):
        return make_transactions(
            spark, [{"card1": card, "addr1": address} for card, address in pairs]
        )

    update_components(warehouse, make_batch((1, 5), (2, 6), (3, 7)))
    for _ in range(2):
        update_components(warehouse, make_batch((1, 5), (1, 6), (2, 4), (8, 9)))
        assert collect_sorted_rows(
            rings.filter_card_vertices(warehouse.components.read())
        ) == [
            (1, "addr_4", 5),
            (2, "addr_4", 5),
            (3, "addr_7", 2),
            (8, "addr_9", 2),
        ]


def test_convergence_check_skips_hop_when_vertex_sample_is_conclusive(
    spark, configure, monkeypatch
):
    network = graph.Graph(
        make_edges(spark, [("a", "b"), ("b", "c"), ("d", "e"), ("e", "f"), ("f", "g")])
    )
    unconverged_df = network.smallest_within(2)
    converged_df = network.smallest_within(3)
    configure("spark.sql.autoBroadcastJoinThreshold", "1")
    monkeypatch.setattr(network.edges, "hop", Mock(wraps=network.edges.hop))
    assert network.is_settled(converged_df) and not network.is_settled(unconverged_df)
    network.edges.hop.assert_not_called()
    monkeypatch.setattr(graph, "WITNESSES", 1)
    assert network.is_settled(converged_df) and not network.is_settled(unconverged_df)
    network.edges.hop.assert_called()
