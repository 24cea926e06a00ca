"""Tests that a hop over a large graph uses a sort-merge join only if the vertices might not fit in memory."""

import pytest

from tests.support import collect_sorted_rows
from txnrisk.operators import graph


@pytest.mark.parametrize("fits", [True, False])
def test_hop_uses_sort_merge_join_only_above_memory_limit(
    spark, as_if_large, monkeypatch, capsys, fits
):
    if not fits:
        monkeypatch.setattr(graph, "MAX_HASHED_EDGES", 10)
    star_df = spark.range(1, 1200, 1, 2).selectExpr("id AS src", "1200L AS dst")
    edges = graph._Edges(
        graph.add_reverse_edges(star_df).union(
            spark.range(1, 1201, 1, 1).selectExpr("id", "id")
        )
    )
    state_df = spark.range(1, 1201, 1, 1).selectExpr(
        "id AS src", "id AS label", "true AS changed"
    )
    labels_df = edges.hop(state_df, ["min(label) AS label"])
    labels_df.explain()
    assert ("SortMergeJoin" in capsys.readouterr().out) != fits
    assert collect_sorted_rows(labels_df) == [
        *[(leaf, leaf) for leaf in range(1, 1200)],
        (1200, 1),
    ]
