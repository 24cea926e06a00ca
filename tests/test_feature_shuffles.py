"""Tests that building features from large tables does not shuffle the feature rows."""

import pytest

from tests.support import collect_sorted_rows
from txnrisk.operators import skew
from txnrisk.plans.features import build_feature_tables, read_features_with_label_flag
from txnrisk.plans.transactions import update_enriched


def build_features_for_range(warehouse, start, end):
    transaction_exprs = (
        "id AS transaction_id",
        "id % 5 AS card1",
        "1D AS transaction_amt",
        "int(NULL) AS is_fraud",
    )
    warehouse.silver.overwrite(
        warehouse.spark.range(start, end, 1, 1).selectExpr(*transaction_exprs)
    )
    component_exprs = "id AS card1", "'a' AS component_id", "id + 2 AS component_size"
    warehouse.card_graph.overwrite(
        warehouse.spark.range(0, 4, 1, 1).selectExpr(*component_exprs)
    )
    update_enriched(warehouse)
    build_feature_tables(warehouse)


def test_component_sizes_are_added_without_shuffling_enriched_rows(
    warehouse, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "1")
    monkeypatch.setattr(
        skew.Salting, "join", lambda *_: pytest.fail("all rows were shuffled")
    )
    build_features_for_range(warehouse, 0, 50)
    sizes = collect_sorted_rows(
        warehouse.features.read(), "transaction_id", "component_size"
    )
    assert sizes == [(txn_id, [2, 3, 4, 5, 1][txn_id % 5]) for txn_id in range(50)]


def test_label_flag_reflects_label_table_membership(spark, warehouse):
    build_features_for_range(warehouse, -70, 10)
    build_features_for_range(warehouse, 0, 130)
    for labelled_ids in (range(130), range(-100, 200, 3)):
        warehouse.labels.overwrite(
            spark.range(labelled_ids.start, labelled_ids.stop, labelled_ids.step).toDF(
                "transaction_id"
            )
        )
        actual = collect_sorted_rows(
            read_features_with_label_flag(warehouse), "transaction_id", "in_label_table"
        )
        assert actual == [
            (txn_id, txn_id in labelled_ids) for txn_id in range(-70, 130)
        ]
