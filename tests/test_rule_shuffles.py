"""Tests that the pattern rules aggregate a large transaction table once and never shuffle the full table."""

import pytest

from tests.support import collect_sorted_rows
from txnrisk.operators import patterns, skew
from txnrisk.sources.scratch import materialize


@pytest.fixture
def history(spark, configure):
    """Ten cards, two per address, with 100 transactions each. The last three transactions use a new email domain."""
    configure("spark.sql.autoBroadcastJoinThreshold", "1")
    df = spark.range(0, 1000, 1, 2).selectExpr(
        *(
            "id AS transaction_id",
            "id % 10 AS card1",
            "id AS transaction_dt",
            "1D AS transaction_amt",
        ),
        *(
            "if(id < 997, 'old', 'new') AS p_emaildomain",
            "id % 5 AS addr1",
            "string(NULL) AS device_id",
        ),
        *("1D AS avg_amt", "0D AS stddev_amt"),
    )
    return materialize(df)


def test_account_takeover_does_not_shuffle_all_transactions(history, monkeypatch):
    shuffled_counts = []
    original_join = skew.Salting.join

    def spy_join(salting, df, *args):
        shuffled_counts.append(df.count())
        return original_join(salting, df, *args)

    monkeypatch.setattr(skew.Salting, "join", spy_join)
    takeovers = patterns.account_takeover(
        history, history.filter("transaction_id IN (3, 500, 998, 999)")
    )
    assert collect_sorted_rows(takeovers, "transaction_id") == [(998,), (999,)]
    assert max(shuffled_counts) == 4


def test_ring_escalation_does_not_rescan_transactions(history):
    escalated = patterns.ring_escalation(
        materialize(history.filter("transaction_id IN (1, 2, 6)")), history
    )
    assert set(escalated.inputFiles()).isdisjoint(history.inputFiles())
    assert collect_sorted_rows(
        escalated, "card1", "shares_address", "shares_device"
    ) == [(1, True, False), (6, True, False)]
