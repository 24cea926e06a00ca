"""Tests that enriched rows bucketed by card are shuffled once and match the result of a regular join."""

import pytest

from tests.support import assert_close, collect_sorted_rows
from txnrisk.operators import by_card
from txnrisk.operators.behavior import enrich_transactions
from txnrisk.plans.transactions import update_enriched


def make_skewed_transactions(spark, start, end):
    """Build transactions with a third of the rows on card 7 and some with a null card."""
    card_expr = (
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 50 != 1 THEN id % 40 END AS card1"
    )
    return spark.range(start, end, 1, 1).selectExpr(
        "id AS transaction_id", card_expr, "double(id) AS transaction_amt"
    )


@pytest.mark.parametrize(
    ("rows_per_bucket", "expected"), [(1000, [200, 700]), (100, [200, 900])]
)
def test_enriched_rows_are_reshuffled_only_when_buckets_overflow(
    spark, warehouse, configure, monkeypatch, rows_per_bucket, expected
):
    configure("spark.sql.autoBroadcastJoinThreshold", "1")
    configure("spark.sql.shuffle.partitions", "2")
    monkeypatch.setattr(by_card, "ROWS_PER_PIECE", 30)
    monkeypatch.setattr(by_card, "ROWS_PER_BUCKET", rows_per_bucket)
    shuffled_counts = []
    original_deal = by_card.CardLayout.deal
    monkeypatch.setattr(
        by_card.CardLayout,
        "deal",
        lambda self, df: shuffled_counts.append(df.count()) or original_deal(self, df),
    )
    warehouse.silver.append_batch(
        make_skewed_transactions(spark, 0, 200).selectExpr("*", "'web' AS channel"),
        "landing-0",
    )
    update_enriched(warehouse)
    feed_df = (
        make_skewed_transactions(spark, 200, 900)
        .fillna({"card1": 99})
        .selectExpr("*", "transaction_id AS message_offset")
    )
    warehouse.silver.append_batch(feed_df, "feed-0")
    actual_df = update_enriched(warehouse)
    expected_df = enrich_transactions(warehouse.silver.read())
    assert shuffled_counts == expected
    assert actual_df.dtypes == expected_df.dtypes
    assert_close(collect_sorted_rows(actual_df), collect_sorted_rows(expected_df))
    assert spark.sql("SHOW TABLES IN default LIKE 'txnrisk_*'").isEmpty()
