"""Tests that large stored tables are processed with minimal shuffling and give the same results as small ones."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from txnrisk.operators import ordering, records, skew
from txnrisk.operators.quality import clean_transactions, deduplicate_deliveries
from txnrisk.plans import transactions
from txnrisk.plans.catalog import save_named_table
from txnrisk.sources.scratch import materialize


@pytest.fixture
def deliveries(spark, configure):
    """Build 3,000 transactions over ten days, too many to broadcast, plus duplicates of the first 60 and a null ID."""
    configure("spark.sql.autoBroadcastJoinThreshold", "1")
    df = spark.range(0, 3061, 1, 1).selectExpr(
        "if(id < 3060, 2999 - id % 3000, NULL) AS transaction_id",
        "id AS ingest_seq",
        "int(least(id div 300, 9)) AS delivery_day",
        "int(id % 2) AS is_fraud",
        "id AS transaction_dt",
        "double(id) AS transaction_amt",
        "id % 50 AS card1",
        "id % 25 AS addr1",
        "string(NULL) AS p_emaildomain",
    )
    return materialize(df)


def test_deduplication_does_not_shuffle_unique_transactions(deliveries):
    ingest_seqs = [
        row.ingest_seq for row in deduplicate_deliveries(deliveries).collect()
    ]
    assert ingest_seqs[:2940] == list(range(60, 3000))
    assert sorted(ingest_seqs[2940:]) == list(range(60))


def test_deduplication_is_exact_despite_bitmap_collisions(deliveries, monkeypatch):
    monkeypatch.setattr(records, "BITMAP_WORDS", 1)
    assert collect_sorted_rows(
        deduplicate_deliveries(deliveries)
    ) == collect_sorted_rows(deliveries.filter("ingest_seq < 3000"))


def test_computed_or_nondeterministic_input_is_read_only_once(deliveries):
    for df in (
        deliveries.withColumn("card1", F.hash("card1")),
        deliveries.filter(F.rand() < 0.5),
    ):
        unique_df, remaining_df = records.split_unique_rows(df, "transaction_id")
        assert unique_df.isEmpty() and remaining_df is df


def test_bulk_ingest_drops_existing_transactions_without_shuffling_new_ones(
    spark, warehouse, deliveries
):
    transactions.ingest_bulk_delivery(warehouse, deliveries.filter("ingest_seq < 1000"))
    transactions.ingest_bulk_delivery(warehouse, deliveries.filter("ingest_seq >= 900"))
    appended_df = spark.read.parquet(f"{warehouse.silver.path}/batch=bulk-1")
    assert [row.ingest_seq for row in appended_df.collect()] == list(range(1000, 3000))


def test_deduplication_matches_existing_ids_across_integer_widths(spark, deliveries):
    int_id_df = materialize(
        deliveries.withColumn("transaction_id", F.col("transaction_id").cast("int"))
    )
    existing_ids_df = (
        spark.range(100, 3000)
        .union(spark.range(2**32, 2**32 + 1))
        .toDF("transaction_id")
    )
    assert collect_sorted_rows(
        deduplicate_deliveries(int_id_df, taken=existing_ids_df), "transaction_id"
    ) == [(txn_id,) for txn_id in range(100)]


def test_quantiles_of_widely_spread_values_avoid_shuffle_join(
    spark, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "16k")
    monkeypatch.setattr(
        skew.Salting, "join", lambda *_: pytest.fail("all values were shuffled")
    )
    squares_df = spark.range(100_000).selectExpr(
        "'x' AS input", "double(id * id) AS value"
    )
    boundaries_df = ordering.compute_quantile_boundaries(
        squares_df, ["input"], "value", 4
    )
    assert collect_sorted_rows(boundaries_df, "part", "value") == [
        (quartile, (25_000 * quartile) ** 2) for quartile in (1, 2, 3)
    ]


def test_rows_clustered_by_day_are_written_without_shuffle(
    deliveries, tmp_path, configure, monkeypatch
):
    configure("spark.sql.files.minPartitionNum", "8")
    unclustered_df = materialize(deliveries.repartition(8))
    hints = []
    original_hint = type(deliveries).hint
    monkeypatch.setattr(
        type(deliveries),
        "hint",
        lambda df, *args: hints.append(args) or original_hint(df, *args),
    )
    for df, expected_hints in [
        (deliveries, []),
        (unclustered_df, [("rebalance", "delivery_day")]),
    ]:
        saved_df = save_named_table(df, "large_test.raw", str(tmp_path), "delivery_day")
        assert hints == expected_hints
        assert len(saved_df.inputFiles()) == 10
        assert collect_sorted_rows(saved_df, *df.columns) == collect_sorted_rows(
            deliveries
        )


def test_cleaning_keeps_each_day_in_one_partition(deliveries, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    duplicated_df = materialize(deliveries.union(deliveries))
    clean_df = clean_transactions(duplicated_df, grouped_by="delivery_day")
    assert (
        len(
            set(
                collect_sorted_rows(
                    clean_df.select("delivery_day", F.spark_partition_id())
                )
            )
        )
        == 10
    )
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(
        clean_transactions(deliveries)
    )
