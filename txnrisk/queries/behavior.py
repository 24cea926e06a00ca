"""Queries on card spending behaviour and on address, email domain and device usage."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import attributes, behavior
from txnrisk.plans.transactions import rebuild_silver, update_enriched
from txnrisk.queries.inputs import (
    LINK_COLUMNS,
    PAYMENT_COLUMNS,
    load_clean_transactions,
    read_deliveries,
    create_scratch_warehouse,
    materialize_clean_transactions,
)


def card_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's transaction count and the mean and standard deviation of its amounts over its full history."""
    return behavior.card_behavior(
        load_clean_transactions(spark, data_dir, "transaction_amt")
    )


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the enriched table in one batch and return every cleaned transaction with its card's statistics."""
    warehouse = create_scratch_warehouse(spark)
    rebuild_silver(warehouse, read_deliveries(spark, data_dir))
    return update_enriched(warehouse)


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with card statistics from earlier transactions only, to avoid leakage in training."""
    return behavior.point_in_time_features(
        materialize_clean_transactions(spark, data_dir, *PAYMENT_COLUMNS)
    )


def rolling_card_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its card's transaction count and mean amount over the trailing day and week."""
    return behavior.rolling_card_behavior(
        materialize_clean_transactions(spark, data_dir, *PAYMENT_COLUMNS)
    )


def seasonal_spend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each amount's ratio to its card's mean, adjusted by the merchant category's weekly seasonal index."""
    transactions = materialize_clean_transactions(
        spark, data_dir, *PAYMENT_COLUMNS, "merchant_category"
    )
    return behavior.seasonal_spend_features(transactions).drop(
        "card1", *PAYMENT_COLUMNS
    )


def attribute_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a card's distinct addresses, email domains and merchant categories in the hour up to each transaction."""
    attribute_columns = attributes.FANOUT_COUNTS.values()
    return attributes.with_attribute_fanout(
        materialize_clean_transactions(
            spark, data_dir, "transaction_dt", *attribute_columns
        )
    ).drop(*attribute_columns)


def novel_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first use of each email domain or address on a card that has earlier transactions."""
    return attributes.find_novel_attributes(
        materialize_clean_transactions(spark, data_dir, "transaction_dt", *LINK_COLUMNS)
    )


def shared_attribute_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct cards per address, email domain and device to identify hubs.

    Despite the name, the count is exact, because that is cheaper here.
    """
    usage_df = attributes.count_attribute_usage(
        load_clean_transactions(spark, data_dir, *LINK_COLUMNS, "device_id")
    )
    return usage_df.withColumnRenamed("n_cards", "approx_cards")
