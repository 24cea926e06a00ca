"""Queries that detect fraud patterns, combine them into verdicts and backtest them against the labels."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import patterns, verdicts
from txnrisk.operators.behavior import enrich_transactions
from txnrisk.operators.rings import card_graph_features
from txnrisk.plans.cases import update_risk_factors
from txnrisk.queries.inputs import (
    LINK_COLUMNS,
    PAYMENT_COLUMNS,
    RULE_COLUMNS,
    load_clean_transactions,
    build_enriched_warehouse,
    materialize_clean_transactions,
)
from txnrisk.sources.scratch import materialize


def small_amount_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of small payments on one card: three or more with amounts under 5 within ten minutes."""
    small_payments = load_clean_transactions(spark, data_dir, *PAYMENT_COLUMNS).filter(
        patterns.is_small()
    )
    return patterns.detect_small_amount_bursts(materialize(small_payments))


def card_testing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of small payments on cards in an unusually large connected component."""
    return _detect_card_testing(_load_payments(spark, data_dir, *LINK_COLUMNS))


def ring_escalation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect card testing across multiple cards that share an address or a device."""
    payments = _load_payments(spark, data_dir, *LINK_COLUMNS, "device_id")
    return patterns.ring_escalation(
        materialize(_detect_card_testing(payments)), payments
    )


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect payments more than three standard deviations above their card's mean amount."""
    return patterns.detect_amount_outliers(
        enrich_transactions(_load_payments(spark, data_dir))
    ).drop("txn_count")


def account_takeover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely account takeovers: amount outliers with an email domain that is new to the card."""
    payments = _load_payments(spark, data_dir, "p_emaildomain")
    return patterns.account_takeover(
        payments, patterns.detect_amount_outliers(enrich_transactions(payments))
    )


def probe_then_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect large purchases within 30 minutes after a burst of small payments on the same card."""
    payments = _load_payments(spark, data_dir)
    return patterns.probe_then_purchase(
        payments, materialize(patterns.detect_small_amount_bursts(payments))
    )


def shared_address_new_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect payments at an address recently used by several other new cards, a fraud ring indicator."""
    return patterns.shared_address_new_cards(
        materialize_clean_transactions(spark, data_dir, "transaction_dt", "addr1")
    )


def repeat_large_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each large purchase, summarize the card's earlier ones in the same category as false-positive evidence."""
    return patterns.detect_repeat_large_purchases(
        _load_payments(spark, data_dir, "merchant_category")
    )


def case_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk factors, closest pattern and recommended action for each suspicious transaction."""
    warehouse = build_enriched_warehouse(spark, data_dir, RULE_COLUMNS)
    return verdicts.build_case_verdicts(
        warehouse.enriched.read(), update_risk_factors(warehouse)
    )


def backtest_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flagged count, precision and recall of the review queue rule and each fraud pattern."""
    warehouse = build_enriched_warehouse(spark, data_dir, RULE_COLUMNS)
    return verdicts.backtest_rules(
        warehouse.enriched.read(), update_risk_factors(warehouse)
    )


def _load_payments(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return materialize_clean_transactions(spark, data_dir, *PAYMENT_COLUMNS, *columns)


def _detect_card_testing(payments: DataFrame) -> DataFrame:
    return patterns.card_testing(
        patterns.detect_small_amount_bursts(payments),
        materialize(card_graph_features(payments)),
    )
