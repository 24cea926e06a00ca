"""Fraud alerts from the live feed. Alerts are written to review tables and do not block payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.clock import period_start
from txnrisk.operators.behavior import card_behavior, enrich_transactions, is_outlier
from txnrisk.operators.patterns import (
    BURST_SECONDS,
    PAYMENT_COLUMNS,
    is_small,
    detect_small_amount_bursts,
)
from txnrisk.operators.records import anti_join_history, filter_to_range
from txnrisk.operators.skew import lookup
from txnrisk.operators.timeline import TIME_COLUMN
from txnrisk.sources.scratch import materialize
from txnrisk.sources.warehouse import Warehouse
from txnrisk.streaming.feed import follow_feed
from txnrisk.streaming.runner import not_yet_in

CARD_DOMAIN_COLUMNS = ["card1", "p_emaildomain"]


def raise_burst_alerts(warehouse: Warehouse, messages: DataFrame) -> None:
    """Alert once on each small payment in a burst, even if the payment that completes the burst arrives late.

    Small payments are persisted. Each batch re-evaluates only those on the same card in the same or adjacent periods.
    """

    def process_batch(payments: DataFrame, batch_id: int) -> None:
        small_df = warehouse.small_payments.append_batch(
            payments.filter(is_small()).select(PAYMENT_COLUMNS), batch_id
        )
        period = period_start(F.col(TIME_COLUMN), BURST_SECONDS)
        affected_periods = F.explode(
            F.array(period - BURST_SECONDS, period, period + BURST_SECONDS)
        )
        affected_keys = small_df.select(
            "card1", affected_periods.alias("period")
        ).distinct()
        stored_df = warehouse.small_payments.before_batch(batch_id, small_df.schema)
        pruned_df = filter_to_range(
            small_df, stored_df, TIME_COLUMN, margin=BURST_SECONDS
        ).withColumn("period", period)
        matched_df = lookup(
            pruned_df, affected_keys, ["card1", "period"], "left_semi"
        ).drop("period")
        bursts = detect_small_amount_bursts(small_df.unionByName(matched_df)).select(
            PAYMENT_COLUMNS
        )
        alerts_table = warehouse.burst_alerts
        alerts_table.append_batch(
            not_yet_in(alerts_table, bursts, batch_id, "transaction_id"), batch_id
        )

    follow_feed(warehouse, messages, "burst_alerts", process_batch)


def store_card_history(warehouse: Warehouse, transactions: DataFrame) -> None:
    """Store each card's statistics and known email domains as the baseline for ``raise_takeover_alerts``."""
    warehouse.card_norms.overwrite(card_behavior(transactions))
    warehouse.card_domains.overwrite(
        transactions.select(CARD_DOMAIN_COLUMNS).dropna().distinct()
    )


def raise_takeover_alerts(
    warehouse: Warehouse, messages: DataFrame, history: DataFrame
) -> None:
    """Alert on payments far above the card's baseline amount that use an email domain new to that card.

    Messages that duplicate a transaction in the raw ``history`` records are skipped.
    """
    card_stats = warehouse.card_norms.read()
    known_domains = warehouse.card_domains.read()

    def process_batch(payments: DataFrame, batch_id: int) -> None:
        with_domain_df = payments.filter(F.col("p_emaildomain").isNotNull())
        outliers = materialize(
            enrich_transactions(with_domain_df, card_stats).filter(is_outlier())
        )
        flagged_df = lookup(
            anti_join_history(outliers, history, "transaction_id"),
            known_domains,
            CARD_DOMAIN_COLUMNS,
            "left_anti",
        )
        alerts = flagged_df.select(
            *PAYMENT_COLUMNS, "p_emaildomain", "avg_amt", "stddev_amt"
        )
        warehouse.takeover_alerts.append_batch(alerts, batch_id)

    follow_feed(
        warehouse, messages, "takeover_alerts", process_batch, ["p_emaildomain"]
    )
