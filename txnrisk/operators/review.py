"""Manual review queues, analyst decisions and label feedback."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.numbers import is_finite
from txnrisk.operators.behavior import AMOUNT, is_above_average
from txnrisk.operators.records import get_latest_per_key
from txnrisk.operators.sampling import filter_labelled

ALERT_THRESHOLD = 0.8

# Decisions in the review UI that close a case. Any other decision leaves it pending.
CONFIRMED = "Approve as fraud"
DISMISSED = "Dismiss as false positive"

DECISION_ORDER = ["decided_at", "decision_seq"]


def build_review_queue(
    features: DataFrame, limit: int = 50, factor: float = 2.0
) -> DataFrame:
    """Return the top transactions above ``factor`` times their card's mean, ranked from 1 by ratio to that mean."""
    order = [
        F.round(F.col(AMOUNT) / F.col("avg_amt"), 9).desc(),
        F.asc("transaction_id"),
    ]
    top_transactions = (
        features.filter(is_above_average(factor)).orderBy(*order).limit(limit)
    )
    position = F.row_number().over(Window.orderBy(*order)).alias("queue_position")
    return top_transactions.select(
        position, "transaction_id", "card1", AMOUNT, "avg_amt", "component_size"
    )


def is_usable_score() -> Column:
    return F.col("transaction_id").isNotNull() & is_finite("risk_score")


def is_high_risk(threshold: float = ALERT_THRESHOLD) -> Column:
    return F.coalesce(F.col("risk_score") > threshold, F.lit(False))


def get_current_scores(
    score_log: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Return each transaction's latest usable score, across all models or per ``group_keys`` group."""
    return get_latest_per_key(
        score_log.filter(is_usable_score()),
        ["transaction_id", *group_keys],
        ["scored_at", "inference_id"],
    )


def flag_by_score(
    score_log: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return transactions whose current score is strictly above the threshold."""
    return get_current_scores(score_log).filter(is_high_risk(threshold))


def join_scores_with_labels(score_log: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the latest score per model version and labelled transaction, joined with ``labels``."""
    return get_current_scores(score_log, ["model_version"]).join(
        filter_labelled(labels), "transaction_id"
    )


def current_decisions(submissions: DataFrame) -> DataFrame:
    """Return each transaction's latest submission, with a ``status`` of ``fraud``, ``false positive`` or ``pending``.

    ``n_submissions`` counts input rows, so it is only accurate if ``submissions`` has no duplicates.
    """
    decision = F.col("decision")
    status = (
        F.when(decision == CONFIRMED, "fraud")
        .when(decision == DISMISSED, "false positive")
        .otherwise("pending")
    )
    return merge_decisions(
        submissions.select(
            "transaction_id",
            status.alias("status"),
            "decision_seq",
            "decided_at",
            "analyst_id",
            F.lit(1).alias("n_submissions"),
        )
    )


def merge_decisions(decisions: DataFrame) -> DataFrame:
    """Merge ``current_decisions`` results computed from disjoint sets of submissions."""
    latest = get_latest_per_key(
        decisions,
        ["transaction_id"],
        DECISION_ORDER,
        F.sum("n_submissions").alias("_total"),
    )
    return latest.withColumn("n_submissions", F.col("_total")).drop("_total")


def apply_feedback(labels: DataFrame, decisions: DataFrame) -> DataFrame:
    """Upsert the current decisions of closed cases into the labels. ``label_source`` records each label's origin."""
    analyst_label = (F.col("status") == "fraud").cast("int").alias("verdict")
    final_decisions = decisions.filter(F.col("status") != "pending").select(
        "transaction_id", analyst_label
    )
    return labels.join(final_decisions, "transaction_id", "full").select(
        "transaction_id",
        F.coalesce("verdict", "is_fraud").alias("is_fraud"),
        F.when(F.col("verdict").isNull(), "source")
        .otherwise("analyst")
        .alias("label_source"),
    )


def get_closed_cases(decisions: DataFrame) -> DataFrame:
    """Return the IDs of transactions whose current decision is final."""
    return decisions.filter(F.col("status") != "pending").select("transaction_id")


def get_confirmed_fraud_cards(
    transactions: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Return cards with a transaction whose current decision is fraud."""
    confirmed = decisions.filter(F.col("status") == "fraud")
    return (
        transactions.join(confirmed, "transaction_id", "left_semi")
        .select("card1")
        .distinct()
    )


def build_review_backlog(
    enriched: DataFrame,
    scores: DataFrame,
    decisions: DataFrame,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Return transactions flagged by amount or by current score that are ``new`` or still ``pending``."""
    return (
        enriched.select(
            "transaction_id", "card1", AMOUNT, is_above_average().alias("by_amount")
        )
        .join(scores.select("transaction_id", "risk_score"), "transaction_id", "left")
        .withColumn("by_score", is_high_risk(threshold))
        .filter(F.col("by_amount") | F.col("by_score"))
        .join(decisions.select("transaction_id", "status"), "transaction_id", "left")
        .withColumn("review_state", F.coalesce("status", F.lit("new")))
        .filter(F.col("review_state").isin("new", "pending"))
        .select(
            "transaction_id",
            "card1",
            AMOUNT,
            "risk_score",
            "by_amount",
            "by_score",
            "review_state",
        )
    )
