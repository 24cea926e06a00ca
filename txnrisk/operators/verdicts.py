"""Combine fraud pattern rules into per-transaction verdicts and backtest them against known labels."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators import patterns
from txnrisk.operators.behavior import AMOUNT, is_above_average
from txnrisk.operators.sizing import materialize_if_expensive
from txnrisk.session import run_concurrently
from txnrisk.sources.scratch import materialize

# Fraud patterns in descending order of severity.
PATTERNS = (
    "ring_escalation",
    "card_testing",
    "account_takeover",
    "probe_then_purchase",
    "shared_address_new_cards",
)
RULE_INPUTS = [
    *patterns.PAYMENT_COLUMNS,
    "addr1",
    "p_emaildomain",
    "device_id",
    "avg_amt",
    "stddev_amt",
]


def risk_factors(enriched: DataFrame, card_graph: DataFrame) -> DataFrame:
    """Return one row per matching transaction, with its matched patterns in ``risk_factors``, most severe first."""
    enriched = materialize_if_expensive(enriched.select(RULE_INPUTS))

    def detect_burst_patterns() -> dict[str, DataFrame]:
        bursts = materialize(patterns.detect_small_amount_bursts(enriched))
        card_testing_df = materialize(patterns.card_testing(bursts, card_graph))
        return {
            "ring_escalation": patterns.ring_escalation(card_testing_df, enriched),
            "card_testing": card_testing_df,
            "probe_then_purchase": patterns.probe_then_purchase(enriched, bursts),
        }

    matches, takeovers, shared_addresses = run_concurrently(
        enriched.sparkSession,
        detect_burst_patterns,
        lambda: patterns.account_takeover(
            enriched, patterns.detect_amount_outliers(enriched)
        ),
        lambda: patterns.shared_address_new_cards(enriched),
    )
    matches |= {
        "account_takeover": takeovers,
        "shared_address_new_cards": shared_addresses,
    }
    match_dfs = [
        matches[name].select("transaction_id", F.lit(name).alias("pattern"))
        for name in PATTERNS
    ]
    pattern_exprs = [
        F.when(F.bool_or(F.col("pattern") == name), name) for name in PATTERNS
    ]
    by_transaction = reduce(DataFrame.unionByName, match_dfs).groupBy("transaction_id")
    return by_transaction.agg(
        F.array_compact(F.array(*pattern_exprs)).alias("risk_factors")
    )


def with_verdict(transactions: DataFrame, factors: DataFrame) -> DataFrame:
    """Add ``risk_factors``, ``closest_pattern`` and ``recommended_action`` to each transaction.

    ``transactions`` must be deduplicated and already evaluated by the rules.
    """
    return classify_by_risk_factors(
        transactions.join(factors, "transaction_id", "left")
    )


def classify_by_risk_factors(transactions: DataFrame) -> DataFrame:
    """Derive ``closest_pattern`` and ``recommended_action`` from ``risk_factors``, treating null as empty."""
    most_severe = F.get("risk_factors", 0)
    action = F.when(most_severe == "ring_escalation", "escalate").when(
        most_severe.isNotNull(), "flag"
    )
    return transactions.withColumns(
        {
            "risk_factors": F.coalesce("risk_factors", F.array()),
            "closest_pattern": F.coalesce(most_severe, F.lit("none")),
            "recommended_action": action.otherwise("likely false positive"),
        }
    )


def build_case_verdicts(enriched: DataFrame, factors: DataFrame) -> DataFrame:
    """Return verdicts for transactions that match a pattern or exceed twice their card's mean amount."""
    suspicious_df = with_verdict(enriched, factors).filter(
        (F.size("risk_factors") > 0) | is_above_average()
    )
    return suspicious_df.select(
        "transaction_id",
        "card1",
        "risk_factors",
        "closest_pattern",
        "recommended_action",
    )


def backtest_rules(enriched: DataFrame, factors: DataFrame) -> DataFrame:
    """Compute flag counts, fraud caught, precision and recall for the review queue rule and each pattern."""
    rules = {
        "twice_average": is_above_average(),
        **{name: F.array_contains("risk_factors", name) for name in PATTERNS},
    }
    is_fraud = F.col("is_fraud") == 1
    rule_metrics = []
    for name, is_flagged in rules.items():
        n_labelled = F.count_if(is_flagged & F.col("is_fraud").isin(0, 1))
        n_true_positives = F.count_if(is_flagged & is_fraud)
        rule_metrics.append(
            F.struct(
                F.lit(name).alias("rule_name"),
                F.count_if(is_flagged).alias("n_flagged"),
                n_labelled.alias("n_labelled"),
                n_true_positives.alias("n_caught"),
                F.zeroifnull(F.sum(F.when(is_flagged & is_fraud, F.col(AMOUNT)))).alias(
                    "caught_amt"
                ),
                F.try_divide(n_true_positives, n_labelled).alias("rule_precision"),
                F.try_divide(n_true_positives, F.count_if(is_fraud)).alias(
                    "rule_recall"
                ),
            )
        )
    return (
        with_verdict(enriched, factors)
        .agg(F.array(*rule_metrics).alias("results"))
        .select(F.inline("results"))
    )
