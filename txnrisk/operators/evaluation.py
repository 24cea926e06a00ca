"""Evaluate investigation outcomes against manually labelled verdicts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.records import get_latest_per_key
from txnrisk.operators.skew import lookup


def mentions_expected_verdict(text: Column | str) -> Column:
    """Check whether ``text`` contains ``expected_verdict`` as a case-insensitive substring. False if either is null."""
    return F.coalesce(
        F.contains(F.lower(text), F.lower("expected_verdict")), F.lit(False)
    )


def evaluate_verdicts(cases: DataFrame, summary_log: DataFrame) -> DataFrame:
    """Join each labelled case to its transaction's latest summary and flag whether it mentions the expected verdict."""
    latest_summaries = get_latest_per_key(
        summary_log, ["transaction_id"], ["generated_at", "summary_id"]
    )
    return lookup(cases, latest_summaries, ["transaction_id"]).select(
        "case_id",
        "transaction_id",
        "expected_verdict",
        mentions_expected_verdict("summary_text").alias("verdict_match"),
        F.col("summary_text").alias("agent_summary"),
    )


def agreement_rate(results: DataFrame) -> DataFrame:
    """Return one row with the number of cases where ``verdict_match`` is true, the total count, and their ratio."""
    n_matches = F.count_if("verdict_match")
    n_cases = F.count("*")
    return results.agg(
        n_matches.alias("n_matches"),
        n_cases.alias("n_cases"),
        F.try_divide(n_matches, n_cases).alias("agreement_rate"),
    )
