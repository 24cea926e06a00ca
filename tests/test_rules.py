"""Tests for rules, review and labels on inputs small enough to verify by hand. The summaries are synthetic."""

import math
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    assert_close,
    assert_matches_sql,
    make_transactions,
    collect_sorted_rows,
)
from txnrisk.functions.clock import DAY, WEEK
from txnrisk.operators import (
    behavior,
    evaluation,
    patterns,
    review,
    rings,
    sampling,
    verdicts,
)
from txnrisk.operators.drift import weekly_drift
from txnrisk.operators.features import lookup_features
from txnrisk.queries import patterns as pattern_queries
from txnrisk.queries import patterns_sql
from txnrisk.sources.scratch import materialize

CARD_GRAPH_SCHEMA = "card1 bigint, component_id string, component_size bigint"
SCORE_LOG_SCHEMA = (
    "inference_id bigint, transaction_id bigint, scored_at int, risk_score double"
)


@pytest.fixture
def table(spark):
    return lambda schema, *rows: spark.createDataFrame(list(rows), schema).coalesce(1)


@pytest.fixture
def decisions(table):
    """Transaction 1 is confirmed, 2 dismissed, 3 confirmed and reopened in the same second, and 9 confirmed."""
    confirm = review.CONFIRMED
    dismiss = review.DISMISSED
    submissions = [
        (1, confirm),
        (2, dismiss),
        (3, confirm),
        (3, "Pending"),
        (9, confirm),
    ]
    schema = "decision_seq int, transaction_id bigint, decision string, decided_at timestamp, analyst_id int"
    rows = [
        (n, *submission, datetime(2025, 8, 1), 1)
        for n, submission in enumerate(submissions)
    ]
    return review.current_decisions(table(schema, *rows))


def test_queue_requires_amount_above_twice_the_mean_and_breaks_ties_by_id(table):
    schema = "transaction_id bigint, card1 bigint, transaction_amt double, avg_amt double, component_size bigint"
    features = table(
        schema,
        (1, 1, 20.0, 10.0, 1),
        (4, 1, 30.0, 10.0, 1),
        (3, 2, 0.3, 0.1, 1),
        (2, 3, 500.0, 200.0, 1),
    )
    assert collect_sorted_rows(
        review.build_review_queue(features), "queue_position", "transaction_id"
    ) == [(1, 3), (2, 4), (3, 2)]
    assert review.build_review_queue(features, limit=2).count() == 2


def test_flags_only_when_latest_valid_score_exceeds_threshold(table):
    entries = [
        (1, 1, 0, 0.8),
        (2, 2, 0, 0.9),
        (3, 2, 0, 0.1),
        (4, 3, 5, 0.81),
        (5, 3, 1, 0.1),
        (6, 3, 9, math.nan),
    ]
    assert collect_sorted_rows(
        review.flag_by_score(table(SCORE_LOG_SCHEMA, *entries, (7, None, 0, 1.0))),
        "transaction_id",
    ) == [(3,)]


def test_backlog_contains_new_and_reopened_cases(table, decisions):
    amounts = {1: 99.0, 2: 99.0, 3: 99.0, 4: 10.0, 5: 20.0}
    schema = (
        "transaction_id bigint, transaction_amt double, card1 bigint, avg_amt double"
    )
    enriched = table(schema, *[(*row, 1, 10.0) for row in amounts.items()])
    backlog = review.build_review_backlog(
        enriched, table(SCORE_LOG_SCHEMA, (1, 4, 0, 0.9), (2, 5, 0, 0.8)), decisions
    )
    assert collect_sorted_rows(
        backlog, "transaction_id", "by_amount", "by_score", "review_state"
    ) == [
        (3, True, False, "pending"),
        (4, False, True, "new"),
    ]


def test_training_set_uses_final_decisions_and_keeps_labels_without_features(
    table, decisions
):
    source = table(
        "transaction_id bigint, is_fraud int", (1, 0), (2, 1), (3, 0), (4, None)
    )
    labels = review.apply_feedback(source, decisions)
    assert collect_sorted_rows(
        labels.filter("label_source = 'analyst'"), "transaction_id", "is_fraud"
    ) == [(1, 1), (2, 0), (9, 1)]
    assert collect_sorted_rows(
        labels.filter("label_source = 'source'"), "transaction_id", "is_fraud"
    ) == [(3, 0), (4, None)]
    features = table(
        "transaction_id bigint, card1 bigint", (1, 10), (2, 20), (3, 30), (4, 40)
    )
    examples = lookup_features(
        sampling.filter_labelled(labels), features, columns=["card1"]
    )
    assert collect_sorted_rows(examples, "transaction_id", "card1", "is_fraud") == [
        (1, 10, 1),
        (2, 20, 0),
        (3, 30, 0),
        (9, None, 1),
    ]


def test_balanced_weights_give_classes_equal_total_weight(spark):
    df = make_transactions(
        spark, [{"is_fraud": label} for label in [0] * 8 + [1] * 2 + [None, 2]]
    )
    assert (
        collect_sorted_rows(sampling.add_balanced_weights(df), "is_fraud", "row_weight")
        == [(0, 0.625)] * 8 + [(1, 2.5)] * 2
    )


def test_large_components_are_strictly_above_the_percentile_of_distinct_components(
    table,
):
    same_size_rows = [(n, f"ring{n}", 3) for n in range(20)]
    assert rings.find_large_components(
        table(CARD_GRAPH_SCHEMA, *same_size_rows)
    ).isEmpty()
    skewed_graph = table(
        CARD_GRAPH_SCHEMA,
        *same_size_rows[:10],
        *[(100 + n, "large", 43) for n in range(40)],
    )
    assert_close(
        collect_sorted_rows(rings.find_large_components(skewed_graph)),
        [("large", 43, 23.0)],
    )


def test_address_with_more_than_twenty_cards_is_excluded_as_hub(spark):
    rows = [{"card1": 10 + n, "addr1": 1} for n in range(20)] + [
        {"card1": 50 + n, "addr1": 2} for n in range(21)
    ]
    actual = collect_sorted_rows(
        rings.find_rings_without_hubs(make_transactions(spark, rows)),
        "component_id",
        "component_size",
        "n_cards",
    )
    assert actual == [("addr_1", 21, 20)] * 20 + [(None, 1, 1)] * 21


def test_ring_profile_counts_each_node_type_and_ignores_null_labels(spark):
    rows = [
        {"addr1": 5, "is_fraud": 1},
        {"p_emaildomain": "x", "is_fraud": None},
        {"card1": 2, "addr1": 5},
    ]
    profiles = rings.build_ring_profiles(
        make_transactions(spark, [*rows, {"card1": 3, "addr1": 6}]), max_hops=3
    )
    assert collect_sorted_rows(profiles) == [("addr_5", 4, 2, 1, 1, 3, 30.0, 1, 0.5)]


def test_adjusted_ratio_removes_weekly_seasonality(spark):
    toys = {"merchant_category": "toys"}
    rows = [toys, {**toys, "transaction_dt": WEEK, "transaction_amt": 30.0}]
    seasonal = behavior.seasonal_spend_features(
        make_transactions(spark, [*rows, {"transaction_amt": 20.0}])
    )
    actual = collect_sorted_rows(
        seasonal, "transaction_id", "seasonal_index", "amount_ratio", "adjusted_ratio"
    )
    assert actual == [(1, 0.5, 0.5, 1.0), (2, 1.5, 1.5, 1.0), (3, 1.0, 1.0, 1.0)]


def test_each_pattern_produces_expected_verdict(spark, table):
    def make_burst_rows(card, **overrides):
        times = {card * 10 + n: time for n, time in enumerate([0, 300, 600], start=1)}
        common = {"card1": card, "transaction_amt": 1.0, **overrides}
        return [
            {"transaction_id": key, "transaction_dt": time, **common}
            for key, time in times.items()
        ]

    def make_outlier_rows(card, domain):
        baseline = {"card1": card, "p_emaildomain": "usual"}
        history = [
            {"transaction_id": card * 100 + n, "transaction_dt": n * DAY, **baseline}
            for n in range(11)
        ]
        outlier = {
            "transaction_id": card * 10,
            "transaction_dt": 20 * DAY,
            "transaction_amt": 500.0,
            "is_fraud": 1,
        }
        return [*history, {**outlier, "card1": card, "p_emaildomain": domain}]

    rows = [
        *make_burst_rows(1, device_id="d"),
        *make_burst_rows(2, device_id="d"),
        *make_burst_rows(3, device_id="own"),
        *make_burst_rows(4, device_id="d"),
    ]
    rows += [
        {
            "transaction_id": 44,
            "card1": 4,
            "transaction_dt": 2400,
            "transaction_amt": 101.0,
            "is_fraud": None,
        }
    ]
    rows += [*make_outlier_rows(5, "new"), *make_outlier_rows(6, "usual")]
    rows += [
        {"transaction_id": 70 + n, "card1": 70 + n, "addr1": 7, "transaction_dt": n}
        for n in range(4)
    ]
    enriched = materialize(behavior.enrich_transactions(make_transactions(spark, rows)))
    card_graph = table(
        CARD_GRAPH_SCHEMA,
        *[(n, "large", 50) for n in (1, 2, 3)],
        *[(n, f"ring{n}", 2) for n in range(4, 40)],
    )

    card_testing = patterns.card_testing(
        patterns.detect_small_amount_bursts(enriched), card_graph
    )
    assert collect_sorted_rows(card_testing, "transaction_id", "small_count") == [
        (13, 3),
        (23, 3),
        (33, 3),
    ]
    factors = materialize(verdicts.risk_factors(enriched, materialize(card_graph)))
    case_verdicts = verdicts.build_case_verdicts(enriched, factors)
    assert collect_sorted_rows(
        case_verdicts, "transaction_id", "risk_factors", "recommended_action"
    ) == [
        (13, ["ring_escalation", "card_testing"], "escalate"),
        (23, ["ring_escalation", "card_testing"], "escalate"),
        (33, ["card_testing"], "flag"),
        (44, ["probe_then_purchase"], "flag"),
        (50, ["account_takeover"], "flag"),
        (60, [], "likely false positive"),
        (73, ["shared_address_new_cards"], "flag"),
    ]
    backtest = {
        name: metrics
        for name, *metrics in collect_sorted_rows(
            verdicts.backtest_rules(enriched, factors)
        )
    }
    assert backtest["twice_average"] == [3, 2, 2, 1000.0, 1.0, 1.0]
    assert backtest["account_takeover"] == [1, 1, 1, 500.0, 1.0, 0.5]
    assert backtest["probe_then_purchase"] == [1, 0, 0, 0.0, None, 0.0]


def test_verdicts_write_few_intermediate_tables_without_broadcasts(
    spark, data_dir, as_if_large, monkeypatch
):
    paths = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        paths.append(path)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    assert_matches_sql(
        pattern_queries.case_verdicts(spark, data_dir),
        patterns_sql.CASE_VERDICTS,
        data_dir,
    )
    assert len(paths) <= 14


def test_verdict_is_matched_as_a_substring_of_the_latest_summary(table):
    expected = [(1, 1, "flag"), (2, 1, "escalate"), (3, 2, "flag"), (4, 1, None)]
    cases = table(
        "case_id int, transaction_id bigint, expected_verdict string", *expected
    )
    schema = (
        "summary_id int, transaction_id bigint, generated_at int, summary_text string"
    )
    matches = evaluation.evaluate_verdicts(
        cases, table(schema, (1, 1, 0, "Escalate."), (2, 1, 0, "Flagged for review"))
    )
    assert collect_sorted_rows(matches, "case_id", "verdict_match") == [
        (1, True),
        (2, False),
        (3, False),
        (4, False),
    ]
    assert collect_sorted_rows(evaluation.agreement_rate(matches)) == [(1, 4, 0.25)]
    assert collect_sorted_rows(evaluation.agreement_rate(matches.limit(0))) == [
        (0, 0, None)
    ]


def test_drift_is_zero_for_equal_distributions_and_counts_nulls_as_a_bin(table):
    values = {0: [1.0, 2.0], WEEK: [1.0000001, 1.5], 2 * WEEK: [0.0, None]}
    df = table(
        "transaction_dt bigint, x double",
        *[(time, x) for time, xs in values.items() for x in xs],
    )
    expected_psi = 2 * (0.5 - 0.0001) * math.log(0.5 / 0.0001)
    assert_close(
        collect_sorted_rows(weekly_drift(df, ["x"], cutoff=1)),
        [(1, "x", 2, 0, 0.0), (2, "x", 2, 1, expected_psi)],
    )
    assert (
        collect_sorted_rows(weekly_drift(df, ["x"], cutoff=0), "stability_index")
        == [(None,)] * 3
    )
