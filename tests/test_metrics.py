"""Tests that compare ranking quality, calibration, latency and sketch estimates with exact values."""

import random
from itertools import groupby

import pandas as pd
import pytest

from tests.support import query_sorted_rows, collect_sorted_rows
from txnrisk.operators import calibration, latency
from txnrisk.queries import monitoring, monitoring_sql

SCORE_SCHEMA = "model_version int, risk_score double, is_fraud int"
BY_VERSION = ["model_version"]


def reference_isotonic_fit(levels):
    """Fit isotonic regression with the min-max formula, given ``(n_rows, n_fraud)`` pairs sorted by score."""

    def fraud_rate(first, last):
        return sum(level[1] for level in levels[first : last + 1]) / sum(
            level[0] for level in levels[first : last + 1]
        )

    indices = range(len(levels))
    return [
        max(
            min(fraud_rate(first, last) for last in indices[i:])
            for first in indices[: i + 1]
        )
        for i in indices
    ]


def test_calibration_applies_to_unseen_scores(spark):
    calibration_df = spark.createDataFrame(
        [(1, 0.2, 0.1), (1, 0.6, 0.7)],
        "model_version int, from_score double, calibrated_score double",
    )
    expected = [
        (1, 0.0, 0.1),
        (1, 0.59, 0.1),
        (1, 0.6, 0.7),
        (1, 1.0, 0.7),
        (1, None, None),
        (2, 0.5, None),
    ]
    scores_df = spark.createDataFrame(
        [row[:2] for row in expected], "model_version int, risk_score double"
    )
    assert set(
        collect_sorted_rows(calibration.apply_calibration(scores_df, calibration_df))
    ) == set(expected)


def test_calibration_is_monotonic_and_preserves_fraud_count(spark, data_dir):
    for _, levels in (
        monitoring.calibrate_scores(spark, data_dir).toPandas().groupby("model_version")
    ):
        assert levels.sort_values("risk_score").calibrated_score.is_monotonic_increasing
        assert (levels.n_rows * levels.calibrated_score).sum() == pytest.approx(
            levels.n_fraud.sum()
        )


def test_current_probabilities_match_asof_join_on_calibration_levels(spark, data_dir):
    levels = (
        monitoring.calibrate_scores(spark, data_dir)
        .toPandas()
        .sort_values("risk_score")
    )
    current_scores = (
        monitoring.current_fraud_probabilities(spark, data_dir)
        .toPandas()
        .sort_values("risk_score")
    )
    joined = pd.merge_asof(current_scores, levels, on="risk_score", by="model_version")
    min_probabilities = joined.model_version.map(
        levels.groupby("model_version").calibrated_score.min()
    )
    scored_count_sql = "SELECT count(DISTINCT transaction_id) FROM inference_log WHERE isfinite(risk_score)"
    assert [(len(current_scores),)] == query_sorted_rows(scored_count_sql, data_dir)
    assert list(joined.fraud_probability) == list(
        joined.calibrated_score.fillna(min_probabilities)
    )


def test_latency_percentile_ranks(spark):
    latencies = {1: range(1, 101), 2: [1, 2], 3: [7, float("nan"), float("inf")]}
    requests = [
        (version, float(value))
        for version, values in latencies.items()
        for value in values
    ]
    rows = [(request_id, *request) for request_id, request in enumerate(requests)] * 2
    log_df = spark.createDataFrame(
        rows, "request_id int, model_version int, latency_ms double"
    )
    assert collect_sorted_rows(
        latency.summarize_latency(log_df),
        "scope_name",
        "n_requests",
        "p50_ms",
        "p99_ms",
    ) == [
        ("all", 103, 49, 98),
        ("version 1", 100, 51, 99),
        ("version 2", 2, 2, 1),
        ("version 3", 1, 7, 7),
    ]


def test_daily_percentiles_are_within_rank_error_bound(spark, data_dir):
    daily_latencies_sql = """SELECT model_version, requested_at::DATE, list_sort(list(latency_ms))
              FROM (SELECT DISTINCT * FROM scoring_requests) WHERE isfinite(latency_ms) GROUP BY ALL"""
    estimates = collect_sorted_rows(
        monitoring.latency_percentiles_approx(spark, data_dir)
    )
    for (*key, n, mean, p50, p99), (*expected_key, values) in zip(
        estimates, query_sorted_rows(daily_latencies_sql, data_dir), strict=True
    ):
        assert (key, n, mean) == (
            expected_key,
            len(values),
            pytest.approx(sum(values) / n),
        )
        for quantile, estimate in ((0.5, p50), (0.99, p99)):
            ranks = [
                rank for rank, value in enumerate(values, start=1) if value == estimate
            ]
            assert min(abs(rank - quantile * n) for rank in ranks) <= 0.001 * n + 1


def test_approximate_weekly_auc_is_close_to_exact(spark, data_dir):
    expected = query_sorted_rows(monitoring_sql.EXACT_WEEKLY_AUC, data_dir)
    assert collect_sorted_rows(monitoring.weekly_auc_approx(spark, data_dir)) == [
        pytest.approx(row, abs=0.0022) for row in expected
    ]
