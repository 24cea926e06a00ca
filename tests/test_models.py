"""Tests for training and scoring, based on held-out accuracy. Most use a few high-learning-rate trees, not 300."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tests.support import run_sql, collect_sorted_rows
from txnrisk.operators import sampling
from txnrisk.operators.model import (
    BoostingParams,
    _build_classifier,
    fit_model,
    fit_with_early_stopping,
)
from txnrisk.queries import features, features_sql

FAST_BOOSTING_PARAMS = BoostingParams(rounds=6, rate=0.3)


def auc(pdf, score_col="risk_score"):
    pdf = pdf[pdf.is_fraud.isin([0, 1])]
    n_fraud = pdf.is_fraud.sum()
    return (
        (pdf[score_col].rank()[pdf.is_fraud == 1].sum() - n_fraud * (n_fraud + 1) / 2)
        / n_fraud
        / (len(pdf) - n_fraud)
    )


def make_examples(spark, n_rows=1000):
    """Build training examples where every tenth row is fraud, indicated by a null ``x``."""
    return spark.range(n_rows).selectExpr(
        "id AS transaction_id",
        "int(id % 10 = 0) AS is_fraud",
        "if(is_fraud = 1, NULL, id) AS x",
        "double(NULL) AS y",
    )


@pytest.fixture(scope="module")
def feature_rows(data_dir):
    return run_sql(features_sql.FEATURE_TABLES, data_dir).to_pandas()


def test_default_boosting_parameters():
    params = BoostingParams()
    assert (params.rounds, params.depth, params.rate, params.seed) == (300, 6, 0.05, 42)
    assert params.min_leaf_share == params.min_split_gain == 0


def test_boosting_stops_early_when_validation_loss_increases(spark):
    df = make_examples(spark)
    model, losses = fit_with_early_stopping(
        df,
        df.withColumn("is_fraud", 1 - F.col("is_fraud")),
        ["x"],
        FAST_BOOSTING_PARAMS,
    )
    assert len(losses) == model.trees.getNumTrees == 1
    _, losses = fit_with_early_stopping(df, df, ["x"], FAST_BOOSTING_PARAMS)
    assert len(losses) == FAST_BOOSTING_PARAMS.rounds and losses == sorted(
        losses, reverse=True
    )
    with pytest.raises(ValueError, match="Validation needs both classes"):
        fit_with_early_stopping(
            df, df.where("is_fraud = 0"), ["x"], FAST_BOOSTING_PARAMS
        )


def test_training_partitions_are_capped_at_core_count(spark, configure, monkeypatch):
    n_cores = spark.sparkContext.defaultParallelism
    partition_counts = []
    original_fit = GBTClassifier.fit

    def fit_spy(classifier, train_df):
        partition_counts.append(train_df.rdd.getNumPartitions())
        return original_fit(classifier, train_df)

    configure("spark.sql.shuffle.partitions", str(3 * n_cores))
    monkeypatch.setattr("txnrisk.operators.model.CELLS_PER_TASK", 1 / n_cores)
    monkeypatch.setattr(GBTClassifier, "fit", fit_spy)
    df = make_examples(spark)
    fit_model(df, ["x"], BoostingParams(rounds=1))
    fit_with_early_stopping(df, df, ["x"], BoostingParams(rounds=1))
    assert partition_counts == [n_cores, n_cores]


def test_split_is_exact_and_deterministic_per_seed(spark):
    def collect_test_split(df, seed):
        split_df = sampling.stratified_split(df, seed=seed)
        return collect_sorted_rows(
            split_df.where("split_name = 'test'"), "is_fraud", "transaction_id"
        )

    df = make_examples(spark, 300_003)
    test_rows = collect_test_split(df, 42)
    assert [
        sum(label == target_label for label, _ in test_rows) for target_label in (0, 1)
    ] == [54_000, 6_000]
    assert sum(txn_id for _, txn_id in test_rows) / len(test_rows) == pytest.approx(
        150_000, rel=0.01
    )
    assert collect_test_split(df.repartition(5), 42) == test_rows
    assert collect_test_split(df, 43) != test_rows
    assert collect_test_split(make_examples(spark, 3), 42) == []


def test_split_query_holds_out_20_percent_of_each_class(spark, data_dir, feature_rows):
    for label, class_rows in (
        features.stratified_split(spark, data_dir).toPandas().groupby("is_fraud")
    ):
        assert set(class_rows.transaction_id) == set(
            feature_rows[feature_rows.is_fraud == label].transaction_id
        )
        assert (class_rows.split_name == "test").sum() == round(0.2 * len(class_rows))


def test_model_learns_from_nulls_regardless_of_row_order(spark):
    df = make_examples(spark)
    scores = [
        collect_sorted_rows(
            fit_model(train_df, ["x", "y"], FAST_BOOSTING_PARAMS).score(df),
            "transaction_id",
            "is_fraud",
            "risk_score",
        )
        for train_df in (df, df.repartition(3))
    ]
    assert scores[0] == scores[1]
    assert all(round(score) == label for _, label, score in scores[0])


def test_training_requires_both_classes(spark):
    with pytest.raises(ValueError, match="both classes"):
        fit_model(
            make_examples(spark).where("is_fraud = 0"), ["x"], FAST_BOOSTING_PARAMS
        )


def test_tree_splits_can_isolate_every_rare_bin(spark):
    """Ten of the 64,000 training rows each have a unique bin, and their labels alternate."""
    bin_expr = "if(id < 10, id + 1, 0)"
    train_df = spark.range(0, 64_000, 1, 4).selectExpr(
        f"int({bin_expr} % 2) AS is_fraud", f"array(double({bin_expr})) AS bins"
    )
    train_df = train_df.select(
        "is_fraud",
        F.lit(1.0).alias("weight"),
        array_to_vector(F.col("bins")).alias("_features"),
    )
    gbt_model = _build_classifier(BoostingParams(rounds=1, depth=10), train_df).fit(
        train_df
    )
    assert gbt_model.transform(train_df).where("prediction != is_fraud").isEmpty()
