"""Tests that lookup-table scores match those from Spark ML's tree traversal."""

import pytest
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array

from tests.support import collect_sorted_rows
from txnrisk.operators.model import BoostingParams, _with_bins, fit_model


@pytest.mark.parametrize("depth", [0, 9])
def test_scores_match_spark_ml_without_tree_traversal(spark, monkeypatch, depth):
    df = spark.range(0, 3000, 1, 2).selectExpr(
        "id",
        "int(hash(id) % 4 = 0) AS is_fraud",
        "if(id % 7 = 0, NULL, hash(id, 1)) AS x",
        "hash(id, 2) % 9 AS y",
    )
    model = fit_model(
        df.filter("id < 2000"), ["x", "y"], BoostingParams(rounds=3, depth=depth)
    )
    reference_df = model.trees.transform(
        _with_bins(df, model.bin_edges).withColumn(
            "_features", array_to_vector("_bins")
        )
    )
    expected = dict(
        collect_sorted_rows(
            reference_df.select("id", vector_to_array("probability")[1])
        )
    )
    monkeypatch.setattr(
        GBTClassificationModel,
        "transform",
        lambda *_: pytest.fail("every tree was walked"),
    )
    assert dict(
        collect_sorted_rows(model.score(df), "id", "risk_score")
    ) == pytest.approx(expected, abs=1e-12)
    assert model.score(df.filter("id < 0")).collect() == []
