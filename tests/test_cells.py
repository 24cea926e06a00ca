"""Tests for aggregating training rows into one weighted row per label and bin combination."""

import pytest

from tests.support import collect_sorted_rows
from txnrisk.operators import model


@pytest.mark.parametrize(("n_inputs", "n_keys"), [(4, 1), (11, 2)])
def test_rows_are_grouped_by_packed_bins_without_key_collisions(
    spark, monkeypatch, n_inputs, n_keys
):
    materialized_dtypes = []
    original_materialize = model.materialize
    monkeypatch.setattr(
        model,
        "materialize",
        lambda df: materialized_dtypes.extend(df.dtypes) or original_materialize(df),
    )
    bin_edges = {
        f"x{i}": [float(edge) for edge in range(1, 32)] for i in range(n_inputs)
    }
    feature_exprs = [
        f"nullif(pmod(hash(id % 300, '{name}'), 33), 32) AS {name}"
        for name in bin_edges
    ]
    df = spark.range(0, 1000, 1, 2).selectExpr(
        "int(id % 2) AS is_fraud", *feature_exprs
    )
    expected_df = model._with_bins(df, bin_edges).groupBy("_bins", "is_fraud").count()
    assert collect_sorted_rows(
        model._build_weighted_bins(df, bin_edges, "Training")
    ) == collect_sorted_rows(expected_df)
    assert [
        dtype
        for name, dtype in materialized_dtypes
        if name not in ("is_fraud", "count")
    ] == ["bigint"] * n_keys
