"""Tests that bin edges are exact and have a low per-value cost."""

from txnrisk.operators import model, ordering


def test_range_lookup_uses_non_nullable_integer_join_keys(spark, monkeypatch):
    join_key_types = []
    original_lookup = ordering.lookup

    def lookup_spy(df, lookup_df, keys, how):
        join_key_types.extend(
            (field.dataType.simpleString(), field.nullable)
            for field in df.select(keys).schema
        )
        return original_lookup(df, lookup_df, keys, how)

    monkeypatch.setattr(ordering, "lookup", lookup_spy)
    df = spark.range(0, 4000, 1, 2).selectExpr(
        "id AS x", "if(id < 400, -id, double('NaN')) AS y", "int(NULL) AS z"
    )
    assert model._compute_bin_edges(df, ["x", "y", "z"], 4) == {
        "x": [1000, 2000, 3000],
        "y": [-299, -199, -99],
        "z": [],
    }
    assert join_key_types == [("int", False)] * 2
