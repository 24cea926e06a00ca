"""Tests for estimating partition counts from input size."""

from txnrisk.operators import sizing
from txnrisk.sources.scratch import materialize


def test_partition_count_scales_only_with_stored_input_size(spark, configure):
    stored_df = materialize(spark.range(20_000).selectExpr("xxhash64(id) AS noise"))
    assert sizing.estimate_num_partitions(stored_df) == sizing.get_shuffle_partitions(
        stored_df
    )

    configure(sizing.PARTITION_SIZE_SETTING, "8000b")
    assert 20 <= sizing.estimate_num_partitions(stored_df) <= 25
    assert sizing.estimate_num_partitions(stored_df.join(stored_df, "noise")) <= 50
    unknown_size_df = spark.createDataFrame([(1,)], "noise long")
    assert sizing.estimate_num_partitions(
        unknown_size_df
    ) == sizing.get_shuffle_partitions(stored_df)
