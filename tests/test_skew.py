"""Tests for the skew-handling operators, which must distribute hot keys across tasks without changing results."""

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from txnrisk.operators.ordering import add_row_numbers, rank_distinct_values
from txnrisk.operators.records import anti_join_history, get_first_per_key
from txnrisk.operators.skew import Salting, lookup
from txnrisk.sources.scratch import materialize


@pytest.fixture
def crowded(spark):
    """A skewed DataFrame: a third of the rows have the hot key 7, and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 != 1 THEN id END AS key"
    return spark.range(0, 24_000, 1, 16).selectExpr("id", key_expr)


@pytest.fixture
def table(spark):
    return spark.range(1, 24_000, 3).selectExpr("int(id) AS key", "-id AS value")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(crowded, table, how, as_if_large):
    result = lookup(crowded, table, ["key"], how)
    assert collect_sorted_rows(result) == collect_sorted_rows(
        crowded.join(table, "key", how), *result.columns
    )


def test_salted_lookup_distributes_hot_key_across_partitions(
    crowded, table, as_if_large
):
    result_pdf = (
        lookup(crowded, table, ["key"])
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert result_pdf[result_pdf.key == 7].task.nunique() >= 3
    assert result_pdf.task.value_counts().max() < len(result_pdf) / 3


def test_hot_key_is_distributed_when_it_fills_one_input_partition(
    spark, table, as_if_large
):
    clustered = spark.range(0, 24_000, 1, 3).selectExpr(
        "id", "if(id < 8000, 7, id) AS key", "map(id, id) AS extras"
    )
    result_pdf = (
        lookup(clustered, table, ["key"])
        .select("key", F.spark_partition_id().alias("task"))
        .toPandas()
    )
    assert result_pdf[result_pdf.key == 7].task.value_counts().max() <= 4500


def test_salted_join_respects_partition_count_and_preserves_existing_salt_column(
    crowded, table, as_if_large
):
    df = crowded.withColumn("_salt", F.lit("mine"))
    joined = Salting.measure(df, ["key"]).join(df, table, "left", n_partitions=11)
    assert set(collect_sorted_rows(joined.select("_salt", F.spark_partition_id()))) == {
        ("mine", partition_id) for partition_id in range(11)
    }


def test_small_input_prefilters_large_table_with_semi_join(spark, capsys):
    large_df = spark.range(5_000_000).selectExpr("id AS key", "-id AS value")
    result = lookup(spark.range(-1, 2).toDF("key"), large_df, ["key"])
    assert collect_sorted_rows(result) == [(-1, None), (0, 0), (1, -1)]
    result.explain()
    assert "LeftSemi, BuildRight" in capsys.readouterr().out


def test_rows_are_partially_deduplicated_before_shuffle(crowded, capsys):
    get_first_per_key(crowded, ["key"], "id").where("id > 5").explain()
    pre_shuffle_plan = capsys.readouterr().out.partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_anti_join_pushes_id_range_down_to_history_scan(spark, as_if_large, capsys):
    history = materialize(spark.range(0, 1000, 2))
    new_ids = anti_join_history(spark.range(500, 504), history, "id")
    assert collect_sorted_rows(new_ids) == [(501,), (503,)]
    new_ids.explain("formatted")
    assert (
        "GreaterThanOrEqual(id,500), LessThanOrEqual(id,503)" in capsys.readouterr().out
    )
    assert anti_join_history(spark.range(0), history, "id").isEmpty()


def test_value_ranks_are_correct_across_blocks(spark, as_if_large):
    df = spark.range(600).selectExpr(
        "nullif(id % 3, 0) AS key", "id * id % 101 AS value"
    )
    groups = {
        key: [n * n % 101 for n in range(key or 0, 600, 3)] for key in (None, 1, 2)
    }
    ranks = rank_distinct_values(df, ["key"], "value").collect()
    assert len(ranks) == sum(len(set(values)) for values in groups.values())
    for row in ranks:
        values = sorted(groups[row.key])
        assert (row.first_rank, row.n_total) == (values.index(row.value) + 1, 200)
        assert row.last_rank == sum(value <= row.value for value in values)


def test_duplicate_rows_get_consecutive_row_numbers(crowded, as_if_large):
    keys = crowded.select("key").dropna()
    numbered = collect_sorted_rows(
        add_row_numbers(keys, ["key"], "position"), "position", "key"
    )
    assert numbered == [
        (position, key)
        for position, (key,) in enumerate(collect_sorted_rows(keys), start=1)
    ]
