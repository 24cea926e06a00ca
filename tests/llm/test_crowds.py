"""Tests for data skew, where one id or one duplicated row dominates the table. All texts are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted_rows
from txnrisk.llm.line_dedup import remove_repeated_lines
from txnrisk.llm.simhash import drop_near_duplicates
from txnrisk.llm.substring_dedup import remove_repeated_substrings

N_DUPLICATES = 3000
OTHER_IDS = range(0, 4000, 4)


@pytest.fixture
def crowded(spark):
    """Build skewed documents sharing their first three lines: 75% are exact duplicates, the rest end with their id."""
    ids_df = spark.range(0, 4000, 1, 8).selectExpr("if(id % 4 = 0, id, NULL) AS doc_id")
    return with_conflicting_columns(
        ids_df.selectExpr(
            "*", r"concat('a\nb\nc\n', nvl(string(doc_id), 'crowd')) AS text"
        )
    )


def collect_with_max_partition_size(df):
    rows = collect_sorted_rows(df.select("doc_id", "text", F.spark_partition_id()))
    return [row[:2] for row in rows], max(Counter(row[2] for row in rows).values())


def test_line_dedup_distributes_duplicates_across_partitions(crowded):
    deduped_df = remove_repeated_lines(crowded)
    rows, max_partition_size = collect_with_max_partition_size(deduped_df)
    assert rows == [
        (0, "a\nb\nc\n0"),
        *((doc_id, str(doc_id)) for doc_id in OTHER_IDS[1:]),
        *[(None, "crowd")] * N_DUPLICATES,
    ]
    assert (
        max_partition_size < 0.7 * N_DUPLICATES
        and deduped_df.columns[:-2] == crowded.columns
    )


def test_substring_dedup_distributes_duplicates_across_partitions(crowded):
    rows, max_partition_size = collect_with_max_partition_size(
        remove_repeated_substrings(crowded, window=4)
    )
    assert rows == [
        *((doc_id, f"a\nb\nc\n{doc_id}") for doc_id in OTHER_IDS),
        *[(None, "")] * N_DUPLICATES,
    ]
    assert max_partition_size < 0.7 * N_DUPLICATES


def test_near_dedup_removes_duplicates_across_partitions(crowded):
    assert collect_sorted_rows(
        drop_near_duplicates(crowded, shingle_words=4), "doc_id"
    ) == [*zip(OTHER_IDS), (None,)]


def test_near_dedup_shuffles_texts_once_without_skew(crowded, configure):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    deduped_df = drop_near_duplicates(crowded.dropna(subset="doc_id"), shingle_words=4)
    assert collect_sorted_rows(deduped_df, "doc_id") == [*zip(OTHER_IDS)]
    # The second exchange shuffles the keys of the dropped rows.
    assert (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning(key_")
        == 2
    )


def test_substring_dedup_handles_hash_collision_with_same_id(spark):
    texts_df = spark.range(300_000).selectExpr(
        "if(id % 2 = 0, 'same ' || md5(string(id)), md5(string(id)) || ' same') t"
    )
    hash_buckets_df = texts_df.groupBy(F.hash("t")).agg(
        F.min("t").alias("low"), F.max("t").alias("high")
    )
    colliding_texts = (
        hash_buckets_df.filter("low LIKE '% same' AND high LIKE 'same %'")
        .select("low", "high")
        .first()
    )
    docs = spark.range(7, 8).select(
        F.col("id").alias("doc_id"),
        F.explode(F.lit(list(colliding_texts))).alias("text"),
    )
    deduped_texts = [
        row.text.strip() for row in remove_repeated_substrings(docs, window=1).collect()
    ]
    assert sorted(deduped_texts) == sorted(
        text.replace("same", "").strip() for text in colliding_texts
    )
