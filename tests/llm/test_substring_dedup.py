"""Tests for recompression and the word-window substring deduplication built on it. All texts are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    make_documents,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_matches_sql, collect_sorted_rows
from txnrisk.llm import queries, queries_sql
from txnrisk.llm.recompression import select_anchors
from txnrisk.llm.substring_dedup import remove_repeated_substrings
from txnrisk.llm.words import mix64


def brute_force_substring_dedup(texts, window):
    def get_ngrams(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    ngram_counts = Counter(
        ngram for text in texts for ngram in get_ngrams(split_words(text))
    )
    for words in map(split_words, texts):
        duplicate_starts = [
            start
            for start, ngram in enumerate(get_ngrams(words))
            if ngram_counts[ngram] > 1
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        yield [word for i, word in enumerate(words) if i not in removed_indices]


@pytest.mark.parametrize("n_distinct", [1, 2, 3, 1000])
@pytest.mark.parametrize("window", [1, 2, 9, 35, 80])
def test_anchor_selection_is_context_independent(n_distinct, window):
    rng = np.random.default_rng(window)
    for _ in range(25):
        passage = rng.integers(n_distinct, size=window)
        anchors = set()
        for n_before, n_after in [(0, 0), (0, 30), (30, 0), (1, 1), (17, 40), (90, 3)]:
            words = np.concatenate(
                [rng.integers(3, size=n_before), passage, rng.integers(3, size=n_after)]
            )
            symbols, (anchor_index,) = select_anchors(
                mix64(words.astype(np.uint64) + 1), np.array([n_before]), window
            )
            anchors.add(
                (symbols.names[anchor_index], symbols.first[anchor_index] - n_before)
            )
        assert len(anchors) == 1


def test_anchors_are_sparse_for_non_repeating_text():
    word_hashes = mix64(np.arange(100_000, dtype=np.uint64))
    _, anchor_indices = select_anchors(
        word_hashes, np.arange(len(word_hashes) - 34), 35
    )
    assert len(set(anchor_indices)) < len(word_hashes) / 6


@pytest.mark.parametrize("window", [4, 35, 70])
def test_injected_and_periodic_duplicates_match_brute_force(spark, window):
    rng = random.Random(window)
    passages = [
        random_text(rng, length)
        for length in (window - 1, window, window + 1, 3 * window)
        for _ in range(8)
    ]
    texts = [
        f"{random_text(rng, rng.randint(0, 50))}\t{text}\r\n{random_text(rng, rng.randint(0, 2))}"
        for text in passages * 2
    ]
    texts += [
        "a " * window,
        "b " * (window + 1),
        "c d " * window,
        " ".join(rng.choices("xy", k=600)),
    ]
    cross_doc_words = split_words(random_text(rng, window))
    texts += [
        " ".join(cross_doc_words[:2]),
        " ".join(cross_doc_words[2:]),
        " ".join(cross_doc_words),
        f"{random_text(rng, 100_000)} {passages[-1]}",
    ]

    actual = collect_sorted_rows(
        remove_repeated_substrings(make_documents(spark, texts), window),
        "doc_id",
        "n_words",
        "n_removed",
        "text",
    )
    expected = list(brute_force_substring_dedup(texts, window))
    assert [split_words(row[3]) for row in actual] == expected
    assert [n_words - n_removed for _, n_words, n_removed, _ in actual] == list(
        map(len, expected)
    )


def test_substring_dedup_handles_edge_cases(spark):
    duplicate_row = {"doc_id": 3, "text": "p q r"}
    rows = [
        None,
        "",
        {"doc_id": 2, "text": "A\nb c  d\ne "},
        duplicate_row,
        duplicate_row,
        {"doc_id": None, "text": "b c d"},
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    assert collect_sorted_rows(
        remove_repeated_substrings(docs, 3),
        "doc_id",
        "n_words",
        "text",
        "removed_spans",
    ) == [
        (0, 0, "", []),
        (1, 0, "", []),
        (2, 5, "A\ne ", [{"start": 1, "stop": 4}]),
        *[(3, 3, "", [{"start": 0, "stop": 3}])] * 2,
        (None, 3, "", [{"start": 0, "stop": 3}]),
    ]
    assert collect_sorted_rows(
        remove_repeated_substrings(make_documents(spark, [None])), "n_words", "text"
    ) == [(0, "")]
    assert remove_repeated_substrings(make_documents(spark, [])).isEmpty()


def test_substring_dedup_handles_hash_collision_with_null_ids(spark):
    texts_df = spark.range(400_000).selectExpr(
        "concat('a b ', md5(string(id))) AS text"
    )
    hash_buckets_df = texts_df.groupBy(F.hash("text")).agg(
        F.min("text").alias("copied"), F.max("text").alias("original")
    )
    _, duplicate_text, unique_text = hash_buckets_df.filter(
        "copied != original"
    ).first()
    docs = make_documents(
        spark,
        [
            duplicate_text,
            {"doc_id": None, "text": duplicate_text},
            {"doc_id": None, "text": unique_text},
        ],
    )
    assert collect_sorted_rows(remove_repeated_substrings(docs, 3), "text") == [
        ("",),
        ("",),
        (unique_text,),
    ]


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.deduplicated_substrings(spark, data_dir),
        queries_sql.DEDUPLICATED_SUBSTRINGS,
        data_dir,
    )
