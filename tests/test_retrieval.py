"""Tests for chunking, embedding, search and investigations, using synthetic texts and stub models."""

import json

import numpy as np
import pytest

from tests.support import (
    assert_matches_sql,
    run_sql,
    query_sorted_rows,
    collect_sorted_rows,
)
from txnrisk.functions.embedding import WindowedEmbedder, embed_text
from txnrisk.operators import documents
from txnrisk.queries import retrieval, retrieval_sql, review, review_sql, streams_sql
from txnrisk.session import EMBEDDER_CONFIG_KEY
from txnrisk.sources.scratch import materialize

DOCUMENT_SCHEMA = "doc_name string, doc_text string"


def test_embedding_ignores_case_word_order_and_separators(spark):
    texts = ["Card testing, card 商店", "商店_CARD-card\ttesting", "", "?!", None]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    first, second, *blank_embeddings = (
        row[1] for row in df.select("id", embed_text("text")).orderBy("id").collect()
    )
    assert first == second
    assert sorted(value for value in first if value) == pytest.approx(
        [6**-0.5, 6**-0.5, 2 * 6**-0.5]
    )
    assert blank_embeddings == [None] * 3


def test_windowed_embedder_covers_text_longer_than_model_context():
    def stub_model(texts):
        assert all(len(text.split()) <= 2 for text in texts)
        return [[text.count("a"), text.count("b")] for text in texts]

    vectors = WindowedEmbedder(stub_model, max_words=2, batch_size=2)(
        ["a a a a b", " ", "b"]
    )
    assert vectors.tolist() == [[4, 1], [0, 0], [0, 1]]


def test_notes_are_embedded_with_custom_model(spark, data_dir, configure):
    notes = [
        row[:2] for row in query_sorted_rows(streams_sql.LIVE_NOTE_INDEX, data_dir)
    ]
    embedded = collect_sorted_rows(
        retrieval.embed_notes_with_model(
            spark, data_dir, lambda texts: np.full((len(texts), 4), 3.0)
        )
    )
    assert [row[:2] for row in embedded] == notes
    assert {tuple(row[3]) for row in embedded if row[3]} == {(0.5,) * 4}
    configure(EMBEDDER_CONFIG_KEY, "no_such_module:model")
    with pytest.raises(ModuleNotFoundError):
        retrieval.embed_notes_with_model(spark, data_dir)


def test_default_embeddings_of_long_notes_match_index(spark, data_dir):
    embedded_df = retrieval.embed_notes_with_model(spark, data_dir).drop("model_name")
    assert_matches_sql(embedded_df, streams_sql.LIVE_NOTE_INDEX, data_dir)


def test_chunks_contain_each_word_exactly_once(spark):
    notes = [
        ("a", " one\ttwo\r\nthree\x0bfour\xa0more\x0cfive "),
        ("blank", " \n"),
        ("none", None),
    ]
    chunks_df = documents.chunk_by_words(
        spark.createDataFrame(notes, DOCUMENT_SCHEMA), max_words=2
    )
    expected = [(0, "one two", 2), (1, "three four\xa0more", 2), (2, "five", 1)]
    assert (
        collect_sorted_rows(chunks_df, "chunk_no", "chunk_text", "n_words") == expected
    )


def test_approximate_search_has_high_recall(spark, data_dir):
    exact = run_sql(retrieval_sql.NOTE_SIMILARITIES, data_dir).to_pandas()
    top3_thresholds = exact.groupby("search_id").similarity.apply(
        lambda values: values.nlargest(3).min()
    )
    hits = retrieval.search_case_notes_approx(spark, data_dir).toPandas()
    hits = hits.merge(
        exact,
        on=["search_id", "doc_name"],
        suffixes=("", "_true"),
        validate="one_to_one",
    )
    assert len(hits) == 3 * len(top3_thresholds)
    assert np.allclose(hits.similarity, hits.similarity_true)
    assert (
        hits.similarity >= hits.search_id.map(top3_thresholds) - 1e-6
    ).mean() >= 0.85


def test_stored_index_search_has_high_recall_on_both_passes(spark, data_dir):
    exact = run_sql(retrieval_sql.DOCUMENT_SIMILARITIES, data_dir).to_pandas()
    hits = retrieval.search_stored_index(spark, data_dir).toPandas()
    join_keys = ["pass_no", "search_id", "doc_kind", "doc_name", "chunk_text"]
    hits = hits.merge(
        exact, on=join_keys, suffixes=("", "_true"), validate="one_to_one"
    )
    assert len(hits) == 3 * exact.groupby(["pass_no", "search_id"]).ngroups
    assert np.allclose(hits.similarity, hits.similarity_true)
    assert (hits.similarity >= hits.third_best - 1e-6).groupby(
        hits.pass_no
    ).mean().min() >= 0.85


def test_prompts_contain_features_component_and_evidence_in_order(spark, data_dir):
    prompts = collect_sorted_rows(review.investigation_prompts(spark, data_dir))
    assert [row[:3] for row in prompts] == query_sorted_rows(
        review_sql.RETRIEVED_EVIDENCE, data_dir
    )
    for transaction_id, _, evidence, prompt in prompts:
        context, _, instructions = prompt.partition(evidence)
        transaction, component = (
            json.loads(line) for line in context.splitlines() if line.startswith("{")
        )
        assert (
            transaction["transaction_id"] == transaction_id
            and "is_fraud" not in transaction
        )
        assert list(component) == ["component_id", "component_size"]
        assert "150 words" in instructions


def test_default_summaries_state_rule_based_verdict(spark, data_dir):
    summaries = collect_sorted_rows(review.summarize_cases_with_model(spark, data_dir))
    headings = {
        tuple(line.partition(":")[0] for line in summary.splitlines())
        for _, summary in summaries
    }
    assert headings == {("Risk factors", "Closest pattern", "Recommended action")}
    verdicts = query_sorted_rows(
        f"SELECT transaction_id, recommended_action FROM ({review_sql.FLAGGED_CASES})",
        data_dir,
    )
    assert [
        (txn_id, summary.rpartition(": ")[2].rstrip("."))
        for txn_id, summary in summaries
    ] == verdicts


def test_custom_generator_produces_all_summaries(spark, data_dir):
    def stub_generator(prompts, max_tokens):
        return [
            f"{json.loads(prompt.splitlines()[3])['transaction_id']} in {max_tokens} tokens"
            for prompt in prompts
        ]

    flagged_ids = [
        row[0] for row in query_sorted_rows(review_sql.RETRIEVED_EVIDENCE, data_dir)
    ]
    summaries = collect_sorted_rows(
        review.summarize_cases_with_model(spark, data_dir, stub_generator)
    )
    assert summaries == [(txn_id, f"{txn_id} in 400 tokens") for txn_id in flagged_ids]
