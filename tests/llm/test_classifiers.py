"""Tests for language identification and toxicity scoring on held-out data. Languages and toxic terms are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import make_documents, random_text, with_conflicting_columns
from tests.support import collect_sorted_rows
from txnrisk.llm import queries
from txnrisk.llm.language import LanguageFilters, fit_language_filters
from txnrisk.llm.ordinal import SparseMatrix, fit_ordinal
from txnrisk.llm.toxicity import fit_severity_model

LABEL_SCHEMA = "doc_id bigint, grade int"


def test_predicts_language_of_held_out_documents(spark, data_dir):
    predictions = queries.predicted_languages(spark, data_dir).join(
        queries.read_table(spark, data_dir, "documents"), "doc_id"
    )
    predictions = predictions.dropna().toPandas()
    assert (
        0.2 < predictions.held_out.mean() < 0.3
        and predictions.score.between(0, 1).all()
    )
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() >= 0.98


def test_language_id_handles_more_than_eight_languages_and_edge_cases(spark):
    rng = random.Random(6)
    alphabets = {
        f"l{i:02}": "abcdefghijklmnopqrstuvwxyzéß商店бг"[3 * i : 3 * i + 5]
        for i in range(10)
    }
    rows = [
        {"text": random_text(rng, 200, alphabet), "lang": lang}
        for lang, alphabet in alphabets.items()
    ]
    relabeled_row = {"text": rows[0]["text"], "lang": "twin"}
    filters = fit_language_filters(
        make_documents(
            spark, [*rows, *rows, relabeled_row, None, {"text": "ωωω", "lang": None}]
        )
    )

    texts = [random_text(rng, 12, alphabet) for alphabet in alphabets.values()]
    texts += [random_text(rng, 200_000, "ghijk").upper(), "ωωω ωω", None, "", "12 + 3!"]
    predictions = collect_sorted_rows(
        filters.identify(with_conflicting_columns(make_documents(spark, texts))),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [lang for _, lang, _ in predictions[:11]] == [*alphabets, "l02"]
    assert min(score for *_, score in predictions[:11]) > 0.6 > 0.1 > predictions[11][2]
    assert [row[1:] for row in predictions[12:]] == [("und", 0.0)] * 3
    assert filters.keep_recognized(make_documents(spark, texts)).count() == 11


def test_language_filter_runs_after_repartition(spark, data_dir):
    docs = with_conflicting_columns(queries.read_table(spark, data_dir, "documents"))
    match_all_filters = LanguageFilters(
        ("en",), np.ones((1, 64), np.uint8), np.zeros(1)
    )
    filtered_df = match_all_filters.keep_recognized(docs.repartition(4))
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert plan.index("ArrowEvalPython") < plan.index("Exchange")
    assert filtered_df.columns == docs.columns and collect_sorted_rows(
        filtered_df
    ) == collect_sorted_rows(docs.where(F.col("text").rlike(r"\p{L}")))


def test_language_score_corrects_for_false_positive_rate(spark):
    rng = random.Random(7)
    rows = [
        {"text": random_text(rng, 500, "abcdefghijklm"), "lang": "rich"},
        {"text": random_text(rng, 500, "xy"), "lang": "poor"},
    ]
    filters = fit_language_filters(make_documents(spark, rows), cell_bits=12)
    assert filters.false_positive_rates[1] > 0.6
    mixed_language_text = f"{random_text(rng, 400, 'xy')} {random_text(rng, 600, 'αβγδεζηθικλμνξοπρστυφχψω')}"
    (prediction,) = filters.predict(pa.array([mixed_language_text])).to_pylist()
    assert prediction == {"lang_pred": "poor", "score": pytest.approx(0.4, abs=0.05)}


def test_empty_training_set_predicts_undetermined_language(spark):
    filters = fit_language_filters(make_documents(spark, []))
    docs = make_documents(spark, ["some words", None])
    assert (
        collect_sorted_rows(filters.identify(docs), "lang_pred", "score")
        == [("und", 0.0)] * 2
    )
    assert filters.keep_recognized(docs).count() == 2


def test_ordinal_regression_recovers_weights_and_thresholds():
    rng = np.random.default_rng(8)
    features = rng.normal(size=(20_000, 3))
    weights = [2.0, -1.0, 0.0]
    thresholds = [-1.0, 0.5, 3.0]
    ranks = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted_params = fit_ordinal(
        SparseMatrix(features.shape, *np.nonzero(features), features.ravel()),
        ranks,
        penalty=0.01,
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.08
    )


def test_scores_severity_of_held_out_and_edge_case_documents(spark):
    rng = random.Random(9)
    toxic_terms = ["", "«Zoink»", "you,zurk!", "ZYXXY"]
    grades = rng.choices(range(4), [5, 1, 1, 1], k=400)
    texts = [
        f"{random_text(rng, rng.randint(5, 80))} {toxic_terms[grade]}"
        for grade in grades
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [*texts, f"{random_text(rng, 150_000)} zyxxy", None, ""])
    )
    labels = [*enumerate(grades[:300]), (0, 0), (None, 3), (1, None), (9999, 3)]
    model = fit_severity_model(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA).coalesce(1)
    )
    assert (
        set(model.terms) == {"you", "zoink", "zurk", "zyxxy"}
        and (np.diff(model.thresholds) > 0).all()
    )

    predictions = collect_sorted_rows(
        model.score(docs), "doc_id", "grade", "toxic", "expected_severity"
    )[300:]
    expected = [*grades[300:], 3, 0, 0]
    assert [row[1:3] for row in predictions] == [
        (grade, grade > 0) for grade in expected
    ]
    assert [row[3] for row in predictions] == pytest.approx(expected, abs=0.3)


def test_empty_training_set_predicts_non_toxic(spark):
    model = fit_severity_model(
        make_documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA).coalesce(1)
    )
    assert (
        collect_sorted_rows(
            model.score(make_documents(spark, ["zurk"] * 2)),
            "toxic",
            "expected_severity",
        )
        == [(False, 0.0)] * 2
    )
    assert model.score(make_documents(spark, [])).isEmpty()


def test_binary_labels_produce_ordinal_grades(spark, data_dir):
    labels_df = queries.read_table(spark, data_dir, "labels").select(
        "doc_id", F.col("toxic").alias("label")
    )
    predictions = (
        queries.toxicity_severity(spark, data_dir)
        .join(labels_df, "doc_id", "left")
        .toPandas()
    )
    assert (
        predictions[predictions.label == 0].toxic.mean() < 0.01
        and predictions[predictions.label == 1].toxic.mean() > 0.5
    )
    assert (
        predictions[predictions.label.isna()].toxic.any()
        and predictions.grade.nunique() >= 3
    )
    assert predictions.groupby("grade").expected_severity.mean().is_monotonic_increasing
