"""Tests for the quality rule cascade. All texts, including the low-quality samples, are synthetic."""

import random

import numpy as np

from tests.llm.support import make_documents, random_text, with_conflicting_columns
from tests.support import assert_matches_sql, collect_sorted_rows
from txnrisk.llm import queries, queries_sql
from txnrisk.llm.quality import (
    DEFAULT_RULES,
    Rule,
    apply_cascade,
    profile_rules,
    evaluate_quality,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_quality_metrics_handle_edge_cases(spark):
    expected = {
        None: (0, 0, 0, 0, 0),
        "": (0, 0, 0, 0, 0),
        "a a a": (3, 3, 0, 0, 0),
        "a a a a": (4, 4, 0, 0, 4),
        "é\xa0<商>\x0b|": (2, 6, 3, 0, 0),
        "x y z\n \n \nx y z\nx y z \nw": (10, 10, 0, 1, 9),
        " ".join(map(str, range(100_000, 300_000))): (200_000, 1_200_000, 0, 0, 0),
    }
    docs = with_conflicting_columns(make_documents(spark, [*expected, *expected]))
    actual = collect_sorted_rows(
        evaluate_quality(docs, report=COUNT_COLUMNS), "doc_id", *COUNT_COLUMNS, "kept"
    )
    assert [row[1:] for row in actual] == [
        (*counts, False) for counts in expected.values()
    ] * 2
    assert evaluate_quality(make_documents(spark, [])).isEmpty()


def test_each_rule_rejects_violating_text_regardless_of_order(spark):
    clean_text = random_text(random.Random(10), 200)
    texts_by_rule = {
        None: clean_text,
        "too_short": " ".join(clean_text.split()[:49]),
        "repetitive": f"{clean_text} {clean_text}",
        "many_symbols": clean_text.replace(" ", "$ "),
        "odd_word_length": clean_text.replace(" ", "longwinded "),
        "few_letters": " ".join([clean_text, *map(str, range(100, 160))]),
        "shouting": clean_text.upper(),
        "repeated_lines": clean_text + "\nagain" * 9,
    }
    for rules in (DEFAULT_RULES, DEFAULT_RULES[::-1]):
        actual = collect_sorted_rows(
            apply_cascade(make_documents(spark, list(texts_by_rule.values())), rules),
            "doc_id",
            "rejected_by",
            "kept",
        )
        assert [row[1:] for row in actual] == [
            (rule_name, rule_name is None) for rule_name in texts_by_rule
        ]


def test_cheap_selective_rules_run_first_and_short_circuit(spark):
    n_evaluated = spark.sparkContext.accumulator(0)

    def expensive_predicate(metrics):
        n_evaluated.add(len(metrics.texts))
        np.sort(np.random.default_rng(0).random(2_000_000))
        return metrics.n_words < 4

    noop_rule = Rule("idle", lambda m: m.n_words < 0)
    cheap_rule = Rule("cheap", lambda m: m.n_words < 3)
    docs = make_documents(spark, ["word " * (i % 4 + 1) for i in range(100)])
    estimates = profile_rules(
        docs, [noop_rule, Rule("costly", expensive_predicate), cheap_rule]
    )
    assert [(e.rule.name, e.rejection_rate) for e in estimates] == [
        ("cheap", 0.5),
        ("costly", 0.75),
        ("idle", 0.0),
    ]
    n_evaluated.value = 0
    assert (
        apply_cascade(docs, [estimate.rule for estimate in estimates])
        .filter("kept")
        .count()
        == 25
    )
    assert n_evaluated.value == 50


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.quality_verdicts(spark, data_dir),
        queries_sql.QUALITY_VERDICTS,
        data_dir,
    )
