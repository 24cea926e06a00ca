"""Tests for line deduplication over three-line windows. All texts are synthetic."""

import random

from tests.llm.support import make_documents, with_conflicting_columns
from tests.support import assert_matches_sql, collect_sorted_rows
from txnrisk.llm import queries, queries_sql
from txnrisk.llm.line_dedup import remove_repeated_lines


def brute_force_line_dedup(texts):
    seen, results = set(), []
    for text in texts:
        lines, removed_indices = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for window in zip(nonblank_indices, nonblank_indices[1:], nonblank_indices[2:]):
            content = tuple(lines[i].strip() for i in window)
            if content in seen:
                removed_indices.update(range(window[0], window[-1] + 1))
            seen.add(content)
        results.append(
            (
                "\n".join(
                    line for i, line in enumerate(lines) if i not in removed_indices
                ),
                len(removed_indices),
            )
        )
    return results


def test_random_lines_match_brute_force(spark, as_if_large):
    rng = random.Random(1)
    texts = [
        "\n".join(rng.choices([*"abcdefg", "", " a\r"], k=rng.randint(0, 14)))
        for _ in range(200)
    ]
    texts += ["a very\ncommon\nfooter"] * 1500 + [
        "\n".join(str(i % 15_000) for i in range(20_000))
    ]
    actual = collect_sorted_rows(
        remove_repeated_lines(make_documents(spark, texts)),
        "doc_id",
        "text",
        "n_lines_removed",
    )
    assert [row[1:] for row in actual] == brute_force_line_dedup(texts)


def test_preserves_columns_and_merges_overlapping_spans_on_edge_cases(spark):
    duplicate_row = {"doc_id": 1, "text": "a\nb\nc\nd"}
    rows = [
        duplicate_row,
        duplicate_row,
        {"doc_id": 2, "text": "x\na\n\nb\nc\nd\ny"},
        {"doc_id": 3},
        {"doc_id": 4, "text": ""},
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [{"doc_id": None, "text": "b\nc\nd"}, *rows])
    )
    deduped_df = remove_repeated_lines(docs)
    assert deduped_df.columns == [*docs.columns, "removed_lines", "n_lines_removed"]
    assert [
        row[1:]
        for row in collect_sorted_rows(
            deduped_df, "doc_id", "text", "key", "removed_lines"
        )
    ] == [
        *[("a\nb\nc\nd", "extra", [])] * 2,
        ("x\ny", "extra", [{"start": 1, "stop": 6}]),
        (None, "extra", []),
        ("", "extra", []),
        ("", "extra", [{"start": 0, "stop": 3}]),
    ]


def test_removes_same_lines_from_all_duplicates_of_later_document(spark, as_if_large):
    rows = ["a\nb\nc\nd", *[{"doc_id": 1, "text": "x\na\nb\nc\nd"}] * 2000]
    actual = collect_sorted_rows(
        remove_repeated_lines(make_documents(spark, rows)),
        "doc_id",
        "text",
        "n_lines_removed",
    )
    assert actual == [(0, "a\nb\nc\nd", 0), *[(1, "x", 4)] * 2000]


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.deduplicated_lines(spark, data_dir),
        queries_sql.DEDUPLICATED_LINES,
        data_dir,
    )
