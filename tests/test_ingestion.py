"""Tests for parsing, cleaning and publishing. The malformed lines and payloads are synthetic."""

import json
import math

import pyarrow.parquet as pq
import pytest

from tests.support import make_transactions, collect_sorted_rows
from txnrisk.operators import profiling, quality
from txnrisk.plans.landing import load_exports_by_header, load_landing_table
from txnrisk.queries.ingestion import publish_transaction_messages
from txnrisk.sources import csv_files
from txnrisk.sources.messages import decode_messages, decode_valid_transactions

NULL_FIELDS = (None,) * 10


def make_archived_lines(spark, files):
    lines = [
        (name, line_no, text)
        for name, texts in files.items()
        for line_no, text in enumerate(texts, start=1)
    ]
    rows = [(line_id, *line) for line_id, line in enumerate(lines)]
    return spark.createDataFrame(
        rows, "line_id bigint, file_name string, line_no int, line_text string"
    )


def test_unknown_columns_are_loaded_with_inferred_types(warehouse, tmp_path):
    export_path = tmp_path / "export.csv"
    export_path.write_text("transaction_dt,weight,note\n1,2.5,x\n")
    report = load_landing_table(warehouse, str(export_path), schema=None)
    assert (
        report.schema.simpleString()
        == "struct<transaction_dt:int,weight:double,note:string,event_time:timestamp>"
    )


def test_types_are_inferred_per_file(spark):
    files = {
        "a": [
            'i,"b,""g""",d,s,none',
            '+1,2147483648,418.0,"1,5",',
            '"-2",1,9223372036854775808,1,"",extra',
            "",
        ],
        "b": ["i", " 1"],
    }
    assert collect_sorted_rows(
        profiling.infer_export_schemas(make_archived_lines(spark, files))
    ) == [
        ("a", 1, "i", "int", 2),
        ("a", 2, 'b,"g"', "bigint", 2),
        ("a", 3, "d", "double", 2),
        ("a", 4, "s", "string", 2),
        ("a", 5, "none", "string", 0),
        ("b", 1, "i", "string", 1),
    ]


def test_decoding_handles_edge_case_and_malformed_payloads(spark):
    prefix = b'{"transaction_id": 1, "transaction_dt": 2'
    minimal_row = (1, None, 2, *NULL_FIELDS[3:])
    valid_payloads = {
        b" " + prefix + b"}\n": minimal_row,
        prefix
        + b', "transaction_id": 1, "CARD1": 3, "other": {"card1": 4}}': minimal_row,
        prefix
        + b', "card1": "3", "addr1": 1.5, "is_fraud": true, "transaction_amt": "9", "memo": 5}': minimal_row,
        prefix
        + b', "card1": 1e30, "addr1": 1e-30, "is_fraud": 3000000000, "transaction_amt": [1], "memo": {}}': minimal_row,
        prefix + b', "card1": 9.223372036854775808e18, "addr1": -9.3e18}': minimal_row,
        prefix
        + b', "card1": 9007199254740993.0, "addr1": 4.18e2, "transaction_amt": 3, "device_id": "", '
        b'"memo": " \\u00e9\\n"}': (
            1,
            None,
            2,
            3.0,
            9007199254740993,
            418,
            None,
            None,
            "",
            " é\n",
        ),
    }
    invalid_payloads = [
        *(
            None,
            b"",
            b"null",
            b'"ping"',
            b"[" + prefix + b"}]",
            prefix,
            prefix + b', "memo": "\xff"}',
        ),
        *(
            prefix + b"} x",
            prefix + b"}{}",
            prefix + b"},{}",
            prefix + b"}]",
            prefix.replace(b'"', b"'") + b"}",
        ),
        *(
            prefix + b'},{"_end_of_payload":1}] junk',
            prefix + b'},{"_end_of_payload":"1"}',
        ),
        *(
            b'{"transaction_id": 1}',
            b'{"transaction_id": "1", "transaction_dt": 2}',
            prefix + b".5}",
        ),
    ]
    messages_df = spark.createDataFrame(
        list(enumerate([*valid_payloads, *invalid_payloads])),
        "message_offset bigint, payload binary",
    )
    expected = [(True, *row) for row in valid_payloads.values()] + [
        (False, *NULL_FIELDS)
    ] * len(invalid_payloads)
    assert [
        row[1:] for row in collect_sorted_rows(decode_messages(messages_df))
    ] == expected


def test_timestamp_overflow_yields_null_event_time(spark):
    payload = b'{"transaction_id": 1, "transaction_dt": 9223372036854775807}'
    messages_df = spark.createDataFrame([(payload,)], "payload binary")
    assert collect_sorted_rows(
        decode_valid_transactions(messages_df), "event_time"
    ) == [(None,)]


def test_invalid_first_delivery_suppresses_valid_duplicate(spark):
    invalid_amounts = [
        {"transaction_amt": amount} for amount in (0.0, -1.0, None, math.nan, math.inf)
    ]
    rows = [
        {},
        {"card1": None, "transaction_amt": None},
        *invalid_amounts,
        {"transaction_id": 2},
        {"transaction_id": None},
    ]
    deliveries_df = make_transactions(spark, rows)
    assert collect_sorted_rows(
        quality.clean_transactions(deliveries_df), "transaction_id"
    ) == [(1,)]
    assert collect_sorted_rows(
        quality.get_dropped_transactions(deliveries_df),
        "transaction_id",
        "failed_rules",
        "hides_valid_copy",
    ) == [
        (2, ["valid_amount", "valid_card"], True),
        *[(n, ["valid_amount"], False) for n in range(3, 8)],
    ]


def test_reports_on_an_empty_table(spark):
    empty_df = make_transactions(spark, [])
    assert (
        collect_sorted_rows(
            quality.build_expectation_report(empty_df), "passed", "failed"
        )
        == [(0, 0)] * 3
    )
    assert collect_sorted_rows(
        profiling.profile_table(empty_df), "row_count", "null_count"
    ) == [(0, 0)] * len(empty_df.columns)


def test_published_messages_round_trip_in_event_time_order(spark, data_dir):
    rows = pq.read_table(f"{data_dir}/card_transactions.parquet").to_pylist()
    rows.sort(key=lambda row: (row["transaction_dt"], row["ingest_seq"]))
    published = collect_sorted_rows(publish_transaction_messages(spark, data_dir))
    for position, (row, (*keys, payload)) in enumerate(
        zip(rows, published, strict=True), start=1
    ):
        assert keys == [
            position,
            row["transaction_id"],
            row["ingest_seq"],
            row["transaction_dt"],
        ]
        non_finite_fields = [
            name
            for name, value in row.items()
            if isinstance(value, float) and not math.isfinite(value)
        ]
        assert json.loads(payload) == row | dict.fromkeys(non_finite_fields)


def test_report_round_trips_through_csv(spark, tmp_path):
    texts = [
        None,
        "",
        " padded ",
        'a "b", c',
        "two\nlines",
        "two\r\nlines",
        "back\\slash\\",
        '"',
        "商店",
    ]
    rows = [(n, n or None, text, n % 2 == 0) for n, text in enumerate(texts)]
    report_df = spark.createDataFrame(
        rows, "id int, card1 bigint, text string, ok boolean"
    )
    csv_files.write_report(report_df, str(tmp_path / "report"))
    assert collect_sorted_rows(
        csv_files.read_report(spark, str(tmp_path / "report"), report_df.schema)
    ) == collect_sorted_rows(report_df)
