"""Helpers for building small inputs and comparing results."""

import json
import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DELIVERY_SCHEMA = pa.schema(
    {
        "transaction_id": pa.int64(),
        "ingest_seq": pa.int64(),
        "delivery_day": pa.int32(),
        "is_fraud": pa.int32(),
        "transaction_dt": pa.int64(),
        "transaction_amt": pa.float64(),
        "card1": pa.int64(),
        "addr1": pa.int64(),
        "p_emaildomain": pa.string(),
        "merchant_category": pa.string(),
        "device_id": pa.string(),
    }
)


def make_transactions(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build a transactions DataFrame from partial rows, defaulting to sequential IDs from 1, amount 10 and card 1."""
    defaults = {
        "delivery_day": 0,
        "is_fraud": 0,
        "transaction_dt": 0,
        "transaction_amt": 10.0,
        "card1": 1,
    }
    records = [
        {"transaction_id": n, "ingest_seq": n, **defaults, **row}
        for n, row in enumerate(rows, start=1)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, DELIVERY_SCHEMA))


def make_message(**fields) -> bytes:
    return json.dumps(
        {"transaction_dt": 0, "card1": 1, "transaction_amt": 10.0, **fields}
    ).encode()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(query))


def query_sorted_rows(query: str, data_dir: str) -> list[tuple]:
    return _sorted_rows(run_sql(query, data_dir))


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    expected = run_sql(query, data_dir)
    assert df.columns == expected.column_names
    assert_close(collect_sorted_rows(df), _sorted_rows(expected))


def assert_close(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in order, within floating-point tolerance."""
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def _is_close(got, wanted) -> bool:
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def normalize_timestamp(value):
        is_tz_aware = isinstance(value, datetime) and value.tzinfo
        return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value

    def sort_key(row: tuple) -> list:
        exact_key = [
            (value is None, value)
            for value, is_float in zip(row, float_mask, strict=True)
            if not is_float
        ]
        return [
            exact_key,
            [
                f"{value or 0:020.6f}"
                for value, is_float in zip(row, float_mask, strict=True)
                if is_float
            ],
        ]

    float_mask = [pa.types.is_floating(field.type) for field in table.schema]
    return sorted(
        zip(
            *[map(normalize_timestamp, column.to_pylist()) for column in table.columns],
            strict=True,
        ),
        key=sort_key,
    )
