"""Encode and decode transactions as unkeyed UTF-8 JSON messages, for both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    StructField,
    StructType,
    VariantType,
)

from txnrisk.functions.clock import event_time
from txnrisk.functions.fields import cast_variant
from txnrisk.functions.numbers import is_finite
from txnrisk.sources.schemas import TRANSACTION

REQUIRED_FIELDS = ("transaction_id", "transaction_dt")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_MARKER = "_end_of_payload"


def to_json_object(*columns: Column | str) -> Column:
    """Serialize the columns as one JSON object, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def encode_message(schema: StructType) -> Column:
    """Encode a row of ``schema`` as a binary JSON payload. NaN and infinity are invalid JSON, so they become null."""

    def nullify_non_finite(field: StructField) -> Column:
        column = F.col(field.name)
        return (
            F.when(is_finite(column), column)
            if isinstance(field.dataType, DoubleType | FloatType)
            else column
        )

    return to_json_object(
        *[nullify_non_finite(field).alias(field.name) for field in schema]
    ).cast("binary")


def decode_messages(
    messages_df: DataFrame,
    schema: StructType = TRANSACTION,
    required_fields: Sequence[str] = REQUIRED_FIELDS,
) -> DataFrame:
    """Replace the binary ``payload`` with a ``readable`` flag and one typed column per field in ``schema``.

    A message is readable if it is exactly one UTF-8 JSON object with non-null ``required_fields``; otherwise all its
    fields are null. In a readable message, a wrongly typed value becomes null without affecting other fields.
    """
    passthrough_columns = [name for name in messages_df.columns if name != "payload"]
    variant_schema = StructType(
        [StructField(name, VariantType()) for name in schema.names]
    ).add(_END_MARKER, "string")
    # from_json ignores trailing content after the first value. Parsing [payload, end marker] makes it a parse error.
    # The marker holds the payload's hash, so the payload cannot spoof it.
    payload_hash = F.xxhash64("payload").cast("string")
    payload_text = F.try_validate_utf8(F.col("payload").cast("string"))
    wrapped_json = F.concat(
        F.lit("["),
        payload_text,
        F.lit(f',{{"{_END_MARKER}":"'),
        payload_hash,
        F.lit('"}]'),
    )
    values = F.from_json(wrapped_json, ArrayType(variant_schema), _STRICT_JSON_OPTIONS)
    parsed_df = messages_df.select(
        *passthrough_columns, payload_hash.alias("_seal"), values.alias("_values")
    )

    # The generator blocks predicate pushdown, so downstream filters cannot make Spark parse a payload again.
    verified_payload = F.when(
        F.get("_values", 1)[_END_MARKER] == F.col("_seal"), F.slice("_values", 1, 1)
    )
    typed_columns = [
        cast_variant(F.col(field.name), field.dataType).alias(field.name)
        for field in schema
    ]
    typed_df = parsed_df.select(
        *passthrough_columns, F.inline_outer(verified_payload)
    ).select(*passthrough_columns, *typed_columns)

    is_readable = F.expr(
        " AND ".join(["true", *[f"`{name}` IS NOT NULL" for name in required_fields]])
    )
    values = [F.when(is_readable, F.col(name)).alias(name) for name in schema.names]
    return typed_df.select(*passthrough_columns, is_readable.alias("readable"), *values)


def decode_valid_transactions(
    messages_df: DataFrame, fields: Sequence[str] = tuple(TRANSACTION.names)
) -> DataFrame:
    """Decode readable messages into transactions, adding ``event_time`` and keeping the non-payload columns.

    Only the required fields and those listed in ``fields`` are parsed.
    """
    schema = StructType(
        [field for field in TRANSACTION if field.name in (*REQUIRED_FIELDS, *fields)]
    )
    return (
        decode_messages(messages_df, schema)
        .filter("readable")
        .drop("readable")
        .withColumn("event_time", event_time())
    )
