"""Strict casts for CSV and JSON fields. A value of the wrong type becomes null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType, StringType

_INTEGER = r"\A[+-]?[0-9]+\z"
_WHOLE_NUMBER = r"\A([+-]?[0-9]+)(?:\.0+)?\z"
_DECIMAL_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]+)?\z"
_CSV_FIELD = r'((?:"[^"]*+")++|[^,]*+),'

# Candidate types for schema inference, narrowest first. Each type can be widened to any later one.
INFERRED_TYPES = ("int", "bigint", "double", "string")


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Commas inside double quotes are not delimiters."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CSV_FIELD), 1)


def unquote(field: Column) -> Column:
    inner = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), inner).otherwise(field)


def percent_decode(path_part: Column) -> Column:
    """Decode a percent-encoded path segment. Unlike in form encoding, a plus sign is literal."""
    return F.url_decode(F.replace(path_part, F.lit("+"), F.lit("%2B")))


def infer_type_index(text: Column) -> Column:
    """Return the index in ``INFERRED_TYPES`` of the narrowest type that fits the text."""
    integer_type_index = (
        F.when(text.try_cast("int").isNotNull(), 0)
        .when(text.try_cast("bigint").isNotNull(), 1)
        .otherwise(2)
    )
    return (
        F.when(text.rlike(_INTEGER), integer_type_index)
        .when(text.rlike(_DECIMAL_NUMBER), 2)
        .otherwise(3)
    )


def cast_csv_field(text: Column, data_type: DataType) -> Column:
    """Cast a CSV field to ``data_type``. Integers may end in ``.0``, which exporters add in columns with nulls."""
    if isinstance(data_type, IntegralType):
        text = F.nullif(F.regexp_extract(text, _WHOLE_NUMBER, 1), F.lit(""))
    elif isinstance(data_type, FractionalType):
        text = F.when(text.rlike(_DECIMAL_NUMBER), text)
    return text.try_cast(data_type)


def cast_variant(value: Column, data_type: DataType) -> Column:
    """Cast a JSON variant to ``data_type`` without coercing strings to numbers or truncating fractions to integers."""
    json_type = F.schema_of_variant(value)
    converted = value.try_cast(data_type)
    if isinstance(data_type, StringType):
        return F.when(json_type == "STRING", converted)
    if isinstance(data_type, IntegralType):
        # 418.0 is parsed as a decimal of scale 0, and 4.18e2 as a double.
        # Reject the double 2 ** 63, which a cast would clamp to the maximum bigint.
        number = value.try_cast("double")
        is_whole_double = (
            (json_type == "DOUBLE") & (number % 1 == 0) & (number < 2.0**63)
        )
        return F.when(
            (json_type == "BIGINT") | json_type.endswith(",0)") | is_whole_double,
            converted,
        )
    if isinstance(data_type, FractionalType):
        return F.when(~json_type.isin("STRING", "BOOLEAN"), converted)
    return converted
