"""CSV readers and writers for transaction exports and result reports."""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from txnrisk.functions.fields import (
    INFERRED_TYPES,
    split_csv_line,
    cast_csv_field,
    infer_type_index,
    percent_decode,
    unquote,
)
from txnrisk.operators.skew import lookup
from txnrisk.sources.files import UNLIMITED_FILE_AGE_OPTIONS
from txnrisk.sources.schemas import TRANSACTION
from txnrisk.sources.scratch import materialize

LINES_PER_PART = 100_000
MAX_LAYOUTS = 1000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with column names from the header, inferring the schema in an extra pass."""
    return spark.read.options(**_CSV_OPTIONS).csv(path, inferSchema=True)


def read_exports(
    spark: SparkSession, path: str, schema: StructType = TRANSACTION
) -> DataFrame:
    """Read the exports under ``path`` as one row per line with its ``file_name``, skipping headers and blank lines.

    Fields are matched by position. Empty, missing or wrongly typed fields become null; extra fields are ignored.
    """
    return _read_typed_lines(spark.read, path, schema)


def stream_exports(
    spark: SparkSession, path: str, schema: StructType = TRANSACTION, **options: str
) -> DataFrame:
    """Streaming version of ``read_exports``. Passes ``options`` such as ``maxFilesPerTrigger`` to the file source."""
    return _read_typed_lines(
        spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS | options), path, schema
    )


def read_exports_by_header(
    spark: SparkSession,
    path: str,
    column_mapping: Mapping[str, str],
    schema: StructType = TRANSACTION,
) -> DataFrame:
    """Read exports with differing schemas, matching columns by header name after applying ``column_mapping``.

    Columns in ``schema`` are parsed as in ``read_exports``; a missing or duplicate one raises ``ValueError``.
    Extra named columns are appended with types inferred from all their values, and are null for files that lack them.
    """
    raw_df = spark.read.text(path, recursiveFileLookup=True)
    line_order = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id()
    ).alias("place")
    lines_df = materialize(
        raw_df.select("_metadata.file_path", line_order, "value").filter(
            F.col("value").rlike(r"[^\x00-\x20]")
        )
    )
    header = F.transform(split_csv_line(F.min_by("value", "place")), unquote).alias(
        "header"
    )
    headers_df = materialize(
        lines_df.groupBy("file_path").agg(F.min("place").alias("header_place"), header)
    )

    layouts = (
        headers_df.groupBy("header")
        .agg(F.min(_extract_export_name(F.col("file_path"))))
        .take(MAX_LAYOUTS + 1)
    )
    if len(layouts) > MAX_LAYOUTS:
        raise ValueError(
            f"The files under {path} start with over {MAX_LAYOUTS} different lines. Do they have headers?"
        )
    extra_columns: dict[str, None] = {}
    for names, export_name in sorted(layouts):
        names = [column_mapping.get(name, name) for name in names]
        _require_columns(export_name, names, schema.names)
        extra_columns |= dict.fromkeys(
            name for name in names if name and name not in schema.names
        )

    # Find the 1-based position of each output column in each file's header, or 0 if the column is missing.
    rename_map = F.create_map(
        *[F.lit(name) for pair in column_mapping.items() for name in pair]
    ).cast("map<string, string>")
    renamed_header = F.transform(
        "header", lambda name: F.coalesce(F.try_element_at(rename_map, name), name)
    )
    output_columns = [*schema.names, *extra_columns]
    positions = F.transform(
        F.lit(output_columns),
        lambda name: F.array_position(renamed_header, name).cast("int"),
    ).alias("positions")
    joined_df = lookup(
        lines_df,
        headers_df.select("file_path", "header_place", positions),
        ["file_path"],
        "inner",
    )
    max_columns = max((len(names) for names, _ in layouts), default=1)
    parsed_line = F.from_csv(
        "value",
        ", ".join(f"_{i} string" for i in range(max_columns)),
        _CSV_OPTIONS | {"header": False},
    )
    fields_df = joined_df.filter("place != header_place").select(
        "positions", F.inline(F.array(parsed_line))
    )
    fields_df = fields_df.select(
        "positions", F.array(fields_df.columns[1:]).alias("fields")
    )
    raw_values = {
        name: F.get("fields", F.col("positions")[i] - 1)
        for i, name in enumerate(output_columns)
    }

    column_types = {field.name: field.dataType for field in schema}
    if extra_columns:
        widest_types_df = fields_df.agg(
            *[
                F.max(
                    F.when(
                        raw_values[name].isNotNull(), infer_type_index(raw_values[name])
                    )
                )
                for name in extra_columns
            ]
        )
        type_names = [
            INFERRED_TYPES[-1 if type_index is None else type_index]
            for type_index in widest_types_df.first()
        ]
        column_types |= zip(
            extra_columns, map(StructType.fromDDL, type_names), strict=True
        )
    return fields_df.select(
        [
            cast_csv_field(raw_values[name], column_types[name]).alias(name)
            for name in output_columns
        ]
    )


def _require_columns(
    export_name: str, header: Sequence[str], required_columns: Sequence[str]
) -> None:
    counts = Counter(header)
    for name in required_columns:
        if counts[name] != 1:
            raise ValueError(
                f"The header of {export_name} {'repeats' if counts[name] else 'lacks'} the column {name}."
            )


def _read_typed_lines(reader, path: str, schema: StructType) -> DataFrame:
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    raw_df = (
        reader.schema(string_schema)
        .options(**_CSV_OPTIONS)
        .csv(path, recursiveFileLookup=True)
    )
    typed_columns = [
        cast_csv_field(F.col(field.name), field.dataType).alias(field.name)
        for field in schema
    ]
    return raw_df.select(
        _extract_export_name(F.col("_metadata.file_path")).alias("file_name"),
        *typed_columns,
    )


def _extract_export_name(uri: Column) -> Column:
    """Extract the export name from a multi-part export's ``file_name=...`` partition, or else from the file name."""
    partition_value = F.regexp_extract(uri, "/file_name=([^/]+)/", 1)
    # The folder name is percent-encoded twice: as a partition value, and as part of the URI.
    return F.when(
        partition_value != "", percent_decode(percent_decode(partition_value))
    ).otherwise(percent_decode(F.substring_index(uri, "/", -1)))


def restore_exports(
    lines_df: DataFrame, folder: str, schema: StructType = TRANSACTION
) -> None:
    """Rebuild CSV exports from archived ``(file_name, line_no, line_text)`` rows and append them to ``folder``.

    Large exports are split into part files so that no single task writes a whole export. Each part starts with the
    export's header, falling back to the column names in ``schema``.
    """
    part = F.floor(F.col("line_no") / LINES_PER_PART).alias("part")
    data_lines_df = lines_df.filter(F.col("line_no") != 1).select(
        "file_name", part, "line_no", "line_text"
    )
    archived_headers_df = (
        lines_df.filter(F.col("line_no") == 1)
        .groupBy("file_name")
        .agg(F.max("line_text").alias("line_text"))
    )
    parts_df = lines_df.select("file_name", part).distinct()
    headers_df = parts_df.join(
        archived_headers_df.filter("trim(line_text) != ''"), "file_name", "left"
    )
    headers_df = headers_df.fillna({"line_text": ",".join(schema.names)})
    (
        data_lines_df.unionByName(headers_df, allowMissingColumns=True)
        .repartition("file_name", "part")
        .sortWithinPartitions("file_name", "part", F.asc_nulls_first("line_no"))
        .drop("line_no")
        .write.partitionBy("file_name", "part")
        .mode("append")
        .text(folder)
    )


def write_report(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder as CSV with a header, preserving whitespace, quotes and line breaks."""
    df.write.options(**_CSV_OPTIONS).csv(path, lineSep="\n")


def read_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV report written by ``write_report``."""
    # Spark reads quoted empty strings as null unless nullValue is set to a non-empty string.
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, schema, multiLine=True, lineSep="\n", nullValue="\uffff"
    )
