"""Data profiling and schema inference for inspecting tables and CSV exports before downstream use."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.fields import (
    INFERRED_TYPES,
    split_csv_line,
    infer_type_index,
    unquote,
)
from txnrisk.operators.records import get_first_per_key
from txnrisk.operators.sizing import repartition_small_input


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type, null count and the table's dimensions, in a single scan."""
    counts = df.agg(
        F.count("*").alias("row_count"),
        F.array(*[F.count(f"`{name}`") for name in df.columns]).alias("filled"),
    )
    column_profiles = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(index + 1).alias("column_no"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.col("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
            (F.col("row_count") - F.col("filled")[index]).alias("null_count"),
        )
        for index, field in enumerate(df.schema)
    ]
    return counts.select(F.inline(F.array(*column_profiles)))


def infer_export_schemas(lines: DataFrame) -> DataFrame:
    """Infer each file's column types from all of its values, given ``(line_id, file_name, line_no, line_text)``.

    Spark's built-in inference merges all files into one schema, which hides schema drift between files.
    """

    def explode_fields(csv_lines: DataFrame) -> DataFrame:
        exploded = csv_lines.select(
            "file_name",
            F.posexplode(split_csv_line(F.col("line_text"))).alias("position", "field"),
        )
        return exploded.select(
            "file_name",
            (F.col("position") + 1).alias("column_no"),
            unquote(F.col("field")).alias("text"),
        )

    is_header = F.col("line_no") == 1
    header_fields = explode_fields(
        get_first_per_key(lines.filter(is_header), ["file_name"], "line_id")
    )
    column_stats = (
        explode_fields(repartition_small_input(lines.filter(~is_header)))
        .filter(F.col("text") != "")
        .groupBy("file_name", "column_no")
        .agg(
            F.max(infer_type_index(F.col("text"))).alias("widest"),
            F.count("*").alias("n_values"),
        )
    )
    return header_fields.join(column_stats, ["file_name", "column_no"], "left").select(
        "file_name",
        "column_no",
        F.col("text").alias("column_name"),
        F.coalesce(F.get(F.lit(list(INFERRED_TYPES)), "widest"), F.lit("string")).alias(
            "inferred_type"
        ),
        F.zeroifnull("n_values").alias("n_values"),
    )
