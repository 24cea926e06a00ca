"""Queries that load, decode, clean and publish transactions."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.numbers import nan_to_null
from txnrisk.operators import profiling, quality
from txnrisk.operators.sizing import repartition_small_input
from txnrisk.plans import catalog, landing
from txnrisk.queries.inputs import (
    read_dataset,
    read_deliveries,
    create_scratch_warehouse,
)
from txnrisk.sources import messages
from txnrisk.sources.csv_files import restore_exports
from txnrisk.sources.scratch import create_scratch_folder

ANCHOR = datetime(2026, 1, 1, tzinfo=UTC)


def load_landing_table(
    spark: SparkSession, data_dir: str, anchor: datetime = ANCHOR
) -> DataFrame:
    """Load the CSV exports into the landing table and return it, with event times ending at ``anchor``."""
    warehouse = create_scratch_warehouse(spark)
    export_dir = create_scratch_folder(spark)
    restore_exports(read_dataset(spark, data_dir, "export_lines"), export_dir)
    landing.load_landing_table(warehouse, export_dir, anchor)
    return warehouse.landing.read()


def infer_export_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export's column types to surface schema mismatches between files before loading."""
    return profiling.infer_export_schemas(read_dataset(spark, data_dir, "export_lines"))


def profile_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw transactions: row and column counts, plus each column's type and null count."""
    return profiling.profile_table(read_deliveries(spark, data_dir))


def publish_transaction_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every raw row as a JSON message in time order, then read the messages back."""
    destination = f"{create_scratch_folder(spark)}/messages"
    landing.publish_messages(read_deliveries(spark, data_dir), destination)
    payload = F.col("value").cast("string")
    keys = F.from_json(
        payload, "transaction_id bigint, ingest_seq bigint, transaction_dt bigint"
    )
    published = spark.read.parquet(destination).select(
        "send_order", keys.alias("keys"), payload.alias("payload")
    )
    return published.select("send_order", "keys.*", "payload")


def publish_named_tables(
    spark: SparkSession, data_dir: str, partition_by: str = "delivery_day"
) -> DataFrame:
    """Publish the main tables to the catalog, read them back by name and summarize each partition."""
    catalog.publish_named_tables(
        read_deliveries(spark, data_dir), create_scratch_folder(spark), partition_by
    )
    return catalog.describe_partitions(spark, partition_by)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the stored message backlog into typed columns and flag malformed messages."""
    backlog = read_dataset(spark, data_dir, "feed_messages").select(
        "message_offset", "payload"
    )
    return messages.decode_messages(repartition_small_input(backlog))


def deduplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first delivery of each transaction, valid or not, with its delivery count."""
    deduplicated = quality.deduplicate_deliveries(
        read_deliveries(spark, data_dir), F.count("*").alias("n_copies")
    )
    return deduplicated.withColumns(
        {name: nan_to_null(name) for name in ("transaction_amt", "distance_km")}
    )


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver rows: first deliveries that have a card and a positive amount, with event time added."""
    return quality.clean_transactions(read_deliveries(spark, data_dir))


def expectation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions that pass and fail each data quality rule."""
    return quality.build_expectation_report(
        quality.deduplicate_deliveries(read_deliveries(spark, data_dir))
    )


def dropped_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions dropped by cleaning, their failed rules, and whether a valid later duplicate is also lost."""
    deliveries = read_deliveries(spark, data_dir).select(
        "transaction_id", "ingest_seq", "card1", "transaction_amt"
    )
    return quality.get_dropped_transactions(deliveries).select(
        "transaction_id",
        "ingest_seq",
        "card1",
        nan_to_null("transaction_amt").alias("transaction_amt"),
        "failed_rules",
        "hides_valid_copy",
    )
