"""Shared query inputs: dataset readers and scratch warehouses populated up to a given pipeline stage."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators.documents import embed_chunks, to_single_chunks
from txnrisk.operators.quality import clean_transactions
from txnrisk.operators.review import current_decisions
from txnrisk.plans.cases import update_risk_factors
from txnrisk.plans.features import build_feature_tables, update_feature_inputs
from txnrisk.plans.indexing import build_policy_index
from txnrisk.session import run_concurrently
from txnrisk.sources.scratch import materialize, create_scratch_folder
from txnrisk.sources.warehouse import Warehouse

# Columns each workload needs besides transaction_id and card1. The rest are pruned to avoid shuffling or storing them.
LINK_COLUMNS = ("addr1", "p_emaildomain")
PAYMENT_COLUMNS = ("transaction_dt", "transaction_amt")
FEATURE_COLUMNS = ("transaction_amt", "is_fraud", *LINK_COLUMNS)
RULE_COLUMNS = ("transaction_dt", *FEATURE_COLUMNS, "device_id")


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw transactions, including duplicates and invalid rows."""
    return read_dataset(spark, data_dir, "card_transactions")


def load_clean_transactions(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load the clean transactions, selecting ``transaction_id``, ``card1`` and the given columns."""
    return clean_transactions(read_deliveries(spark, data_dir)).select(
        "transaction_id", "card1", *columns
    )


def materialize_clean_transactions(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Materialize the result of ``load_clean_transactions`` for queries that read it more than once."""
    return materialize(load_clean_transactions(spark, data_dir, *columns))


def load_current_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_decisions(read_dataset(spark, data_dir, "analyst_decisions"))


def build_temp_index(documents: DataFrame) -> DataFrame:
    """Build a temporary vector index with one chunk per document, for search-only queries."""
    return materialize(embed_chunks(to_single_chunks(documents)))


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_scratch_folder(spark))


def build_enriched_warehouse(
    spark: SparkSession, data_dir: str, columns: tuple[str, ...] = FEATURE_COLUMNS
) -> Warehouse:
    """Build a scratch warehouse with the silver, card statistics, enriched and card graph tables."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.silver.overwrite(load_clean_transactions(spark, data_dir, *columns))
    update_feature_inputs(warehouse)
    return warehouse


def build_feature_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Build a warehouse with ``build_enriched_warehouse`` and add the feature and label tables."""
    warehouse = build_enriched_warehouse(spark, data_dir)
    build_feature_tables(warehouse)
    return warehouse


def build_case_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Build a scratch warehouse with every table needed for case investigation."""
    warehouse = build_enriched_warehouse(spark, data_dir, RULE_COLUMNS)
    run_concurrently(
        spark,
        lambda: update_risk_factors(warehouse),
        lambda: build_feature_tables(warehouse),
        lambda: build_policy_index(
            warehouse, read_dataset(spark, data_dir, "policy_documents")
        ),
    )
    return warehouse
