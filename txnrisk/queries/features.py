"""Queries for feature tables, labels and training sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import sampling
from txnrisk.operators.features import FEATURES, lookup_features
from txnrisk.operators.quality import clean_transactions
from txnrisk.plans import features as feature_jobs
from txnrisk.queries.inputs import (
    FEATURE_COLUMNS,
    load_clean_transactions,
    load_current_decisions,
    read_deliveries,
    build_feature_warehouse,
    create_scratch_warehouse,
)
from txnrisk.sources.scratch import materialize


def build_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the separate feature and label tables and return them joined on ``transaction_id``."""
    warehouse = build_feature_warehouse(spark, data_dir)
    return (
        warehouse.features.read()
        .select("transaction_id", *FEATURES)
        .join(warehouse.labels.read(), "transaction_id")
    )


def upsert_feature_table(
    spark: SparkSession,
    data_dir: str,
    first_until_day: int = 120,
    second_after_day: int = 60,
) -> DataFrame:
    """Upsert two overlapping extracts and return the feature table with ``written_by_run`` and ``in_label_table``."""
    warehouse = create_scratch_warehouse(spark)
    day = F.col("delivery_day")
    deliveries = read_deliveries(spark, data_dir)
    for run_no, extract_filter in enumerate(
        [day <= first_until_day, day > second_after_day], start=1
    ):
        extract_df = clean_transactions(deliveries.filter(extract_filter)).select(
            "transaction_id", "card1", *FEATURE_COLUMNS
        )
        warehouse.silver.overwrite(extract_df)
        feature_jobs.update_feature_inputs(warehouse)
        feature_jobs.build_feature_tables(warehouse, run_no)
    return feature_jobs.read_features_with_label_flag(warehouse)


def apply_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the retraining labels: source labels overridden by analysts' final decisions."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.labels.overwrite(_load_labels(spark, data_dir))
    return feature_jobs.correct_labels(
        warehouse, load_current_decisions(spark, data_dir)
    )


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join the corrected labels to their features, keeping labels that have no features."""
    warehouse = build_feature_warehouse(spark, data_dir)
    labels = sampling.filter_labelled(
        feature_jobs.correct_labels(warehouse, load_current_decisions(spark, data_dir))
    )
    return lookup_features(labels, warehouse.features.read()).select(
        "transaction_id", *FEATURES, "is_fraud"
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 80/20 split of the labelled transactions, stratified by fraud label."""
    return sampling.stratified_split(materialize(_load_labels(spark, data_dir)))


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sample weight for each labelled transaction so that both classes have equal total weight."""
    return sampling.add_balanced_weights(materialize(_load_labels(spark, data_dir)))


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_clean_transactions(spark, data_dir, "is_fraud").drop("card1")
