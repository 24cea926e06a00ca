"""Jobs that maintain the feature and label tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.by_card import CardLayout
from txnrisk.operators.drift import weekly_drift
from txnrisk.operators.features import NUMERIC_FEATURES, build_features
from txnrisk.operators.records import require_unique_keys
from txnrisk.operators.review import apply_feedback
from txnrisk.operators.sizing import materialize_for_broadcast
from txnrisk.plans.rings import update_card_graph
from txnrisk.plans.transactions import update_enriched
from txnrisk.session import run_concurrently
from txnrisk.sources.scratch import materialize, temp_table_scope
from txnrisk.sources.warehouse import Warehouse


def update_feature_inputs(warehouse: Warehouse) -> None:
    """Refresh the enriched and card graph tables from silver. Both are inputs to the features and rules."""
    run_concurrently(
        warehouse.spark,
        lambda: update_card_graph(warehouse),
        lambda: update_enriched(warehouse),
    )


def get_feature_input_versions(warehouse: Warehouse) -> list:
    return [warehouse.enriched.version(), warehouse.card_graph.version()]


@temp_table_scope()
def build_feature_tables(warehouse: Warehouse, run_no: int | None = None) -> None:
    """Upsert features built from the enriched table into the feature table, and overwrite the label table.

    Transactions outside the current extract are retained with ``in_extract`` set to false, so old IDs can still be
    scored. ``written_by_run`` records the run that last wrote each row; by default, runs are numbered from 1.
    """
    table = warehouse.features
    enriched = warehouse.enriched.read()
    require_unique_keys(enriched, table.keys)
    audit_columns = {
        "written_by_run": F.lit(run_no or table.version() + 1),
        "in_extract": F.lit(True),
    }
    source_df, layout = enriched, None
    if buckets := warehouse.enriched.buckets():
        source_df = warehouse.enriched.read_buckets()
        layout = CardLayout(buckets, enriched)
    features = build_features(
        source_df, warehouse.card_graph.read(), layout=layout
    ).withColumns(audit_columns)
    if table.exists():
        retained_df = table.read().join(enriched, table.keys, "left_anti")
        features = features.unionByName(
            retained_df.withColumn("in_extract", F.lit(False))
        )
    # Write the features last, because that write marks both tables as up to date.
    warehouse.labels.overwrite(enriched.select("transaction_id", "is_fraud"))
    table.overwrite(features, get_feature_input_versions(warehouse))


def read_features_with_label_flag(warehouse: Warehouse) -> DataFrame:
    """Return the feature table with an ``in_label_table`` flag on each row.

    The flag equals ``in_extract`` unless a build was interrupted between writes or the labels were overwritten. Only
    IDs are therefore compared, and the feature rows are joined to just the IDs on which the two tables differ.
    """
    features = warehouse.features.read()
    labels = warehouse.labels.read()
    ids = features.filter("in_extract").selectExpr(
        "transaction_id", "false AS is_label"
    )
    ids = ids.union(labels.selectExpr("transaction_id", "true"))
    comparison_df = ids.groupBy("transaction_id").agg(
        (F.min("is_label") == F.max("is_label")).alias("disagrees")
    )
    joined_df = features.join(
        materialize_for_broadcast(comparison_df.filter("disagrees")),
        "transaction_id",
        "left",
    )
    in_label_table = F.col("in_extract") == F.col("disagrees").isNull()
    return joined_df.withColumn("in_label_table", in_label_table).drop(
        "in_extract", "disagrees"
    )


def update_features(warehouse: Warehouse) -> None:
    """Refresh the feature tables and their inputs from silver, rebuilding only what is stale."""
    update_feature_inputs(warehouse)
    if warehouse.features.built_from() != get_feature_input_versions(warehouse):
        build_feature_tables(warehouse)


@temp_table_scope()
def measure_drift(warehouse: Warehouse, cutoff: int) -> DataFrame:
    """Write and return ``weekly_drift`` for the numeric features. Rows before ``cutoff`` (seconds) are the baseline."""
    features = materialize(
        build_features(
            warehouse.enriched.read(),
            warehouse.card_graph.read(),
            beside="transaction_dt",
        )
    )
    return warehouse.feature_drift.overwrite(
        weekly_drift(features, NUMERIC_FEATURES, cutoff)
    )


def correct_labels(warehouse: Warehouse, decisions: DataFrame) -> DataFrame:
    """Apply the current ``decisions`` to the stored labels, then overwrite and return the retraining label table.

    The source labels are not modified, so a reopened case falls back to its original label.
    """
    return warehouse.corrected_labels.overwrite(
        apply_feedback(warehouse.labels.read(), decisions)
    )
