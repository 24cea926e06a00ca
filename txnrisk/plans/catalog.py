"""Publish the main tables to the session catalog so jobs and SQL users can read them as ``namespace.table``."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.numbers import is_finite
from txnrisk.operators.behavior import AMOUNT, card_behavior, enrich_transactions
from txnrisk.operators.features import build_features
from txnrisk.operators.quality import clean_transactions
from txnrisk.operators.rings import card_graph_features
from txnrisk.operators.sizing import fits_broadcast, is_file_scan
from txnrisk.session import run_concurrently
from txnrisk.sources.files import TABLE_COMPRESSION_OPTIONS
from txnrisk.sources.scratch import temp_table_scope

# Published table names, in build order.
RAW = "bronze.transactions_raw"
CLEAN = "silver.silver_transactions"
BEHAVIOR = "silver.gold_card_behavior"
ENRICHED = "silver.gold_transactions_enriched"
CARD_GRAPH = "gold.card_graph_features"
FEATURES = "features.txn_features"
LABELS = "features.txn_labels"
PUBLISHED_TABLES = (RAW, CLEAN, BEHAVIOR, ENRICHED, CARD_GRAPH, FEATURES, LABELS)


def save_named_table(
    df: DataFrame,
    table_name: str,
    location: str,
    partition_by: str | None = None,
    is_grouped: bool = False,
) -> DataFrame:
    """Save ``df`` as ``namespace.table`` under ``location`` and return the table read from the catalog.

    Creates the namespace if it is missing, and overwrites the table's data, schema and partitions. The table is
    partitioned by ``partition_by`` if that column exists. The shuffle is skipped if the data is already clustered by
    that column. Clustering is detected for large file scans; set ``is_grouped`` to declare it for other inputs.
    """
    spark = df.sparkSession
    namespace, table = table_name.split(".")
    namespace_path = f"{location.rstrip('/')}/{namespace}"
    escaped_path = namespace_path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION '{escaped_path}'")
    is_partitioned = partition_by in df.columns
    if is_partitioned and not (is_grouped or _is_clustered_by(df, partition_by)):
        # Rebalance to keep the file count per partition low and split skewed partitions across tasks.
        df = df.hint("rebalance", partition_by)
    writer = (
        df.write.partitionBy(partition_by) if is_partitioned else df.write
    ).options(**TABLE_COMPRESSION_OPTIONS)
    writer.saveAsTable(
        table_name,
        "parquet",
        "overwrite",
        path=f"{namespace_path}/{table}",
        partitionOverwriteMode="static",
    )
    return spark.table(table_name)


def _is_clustered_by(df: DataFrame, column: str) -> bool:
    """Return whether ``df`` is a large file scan that is already clustered by ``column``.

    Data counts as clustered if a partitioned write without a shuffle would produce at most
    ``2 * (tasks + distinct values)`` files.
    """
    if fits_broadcast(df) or not is_file_scan(df):
        return False
    task_values_df = df.select(F.spark_partition_id().alias("_task"), column).distinct()
    n_files, n_tasks, n_values = task_values_df.agg(
        F.count("*"), F.count_distinct("_task"), F.count_distinct(column)
    ).first()
    return n_files <= 2 * (n_tasks + n_values)


@temp_table_scope()
def publish_named_tables(
    deliveries: DataFrame, location: str, partition_by: str | None = "delivery_day"
) -> None:
    """Build and save ``PUBLISHED_TABLES`` from raw deliveries. Each stage reads upstream tables from the catalog."""

    def save(df: DataFrame, table_name: str, is_grouped: bool = False) -> DataFrame:
        return save_named_table(df, table_name, location, partition_by, is_grouped)

    raw_df = save(deliveries, RAW)
    partition_col = partition_by if partition_by in raw_df.columns else None
    clean_df = save(
        clean_transactions(raw_df, grouped_by=partition_col),
        CLEAN,
        is_grouped=partition_col is not None,
    )
    enriched_df, card_graph_df = run_concurrently(
        deliveries.sparkSession,
        lambda: save(
            enrich_transactions(clean_df, save(card_behavior(clean_df), BEHAVIOR)),
            ENRICHED,
        ),
        lambda: save(card_graph_features(clean_df), CARD_GRAPH),
    )
    save(build_features(enriched_df, card_graph_df), FEATURES)
    save(enriched_df.select("transaction_id", "is_fraud"), LABELS)


def describe_partitions(
    spark: SparkSession, partition_by: str | None = "delivery_day"
) -> DataFrame:
    """Return the row count, distinct card count and total valid amount for each partition of the published tables.

    An unpartitioned table is reported as a single partition named ``all``.
    """

    def summarize_table(table_name: str) -> DataFrame:
        df = spark.table(table_name)
        n_cards = (
            F.count_distinct("card1")
            if "card1" in df.columns
            else F.lit(None).cast("bigint")
        )
        valid_amount = F.when(is_finite(AMOUNT) & (F.col(AMOUNT) > 0), F.col(AMOUNT))
        total_amount = (
            F.zeroifnull(F.sum(valid_amount))
            if AMOUNT in df.columns
            else F.lit(None).cast("double")
        )
        group_keys = [partition_by] if partition_by in df.columns else []
        metrics = {
            "n_rows": F.count("*"),
            "n_cards": n_cards,
            "total_amt": total_amount,
        }
        stats_df = df.groupBy(*group_keys).agg(
            *[metric.alias(column) for column, metric in metrics.items()]
        )
        partition_name = (
            F.concat_ws("=", F.lit(partition_by), partition_by)
            if group_keys
            else F.lit("all")
        )
        return stats_df.select(
            F.lit(table_name).alias("table_name"),
            partition_name.alias("partition_name"),
            *metrics,
        )

    return reduce(DataFrame.unionByName, map(summarize_table, PUBLISHED_TABLES))
