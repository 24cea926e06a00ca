"""Size checks for choosing between query plans, based on the estimates that Spark uses for broadcast joins."""

import math

from pyspark.sql import DataFrame

from txnrisk.sources.scratch import materialize

MIN_BYTES_PER_TASK = 256 * 2**10
SMALL_INPUT_BYTES_PER_CORE = 8 * 2**20
PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
MAX_DERIVED_PARTITIONS = 2**17


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(df: DataFrame) -> int:
    """Estimate partitions for a full-row shuffle as source size / advisory size, but at least the session setting."""
    spark = df.sparkSession
    leaves = _get_optimized_plan(df).collectLeaves()
    sizes = (
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )
    unknown_size = spark._jconf.defaultSizeInBytes()
    to_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    advisory_bytes = to_bytes(spark.conf.get(PARTITION_SIZE_SETTING))
    n_partitions = math.ceil(
        sum(size for size in sizes if size != unknown_size) / advisory_bytes
    )
    return max(get_shuffle_partitions(df), min(n_partitions, MAX_DERIVED_PARTITIONS))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate for ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        _estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def is_broadcast_enabled(df: DataFrame) -> bool:
    """Return whether automatic broadcast joins are enabled for the session."""
    return df.sparkSession._jconf.autoBroadcastJoinThreshold() > 0


def is_file_scan(df: DataFrame) -> bool:
    """Return whether ``df`` only selects and filters file columns, so rereading it is cheap and deterministic."""
    plan = source = _get_optimized_plan(df)
    while source.nodeName() in ("Project", "Filter"):
        source = source.child()
    is_scan = source.nodeName() == "LogicalRelation" and plan.outputSet().subsetOf(
        source.outputSet()
    )
    return is_scan and plan.deterministic() and bool(df.inputFiles())


def materialize_if_expensive(df: DataFrame) -> DataFrame:
    """Materialize ``df`` if rereading it would recompute a join or an aggregation."""
    plan = _get_optimized_plan(df)
    while plan.nodeName() in ("Project", "Filter", "Generate"):
        plan = plan.child()
    return df if plan.children().isEmpty() else materialize(df)


def materialize_for_broadcast(df: DataFrame) -> DataFrame:
    """Materialize an aggregate if only its actual size could allow a broadcast, as Spark estimates from its input."""
    return (
        materialize(df) if is_broadcast_enabled(df) and not fits_broadcast(df) else df
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input across the available cores before expensive parsing. Large inputs are unchanged."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_bytes = _estimate_size_bytes(df)
    n_tasks = min(n_bytes // MIN_BYTES_PER_TASK, n_cores)
    return (
        df.repartition(n_tasks)
        if n_tasks > 1 and n_bytes < n_cores * SMALL_INPUT_BYTES_PER_CORE
        else df
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    return _get_optimized_plan(df).stats().sizeInBytes()


def _get_optimized_plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()
