"""SparkSession setup and concurrent execution of independent Spark actions."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from pkgutil import resolve_name
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

EMBEDDER_CONFIG_KEY = "spark.txnrisk.embedder"
GENERATOR_CONFIG_KEY = "spark.txnrisk.generator"

DEFAULT_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Graph iterations repeat the same stage. Omitting the stage ID lets them reuse one compiled codegen class.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings, which affect performance but not results."""
    builder = SparkSession.builder.appName("txnrisk").config(
        map={**DEFAULT_SPARK_CONFIG, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def load_configured_model(spark: SparkSession, config_key: str) -> Callable | None:
    """Load the embedder or generator set as ``module:attribute`` under ``config_key``, or return None if unset."""
    import_path = spark.conf.get(config_key, None)
    return resolve_name(import_path) if import_path else None


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently to improve core utilization, and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
