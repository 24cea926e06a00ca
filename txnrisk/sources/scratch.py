"""Temporary tables in the cluster's shared checkpoint folder.

Materializing an intermediate result truncates its lineage, protects it from executor loss, and gives the optimizer
accurate size statistics. Only the uniquely named folders created by this module are ever deleted.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from txnrisk.sources import files

_scoped_temp_tables: ContextVar[list | None] = ContextVar(
    "working_tables", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir`` or the context's checkpoint folder. Only local mode defaults to a temp folder."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    folder = tempfile.mkdtemp(prefix="txnrisk-")
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    file_system.deleteOnExit(hadoop_path)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder, deleted when the enclosing ``temp_table_scope`` exits, or else on application exit."""
    path = f"{get_checkpoint_folder(spark).rstrip('/')}/txnrisk-{uuid.uuid4().hex}"
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    temp_tables = _scoped_temp_tables.get()
    if temp_tables is None:
        file_system.deleteOnExit(hadoop_path)
    else:
        temp_tables.append((file_system, hadoop_path))
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary table and read it back, so it is computed only once."""
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Use instead of ``materialize`` when partitioning and row order must be preserved."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_folder(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def temp_table_scope() -> Iterator[None]:
    """Delete the temporary tables created in a ``with`` block or decorated job when it exits."""
    temp_tables = []
    token = _scoped_temp_tables.set(temp_tables)
    try:
        yield
    finally:
        _scoped_temp_tables.reset(token)
        for file_system, hadoop_path in temp_tables:
            file_system.delete(hadoop_path, True)
