"""Read and write bucketed Parquet data, so that joins on the bucket columns avoid a shuffle.

Spark only reads bucketing metadata from its catalog, so a folder is registered as a randomly named external table
while it is being written or opened. Dropping that table does not delete the files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txnrisk.sources.files import TABLE_COMPRESSION_OPTIONS, resolve_hadoop_path


@dataclass(frozen=True)
class BucketSpec:
    """Hash bucketing on ``columns`` into ``count`` buckets. Underscore-prefixed columns are used only for bucketing."""

    columns: Sequence[str]
    count: int

    def deal(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.count, *self.columns)

    def visible(self, df: DataFrame) -> DataFrame:
        return df.drop(*[name for name in self.columns if name.startswith("_")])

    def write(self, df: DataFrame, folder: str) -> None:
        """Write ``df`` to a new ``folder``. It must already be repartitioned by bucket (see ``deal``)."""
        writer = (
            df.write.options(**TABLE_COMPRESSION_OPTIONS)
            .bucketBy(self.count, *self.columns)
            .sortBy(*self.columns)
        )
        with _temp_catalog_table(df.sparkSession) as table_name:
            writer.saveAsTable(
                table_name, "parquet", path=_qualify_path(df.sparkSession, folder)
            )

    def read(self, spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
        bucket_columns = ", ".join(f"`{name}`" for name in self.columns)
        escaped_path = (
            _qualify_path(spark, folder).replace("\\", "\\\\").replace("'", "\\'")
        )
        with _temp_catalog_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY ({bucket_columns}) INTO {self.count} BUCKETS LOCATION '{escaped_path}'"
            )
            return spark.table(table_name)


def _qualify_path(spark: SparkSession, folder: str) -> str:
    """Return a fully qualified path, since the catalog resolves relative paths against its warehouse directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    return file_system.makeQualified(hadoop_path).toString()


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.txnrisk_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
