"""DataFrame helpers shared by the corpus operators."""

import pickle
from collections.abc import Callable

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from txnrisk.llm.words import iter_text_slices
from txnrisk.operators.sizing import estimate_num_partitions
from txnrisk.operators.skew import Salting, lookup
from txnrisk.sources.scratch import materialize

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A key with more duplicate rows than this is a hot key, and its rows must not all go to one task.
MAX_DUPLICATE_ROWS = 16

# Maps a slice of texts, with nulls replaced by empty strings, to one value per text.
Kernel = Callable[[pa.Array], pa.Array]


def row_key(id_col: str, content_col: str) -> Column:
    """Build a join key that distinguishes rows even when ids are null or duplicated. It sorts by id, nulls last.

    Rows with the same id and content share a key and count as one document.
    """
    # Keep the fields nullable to match the materialized schema. Otherwise a join would cast the key and shuffle again.
    no_id = F.when(F.isnull(id_col), True)
    content_hash = F.when(F.isnotnull(content_col), F.xxhash64(content_col))
    return F.struct(
        no_id.alias("no_id"), F.col(id_col).alias("id"), content_hash.alias("content")
    )


def digest(*values: Column | str) -> Column:
    """Compute a 128-bit hash. A 64-bit hash would have collisions among the billions of values in a large corpus."""
    return F.struct(
        F.xxhash64(*values).alias("high"), F.xxhash64(F.lit(1), *values).alias("low")
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def in_sample(
    sample_size: int, n_rows: int | Column, *key_cols: Column | str
) -> Column:
    """Build a deterministic filter for about ``sample_size`` of ``n_rows`` distinct keys, or all if there are fewer."""
    return (
        F.pmod(F.xxhash64(*key_cols), F.greatest(F.lit(n_rows), F.lit(1))) < sample_size
    )


def materialize_and_release(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and have Spark delete the job's shuffle files without waiting for garbage collection."""
    conf = df.sparkSession.conf
    previous = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous)


def max_rows_per_id(docs: DataFrame, id_col: str) -> int:
    """Return the highest row count of any id, including null. This bounds duplicate counts without reading the text."""
    return (
        docs.groupBy(F.col(id_col).alias("id")).count().agg(F.max("count")).first()[0]
        or 0
    )


def join_on_row_key(
    docs: DataFrame, lookup_df: DataFrame, key_col: str, id_col: str
) -> DataFrame:
    """Left-join documents to a lookup table with one row per key, on the ``row_key`` stored in ``key_col``.

    The lookup table grows with the corpus, so it is never broadcast. The texts are shuffled once and not sorted, and
    hot keys are salted to spread their rows across tasks.
    """
    salting = (
        Salting.measure(docs, [key_col])
        if max_rows_per_id(docs, id_col) > MAX_DUPLICATE_ROWS
        else Salting([key_col])
    )
    return salting.join(
        docs,
        lookup_df.hint("shuffle_hash"),
        "left",
        n_partitions=estimate_num_partitions(docs),
    )


def apply_once_per_hot_key(
    df: DataFrame, hot_keys_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to ``df`` with hot keys deduplicated, then join their results back to every duplicate row.

    ``hot_keys_df`` must be materialized. ``transform`` must return one row per input row and preserve the key columns.
    """
    if hot_keys_df.isEmpty():
        return transform(df)
    key_cols = hot_keys_df.columns
    hot_rows_df = lookup(df, hot_keys_df, key_cols, "left_semi")
    results_df = materialize(
        transform(
            lookup(df, hot_keys_df, key_cols, "left_anti").unionByName(
                hot_rows_df.dropDuplicates(key_cols)
            )
        )
    )
    hot_results_df = lookup(
        hot_rows_df.select(key_cols),
        materialize(results_df.join(hot_keys_df, key_cols, "left_semi")),
        key_cols,
        "inner",
    )
    return results_df.join(hot_keys_df, key_cols, "left_anti").unionByName(
        hot_results_df
    )


class _PickleByValue:
    """Serializes an object together with its class definition, and unpickles as the wrapped object."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Executors do not need this package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def make_text_udf(
    kernel: Kernel, return_type: DataType | str
) -> Callable[[Column | str], Column]:
    """Wrap ``kernel`` in an Arrow UDF that calls it on bounded-size slices, regardless of the Arrow batch size."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(text_slice) for _, text_slice in iter_text_slices(texts)]
        )

    return F.arrow_udf(apply, return_type)


def with_text_columns(
    docs: DataFrame, text_col: str, kernel: Kernel, schema_ddl: str
) -> DataFrame:
    """Add the fields of the ``schema_ddl`` struct returned by ``kernel``, replacing any columns with the same names."""
    schema = StructType.fromDDL(schema_ddl)
    # Downstream filters cannot be pushed through a generator, so the kernel never runs twice.
    new_columns = F.inline(F.array(make_text_udf(kernel, schema)(text_col)))
    return docs.drop(*schema.names).select("*", new_columns)
