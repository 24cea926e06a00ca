"""Deduplication by key. Rows are reduced map-side first, so a heavily duplicated key is never shuffled in full."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from txnrisk.operators.sizing import fits_broadcast, is_file_scan, is_broadcast_enabled
from txnrisk.operators.skew import lookup
from txnrisk.sources.scratch import materialize

# Maximum size of the duplicate-key bitmap in 64-bit words (4 MB), regardless of table size.
BITMAP_WORDS = 2**19


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order: Column | str, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the lowest ``order`` per key, plus any ``extra_aggs`` computed over all the key's rows."""
    if extra_aggs:
        return _select_row_per_key(df, keys, F.min_by, order, extra_aggs)
    # Spark plans this as a WindowGroupLimit before and after the shuffle, which is faster than aggregating strings.
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(order))
    return df.withColumn("_copy_no", row_number).filter("_copy_no = 1").drop("_copy_no")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return each key's last row by the ``order`` columns, plus any ``extra_aggs`` computed over all its rows."""
    return _select_row_per_key(df, keys, F.max_by, F.struct(*order), extra_aggs)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable,
    order: Column | str,
    extra_aggs: Sequence[Column],
) -> DataFrame:
    values = F.struct(*[name for name in df.columns if name not in keys])
    aggregated = df.groupBy(*keys).agg(
        agg_func(values, order).alias("_picked"), *extra_aggs
    )
    return aggregated.select(*keys, "_picked.*", *aggregated.columns[len(keys) + 1 :])


def split_unique_rows(
    df: DataFrame, key: str, taken: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with a guaranteed unique key and potential duplicates. Only the key is shuffled.

    Duplicate keys are tracked in a hash bitmap, so false positives become more likely as more keys are duplicated.
    A key that is also in ``taken`` counts as a duplicate. All rows are returned as potential duplicates if the table
    is small or expensive to reread, the key is not an integer, or broadcast joins are disabled.
    """
    key_type = df.select(key).schema[0].dataType
    if not (
        isinstance(key_type, IntegralType)
        and is_broadcast_enabled(df)
        and is_file_scan(df)
    ) or fits_broadcast(df):
        return df.limit(0), df
    word_index = F.pmod(F.shiftright(F.xxhash64(key), 6), F.lit(BITMAP_WORDS))
    bit_index = F.pmod(F.xxhash64(key), F.lit(64)).cast("int")
    keys = df.select(key)
    if taken is not None:
        # Cast to the same key type, because equal values of different types hash differently.
        keys = keys.union(taken.select(F.col(key).try_cast(key_type)))
    duplicate_keys = keys.groupBy(key).count().filter("count > 1")
    bitmask = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    ).alias("_marks")
    bitmap = duplicate_keys.groupBy(word_index.alias("_word")).agg(bitmask)
    if taken is not None:
        # Materialize to avoid reshuffling the full key history on every read of the result.
        bitmap = materialize(bitmap)
    joined = df.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
    may_be_duplicate = F.getbit(F.zeroifnull("_marks"), bit_index) == 1
    return joined.filter(~may_be_duplicate).drop(*bitmap.columns), joined.filter(
        may_be_duplicate
    ).drop(*bitmap.columns)


def deduplicate_locally(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key within each Arrow batch, without a shuffle.

    Stateful streaming ``dropDuplicates`` does no map-side aggregation before its shuffle, so run this first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", pa.array(range(len(batch)), pa.int64())
            )
            yield batch.take(
                indexed_keys.group_by(keys)
                .aggregate([("_row", "min")])["_row_min"]
                .combine_chunks()
            )

    return df.mapInArrow(deduplicate_batches, df.schema)


def filter_to_range(
    df: DataFrame, history: DataFrame, column: str, margin: int = 0
) -> DataFrame:
    """Filter a large ``history`` to the range ``df`` covers in a column that increases over time, such as an ID.

    The bounds are pushed down to the scan as literals, so it skips most row groups.
    """
    if fits_broadcast(history):
        return history
    lower_bound, upper_bound = df.agg(
        F.min(column) - margin, F.max(column) + margin
    ).first()
    return history.filter(F.col(column).between(lower_bound, upper_bound))


def anti_join_history(df: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """Return the rows whose numeric key does not appear in ``history``."""
    return lookup(
        df, filter_to_range(df, history.select(key), key).distinct(), [key], "left_anti"
    )


def require_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``ValueError`` if any key is null or duplicated, reporting the most frequent invalid key."""
    is_null = F.expr(" OR ".join(f"`{key}` IS NULL" for key in keys))
    counts = df.groupBy(*keys).agg(F.count("*").alias("n_rows"))
    violation = (
        counts.filter(is_null | (F.col("n_rows") > 1)).orderBy(F.desc("n_rows")).first()
    )
    if violation is not None:
        raise ValueError(
            f"Keys must be unique and not null, but found {violation.asDict()}."
        )
