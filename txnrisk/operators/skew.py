"""Skew-resistant joins for data with hot keys, such as a pooled card or a public email domain."""

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.sizing import (
    materialize_if_expensive,
    fits_broadcast,
    get_shuffle_partitions,
)

MAX_SPLITS = 4096
BUCKETS_PER_SPLIT = 16
MIN_ROWS_PER_SHARE = 500
MAX_FILTER_KEYS = 500_000
UNHASHABLE_TYPE_PATTERN = re.compile(r"\b(map<|variant\b)")


@dataclass(frozen=True)
class Salting:
    """The number of salt values for each join key. Keys are tracked by hash bucket; most need only one salt."""

    keys: Sequence[str]
    n_buckets: int = 1
    pieces_by_bucket: Mapping[int, int] = field(default_factory=dict)
    n_rows: int = 0

    @classmethod
    def measure(cls, rows: DataFrame, keys: Sequence[str]) -> "Salting":
        """Measure key skew in ``rows`` and assign salts to buckets larger than half an average shuffle partition.

        Costs one scan of the key columns. The histogram has a fixed number of buckets, regardless of key cardinality.
        """
        n_splits = min(2 * get_shuffle_partitions(rows), MAX_SPLITS)
        n_buckets = n_splits * BUCKETS_PER_SPLIT
        bucket_sizes = dict(
            rows.groupBy(cls(keys, n_buckets)._bucket()).count().collect()
        )
        n_rows = sum(bucket_sizes.values())
        split_size = max(n_rows / n_splits, MIN_ROWS_PER_SHARE)
        salt_counts = {
            bucket: math.ceil(size / split_size)
            for bucket, size in bucket_sizes.items()
            if size > split_size
        }
        return cls(keys, n_buckets, salt_counts, n_rows)

    def join(
        self,
        rows: DataFrame,
        table: DataFrame,
        how: str,
        on: Sequence[str] | None = None,
        n_partitions: int | None = None,
    ) -> DataFrame:
        """Run a salted join: give each of ``rows`` one salt and replicate each ``table`` row for all its key's salts.

        ``on`` may include join columns in addition to the keys. ``n_partitions`` overrides the session setting.
        """
        on = list(on or self.keys)

        def repartition_and_join(
            left: DataFrame, right: DataFrame, join_keys: list[str]
        ) -> DataFrame:
            return (
                left.repartition(n_partitions, *join_keys) if n_partitions else left
            ).join(right, join_keys, how)

        if not self.pieces_by_bucket:
            return repartition_and_join(rows, table, on)
        salt_column = "_salt"
        while salt_column in map(str.lower, rows.columns + table.columns):
            salt_column += "_"
        map_entries = ", ".join(
            f"{bucket}L, {n_salts}" for bucket, n_salts in self.pieces_by_bucket.items()
        )
        n_salts = F.coalesce(
            F.try_element_at(F.expr(f"map({map_entries})"), self._bucket()), F.lit(1)
        )
        # Hashing row values spreads a key that fills whole partitions, and the partition ID spreads identical rows.
        # Neither depends on row order, so the salt is deterministic across task retries.
        hashable_columns = [
            rows[index]
            for index, (_, dtype) in enumerate(rows.dtypes)
            if not UNHASHABLE_TYPE_PATTERN.search(dtype)
        ]
        salted_rows = rows.withColumn(
            salt_column,
            F.pmod(F.hash(F.spark_partition_id(), *hashable_columns), n_salts),
        )
        # Cast to the same key types, because equal values of different types hash differently.
        table = table.withColumns(
            {key: F.col(key).try_cast(rows.schema[key].dataType) for key in self.keys}
        )
        replicated_table = table.withColumn(
            salt_column, F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return repartition_and_join(
            salted_rows, replicated_table, [*on, salt_column]
        ).drop(salt_column)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.n_buckets))


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, with a lookup ``table`` that has one row per key.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. The table is broadcast if it fits the threshold.
    Otherwise hot keys are salted across several tasks, and only their lookup rows are replicated. If ``rows`` is
    small, its keys prefilter the table, so the full table is scanned but not shuffled.

    If ``rows`` comes from a join or an aggregation, it is materialized before skew is measured. To avoid that, pass a
    stored table as ``skewed_like``, in which every value of the first key is at least as frequent as in ``rows``.

    Non-key columns present on both sides are taken from ``table``.
    """
    keys = list(keys)
    if how in ("left_semi", "left_anti"):
        table = table.select(keys)
    rows = rows.drop(*set(table.columns).difference(keys).intersection(rows.columns))
    if fits_broadcast(table):
        joined = rows.join(F.broadcast(table), keys, how)
    elif skewed_like is not None:
        joined = Salting.measure(skewed_like, keys[:1]).join(rows, table, how, keys)
    else:
        # Measuring skew reads the rows a second time, so materialize them to avoid repeating upstream shuffles.
        rows = materialize_if_expensive(rows)
        salting = Salting.measure(rows, keys)
        if salting.n_rows <= MAX_FILTER_KEYS and fits_broadcast(rows.select(keys)):
            table = table.join(
                F.broadcast(rows.select(keys).distinct()), keys, "left_semi"
            )
        joined = salting.join(rows, table, how)
    return joined.select(
        *rows.columns, *[name for name in joined.columns if name not in rows.columns]
    )
