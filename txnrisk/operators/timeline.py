"""Skew-resistant window aggregations over ``transaction_dt``.

Rows are first pre-aggregated to one row per key and second, then windowed within fixed time buckets, so the size of a
window partition is bounded by the bucket length rather than by transaction volume.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.clock import DAY, period_start
from txnrisk.operators.ordering import BLOCK_COLUMN, AggregateSpec, add_running_totals
from txnrisk.operators.skew import lookup
from txnrisk.sources.scratch import materialize

TIME_COLUMN = "transaction_dt"
HOT_KEY_THRESHOLD = 2000

Transform = Callable[[DataFrame], DataFrame]


def route_by_key_frequency(
    df: DataFrame, key: str, cold_fn: Transform, hot_fn: Transform, threshold: int
) -> DataFrame:
    """Apply ``cold_fn`` to keys with at most ``threshold`` rows and ``hot_fn`` to the rest.

    Both transforms must produce equivalent results. Nearly all keys are cold and are best handled by a plain window
    with a single shuffle. Only the few hot keys incur the extra shuffles needed to split them.
    """
    hot_keys = materialize(
        df.groupBy(key).count().filter(F.col("count") > threshold).select(key)
    )
    if hot_keys.isEmpty():
        return cold_fn(df)
    hot_results = materialize(
        hot_fn(materialize(lookup(df, hot_keys, [key], "left_semi")))
    )
    return cold_fn(lookup(df, hot_keys, [key], "left_anti")).unionByName(hot_results)


def add_prior_totals(
    per_second_df: DataFrame, keys: Sequence[str], totals: Mapping[str, AggregateSpec]
) -> DataFrame:
    """Add running totals per key over all strictly earlier seconds. Totals are null for a key's first row."""
    return add_running_totals(
        per_second_df.withColumn(BLOCK_COLUMN, period_start(F.col(TIME_COLUMN), DAY)),
        keys,
        [TIME_COLUMN],
        totals,
    )


def add_rolling_sums(
    per_second_df: DataFrame,
    keys: Sequence[str],
    seconds: int,
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add rolling sums per key from ``seconds`` before each row through its own timestamp, inclusive.

    Buckets are as long as the window, so each window is a prefix of the current bucket plus a suffix of the previous
    one. Both are running sums, so the cost is linear (a sliding frame is quadratic) and no subtraction is needed.
    """
    bucket_seconds = seconds + 1
    is_current = F.col("_shift") == 0
    exploded_df = per_second_df.withColumn(
        "_shift", F.explode(F.array(F.lit(0), F.lit(bucket_seconds)))
    ).withColumns(
        {
            BLOCK_COLUMN: period_start(F.col(TIME_COLUMN), bucket_seconds)
            + F.col("_shift"),
            "_phase": F.pmod(TIME_COLUMN, F.lit(bucket_seconds)),
        }
    )
    bucket_window = Window.partitionBy(*keys, BLOCK_COLUMN)
    prefix_window = bucket_window.orderBy("_phase").rangeBetween(
        Window.unboundedPreceding, 0
    )
    suffix_window = bucket_window.orderBy(F.desc("_phase")).rangeBetween(
        Window.unboundedPreceding, -1
    )

    def build_rolling_sum(value: Column) -> Column:
        return F.zeroifnull(
            F.sum(F.when(is_current, value)).over(prefix_window)
        ) + F.zeroifnull(F.sum(F.when(~is_current, value)).over(suffix_window))

    summed_df = exploded_df.withColumns(
        {name: build_rolling_sum(value) for name, value in sums.items()}
    )
    return summed_df.filter(is_current).drop("_shift", "_phase", BLOCK_COLUMN)


def count_active_intervals(
    intervals: DataFrame,
    query_times: DataFrame,
    keys: Sequence[str],
    bucket_seconds: int,
    counts: Mapping[str, Column],
) -> DataFrame:
    """For each distinct key and timestamp in ``query_times``, count the key's intervals active at that time.

    An interval runs from ``first_second`` through ``last_second`` and should span a few buckets at most. ``counts``
    maps each output column to the condition an interval must meet to be counted. Intervals are converted to +1 and -1
    deltas and summed over time (a sweep line), which avoids a range join.
    """
    start = F.col("first_second")
    end = F.col("last_second")
    bucket_start = F.col(BLOCK_COLUMN)
    buckets = F.sequence(
        period_start(start, bucket_seconds),
        period_start(end, bucket_seconds),
        F.lit(bucket_seconds).cast("bigint"),
    )
    start_event = F.struct(
        F.greatest(start, bucket_start).alias(TIME_COLUMN), F.lit(1).alias("_step")
    )
    end_event = F.struct((end + 1).alias(TIME_COLUMN), F.lit(-1).alias("_step"))
    deltas_df = (
        intervals.withColumn(BLOCK_COLUMN, F.explode(buckets))
        .select("*", F.inline(F.array(start_event, end_event)))
        .filter(F.col(TIME_COLUMN) < bucket_start + bucket_seconds)
        .select(
            *keys,
            TIME_COLUMN,
            *[
                F.when(condition, F.col("_step")).alias(name)
                for name, condition in counts.items()
            ]
        )
    )
    per_second_df = (
        deltas_df.unionByName(
            query_times.select(*keys, TIME_COLUMN, F.lit(True).alias("_asked")),
            allowMissingColumns=True,
        )
        .groupBy(*keys, TIME_COLUMN)
        .agg(
            F.max("_asked").alias("_asked"),
            *[F.sum(name).alias(name) for name in counts]
        )
        .withColumn(BLOCK_COLUMN, period_start(F.col(TIME_COLUMN), bucket_seconds))
    )
    running_window = Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(TIME_COLUMN)
    active_counts_df = per_second_df.withColumns(
        {name: F.zeroifnull(F.sum(name).over(running_window)) for name in counts}
    )
    return active_counts_df.filter("_asked").select(*keys, TIME_COLUMN, *counts)
