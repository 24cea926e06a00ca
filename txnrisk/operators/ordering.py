"""Running totals and ranks over groups too large for one task.

A window over a whole group runs in a single task. To avoid this, each group is split into consecutive blocks. Each
block is aggregated and seeded with the totals of the preceding blocks, so the row-level window only spans one block.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.operators.sizing import materialize_for_broadcast
from txnrisk.operators.skew import lookup
from txnrisk.sources.scratch import materialize

BLOCK_COLUMN = "_block"
# Number of value ranges per natural-log unit. Fewer than 400,000 ranges cover all doubles.
RANGES_PER_LOG_UNIT = 256

# An aggregate function that can merge its own partial results, such as F.sum or F.max, and its input column.
AggregateSpec = tuple[Callable[[str], Column], Column]


def assign_range_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition rows into similarly sized blocks. The boundaries are sampled, so the result is materialized."""
    return materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            BLOCK_COLUMN, F.spark_partition_id()
        )
    )


def add_running_totals(
    blocks: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    before: Mapping[str, AggregateSpec],
    overall: Mapping[str, AggregateSpec] | None = None,
) -> DataFrame:
    """Add aggregates over each group's preceding rows (``before``; null for the first row) and all rows (``overall``).

    ``blocks`` must have a ``BLOCK_COLUMN`` that is non-decreasing when sorted by ``order``.
    """
    specs = {**before, **(overall or {})}
    df = blocks.withColumns(
        {
            "_own": F.lit(True),
            **{name: input_col for name, (_, input_col) in specs.items()},
        }
    )

    group_window = Window.partitionBy(*keys)
    prior_blocks = group_window.orderBy(BLOCK_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_totals = df.groupBy(*keys, BLOCK_COLUMN).agg(
        *[agg(name).alias(name) for name, (agg, _) in specs.items()]
    )
    seed_rows = block_totals.withColumns(
        {
            name: agg(name).over(prior_blocks if name in before else group_window)
            for name, (agg, _) in specs.items()
        }
    )

    block_window = Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(
        F.asc_nulls_first("_own"), *order
    )
    prior_rows = block_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.drop(*(overall or ()))
        .unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {name: agg(name).over(prior_rows) for name, (agg, _) in specs.items()}
        )
        .filter("_own")
        .drop("_own", BLOCK_COLUMN)
    )


def rank_distinct_values(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return ``n_rows``, ``first_rank``, ``last_rank`` and the group size ``n_total`` per group and distinct value."""
    counts = df.groupBy(*keys, column).agg(F.count("*").alias("n_rows"))
    sum_spec = (F.sum, F.col("n_rows"))
    ranked = add_running_totals(
        assign_range_blocks(counts, keys, [column]),
        keys,
        [column],
        {"_below": sum_spec},
        {"n_total": sum_spec},
    )
    n_prior = F.zeroifnull("_below")
    return ranked.withColumns(
        {"first_rank": n_prior + 1, "last_rank": n_prior + F.col("n_rows")}
    ).drop("_below")


def compute_quantile_boundaries(
    df: DataFrame, keys: Sequence[str], column: str, n_bins: int
) -> DataFrame:
    """Return the exact lower boundaries of ``n_bins`` equal-frequency bins (``part``) per group, except the first.

    Values must be finite. Tied values stay in the bin of their first rank, so a bin may be missing. Rows are counted by
    coarse value range, and only the ranges that contain a boundary (fewer than ``n_bins`` per group) are sorted.
    """
    range_id = F.floor(F.signum(column) * F.log1p(F.abs(column)) * RANGES_PER_LOG_UNIT)
    # A nullable join key would be evaluated twice per row, once just for the null check.
    keyed_df = df.withColumn("_range", F.coalesce(range_id.cast("int"), F.lit(0)))
    range_stats = (
        F.count("*").alias("_size"),
        F.min(column).alias("_lowest"),
        F.max(column).alias("_highest"),
    )
    window = Window.partitionBy(*keys)
    size, offset = F.col("_size"), F.col("_before")
    rank_cols = {
        "_before": F.sum(size).over(window.orderBy("_range")) - size,
        "_all": F.sum(size).over(window),
    }
    ranges = materialize(
        keyed_df.groupBy(*keys, "_range").agg(*range_stats).withColumns(rank_cols)
    )

    def bin_index(n_prior: Column) -> Column:
        return F.floor(n_prior * n_bins / F.col("_all"))

    boundary_ranges = ranges.filter(
        bin_index(offset) < bin_index(offset + size - 1)
    ).filter("_lowest < _highest")
    candidates = lookup(
        keyed_df,
        materialize_for_broadcast(boundary_ranges.select(*keys, "_range", *rank_cols)),
        [*keys, "_range"],
        "inner",
    )
    ranked = rank_distinct_values(candidates, [*keys, *rank_cols], column)
    boundaries = ranked.select(
        *keys, column, bin_index(offset + F.col("first_rank") - 1).alias("part")
    )
    boundaries = boundaries.union(ranges.select(*keys, "_lowest", bin_index(offset)))
    return (
        boundaries.filter("part > 0")
        .groupBy(*keys, "part")
        .agg(F.min(column).alias(column))
    )


def add_row_numbers(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add consecutive 1-based row numbers to a materialized DataFrame. Tied rows get consecutive numbers."""
    # Break ties by source partition so that a large set of identical rows can span several blocks.
    sorted_df = (
        df.withColumn("_source", F.spark_partition_id())
        .orderBy(*order, "_source")
        .drop("_source")
    )
    blocks = materialize(
        sorted_df.withColumns(
            {
                BLOCK_COLUMN: F.spark_partition_id(),
                name: F.monotonically_increasing_id(),
            }
        )
    )
    # IDs are already consecutive within a block, so adding a per-block offset avoids shuffling the rows again.
    block_stats = blocks.groupBy(BLOCK_COLUMN).agg(
        F.count("*").alias("n_rows"), F.max(name).alias("last_id")
    )
    offset = F.sum("n_rows").over(Window.orderBy(BLOCK_COLUMN)) - F.col("last_id")
    joined = lookup(
        blocks,
        materialize_for_broadcast(
            block_stats.select(BLOCK_COLUMN, offset.alias("_shift"))
        ),
        [BLOCK_COLUMN],
    )
    return joined.withColumn(name, F.col(name) + F.col("_shift")).drop(
        BLOCK_COLUMN, "_shift"
    )
