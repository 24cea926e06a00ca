"""Measure feature drift since a model's training period. No labels are required, so this gives an early warning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.clock import WEEK, period_index
from txnrisk.operators.ordering import rank_distinct_values
from txnrisk.operators.timeline import TIME_COLUMN

DECIMALS = 6
MIN_SHARE = 0.0001


def weekly_drift(
    df: DataFrame, features: Sequence[str], cutoff: int, n_bins: int = 10
) -> DataFrame:
    """Compute the population stability index (PSI) per week and feature, from ``cutoff`` (in seconds) onwards.

    Rows before ``cutoff`` form the baseline. Values are rounded and binned at the baseline's exact quantiles, with a
    separate bin for nulls. A PSI below 0.1 is usually considered stable, and above 0.25 a significant shift.
    ``stability_index`` is null if the baseline is empty.
    """
    week = F.when(F.col(TIME_COLUMN) >= cutoff, period_index(F.col(TIME_COLUMN), WEEK))
    rounded = [
        F.round(F.col(name).cast("double"), DECIMALS).alias(name) for name in features
    ]
    values = df.withColumn("week_no", week).unpivot(
        "week_no", rounded, "feature_name", "value"
    )
    is_baseline = F.isnull("week_no")

    # Bin edges and baseline counts have one row per feature, so both are safe to broadcast.
    edges = _quantile_edges(values.filter(is_baseline).dropna(subset="value"), n_bins)
    bin_index = F.size(
        F.filter(F.coalesce("edges", F.array()), lambda edge: edge < F.col("value"))
    )
    binned = values.join(F.broadcast(edges), "feature_name", "left")
    binned = binned.withColumn(
        "bin", F.when(F.isnull("value"), n_bins).otherwise(bin_index)
    )
    counts = binned.groupBy("week_no", "feature_name").agg(
        F.count("*").alias("n_rows"),
        F.array(*[F.count_if(F.col("bin") == i) for i in range(n_bins + 1)]).alias(
            "counts"
        ),
    )
    clipped_shares = F.transform(
        "counts", lambda count: F.greatest(count / F.col("n_rows"), F.lit(MIN_SHARE))
    )
    distributions = counts.withColumn("shares", clipped_shares)
    baseline = distributions.filter(is_baseline).select(
        "feature_name", F.col("shares").alias("expected")
    )

    def psi_term(actual: Column, expected: Column) -> Column:
        return (actual - expected) * F.log(actual / expected)

    psi = F.aggregate(
        F.zip_with("shares", "expected", psi_term), F.lit(0.0), lambda acc, x: acc + x
    )
    with_baseline = distributions.filter(~is_baseline).join(
        F.broadcast(baseline), "feature_name", "left"
    )
    n_null = F.col("counts")[n_bins].alias("n_null")
    return with_baseline.select(
        "week_no", "feature_name", "n_rows", n_null, psi.alias("stability_index")
    )


def _quantile_edges(df: DataFrame, n_bins: int) -> DataFrame:
    """Return each feature's values at ranks ``ceil(k * n / n_bins)``. Frequent values may produce duplicate edges."""
    ranks_sql = f"transform(sequence(1, {n_bins - 1}), k -> (k * n_total + {n_bins - 1}) DIV {n_bins})"
    edge_ranks = F.expr(
        f"filter({ranks_sql}, rank -> rank >= first_rank AND rank <= last_rank)"
    )
    edges = rank_distinct_values(df, ["feature_name"], "value").select(
        "feature_name", "value", F.explode(edge_ranks)
    )
    return edges.groupBy("feature_name").agg(F.collect_list("value").alias("edges"))
