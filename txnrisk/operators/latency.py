"""Latency metrics for scoring requests. Requests are deduplicated and timeouts are excluded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.clock import utc_date
from txnrisk.functions.numbers import is_finite
from txnrisk.operators.ordering import rank_distinct_values

LATENCY_COLUMN = "latency_ms"


def summarize_latency(requests: DataFrame) -> DataFrame:
    """Compute the request count and mean, p50 and p99 latency, per model version and overall.

    Percentiles are not interpolated: of n sorted values, p50 has rank n // 2 + 1 and p99 has rank max(99n // 100, 1).
    """
    scopes = F.array(
        F.lit("all"), F.concat(F.lit("version "), F.col("model_version").cast("string"))
    )
    latencies = _get_completed_requests(requests).select(
        F.explode(scopes).alias("scope_name"), LATENCY_COLUMN
    )

    def latency_at_rank(rank: Column) -> Column:
        return F.max(
            F.when(
                rank.between(F.col("first_rank"), F.col("last_rank")),
                F.col(LATENCY_COLUMN),
            )
        )

    return (
        rank_distinct_values(latencies, ["scope_name"], LATENCY_COLUMN)
        .groupBy("scope_name")
        .agg(
            F.sum("n_rows").alias("n_requests"),
            (F.sum(F.col(LATENCY_COLUMN) * F.col("n_rows")) / F.sum("n_rows")).alias(
                "mean_ms"
            ),
            latency_at_rank(F.expr("n_total div 2 + 1")).alias("p50_ms"),
            latency_at_rank(F.expr("greatest(99 * n_total div 100, 1)")).alias(
                "p99_ms"
            ),
        )
    )


def summarize_daily_latency(requests: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute exact count and mean, and percentiles within ``1 / accuracy`` in rank, per model version and UTC day."""
    percentiles = F.percentile_approx(LATENCY_COLUMN, [0.5, 0.99], accuracy)
    return (
        _get_completed_requests(requests)
        .groupBy("model_version", utc_date("requested_at").alias("request_date"))
        .agg(
            F.count("*").alias("n_requests"),
            F.avg(LATENCY_COLUMN).alias("mean_ms"),
            percentiles[0].alias("p50_ms"),
            percentiles[1].alias("p99_ms"),
        )
    )


def _get_completed_requests(requests: DataFrame) -> DataFrame:
    return requests.filter(is_finite(LATENCY_COLUMN)).dropDuplicates(["request_id"])
