"""Isotonic calibration of raw scores into fraud probabilities, for all model versions in one pass."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.numbers import is_finite
from txnrisk.operators.ordering import (
    BLOCK_COLUMN,
    assign_range_blocks,
    add_running_totals,
)
from txnrisk.operators.skew import lookup

VERSION_COL = "model_version"
BLOCKS_PER_MERGE = 128


def fit_calibration(levels: DataFrame) -> DataFrame:
    """Fit a least-squares isotonic regression to ``score_levels`` output, as ``(from_score, calibrated_score)`` steps.

    Pooling adjacent violators gives the same result in any order, so each score range is pooled independently and
    only the few remaining pools are merged, in two stages.
    """
    pools = assign_range_blocks(
        levels.select(VERSION_COL, "risk_score", "n_rows", "n_fraud"),
        [VERSION_COL],
        ["risk_score"],
    )
    for group_cols in (
        [F.col(BLOCK_COLUMN)],
        [F.floor(F.col(BLOCK_COLUMN) / BLOCKS_PER_MERGE)],
        [],
    ):
        pools = pools.groupBy(VERSION_COL, *group_cols).applyInPandas(
            _pool_adjacent_violators, pools.schema
        )
    return pools.select(
        VERSION_COL,
        F.col("risk_score").alias("from_score"),
        (F.col("n_fraud") / F.col("n_rows")).alias("calibrated_score"),
    )


def _pool_adjacent_violators(levels: pd.DataFrame) -> pd.DataFrame:
    """Merge adjacent score levels until their fraud rates are strictly increasing. Each pool keeps its lowest score."""
    levels = levels.sort_values("risk_score")
    pools = []
    for start, (row_count, fraud_count) in enumerate(
        zip(levels["n_rows"].tolist(), levels["n_fraud"].tolist(), strict=True)
    ):
        while pools and pools[-1][2] * row_count >= fraud_count * pools[-1][1]:
            start, prev_row_count, prev_fraud_count = pools.pop()
            row_count = row_count + prev_row_count
            fraud_count = fraud_count + prev_fraud_count
        pools.append((start, row_count, fraud_count))
    starts, n_rows, n_fraud = map(list, zip(*pools, strict=True))
    return levels.iloc[starts].assign(n_rows=n_rows, n_fraud=n_fraud)


def apply_calibration(scored: DataFrame, steps: DataFrame) -> DataFrame:
    """Add the ``calibrated_score`` of the last step at or below each score, falling back to the first step.

    Steps are monotonically increasing, so a running maximum ordered by score avoids a range join.
    """
    join_keys = [VERSION_COL, "risk_score"]
    distinct_scores = scored.where(is_finite("risk_score")).select(join_keys).distinct()
    breakpoints = steps.select(
        VERSION_COL,
        F.col("from_score").alias("risk_score"),
        F.col("calibrated_score").alias("step"),
    )
    order_by = ["risk_score", F.asc_nulls_last("step")]
    merged = assign_range_blocks(
        distinct_scores.unionByName(breakpoints, allowMissingColumns=True),
        [VERSION_COL],
        order_by,
    )
    step = F.col("step")
    with_running_max = add_running_totals(
        merged,
        [VERSION_COL],
        order_by,
        {"reached": (F.max, step)},
        {"lowest": (F.min, step)},
    )
    calibrated = with_running_max.where(step.isNull()).select(
        *join_keys, F.coalesce("reached", "lowest").alias("calibrated_score")
    )
    return lookup(scored, calibrated, join_keys)
