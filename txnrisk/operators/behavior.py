"""Per-card spending features: lifetime, point-in-time, rolling and seasonal."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.clock import DAY, WEEK, period_index
from txnrisk.functions.numbers import exceeds
from txnrisk.operators.by_card import CardLayout, lookup_by_card
from txnrisk.operators.sizing import materialize_for_broadcast
from txnrisk.operators.skew import lookup
from txnrisk.operators.timeline import (
    HOT_KEY_THRESHOLD,
    TIME_COLUMN,
    add_prior_totals,
    route_by_key_frequency,
    add_rolling_sums,
)
from txnrisk.sources.scratch import materialize

AMOUNT = "transaction_amt"
ROLLING_WINDOWS = {"day": DAY, "week": WEEK}


def card_moments(transactions: DataFrame) -> DataFrame:
    """Compute per-card amount statistics that can be combined with ``merge_moments``."""
    return transactions.groupBy("card1").agg(
        F.count("*").alias("txn_count"),
        F.avg(AMOUNT).alias("avg_amt"),
        (F.var_pop(AMOUNT) * F.count("*")).alias("squared_deviations"),
        F.min(AMOUNT).alias("min_amt"),
        F.max(AMOUNT).alias("max_amt"),
    )


def merge_moments(new: DataFrame, stored: DataFrame) -> DataFrame:
    """Merge the moments of each card in ``new`` with its ``stored`` moments (Chan, Golub and LeVeque, 1979)."""
    n_new = F.col("new.txn_count")
    n_old = F.zeroifnull("old.txn_count")
    mean_delta = F.zeroifnull(F.col("old.avg_amt") - F.col("new.avg_amt"))
    old_weight = n_old / (n_new + n_old)
    within_sum_squares = F.col("new.squared_deviations") + F.zeroifnull(
        "old.squared_deviations"
    )
    return (
        new.alias("new")
        .join(stored.alias("old"), "card1", "left")
        .select(
            "card1",
            (n_new + n_old).alias("txn_count"),
            (F.col("new.avg_amt") + mean_delta * old_weight).alias("avg_amt"),
            (within_sum_squares + mean_delta * mean_delta * n_new * old_weight).alias(
                "squared_deviations"
            ),
            F.least("new.min_amt", "old.min_amt").alias("min_amt"),
            F.greatest("new.max_amt", "old.max_amt").alias("max_amt"),
        )
    )


def with_stddev(moments: DataFrame) -> DataFrame:
    # Merging partial means introduces floating-point error, so detect constant amounts by comparing min and max.
    squared_deviations = F.when(F.col("min_amt") == F.col("max_amt"), 0.0).otherwise(
        F.col("squared_deviations")
    )
    return moments.withColumn(
        "stddev_amt", _sample_stddev(squared_deviations, F.col("txn_count"))
    )


def behavior_from_moments(moments: DataFrame) -> DataFrame:
    return with_stddev(moments).select("card1", "txn_count", "avg_amt", "stddev_amt")


def card_behavior(transactions: DataFrame) -> DataFrame:
    """Compute per-card ``txn_count``, ``avg_amt`` and sample ``stddev_amt`` (null for one row, 0 for equal amounts)."""
    return behavior_from_moments(card_moments(transactions))


def enrich_transactions(
    transactions: DataFrame,
    behavior: DataFrame | None = None,
    layout: CardLayout | None = None,
) -> DataFrame:
    """Join card statistics to each transaction. By default they cover all input rows, including current and future."""
    behavior = (
        materialize_for_broadcast(card_behavior(transactions))
        if behavior is None
        else behavior
    )
    return lookup_by_card(transactions, behavior, layout)


def is_above_average(factor: float = 2.0) -> Column:
    """Return whether an enriched transaction's amount exceeds ``factor`` times its card's mean."""
    return exceeds(F.col(AMOUNT), F.col("avg_amt") * factor)


def is_outlier(sigmas: float = 3.0) -> Column:
    """Return whether an enriched transaction is more than ``sigmas`` standard deviations above its card's mean."""
    return exceeds(F.col(AMOUNT), F.col("avg_amt") + F.col("stddev_amt") * sigmas)


def point_in_time_features(
    transactions: DataFrame, busy_rows: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Add ``prior_count``, ``prior_avg_amt`` and ``prior_stddev_amt`` over the card's strictly earlier timestamps."""

    def transform_cold_keys(df: DataFrame) -> DataFrame:
        prior_window = (
            Window.partitionBy("card1")
            .orderBy(TIME_COLUMN)
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        return df.withColumns(
            {
                "prior_count": F.count("*").over(prior_window),
                "prior_avg_amt": F.avg(AMOUNT).over(prior_window),
                "prior_stddev_amt": F.stddev_samp(AMOUNT).over(prior_window),
            }
        )

    def transform_hot_keys(df: DataFrame) -> DataFrame:
        return lookup(df, _prior_stats_per_second(df), ["card1", TIME_COLUMN])

    return route_by_key_frequency(
        transactions, "card1", transform_cold_keys, transform_hot_keys, busy_rows
    )


def _prior_stats_per_second(transactions: DataFrame) -> DataFrame:
    """Compute prior amount statistics per card and second.

    Amounts are shifted by the card's first amount, which is in every history, to keep the variance numerically stable.
    """
    first_amounts = transactions.groupBy("card1").agg(
        F.min(F.struct(TIME_COLUMN, AMOUNT))[AMOUNT].alias("pivot")
    )
    offset = F.col(AMOUNT) - F.col("pivot")
    sum_exprs = {
        "n": F.lit(1),
        "amounts": F.col(AMOUNT),
        "offsets": offset,
        "squares": offset * offset,
    }
    grouped = lookup(
        transactions, materialize_for_broadcast(first_amounts), ["card1"]
    ).groupBy("card1", TIME_COLUMN)
    per_second = materialize(
        grouped.agg(*[F.sum(expr).alias(name) for name, expr in sum_exprs.items()])
    )
    prior_totals = add_prior_totals(
        per_second, ["card1"], {name: (F.sum, F.col(name)) for name in sum_exprs}
    )
    squared_deviations = F.greatest(
        F.col("squares") - F.col("offsets") * F.col("offsets") / F.col("n"), F.lit(0.0)
    )
    return prior_totals.select(
        "card1",
        TIME_COLUMN,
        F.zeroifnull("n").alias("prior_count"),
        (F.col("amounts") / F.col("n")).alias("prior_avg_amt"),
        _sample_stddev(squared_deviations, F.col("n")).alias("prior_stddev_amt"),
    )


def rolling_card_behavior(
    transactions: DataFrame,
    windows: Mapping[str, int] = ROLLING_WINDOWS,
    busy_rows: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Add ``<name>_count`` and ``<name>_avg_amt`` for each named trailing window (in seconds, bounds inclusive)."""

    def transform_cold_keys(df: DataFrame) -> DataFrame:
        columns = {}
        for name, seconds in windows.items():
            trailing_window = (
                Window.partitionBy("card1")
                .orderBy(TIME_COLUMN)
                .rangeBetween(-seconds, 0)
            )
            columns |= {
                f"{name}_count": F.count("*").over(trailing_window),
                f"{name}_avg_amt": F.avg(AMOUNT).over(trailing_window),
            }
        return df.withColumns(columns)

    def transform_hot_keys(df: DataFrame) -> DataFrame:
        per_second = df.groupBy("card1", TIME_COLUMN).agg(
            F.count("*").alias("n"), F.sum(AMOUNT).alias("amounts")
        )
        for name, seconds in windows.items():
            count_col = f"{name}_count"
            avg_col = f"{name}_avg_amt"
            per_second = add_rolling_sums(
                per_second,
                ["card1"],
                seconds,
                {count_col: F.col("n"), avg_col: F.col("amounts")},
            )
            per_second = per_second.withColumn(
                avg_col, F.col(avg_col) / F.col(count_col)
            )
        return lookup(df, per_second.drop("n", "amounts"), ["card1", TIME_COLUMN])

    return route_by_key_frequency(
        transactions, "card1", transform_cold_keys, transform_hot_keys, busy_rows
    )


def seasonal_spend_features(transactions: DataFrame) -> DataFrame:
    """Add the seasonally adjusted ratio of each amount to its card's mean.

    ``seasonal_index`` is the merchant category's mean for that week divided by its overall mean, ``amount_ratio`` is
    the amount divided by the card's mean, and ``adjusted_ratio`` is ``amount_ratio / seasonal_index``.
    """
    # Null is its own category; wrapping the join key in an array makes the join null-safe.
    keyed_transactions = transactions.withColumns(
        {
            "week_no": period_index(F.col(TIME_COLUMN), WEEK),
            "_category": F.array("merchant_category"),
        }
    )
    weekly_totals = keyed_transactions.groupBy("_category", "week_no").agg(
        F.sum(AMOUNT).alias("amounts"), F.count("*").alias("n")
    )
    category_window = Window.partitionBy("_category")
    seasonal_index = (F.col("amounts") / F.col("n")) / (
        F.sum("amounts").over(category_window) / F.sum("n").over(category_window)
    )
    weekly_indices = materialize(
        weekly_totals.select(
            "_category", "week_no", seasonal_index.alias("seasonal_index")
        )
    )
    with_seasonal_index = lookup(
        keyed_transactions, weekly_indices, ["_category", "week_no"]
    ).drop("_category")
    ratio = F.col(AMOUNT) / F.col("avg_amt")
    return (
        enrich_transactions(
            with_seasonal_index,
            materialize_for_broadcast(
                card_behavior(transactions).select("card1", "avg_amt")
            ),
        )
        .withColumns(
            {"amount_ratio": ratio, "adjusted_ratio": ratio / F.col("seasonal_index")}
        )
        .drop("avg_amt")
    )


def _sample_stddev(squared_deviations: Column, count: Column) -> Column:
    return F.when(count > 1, F.sqrt(squared_deviations / (count - 1)))
