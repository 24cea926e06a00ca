"""Usage, novelty and fan-out of addresses, email domains, devices and merchant categories across cards and time."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.clock import HOUR, period_start
from txnrisk.operators.sizing import materialize_for_broadcast
from txnrisk.operators.skew import lookup
from txnrisk.operators.timeline import (
    HOT_KEY_THRESHOLD,
    TIME_COLUMN,
    count_active_intervals,
    route_by_key_frequency,
)

ATTRIBUTE_KEY = ["attribute_name", "attribute_value"]
FANOUT_COUNTS = {
    "n_addresses": "addr1",
    "n_domains": "p_emaildomain",
    "n_categories": "merchant_category",
}


def unpivot_attributes(
    transactions: DataFrame, attributes: Sequence[str], *id_cols: str
) -> DataFrame:
    """Unpivot to one row per transaction and non-null attribute: ``id_cols``, attribute name and string value."""
    string_cols = [F.col(name).cast("string").alias(name) for name in attributes]
    return transactions.unpivot(list(id_cols), string_cols, *ATTRIBUTE_KEY).filter(
        F.col("attribute_value").isNotNull()
    )


def count_attribute_usage(
    transactions: DataFrame,
    attributes: Sequence[str] = ("addr1", "p_emaildomain", "device_id"),
) -> DataFrame:
    """Count transactions (``txn_count``) and distinct cards (``n_cards``) per attribute value.

    Spark first shuffles by value and card, which spreads hot values across partitions. An approximate count with a
    sketch per value takes twice as long, because nearly all values have too few cards for a sketch to compress.
    """
    grouped = unpivot_attributes(transactions, attributes, "card1").groupBy(
        *ATTRIBUTE_KEY
    )
    return grouped.agg(
        F.count("*").alias("txn_count"), F.count_distinct("card1").alias("n_cards")
    )


def first_seen_by_card(transactions: DataFrame) -> DataFrame:
    """Return the time of each card's first transaction, in seconds, as ``born``."""
    return transactions.groupBy("card1").agg(F.min(TIME_COLUMN).alias("born"))


def find_first_attribute_uses(transactions: DataFrame, attribute: str) -> DataFrame:
    """Return when each card first used each attribute value. Nulls are kept so this can feed ``first_seen_by_card``."""
    return transactions.groupBy("card1", attribute).agg(
        F.min(TIME_COLUMN).alias(TIME_COLUMN)
    )


def find_novel_attributes(
    transactions: DataFrame, attributes: Sequence[str] = ("p_emaildomain", "addr1")
) -> DataFrame:
    """Return the first uses of an attribute value on cards with earlier transactions, one row per attribute.

    All transactions tied for the first use in the same second are returned.
    """
    attribute_uses = unpivot_attributes(
        transactions, attributes, "transaction_id", "card1", TIME_COLUMN
    )
    first_uses = attribute_uses.groupBy("card1", *ATTRIBUTE_KEY).agg(
        F.min(TIME_COLUMN).alias(TIME_COLUMN)
    )
    with_card_first_seen = lookup(
        first_uses,
        first_seen_by_card(transactions),
        ["card1"],
        "inner",
        skewed_like=attribute_uses,
    )
    novel_values = with_card_first_seen.filter(F.col(TIME_COLUMN) > F.col("born"))
    novel_uses = lookup(
        attribute_uses,
        materialize_for_broadcast(novel_values),
        ["card1", *ATTRIBUTE_KEY, TIME_COLUMN],
        "left_semi",
    )
    return novel_uses.select("transaction_id", *ATTRIBUTE_KEY, "card1", TIME_COLUMN)


def with_attribute_fanout(
    transactions: DataFrame,
    seconds: int = HOUR,
    count_cols: Mapping[str, str] = FANOUT_COUNTS,
    busy_rows: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Add exact distinct counts of each card's attribute values over a trailing window of ``seconds``, bounds inclusive.

    ``count_cols`` maps each output column to the attribute it counts.
    """

    def transform_cold_keys(df: DataFrame) -> DataFrame:
        trailing_window = (
            Window.partitionBy("card1").orderBy(TIME_COLUMN).rangeBetween(-seconds, 0)
        )
        distinct_counts = {
            name: F.size(F.collect_set(column).over(trailing_window)).cast("bigint")
            for name, column in count_cols.items()
        }
        return df.withColumns(distinct_counts)

    def transform_hot_keys(df: DataFrame) -> DataFrame:
        intervals = _active_intervals(df, list(count_cols.values()), seconds)
        conditions = {
            name: F.col("attribute_name") == column
            for name, column in count_cols.items()
        }
        return lookup(
            df,
            count_active_intervals(intervals, df, ["card1"], seconds + 1, conditions),
            ["card1", TIME_COLUMN],
        )

    return route_by_key_frequency(
        transactions, "card1", transform_cold_keys, transform_hot_keys, busy_rows
    )


def _active_intervals(
    transactions: DataFrame, attributes: Sequence[str], seconds: int
) -> DataFrame:
    """Return the disjoint time intervals during which each value is inside its card's trailing window.

    Uses within one window-length period leave no gaps, so they merge into one interval, clipped where the next starts.
    """
    per_period = (
        unpivot_attributes(transactions, attributes, "card1", TIME_COLUMN)
        .groupBy(
            "card1",
            *ATTRIBUTE_KEY,
            period_start(F.col(TIME_COLUMN), seconds + 1).alias("period")
        )
        .agg(
            F.min(TIME_COLUMN).alias("first_second"),
            F.max(TIME_COLUMN).alias("last_use"),
        )
    )
    next_start = F.lead("first_second").over(
        Window.partitionBy("card1", *ATTRIBUTE_KEY).orderBy("period")
    )
    return per_period.withColumn(
        "last_second", F.least(F.col("last_use") + seconds, next_start - 1)
    )
