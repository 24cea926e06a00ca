"""Bucketed joins with per-card tables that are too large to broadcast, shuffling the transactions only once.

Rows are stored bucketed by card. Hot cards are salted into splits that are spread across buckets.
A card's split count only grows as rows are added, so stored rows never need to be reshuffled.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.sizing import get_shuffle_partitions
from txnrisk.operators.skew import lookup
from txnrisk.sources.buckets import BucketSpec
from txnrisk.sources.scratch import materialize

SPLIT_COL = "_piece"
ROWS_PER_PIECE = 10_000
ROWS_PER_BUCKET = 250_000
# Existing buckets are reused until they exceed this multiple of the target bucket size.
MAX_GROWTH = 2
MAX_BUCKETS = 100_000


def plan_card_buckets(
    behavior: DataFrame, existing_spec: BucketSpec | None = None
) -> BucketSpec:
    """Size a bucket spec from the per-card row counts, reusing ``existing_spec`` unless its buckets are too large."""
    n_rows = behavior.agg(F.sum("txn_count")).first()[0] or 0
    required_buckets = min(math.ceil(n_rows / ROWS_PER_BUCKET), MAX_BUCKETS)
    if existing_spec and required_buckets <= MAX_GROWTH * existing_spec.count:
        return existing_spec
    cores = behavior.sparkSession.sparkContext.defaultParallelism
    return BucketSpec(
        ["card1", SPLIT_COL],
        max(required_buckets, min(get_shuffle_partitions(behavior), 2 * cores)),
    )


class CardLayout:
    """Maps each card's rows to buckets, using ``txn_count`` from ``card_counts`` (card statistics or enriched rows)."""

    def __init__(self, buckets: BucketSpec, card_counts: DataFrame):
        self.buckets = buckets
        n_splits = F.ceil(F.col("txn_count") / ROWS_PER_PIECE).alias("_pieces")
        hot_cards = card_counts.filter(F.col("txn_count") > ROWS_PER_PIECE).select(
            "card1", n_splits
        )
        self._crowded = materialize(hot_cards.distinct())

    def deal(self, transactions: DataFrame) -> DataFrame:
        """Add ``SPLIT_COL`` to each transaction and shuffle it to its bucket. Null cards may go to any bucket."""
        n_splits = F.when(F.col("card1").isNull(), self.buckets.count).otherwise(
            F.col("_pieces")
        )
        return self._deal(transactions, F.pmod(F.xxhash64("transaction_id"), n_splits))

    def repeat(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row of a per-card table to all splits of its card."""
        return self._deal(
            lookup_df, F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))
        )

    def _deal(self, df: DataFrame, split_id: Column) -> DataFrame:
        with_split_counts = df.join(F.broadcast(self._crowded), "card1", "left").fillna(
            {"_pieces": 1}
        )
        return self.buckets.deal(
            with_split_counts.select(*df.columns, split_id.alias(SPLIT_COL))
        )


def lookup_by_card(
    df: DataFrame, lookup_df: DataFrame, layout: CardLayout | None = None
) -> DataFrame:
    """Left join ``lookup_df`` (one row per card). If ``df`` is bucketed by ``layout``, only ``lookup_df`` is shuffled."""
    if layout is None:
        return lookup(df, lookup_df, ["card1"])
    lookup_cols = lookup_df.drop("card1").columns
    df = df.drop(*lookup_cols)
    # Each bucket has a bounded number of rows, which also bounds the number of cards in its hash table.
    return df.join(
        layout.repeat(lookup_df).hint("shuffle_hash"), ["card1", SPLIT_COL], "left"
    ).select(*df.columns, *lookup_cols)
