"""Build model features and look them up by key, consistently across training and scoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.by_card import SPLIT_COL, CardLayout
from txnrisk.operators.rings import with_component
from txnrisk.operators.skew import lookup

NUMERIC_FEATURES = ("transaction_amt", "avg_amt", "stddev_amt", "component_size")
FEATURES = ("card1", *NUMERIC_FEATURES)


def build_features(
    enriched: DataFrame,
    card_graph: DataFrame,
    beside: str = "transaction_id",
    layout: CardLayout | None = None,
) -> DataFrame:
    """Return each transaction's ``FEATURES`` and the ``beside`` column. The label is excluded to prevent leakage."""
    df = enriched.select(
        beside,
        "card1",
        "transaction_amt",
        "avg_amt",
        "stddev_amt",
        *([SPLIT_COL] if layout else [])
    )
    return with_component(df, card_graph.drop("component_id"), layout).drop(SPLIT_COL)


def lookup_features(
    df: DataFrame,
    features: DataFrame,
    key: str = "transaction_id",
    columns: Sequence[str] = FEATURES,
) -> DataFrame:
    """Left join the feature ``columns`` on ``key`` and add a ``found`` flag. Unmatched rows get null features."""
    joined = lookup(
        df, features.select(key, F.lit(True).alias("found"), *columns), [key]
    )
    return joined.fillna({"found": False})
