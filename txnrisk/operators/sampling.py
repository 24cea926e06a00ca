"""Prepare labelled transactions for training: train/test split and class weights."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LABEL_COLUMN = "is_fraud"
BUCKET_BITS = 16


def filter_labelled(df: DataFrame) -> DataFrame:
    """Return the rows labelled as fraud (1) or not fraud (0)."""
    return df.filter(F.col(LABEL_COLUMN).isin(0, 1))


def stratified_split(
    df: DataFrame, test_fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add ``split_name`` to the labelled rows, assigning exactly ``test_fraction`` (rounded) of each class to ``test``.

    A class's test rows are those with the lowest seeded hash of their ID. The cutoff is located with a histogram of
    the hashes, so only one bucket in 65,536 is sorted and the full rows are never shuffled.
    """
    df = filter_labelled(df)
    sort_key = F.struct(
        F.xxhash64(F.lit(seed), "transaction_id").alias("draw"), "transaction_id"
    )
    bucket = F.shiftright(sort_key["draw"], 64 - BUCKET_BITS)
    hashed_ids = df.select(
        LABEL_COLUMN, bucket.alias("bucket"), sort_key.alias("ticket")
    )

    class_window = Window.partitionBy(LABEL_COLUMN)
    test_size = F.floor(F.sum("count").over(class_window) * test_fraction + 0.5)
    preceding_count = F.sum("count").over(class_window.orderBy("bucket")) - F.col(
        "count"
    )
    histogram = (
        hashed_ids.groupBy(LABEL_COLUMN, "bucket")
        .count()
        .withColumn("still_needed", test_size - preceding_count)
    )
    cutoff_buckets = histogram.filter(F.col("still_needed").between(1, F.col("count")))
    # Safe to broadcast and collect: each of the two classes has at most one cutoff bucket and one cutoff key.
    cutoffs = (
        hashed_ids.join(F.broadcast(cutoff_buckets), [LABEL_COLUMN, "bucket"])
        .withColumn("position", F.row_number().over(class_window.orderBy("ticket")))
        .filter(F.col("position") == F.col("still_needed"))
        .select(LABEL_COLUMN, "ticket")
        .collect()
    )

    is_test = F.lit(False)
    for label, cutoff in cutoffs:
        cutoff_key = F.struct(*map(F.lit, cutoff)).cast(
            hashed_ids.schema["ticket"].dataType
        )
        is_test |= (F.col(LABEL_COLUMN) == label) & (sort_key <= cutoff_key)
    return df.withColumn("split_name", F.when(is_test, "test").otherwise("train"))


def class_weight(class_sizes: dict[int, int]) -> Column:
    """Return a row weight such that all classes have equal total weight and the weights sum to the row count."""
    weight_per_class = sum(class_sizes.values()) / max(len(class_sizes), 1)
    weight = F.lit(None).cast("double")
    for label, size in class_sizes.items():
        weight = F.when(
            F.col(LABEL_COLUMN) == label, weight_per_class / size
        ).otherwise(weight)
    return weight


def add_balanced_weights(df: DataFrame) -> DataFrame:
    """Add ``row_weight`` to the labelled rows to correct the class imbalance between fraud and non-fraud."""
    df = filter_labelled(df)
    return df.withColumn(
        "row_weight", class_weight(dict(df.groupBy(LABEL_COLUMN).count().collect()))
    )
