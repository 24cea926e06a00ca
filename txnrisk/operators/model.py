"""The fraud classifier: class-balanced gradient-boosted trees from Spark ML.

Boosting makes one pass over its input per tree level, or 1,800 passes with the defaults. The trees only use binned
features, so rows are pre-aggregated into one weighted row per combination of bins and label. This bounds the size of
the training table regardless of the number of transactions.
"""

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.numbers import is_finite
from txnrisk.operators.leaves import sum_tree_predictions
from txnrisk.operators.ordering import compute_quantile_boundaries
from txnrisk.operators.sampling import LABEL_COLUMN, class_weight, filter_labelled
from txnrisk.operators.sizing import get_shuffle_partitions
from txnrisk.sources.scratch import checkpoint, materialize

CELLS_PER_TASK = 20_000
KEY_BITS = 63
EARLY_STOPPING_RULE = "stop at the first tree that raises the validation loss, and keep the trees before it"

BinEdges = dict[str, list[float]]


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters.

    ``min_leaf_share`` and ``min_split_gain`` are disabled by default. ``min_leaf_share`` is the minimum fraction of the
    total weight per leaf. A ``min_split_gain`` of about 1 / (number of frauds) prevents later trees from splitting,
    which saves most of their training time.
    """

    rounds: int = 300
    depth: int = 6
    rate: float = 0.05
    seed: int = 42
    bins: int = 32
    min_leaf_share: float = 0.0
    min_split_gain: float = 0.0


@dataclass(frozen=True)
class FraudModel:
    """A fitted tree ensemble and the lower bin edges of each feature."""

    bin_edges: BinEdges
    trees: GBTClassificationModel

    def score(self, df: DataFrame, name: str = "risk_score") -> DataFrame:
        """Add the fraud probability as column ``name``. Null inputs have a separate bin, so the score is never null."""
        bins = [F.col("_bins")[i].cast("int") for i in range(len(self.bin_edges))]
        log_odds = 2 * sum_tree_predictions(
            self.trees, bins, max(map(len, self.bin_edges.values())) + 2
        )
        fraud_probability = (1 - 1 / (1 + F.exp(log_odds))).alias(name)
        return _with_bins(df, self.bin_edges).select(
            *df.drop(name).columns, fraud_probability
        )


def fit_model(
    df: DataFrame,
    features: Sequence[str],
    params: BoostingParams = BoostingParams(),
    concurrent_fits: int = 1,
) -> FraudModel:
    """Fit the model on the labelled rows. The result is independent of row order and partitioning.

    When ``concurrent_fits`` models are trained in parallel, each uses only its share of the cores.
    """
    edges = _compute_bin_edges(filter_labelled(df), features, params.bins)
    examples = _repartition_for_training(
        _build_weighted_bins(df, edges, "Training"), concurrent_fits
    )
    return FraudModel(edges, _build_classifier(params, examples).fit(examples))


def fit_with_early_stopping(
    train_df: DataFrame,
    val_df: DataFrame,
    features: Sequence[str],
    params: BoostingParams = BoostingParams(),
) -> tuple[FraudModel, list[float]]:
    """Like ``fit_model``, but apply ``EARLY_STOPPING_RULE`` and also return the validation loss per retained tree.

    The loss is the class-balanced mean log loss (natural logarithm) on ``val_df``.
    """
    edges = _compute_bin_edges(filter_labelled(train_df), features, params.bins)
    train_examples = _build_weighted_bins(train_df, edges, "Training").withColumn(
        "_validates", F.lit(False)
    )
    val_examples = _build_weighted_bins(val_df, edges, "Validation").withColumn(
        "_validates", F.lit(True)
    )
    examples = _repartition_for_training(train_examples.union(val_examples))
    classifier = _build_classifier(params, examples).setParams(
        validationIndicatorCol="_validates", validationTol=0.0
    )
    trees = classifier.fit(examples)
    # Spark reports twice the log loss.
    return FraudModel(edges, trees), [
        loss / 2 for loss in trees.evaluateEachIteration(examples.filter("_validates"))
    ]


def _build_weighted_bins(
    df: DataFrame, edges: BinEdges, dataset_name: str
) -> DataFrame:
    bin_counts = _count_binned_rows(filter_labelled(df), edges)
    class_sizes = dict(bin_counts.groupBy(LABEL_COLUMN).sum("count").collect())
    if len(class_sizes) < 2:
        raise ValueError(
            f"{dataset_name} needs both classes: at least one fraud and one legitimate transaction."
        )
    return bin_counts.select(
        "_bins",
        LABEL_COLUMN,
        (F.col("count") * class_weight(class_sizes)).alias("weight"),
    )


def _count_binned_rows(df: DataFrame, edges: BinEdges) -> DataFrame:
    """Return materialized row counts per label and ``_bins``. Bins are bit-packed into integer grouping keys."""
    bit_width = (max(map(len, edges.values())) + 1).bit_length()
    slots = [divmod(i, KEY_BITS // bit_width) for i in range(len(edges))]
    keys = {}
    for i, (key, slot) in enumerate(slots):
        keys[key] = keys.get(key, 0) + F.shiftleft(
            F.col("_bins")[i].cast("bigint"), slot * bit_width
        )
    packed_keys = [bins.alias(f"_key_{key}") for key, bins in keys.items()]
    bin_counts = materialize(
        _with_bins(df, edges).groupBy(LABEL_COLUMN, *packed_keys).count()
    )
    bins = [
        F.shiftright(f"_key_{key}", slot * bit_width) % 2**bit_width
        for key, slot in slots
    ]
    return bin_counts.select(
        LABEL_COLUMN, F.array(*bins).cast("array<double>").alias("_bins"), "count"
    )


def _repartition_for_training(
    examples: DataFrame, concurrent_fits: int = 1
) -> DataFrame:
    """Repartition and sort the examples deterministically. The partition count scales with size, up to one per core.

    Tasks exchange histograms in every pass, so having more tasks than cores only adds overhead.
    """
    n_cores = max(
        examples.sparkSession.sparkContext.defaultParallelism // concurrent_fits, 1
    )
    n_tasks = min(
        math.ceil(examples.count() / CELLS_PER_TASK),
        get_shuffle_partitions(examples),
        n_cores,
    )
    sorted_df = examples.repartition(n_tasks, "_bins").sortWithinPartitions(
        examples.columns
    )
    return checkpoint(
        sorted_df.withColumn("_features", array_to_vector(F.col("_bins"))).drop("_bins")
    )


def _build_classifier(params: BoostingParams, examples: DataFrame) -> GBTClassifier:
    # Spark derives its bins from a sample of maxBins squared rows, which can miss rare bins depending on the number of
    # tasks. Making the sample cover all rows reproduces the precomputed bins exactly, regardless of cluster size.
    max_bins = max(params.bins, math.isqrt(examples.count())) + 1
    return GBTClassifier(
        featuresCol="_features",
        labelCol=LABEL_COLUMN,
        weightCol="weight",
        maxIter=params.rounds,
        maxDepth=params.depth,
        stepSize=params.rate,
        seed=params.seed,
        maxBins=max_bins,
        minWeightFractionPerNode=params.min_leaf_share,
        minInfoGain=params.min_split_gain,
    )


def _compute_bin_edges(df: DataFrame, features: Sequence[str], n_bins: int) -> BinEdges:
    """Compute exact quantiles for each feature, since approximate quantiles would depend on row order."""
    # Identify features by index, since the feature is a grouping and join key for every value.
    exploded = F.posexplode(
        F.array(*[F.col(name).cast("double") for name in features])
    ).alias("input", "value")
    edges = compute_quantile_boundaries(
        df.select(exploded).filter(is_finite("value")), ["input"], "value", n_bins
    ).collect()
    return {
        name: sorted(row.value for row in edges if row.input == i)
        for i, name in enumerate(features)
    }


def _with_bins(df: DataFrame, edges: BinEdges) -> DataFrame:
    """Add the ``_bins`` array column. Missing values are filled with negative infinity and fall into bin 0."""
    filled_cols = {
        f"_{name}_value": F.when(is_finite(name), F.col(name).cast("double")).otherwise(
            -math.inf
        )
        for name in edges
    }
    bin_cols = [f"_{name}_bin" for name in edges]
    splits = [
        [-math.inf, -sys.float_info.max, *feature_edges, math.inf]
        for feature_edges in edges.values()
    ]
    bucketizer = Bucketizer(
        splitsArray=splits, inputCols=list(filled_cols), outputCols=bin_cols
    )
    return bucketizer.transform(df.withColumns(filled_cols)).select(
        *df.columns, F.array(*bin_cols).alias("_bins")
    )
