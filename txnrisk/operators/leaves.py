"""Score fitted trees using bitmask lookup tables over binned features, avoiding tree traversal.

Each leaf covers one range of bins per feature, and each bin has a bitmask of the leaves that cover it. The bitwise AND
of a row's bin masks identifies its leaves, one per tree (based on QuickScorer: Lucchese et al., 2015).
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BITS = 64
# Limit the batch size so that its bitmask words stay in the CPU cache.
WORDS_PER_STEP = 2**14
NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


def sum_tree_predictions(
    model: GBTClassificationModel, bins: Sequence[Column], n_bins: int
) -> Column:
    """Return the weighted sum of tree predictions for features encoded as integer ``bins`` below ``n_bins``."""
    leaf_values, bounds = map(np.array, zip(*_iter_leaves(model, n_bins)))
    word_idx, bit_idx = np.divmod(np.arange(len(leaf_values)), WORD_BITS)
    n_words = int(word_idx[-1]) + 1
    bin_masks = np.zeros((len(bins), n_bins, n_words), np.uint64)
    leaf_bits = np.uint64(1) << bit_idx.astype(np.uint64)
    word_starts = np.flatnonzero(bit_idx == 0)
    for feature_idx, bin_idx in np.ndindex(len(bins), n_bins):
        in_bounds = (bounds[:, feature_idx, 0] < bin_idx) & (
            bin_idx <= bounds[:, feature_idx, 1]
        )
        bin_masks[feature_idx, bin_idx] = np.bitwise_or.reduceat(
            leaf_bits * in_bounds, word_starts
        )
    # A word's frexp exponent is 0 if no bit is set, otherwise the index of its only set bit plus 1.
    values_by_exponent = np.zeros((n_words, WORD_BITS + 1))
    values_by_exponent[word_idx, bit_idx + 1] = leaf_values
    offsets = np.arange(n_words) * (WORD_BITS + 1)
    batch_size = max(WORDS_PER_STEP // n_words, 1)

    @F.arrow_udf("double")
    def sum_leaf_values(*inputs: pa.Array) -> pa.Array:
        columns = [column.to_numpy() for column in inputs]
        sums = np.empty(len(inputs[0]))
        for start in range(0, len(sums), batch_size):
            batch = slice(start, start + batch_size)
            row_masks = bin_masks[0][columns[0][batch]]
            for feature_masks, column in zip(bin_masks[1:], columns[1:]):
                row_masks &= feature_masks[column[batch]]
            sums[batch] = values_by_exponent.take(
                np.frexp(row_masks.astype(np.float32))[1] + offsets
            ).sum(axis=1)
        return pa.array(sums)

    return sum_leaf_values(*bins)


def _iter_leaves(
    model: GBTClassificationModel, n_bins: int
) -> Iterator[tuple[float, list[tuple[float, float]]]]:
    """Yield each leaf's weighted value and its ``(lower, upper]`` bin range for each feature.

    Each tree is padded to a word boundary with empty-range leaves, so no word contains leaves from two trees.
    """
    nodes = NODE_PATTERN.findall(model.toDebugString)
    if len(nodes) != model.totalNumNodes:
        raise ValueError("Only trees whose splits are all thresholds can be scored.")
    preorder_nodes = iter(nodes)
    n_features = model.numFeatures
    for weight in model.treeWeights:
        stack = [[(-1.0, float(n_bins))] * n_features]
        n_leaves = 0
        while stack:
            bounds, (feature, threshold, prediction) = stack.pop(), next(preorder_nodes)
            if prediction:
                n_leaves += 1
                yield weight * float(prediction), bounds
                continue
            feature_idx = int(feature)
            split_value = float(threshold)
            lower, upper = bounds[feature_idx]
            for child_bounds in (max(lower, split_value), upper), (
                lower,
                min(upper, split_value),
            ):
                stack.append(
                    [*bounds[:feature_idx], child_bounds, *bounds[feature_idx + 1 :]]
                )
        yield from [(0.0, [(0.0, 0.0)] * n_features)] * (-n_leaves % WORD_BITS)
