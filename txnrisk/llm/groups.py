"""Near-duplicate grouping from cells of similar items, without materializing every pair in a group.

Cells are split into tiles of bounded size. Each task compares the items in one tile and returns a spanning forest of
the matches. The forests from all tiles are then merged into connected components.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from txnrisk.operators.skew import lookup
from txnrisk.sources.scratch import materialize

EDGE_SCHEMA = "vertex long, label long"
LINKS_PER_CONTRACTION = 1_000_000


def group_into_tiles(
    members_df: DataFrame, cell_cols: Sequence[str], block_rows: int
) -> GroupedData:
    """Group cell members into tiles of at most two blocks, each with up to about ``block_rows`` rows.

    ``vertex`` must be unique within a cell. Most cells fit in one block and one tile. Larger cells are hash-partitioned
    into blocks, with a tile for every pair of blocks so that no candidate pair is missed. Each row gets its ``block``
    and the tile's ``low_block`` and ``high_block``, which identify the two blocks to compare with each other.
    """
    block_counts_df = members_df.groupBy(*cell_cols).agg(
        F.ceil(F.count("*") / block_rows).alias("n_blocks")
    )
    assigned_df = lookup(
        members_df, materialize(block_counts_df.filter("n_blocks > 1")), cell_cols
    ).fillna(1, "n_blocks")
    assigned_df = assigned_df.withColumn(
        "block", F.pmod(F.xxhash64("vertex"), "n_blocks")
    )
    paired_df = assigned_df.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    )
    tile_cols = {
        "low_block": F.least("block", "partner"),
        "high_block": F.greatest("block", "partner"),
    }
    return (
        paired_df.withColumns(tile_cols)
        .drop("partner", "n_blocks")
        .groupBy(*cell_cols, *tile_cols)
    )


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge components joined by ``(left, right)`` edges. Each label is the smallest index in its component."""
    labels = labels.copy()
    while True:
        left, right = labels[left], labels[right]
        needs_merge = left != right
        if not needs_merge.any():
            return labels
        left = left[needs_merge]
        right = right[needs_merge]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed_labels := labels[labels], labels):
            labels = compressed_labels


def components(edges_df: DataFrame) -> DataFrame:
    """Compute connected components of undirected ``(vertex, label)`` edges, with the smallest vertex as ``label``.

    Each iteration contracts the edges of every partition into stars. If a vertex belongs to several stars, their roots
    are linked and its own children are reassigned to the smallest root, halving every path (after Kiveris et al.,
    2014). Edges are partitioned by child vertex, so a high-degree root does not cause skew.
    """
    while True:
        sorted_edges_df = (
            edges_df.select("vertex", "label")
            .repartition("vertex")
            .sortWithinPartitions("vertex")
        )
        stars_df = materialize(sorted_edges_df.mapInArrow(_contract_edges, EDGE_SCHEMA))
        label_ranges_df = stars_df.groupBy("vertex").agg(
            F.min("label").alias("lowest"), F.max("label").alias("highest")
        )
        conflicts_df = materialize(label_ranges_df.filter("lowest < highest"))
        if conflicts_df.isEmpty():
            return stars_df.distinct()
        reassigned_df = lookup(
            stars_df, conflicts_df.selectExpr("vertex AS label", "lowest"), ["label"]
        )
        edges_df = reassigned_df.selectExpr(
            "vertex", "coalesce(lowest, label) AS label"
        )
        edges_df = edges_df.union(conflicts_df.select("highest", "lowest").distinct())


def with_representatives(vertices_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``representative``, the component's smallest ``first``, to materialized ``(vertex, first, ...)`` rows.

    Isolated vertices are their own representatives.
    """
    components_df = materialize(
        components(edges_df).join(vertices_df.select("vertex", "first"), "vertex")
    )
    representatives_df = materialize(
        components_df.groupBy("label").agg(F.min("first").alias("representative"))
    )
    mapping_df = lookup(components_df, representatives_df, ["label"], "inner").select(
        "vertex", "representative"
    )
    return vertices_df.join(mapping_df, "vertex", "left").withColumn(
        "representative", F.coalesce("representative", "first")
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(np.stack([batch["vertex"].to_numpy(), batch["label"].to_numpy()]))
        n_buffered += len(batch)
        if n_buffered >= LINKS_PER_CONTRACTION:
            yield _to_star_edges(np.hstack(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _to_star_edges(np.hstack(buffer))


def _to_star_edges(endpoints: np.ndarray) -> pa.RecordBatch:
    vertices, vertex_indices = np.unique(endpoints.ravel(), return_inverse=True)
    labels = merge_labels(np.arange(len(vertices)), *vertex_indices.reshape(2, -1))
    return pa.record_batch({"vertex": vertices, "label": vertices[labels]})
