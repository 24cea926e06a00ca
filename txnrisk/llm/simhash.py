"""Near-duplicate document detection using SimHash (Charikar, 2002) and exact search with pivot distance tables.

Each fingerprint gets a vector of Hamming distances to fixed reference fingerprints (pivots). By the triangle
inequality, the difference between two vectors in any coordinate is a lower bound on the distance between their
fingerprints, which prunes nearly all pairs. The remaining candidates are verified by exact Hamming distance.

Pivot distances also partition the search across the cluster. Two near-duplicate fingerprints match on at least one of
a few bands of bits, and within that band their distances to all pivots are equal. Those distances form a blocking key
(``cell``), and only rows in the same cell are compared.
"""

import math
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.frames import (
    join_on_row_key,
    row_key,
    make_text_udf,
    unique_column_name,
)
from txnrisk.llm.groups import (
    EDGE_SCHEMA,
    merge_labels,
    group_into_tiles,
    with_representatives,
)
from txnrisk.llm.words import Words, lengths_to_offsets, mix64
from txnrisk.operators.sizing import repartition_small_input
from txnrisk.operators.skew import lookup
from txnrisk.sources.scratch import materialize

BITS = 64
HASH_SEED = 42
PIVOTS = mix64(np.arange(1, 33, dtype=np.uint64))


def compute_simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of the full text as a signed 64-bit integer.

    ASCII letters are lowercased, and each shingle of ``shingle_words`` words, including duplicates, is joined with
    spaces and hashed with XXH64. A shorter text forms a single shingle. A bit is set if it is set in more than half of
    the hashes, so ties resolve to 0. Null or blank text hashes to 0.
    """
    return make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint``, ``component_id`` (the smallest id in its group) and ``kept`` flag.

    Groups are connected components, with an edge between fingerprints that differ in at most ``max_distance`` bits.
    Null and blank texts have fingerprint 0 and are matched like any other. The document with the smallest id is kept;
    null ids sort last, and different texts with the same id are ordered by hash. Rows with the same id and text get the
    same result. Other columns are not read, and empty input produces empty output.
    """
    return _assign_groups(docs, shingle_words, max_distance, id_col, text_col).select(
        F.col("document.id").alias(id_col),
        "fingerprint",
        F.col("representative.id").alias("component_id"),
        F.expr("document = representative").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one full row per group from ``find_near_duplicate_groups``, even if the input has duplicate rows."""
    key_col = unique_column_name(docs, "key")
    is_dropped_col = unique_column_name(docs, "is_dropped")
    doc_groups = _assign_groups(docs, shingle_words, max_distance, id_col, text_col)
    duplicates = (
        doc_groups.filter("document != representative")
        .select("document", F.lit(True))
        .distinct()
    )
    # Flag and filter: Spark would push an anti join below the texts' existing shuffle, shuffling them twice.
    flagged_df = join_on_row_key(
        docs.withColumn(key_col, row_key(id_col, text_col)),
        duplicates.toDF(key_col, is_dropped_col),
        key_col,
        id_col,
    )
    return (
        flagged_df.filter(F.isnull(is_dropped_col))
        .dropDuplicates([key_col])
        .drop(key_col, is_dropped_col)
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, block_rows: int = 1024
) -> DataFrame:
    """Return edges that yield the same connected components as all pairs within ``max_distance``.

    Expects materialized, distinct fingerprints in the ``vertex`` column.
    """
    if not 0 <= max_distance <= 15:
        raise ValueError("The distance must be from 0 to 15 bits.")
    blocking_keys = _blocking_keys(
        F.col("vertex"), 2 * fingerprints.count() / block_rows, max_distance
    )
    cell_members = fingerprints.select(
        "vertex", F.explode(F.array(*blocking_keys)).alias("cell")
    )

    def link_tile(tile: pa.Table) -> pa.Table:
        return _link_tile(tile["vertex"].to_numpy(), max_distance)

    return group_into_tiles(cell_members, ["cell"], block_rows).applyInArrow(
        link_tile, EDGE_SCHEMA
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    columns = row_key(id_col, text_col).alias("document"), compute_simhash(
        text_col, shingle_words
    ).alias("vertex")
    fingerprints = materialize(repartition_small_input(docs).select(*columns))
    vertices = materialize(
        fingerprints.groupBy("vertex").agg(
            F.min("document").alias("first"), F.count("*").alias("n_rows")
        )
    )
    groups = with_representatives(vertices, link_fingerprints(vertices, max_distance))
    duplicate_groups = materialize(
        groups.filter("n_rows > 1 OR first != representative").select(
            "vertex", "representative"
        )
    )
    doc_groups = lookup(fingerprints, duplicate_groups, ["vertex"]).withColumn(
        "representative", F.coalesce("representative", "document")
    )
    return doc_groups.withColumnRenamed("vertex", "fingerprint")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words(pc.ascii_lower(texts))
    n_shingles = np.minimum(
        words.counts, np.maximum(words.counts - shingle_words + 1, 1)
    )
    bounds = lengths_to_offsets(n_shingles)
    starts = np.arange(bounds[-1]) + np.repeat(
        words.bounds[:-1] - bounds[:-1], n_shingles
    )
    stops = starts + np.repeat(np.minimum(words.counts, shingle_words), n_shingles)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, words.phrases(starts, stops), repeat(HASH_SEED)),
        np.uint64,
    )

    fingerprints = np.zeros(len(texts), np.uint64)
    nonblank_rows = np.flatnonzero(n_shingles)
    for bit in range(BITS):
        n_set = np.add.reduceat((hashes >> bit) & 1, bounds[nonblank_rows])
        fingerprints[nonblank_rows] |= (2 * n_set > n_shingles[nonblank_rows]).astype(
            np.uint64
        ) << bit
    return pa.array(fingerprints.view(np.int64))


def _blocking_keys(
    fingerprints: Column, n_cells: float, max_distance: int
) -> list[Column]:
    """Build one blocking key per band, using enough pivots to distinguish about ``n_cells`` cells.

    Bits are split round-robin into parts, and each band omits ``max_distance`` parts, so at least one band is unchanged
    by any ``max_distance`` bit flips. Larger inputs use more parts, giving wider bands that can distinguish more cells.
    """
    n_parts = max_distance + 1
    while (band_bits := BITS * (1 - max_distance / n_parts)) < math.log2(
        1 + 8 * n_cells
    ):
        n_parts += 1
    # Each additional pivot reduces the expected number of fingerprints sharing a cell by this factor.
    fanout_per_pivot = max(math.sqrt(math.pi * band_bits) / 2, 2)
    n_pivots = max(1, round(math.log(1 + n_cells, fanout_per_pivot)))

    part_masks = [
        sum(1 << bit for bit in range(part, BITS, n_parts)) for part in range(n_parts)
    ]
    band_masks = np.array(
        [sum(subset) for subset in combinations(part_masks, n_parts - max_distance)],
        np.uint64,
    )
    pivot_diffs = [
        fingerprints.bitwiseXOR(pivot)
        for pivot in PIVOTS[:n_pivots].view(np.int64).tolist()
    ]
    return [
        F.xxhash64(
            F.lit(band_mask),
            *[F.bit_count(diff.bitwiseAND(band_mask)) for diff in pivot_diffs],
        )
        for band_mask in band_masks.view(np.int64).tolist()
    ]


def _link_tile(vertices: np.ndarray, max_distance: int) -> pa.Table:
    vertices = np.sort(vertices)
    fingerprints = vertices.view(np.uint64)
    left, right = _find_candidate_pairs(
        np.bitwise_count(PIVOTS[:, None] ^ fingerprints).view(np.int8), max_distance
    )
    is_match = (
        np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
    )
    labels = vertices[
        merge_labels(np.arange(len(fingerprints)), left[is_match], right[is_match])
    ]
    is_non_root = labels != vertices
    return pa.table({"vertex": vertices[is_non_root], "label": labels[is_non_root]})


def _find_candidate_pairs(
    pivot_distances: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return column index pairs of a pivots-by-fingerprints matrix that differ by at most ``max_distance`` in every row.

    For each pivot and distance, a bitmap marks the fingerprints in range, so one bitwise AND tests many pairs.
    """
    distances = np.arange(BITS + 1, dtype=np.int8)
    in_range_bitmaps = np.packbits(
        np.abs(pivot_distances[:, None, :] - distances[:, None]) <= max_distance, axis=2
    )
    candidate_bitmaps = np.bitwise_and.reduce(
        in_range_bitmaps[np.arange(len(pivot_distances))[:, None], pivot_distances]
    )
    left, right = np.nonzero(np.unpackbits(candidate_bitmaps, axis=1).view(bool))
    return left[left < right], right[left < right]
