"""Near-duplicate embedding detection using spherical k-means cells and blockwise cosine similarity within each cell.

The approach follows SemDeDup (Abbas et al., 2023). To find near duplicates across cell boundaries, each vector is
assigned to its nearest (primary) cell and also probes the next few, where it is compared with their primary members.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.frames import digest, in_sample, row_key
from txnrisk.llm.groups import merge_labels, group_into_tiles, with_representatives
from txnrisk.operators.skew import lookup
from txnrisk.sources.scratch import materialize

KMEANS_ITERATIONS = 8
MIN_SAMPLES_PER_CELL = 4
MAX_SAMPLES_PER_CELL = 32
DOT_PRODUCTS_PER_BATCH = 2**21
RECALL_SAMPLE_PAIRS = 4096


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    n_probes: int = 8,
    min_recall: float = 0.98,
    block_rows: int = 4096,
    sample_values: int = 2**24,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id`` (the smallest id in its component) and ``kept`` flag.

    Two vectors are linked if their double-precision cosine similarity is at least ``min_cosine`` and one probes the
    other's primary cell. There are no false positives. Each vector probes its ``n_probes`` nearest cells, or more if
    needed to reach ``min_recall`` at the similarity threshold, as estimated on about ``RECALL_SAMPLE_PAIRS`` vectors.
    Centroids are fitted on a deterministic sample of up to about ``sample_values`` scalars, which also bounds their
    broadcast size. Every vector is assigned and compared. Cells larger than ``block_rows`` are compared blockwise.

    Vectors that are null, empty or all zero, or contain a null or non-finite element, have no links. Vectors of
    different dimensions are never linked. Exact duplicates are compared once, but every occurrence is counted. The
    smallest id in each component is kept, nulls last. Rows with the same id and vector are linked to each other and
    get the same result. Other columns are not read, and empty input produces empty output.
    """
    vector = F.col(vector_col)
    keyed_df = vectors.select(
        row_key(id_col, vector_col).alias("row"),
        F.when(_is_finite_nonzero(vector), digest(vector)).alias("digest"),
        vector.alias("vector"),
    )
    dedup_aggs = (
        F.min("row").alias("first"),
        F.count("*").alias("n_copies"),
        F.any_value("vector").alias("vector"),
    )
    distinct_df = (
        keyed_df.filter("digest IS NOT NULL").groupBy("digest").agg(*dedup_aggs)
    )
    distinct_df = materialize(
        distinct_df.withColumn("vertex", F.monotonically_increasing_id())
    )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, min_cosine)

    centroids = _deduplicate_centroids(
        _fit_centroids(distinct_df, n_probes, block_rows, sample_values), min_cosine
    )
    required_probes = estimate_probes_for_recall(
        _sample_recall_vectors(distinct_df, centroids.shape[1]),
        centroids,
        min_cosine,
        min_recall,
    )
    members_df = _assign_cells(distinct_df, centroids, max(n_probes, required_probes))
    matches_df = group_into_tiles(
        members_df, ["cell", "length"], block_rows
    ).applyInArrow(compare, "vertex long, label long, n_near long")
    matches_df = materialize(matches_df)

    components_df = with_representatives(
        distinct_df.drop("vector"), matches_df.filter("vertex != label")
    )
    components_df = components_df.join(
        matches_df.groupBy("vertex").agg(F.sum("n_near").alias("n_near")),
        "vertex",
        "left",
    )
    linked_df = components_df.selectExpr(
        "digest", "representative", "n_copies - 1 + coalesce(n_near, 0) AS n_links"
    )
    representative = F.coalesce("representative", "row")
    return lookup(
        keyed_df.drop("vector"),
        materialize(linked_df.filter("n_links > 0")),
        ["digest"],
    ).select(
        F.col("row.id").alias(id_col),
        F.zeroifnull("n_links").alias("n_links"),
        representative.id.alias("component_id"),
        (F.col("row") == representative).alias("kept"),
    )


def spherical_kmeans(sample: np.ndarray, n_cells: int) -> np.ndarray:
    """Fit unit-norm centroids to unit vectors, initializing from the first rows. Empty cells keep their centroids."""
    centroids = sample[:n_cells]
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _nearest_cells(sample, centroids, 1)[:, 0], sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
    return centroids


def estimate_probes_for_recall(
    vectors: np.ndarray, centroids: np.ndarray, cosine: float, recall: float
) -> int:
    """Estimate the minimum probes needed to reach ``recall`` for unit vector pairs with exactly this ``cosine``.

    Each vector is paired with a synthetic neighbour in a seeded random direction. More cells mean more cell
    boundaries, and therefore more probes.
    """
    if not len(vectors):
        return 1
    orthogonal = np.random.default_rng(0).standard_normal(vectors.shape, np.float32)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(min=1e-12)
    pairs = np.stack(
        [vectors, cosine * vectors + math.sqrt(max(0, 1 - cosine**2)) * orthogonal]
    )

    required_probes = []
    for batch in np.array_split(
        pairs, 1 + len(vectors) * len(centroids) // DOT_PRODUCTS_PER_BATCH, axis=1
    ):
        similarities = batch @ centroids.T
        neighbour_cell_similarity = np.take_along_axis(
            similarities, similarities.argmax(axis=2, keepdims=True)[::-1], axis=2
        )
        required_probes.append(
            (similarities >= neighbour_cell_similarity).sum(axis=2).min(axis=0)
        )
    return int(np.quantile(np.concatenate(required_probes), recall, method="higher"))


def _is_finite_nonzero(vector: Column) -> Column:
    all_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return all_finite & F.exists(vector, lambda value: value != 0)


def _fit_centroids(
    distinct_df: DataFrame, n_probes: int, block_rows: int, sample_values: int
) -> np.ndarray:
    """Fit enough centroids for an average cell to fit in one block, subject to the sample size limit."""
    n_vectors, n_dims = distinct_df.agg(
        F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))
    ).first()
    max_samples = max(1, sample_values // n_dims)
    target_cells = max(math.sqrt(n_vectors), 2 * n_vectors * n_probes / block_rows)
    n_cells = math.ceil(min(target_cells, max_samples / MIN_SAMPLES_PER_CELL))
    is_sampled = in_sample(
        min(max_samples, n_cells * MAX_SAMPLES_PER_CELL), n_vectors, "digest"
    )
    sample = (
        distinct_df.filter(is_sampled)
        .select("digest.high", "vector")
        .toArrow()
        .sort_by("high")
    )
    if not sample.num_rows:
        return np.ones((1, n_dims), np.float32)
    return spherical_kmeans(
        _to_normalized_matrix(sample["vector"].combine_chunks(), n_dims), n_cells
    )


def _sample_recall_vectors(distinct_df: DataFrame, n_dims: int) -> np.ndarray:
    """Sample independently of the k-means training set, whose vectors are unusually close to their centroids."""
    sample_df = distinct_df.filter(
        in_sample(RECALL_SAMPLE_PAIRS, distinct_df.count(), "digest.low")
    ).select("digest.high", "vector")
    return _to_normalized_matrix(
        sample_df.toArrow().sort_by("high")["vector"].combine_chunks(), n_dims
    )


def _deduplicate_centroids(centroids: np.ndarray, min_cosine: float) -> np.ndarray:
    """Drop near duplicates of earlier centroids. Otherwise a large group could span more cells than a vector probes."""
    keep_mask = np.zeros(len(centroids), bool)
    for i, centroid in enumerate(centroids):
        keep_mask[i] = not (
            keep_mask[:i] & (centroids[:i] @ centroid >= min_cosine)
        ).any()
    return centroids[keep_mask]


def _assign_cells(
    distinct_df: DataFrame, centroids: np.ndarray, n_probes: int
) -> DataFrame:
    """Return one row per vector and probed ``cell``. The first element of ``cells`` is the vector's primary cell."""
    broadcast_centroids = distinct_df.sparkSession.sparkContext.broadcast(centroids)

    @F.arrow_udf("array<int>")
    def probe(vectors: pa.Array) -> pa.Array:
        cells = _nearest_cells(
            _to_normalized_matrix(vectors, broadcast_centroids.value.shape[1]),
            broadcast_centroids.value,
            n_probes,
        )
        return pa.FixedSizeListArray.from_arrays(cells.ravel(), cells.shape[1]).cast(
            pa.list_(pa.int32())
        )

    assigned_df = materialize(
        distinct_df.select(
            "vertex", "n_copies", "vector", probe("vector").alias("cells")
        )
    )
    return assigned_df.select(
        "*", F.size("vector").alias("length"), F.explode("cells").alias("cell")
    )


def _to_scaled_matrix(vectors: pa.Array, n_dims: int) -> np.ndarray:
    """Convert vectors to zero-padded float64 rows, each scaled by a power of two to avoid overflow when squared."""
    matrix = np.zeros((len(vectors), n_dims))
    matrix[np.arange(n_dims) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1], out=matrix
    )


def _to_normalized_matrix(vectors: pa.Array, n_dims: int) -> np.ndarray:
    matrix = _to_scaled_matrix(vectors, n_dims).astype(np.float32)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _nearest_cells(
    vectors: np.ndarray, centroids: np.ndarray, n_probes: int
) -> np.ndarray:
    """Return the indices of each vector's ``n_probes`` nearest centroids, with the closest one first."""
    n_probes = min(n_probes, len(centroids))
    batches = np.array_split(
        vectors, 1 + len(vectors) * len(centroids) // DOT_PRODUCTS_PER_BATCH
    )
    return np.vstack(
        [
            np.argpartition(-batch @ centroids.T, [0, n_probes - 1])[
                :, :n_probes
            ].copy()
            for batch in batches
        ]
    )


def _compare_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return the number of matching rows and the smallest connected vertex for each vector matched in this tile."""
    tile = tile.sort_by("vertex").combine_chunks().to_batches()[0]
    vertices, n_copies, blocks = (
        tile[name].to_numpy() for name in ("vertex", "n_copies", "block")
    )
    cells = tile["cells"].flatten().to_numpy().reshape(len(tile), -1)
    matrix = _to_scaled_matrix(tile["vector"], tile["length"][0].as_py())
    norms = np.linalg.norm(matrix, axis=1)
    is_single_block = tile["low_block"][0] == tile["high_block"][0]

    labels = np.arange(len(tile))
    n_near = np.zeros(len(tile), np.int64)
    primary_indices = np.flatnonzero(cells[:, 0] == tile["cell"][0].as_py())
    for batch in np.array_split(
        primary_indices, 1 + len(primary_indices) * len(tile) // DOT_PRODUCTS_PER_BATCH
    ):
        left, right = np.nonzero(
            matrix[batch] @ matrix.T / np.outer(norms[batch], norms) >= min_cosine
        )
        left = batch[left]
        # Vectors that probe each other's primary cells are paired twice. Deduplicate by keeping left < right.
        is_mutual = (cells[left] == cells[right, :1]).any(axis=1)
        keep_mask = (~is_mutual | (left < right)) & (
            is_single_block | (blocks[left] != blocks[right])
        )
        left, right = left[keep_mask], right[keep_mask]
        np.add.at(n_near, left, n_copies[right])
        np.add.at(n_near, right, n_copies[left])
        labels = merge_labels(labels, left, right)
    return pa.table(
        {"vertex": vertices, "label": vertices[labels], "n_near": n_near}
    ).filter(n_near > 0)
