"""Arrow/NumPy conversion and top-k similarity search for batches of vectors."""

import numpy as np
import pyarrow as pa

TIE_DECIMALS = 9
MAX_SIMILARITIES_PER_BATCH = 2**20


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert non-null, equal-length Arrow lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1 if len(vectors) else 0)


def to_list_array(
    values: pa.Array, lengths: np.ndarray, null_if_empty: bool = False
) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
    return pa.ListArray.from_arrays(
        offsets, values, mask=pa.array(lengths == 0) if null_if_empty else None
    )


def top_k_matches(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and dot products of each query's top ``k`` candidates, highest score first.

    Scores are compared after rounding to ``TIE_DECIMALS``. Ties are broken by the lowest row index.
    """
    k = min(k, len(candidates))
    top_indices = np.zeros((len(queries), k), dtype=np.int64)
    similarities = np.zeros((len(queries), k))
    if not top_indices.size:
        return top_indices, similarities
    batch_size = max(MAX_SIMILARITIES_PER_BATCH // len(candidates), 1)
    for start in range(0, len(queries), batch_size):
        batch = slice(start, start + batch_size)
        scores = queries[batch] @ candidates.T
        remaining_scores = scores.round(TIE_DECIMALS)
        for rank in range(k):
            top_indices[batch, rank] = remaining_scores.argmax(axis=1)
            np.put_along_axis(
                remaining_scores, top_indices[batch, rank, None], -np.inf, axis=1
            )
        similarities[batch] = np.take_along_axis(scores, top_indices[batch], axis=1)
    return top_indices, similarities
