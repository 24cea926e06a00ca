"""Text embeddings, computed in Arrow batches with the built-in lexical model or a user-supplied one.

An embedder is any picklable callable that maps a list of texts to a matrix with one row per text. This module
L2-normalizes the rows. An all-zero row means that the text has no embedding.
"""

import hashlib
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk.functions.vectors import to_list_array

Embedder = Callable[[Sequence[str]], np.ndarray]

DIMENSIONS = 256
_TOKEN = re.compile(r"[^\W_]+")


def hashed_term_counts(texts: Sequence[str]) -> np.ndarray:
    """Count lowercased alphanumeric tokens with the hashing trick, using the first MD5 byte as the feature index.

    No vocabulary or document frequency is involved, so each vector is independent of the rest of the corpus.
    """
    counts = np.zeros((len(texts), DIMENSIONS))
    token_to_index: dict[str, int] = {}
    for row, text in enumerate(texts):
        tokens = _TOKEN.findall(text)
        for token in set(tokens).difference(token_to_index):
            token_to_index[token] = hashlib.md5(
                token.lower().encode(), usedforsecurity=False
            ).digest()[0]
        if tokens:
            counts[row] = np.bincount(
                [token_to_index[token] for token in tokens], minlength=DIMENSIONS
            )
    return counts


def embedder_name(embedder: Embedder) -> str:
    """Return the model identifier: the embedder's ``name`` attribute, falling back to its qualified Python name."""
    return getattr(embedder, "name", None) or getattr(
        embedder, "__qualname__", type(embedder).__qualname__
    )


@dataclass(frozen=True)
class WindowedEmbedder:
    """Embeds long texts with a short-context model by pooling over windows of words.

    Each window's vector is L2-normalized and weighted by its word count, so every word contributes equally.
    """

    model: Embedder
    max_words: int = 200
    batch_size: int = 64

    @property
    def name(self) -> str:
        return f"{embedder_name(self.model)}/{self.max_words}"

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        windows = (
            (row, words)
            for row, text in enumerate(texts)
            for words in batched(text.split(), self.max_words)
        )
        totals = None
        for batch in batched(windows, self.batch_size):
            vectors = np.asarray(self.model([" ".join(words) for _, words in batch]))
            if totals is None:
                totals = np.zeros((len(texts), vectors.shape[1]))
            for (row, words), vector in zip(batch, vectors, strict=True):
                totals[row] += len(words) * vector / (np.linalg.norm(vector) or 1)
        return np.zeros((len(texts), 1)) if totals is None else totals


def embed_and_normalize(
    texts: Sequence[str | None], embedder: Embedder
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the texts that have an embedding, and their unit vectors. Nulls are not passed to the model."""
    has_vector = np.array([text is not None for text in texts], dtype=bool)
    if not has_vector.any():
        return has_vector, np.zeros((0, 0))
    vectors = np.asarray(
        embedder([text for text in texts if text is not None]), dtype=np.float64
    )
    norms = np.linalg.norm(vectors, axis=1)
    has_vector[has_vector.copy()] = norms > 0
    return has_vector, vectors[norms > 0] / norms[norms > 0, None]


def embed_text(text: Column | str, embedder: Embedder = hashed_term_counts) -> Column:
    """Return the L2-normalized embedding, or null if the text is null or the model returns a zero vector."""

    @F.arrow_udf("array<double>")
    def embed(texts: pa.Array) -> pa.Array:
        has_vector, vectors = embed_and_normalize(texts.to_pylist(), embedder)
        return to_list_array(
            pa.array(vectors.ravel()), has_vector * vectors.shape[1], null_if_empty=True
        )

    # Mark the UDF nondeterministic so a filter on its result is not pushed down, which would run the model twice.
    return embed.asNondeterministic()(text)
