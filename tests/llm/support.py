"""Test corpus builders and brute-force reference implementations. All texts used in these tests are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "key id document vertex label first lines spans score size draw plan copy row count kept grade toxic offset length "
    "n_words host shard blocks digest vector cleared n_pages n_copies _salt _block"
).split()


def make_documents(spark: SparkSession, rows: Sequence[str | None | dict]) -> DataFrame:
    """Build a documents DataFrame from texts or dicts of column values. ``doc_id`` defaults to the 0-based index."""
    overrides = [row if isinstance(row, dict) else {"text": row} for row in rows]
    records = [
        {"doc_id": i, "lang": "en", "source": "web", "n_chars": 0, **row}
        for i, row in enumerate(overrides)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: random.Random, n_words: int, alphabet: str = "abcdefghé") -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(n_words)
    )


def reference_connected_components(
    vertices: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parents = {vertex: vertex for vertex in vertices}

    def find_root(vertex: int) -> int:
        while parents[vertex] != vertex:
            vertex = parents[vertex]
        return vertex

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {vertex: find_root(vertex) for vertex in parents}
