"""Count exactly how many of a host's pages contain each long substring, even if the host spans several tasks.

Within a shard, substrings are counted with a suffix array over the concatenated pages. For a host with several shards,
two Spark passes combine the shard counts into host-level counts (based on Cao and Wang, 2004):

1. Each shard emits the substrings that occur on more than ``share / 2`` of its pages. The omitted counts thus total at
   most ``share / 2`` of the host's pages, so only substrings whose emitted counts reach the other half are candidates.
2. Every shard counts all candidates, regardless of their local frequency, and the counts are summed.

Regardless of a host's size, its candidate count is bounded by the token count of about ``2 / share`` average pages.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from txnrisk.llm.words import Words, lengths_to_offsets, run_start_mask

SHARD_KEY = ("host", "shard")
# The distinct page count and the shard count are null for single-shard hosts.
HOST_FIELDS = {"host": pa.string(), "n_pages": pa.int64(), "n_shards": pa.int64()}
COUNTS_SCHEMA = pa.schema(HOST_FIELDS | {"name": pa.int64(), "n_sharing": pa.int64()})
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class TokenStream:
    """The concatenated tokens of a shard's distinct pages: each block's tag path, followed by its words."""

    def __init__(self, shard: pa.Table):
        hashes = shard["page"].combine_chunks().field("low")
        _, distinct_indices, self.page_of_row = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        pages = shard["blocks"].take(distinct_indices).combine_chunks()
        self.n_pages = len(pages)
        self.is_whole_host = _is_whole_host(shard)
        self.n_host_pages = (
            len(pages) if self.is_whole_host else shard["n_pages"][0].as_py()
        )
        self.blocks = pages.flatten()
        self.block_bounds = lengths_to_offsets(pages.value_lengths().to_numpy())
        self.page_of_block = np.repeat(
            np.arange(len(pages)), np.diff(self.block_bounds)
        )
        parts = pa.concat_arrays(
            [self.blocks.field("path"), self.blocks.field("text")]
        ).cast(pa.large_string())
        self.tokens = Words(parts.take(np.arange(len(parts)).reshape(2, -1).T.ravel()))
        self.page_of_token = self.page_of_block[self.tokens.text_of // 2]

    def sharing_in_shard(self, length: int) -> np.ndarray:
        return count_pages_per_ngram(self.tokens.encoded[1], self.page_of_token, length)

    def substrings(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and 64-bit hash of each ``length``-token substring that lies within one page.

        The hashes are consistent across shards.
        """
        vocabulary, ids = self.tokens.encoded
        token_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)),
            np.uint64,
        )[ids]
        hashes = np.zeros(max(len(token_hashes) - length + 1, 0), np.uint64)
        for offset in range(length):
            hashes = (
                hashes * HASH_MULTIPLIER + token_hashes[offset : offset + len(hashes)]
            )
        starts = np.flatnonzero(
            self.page_of_token[: len(hashes)] == self.page_of_token[length - 1 :]
        )
        return starts, hashes[starts].view(np.int64)


@dataclass(frozen=True)
class RepeatedSubstrings:
    """Finds ``length``-token substrings that occur on at least ``share`` of a host's pages (minimum two pages)."""

    length: int
    share: float

    def min_pages(self, n_host_pages: int) -> int:
        return max(2, math.ceil(self.share * n_host_pages))

    def across(self, shards: GroupedData, n_partitions: int) -> GroupedData:
        """Return the hash (``name``) and page count (``n_sharing``) of the repeated substrings of multi-shard hosts.

        The result is grouped by shard, and each shard receives all rows for its host.
        """
        schema = from_arrow_schema(COUNTS_SCHEMA)
        local_candidates = shards.applyInArrow(
            lambda shard: self._report(shard), schema
        )
        candidates = _aggregate_shard_counts(
            local_candidates, self.share / 2, n_partitions
        )
        counts = shards.cogroup(candidates).applyInArrow(
            lambda shard, shard_candidates: self._count(shard, shard_candidates), schema
        )
        return _aggregate_shard_counts(counts, self.share, n_partitions)

    def sharing(self, stream: TokenStream, totals: pa.Table) -> np.ndarray:
        """Return the page count of the repeated substring starting at each token, or 1 if there is none.

        ``totals`` holds the host-level counts from ``across``.
        """
        if stream.is_whole_host:
            page_counts = stream.sharing_in_shard(self.length)
        else:
            starts, row_indices = self._occurrences(stream, totals)
            page_counts = np.ones(len(stream.tokens), np.int64)
            page_counts[starts] = totals["n_sharing"].to_numpy()[row_indices]
        return np.where(
            page_counts >= self.min_pages(stream.n_host_pages), page_counts, 1
        )

    def _report(self, shard: pa.Table) -> pa.Table:
        if _is_whole_host(shard):
            return COUNTS_SCHEMA.empty_table()
        stream = TokenStream(shard)
        starts, hashes = stream.substrings(self.length)
        page_counts = stream.sharing_in_shard(self.length)[starts]
        is_frequent = page_counts > self.share / 2 * stream.n_pages
        hashes, first_indices = np.unique(hashes[is_frequent], return_index=True)
        return _build_counts_table(
            shard, hashes, page_counts[is_frequent][first_indices]
        )

    def _count(self, shard: pa.Table, candidates: pa.Table) -> pa.Table:
        if not shard.num_rows or not candidates.num_rows:
            return COUNTS_SCHEMA.empty_table()
        stream = TokenStream(shard)
        starts, row_indices = self._occurrences(stream, candidates)
        candidate_page_pairs = np.unique(
            row_indices << 32 | stream.page_of_token[starts]
        )
        row_indices, page_counts = np.unique(
            candidate_page_pairs >> 32, return_counts=True
        )
        return _build_counts_table(
            shard, candidates["name"].to_numpy()[row_indices], page_counts
        )

    def _occurrences(
        self, stream: TokenStream, lookup_table: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and matching row index of each occurrence of a substring in ``lookup_table``."""
        starts, hashes = stream.substrings(self.length)
        row_indices = (
            pc.fill_null(pc.index_in(hashes, lookup_table["name"].combine_chunks()), -1)
            .to_numpy()
            .astype(np.int64)
        )
        return starts[row_indices >= 0], row_indices[row_indices >= 0]


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` tokens, then by position, using prefix doubling (Manber and Myers, 1993).

    Also returns a mask of the suffixes whose common prefix with the previous suffix is shorter than ``depth``.
    """
    ranks, width = tokens + 1, 1
    while True:
        step = min(width, depth - width)
        keys = ranks << 32 | np.append(ranks, np.zeros(step, np.int64))[step:]
        width += step
        order = np.argsort(keys, stable=width == depth)
        is_group_start = run_start_mask(keys[order])
        if width == depth:
            return order, is_group_start
        ranks[order] = np.cumsum(is_group_start)


def count_pages_per_ngram(
    tokens: np.ndarray, page_ids: np.ndarray, length: int
) -> np.ndarray:
    """Count the distinct pages that contain the ``length``-token n-gram at each position of the concatenated pages.

    A longer repeat is covered by the n-grams it contains, so suffixes only need sorting to this depth.
    """
    # Append a unique sentinel token to each page so that no repeat crosses a page boundary.
    positions = np.arange(len(tokens)) + page_ids
    stream = tokens.max(initial=0) + 1 + np.arange(positions.max(initial=0) + 2)
    stream[positions] = tokens
    stream_pages = np.zeros_like(stream)
    stream_pages[positions] = page_ids

    order, is_group_start = build_suffix_array(stream, length)
    group_ids = np.cumsum(is_group_start) - 1
    n_pages = np.empty_like(order)
    n_pages[order] = np.bincount(
        group_ids[is_group_start | run_start_mask(stream_pages[order])]
    )[group_ids]
    return n_pages[positions]


def _is_whole_host(shard: pa.Table) -> bool:
    return not shard["n_shards"][0].is_valid


def _build_counts_table(
    shard: pa.Table, hashes: np.ndarray, page_counts: np.ndarray
) -> pa.Table:
    return pa.table(
        [
            *(pa.repeat(shard[name][0], len(hashes)) for name in HOST_FIELDS),
            hashes,
            page_counts,
        ],
        schema=COUNTS_SCHEMA,
    )


def _aggregate_shard_counts(
    counts: DataFrame, min_share: float, n_partitions: int
) -> GroupedData:
    """Sum shard counts per host, and replicate the totals that reach ``min_share`` of its pages to all its shards."""
    totals = counts.groupBy(*HOST_FIELDS, "name").agg(
        F.sum("n_sharing").alias("n_sharing")
    )
    # Repartition before the explode: there are few totals, but each fans out to many shards.
    frequent = totals.where(
        F.col("n_sharing") >= F.floor(min_share * F.col("n_pages"))
    ).repartition(n_partitions, "name")
    replicated = frequent.selectExpr(
        "host", "explode(sequence(0L, n_shards - 1)) AS shard", "name", "n_sharing"
    )
    return replicated.repartition(n_partitions, *SHARD_KEY).groupBy(*SHARD_KEY)
