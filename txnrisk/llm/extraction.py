"""Main text extraction for web pages, based on content repeated across pages of the same host.

The token streams (block tags and words) of a host's pages are concatenated and indexed with a suffix array. Adjacent
suffixes identify long substrings shared by distinct pages. Blocks covered by those substrings are removed as
boilerplate. Non-repeating boilerplate, such as reader comments or the menu of a single-page host, is then removed with
markup heuristics and by truncating the text at the first boilerplate block after the article.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from txnrisk.llm.frames import (
    MAX_DUPLICATE_ROWS,
    digest,
    materialize_and_release,
    apply_once_per_hot_key,
    make_text_udf,
)
from txnrisk.llm.host_repeats import SHARD_KEY, RepeatedSubstrings, TokenStream
from txnrisk.llm.html_blocks import FURNITURE, IN_ARTICLE, UNMARKED, Block, parse_blocks
from txnrisk.llm.words import lengths_to_offsets, coverage_mask, segment_sums
from txnrisk.operators.sizing import estimate_num_partitions, repartition_small_input
from txnrisk.operators.skew import lookup
from txnrisk.sources.scratch import materialize

BLOCK_TYPES = [pa.string(), pa.string(), pa.int32(), pa.int32(), pa.int8(), pa.bool_()]
BLOCKS = pa.list_(pa.struct(zip(Block._fields, BLOCK_TYPES, strict=True)))
HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)"

# Drop a whole block once repeats cover this fraction of its words, so a common phrase is never cut out of a paragraph.
MIN_COVERAGE_RATIO = 0.7
MIN_TEMPLATE_PAGES = 4


def extract_main_text(
    pages: DataFrame,
    min_tokens: int = 8,
    repeated_share: float = 0.01,
    template_share: float = 0.6,
    shard_bytes: int = 2**24,
    shard_pages: int = 400,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return each row's id, url, main ``text`` (one block per line) and ``n_repeated_blocks`` removed.

    A substring of at least ``min_tokens`` is boilerplate if it appears on ``repeated_share`` of its host's pages
    (minimum two). Inside a page's article the threshold is ``template_share`` (minimum four), because articles also
    quote and copy each other. An article that is repeated almost in full is treated as a copy and retained.

    Large hosts are hash-partitioned into shards of one to two times ``shard_pages``, or fewer pages if the HTML would
    exceed ``shard_bytes``. Repeats are still counted across the whole host, so neither setting affects the result.
    Shards with fewer than ``2 / repeated_share`` pages shuffle far more counts. Every page is read in full.

    Null or empty HTML produces empty text. Pages without a host are treated as one site. Ids may be null or duplicated.
    Rows with the same id, url and HTML count as one page and get the same result. Other columns are not read, and
    empty input produces empty output.
    """
    if not 0 < repeated_share <= template_share:
        raise ValueError(
            "repeated_share must be above 0, and template_share at least as large."
        )
    repeats = RepeatedSubstrings(min_tokens, repeated_share)
    n_partitions = estimate_num_partitions(pages)

    def with_page_keys(df: DataFrame) -> DataFrame:
        df = df.select(id_col, url_col, html_col).toDF("id", "url", "html")
        return df.withColumns(
            {
                "host": _extract_host("url"),
                "page": digest(*df.columns, *map(F.isnull, df.columns)),
            }
        )

    large_hosts_df, hot_keys_df = _find_skewed_hosts_and_pages(
        with_page_keys(pages), shard_bytes, shard_pages
    )

    def extract_shard(shard: pa.Table, totals: pa.Table) -> pa.Table:
        if not shard.num_rows:
            return pa.table({})
        stream = TokenStream(shard)
        texts, n_repeated = _extract_shard_texts(
            stream, repeats.sharing(stream, totals), repeats, template_share
        )
        results = {
            "text": texts.take(stream.page_of_row),
            "n_repeated_blocks": n_repeated[stream.page_of_row],
        }
        return pa.table({name: shard[name] for name in ("page", "id", "url")} | results)

    def extract(df: DataFrame) -> DataFrame:
        shard = F.pmod("page.high", F.coalesce("n_shards", F.lit(1))).alias("shard")
        blocks = make_text_udf(_parse, from_arrow_type(BLOCKS))("html").alias("blocks")
        with_host_sizes_df = lookup(df, large_hosts_df, ["host"])
        parsed_df = with_host_sizes_df.select(
            "page", "id", "url", "host", "n_pages", "n_shards", shard, blocks
        )
        schema = (
            parsed_df.select("page", "id", "url")
            .schema.add("text", "string")
            .add("n_repeated_blocks", "long")
        )
        # Parse and shuffle the pages once. Both counting passes and the extraction reuse that shuffle.
        shards = parsed_df.repartition(n_partitions, *SHARD_KEY).groupBy(*SHARD_KEY)
        if large_hosts_df.isEmpty():
            return shards.applyInArrow(
                lambda shard: extract_shard(shard, pa.table({})), schema
            )
        return shards.cogroup(repeats.across(shards, n_partitions)).applyInArrow(
            extract_shard, schema
        )

    extracted_df = apply_once_per_hot_key(
        with_page_keys(repartition_small_input(pages)), hot_keys_df, extract
    )
    return extracted_df.select(
        F.col("id").alias(id_col),
        F.col("url").alias(url_col),
        "text",
        "n_repeated_blocks",
    )


def _extract_host(url: str) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), HOST_PATTERN, 1))


def _find_skewed_hosts_and_pages(
    df: DataFrame, shard_bytes: int, shard_pages: int
) -> tuple[DataFrame, DataFrame]:
    """Return hosts that need multiple shards (with ``n_pages`` and ``n_shards``) and heavily duplicated page keys."""
    # Add a fixed overhead per page, because even an empty page occupies a row.
    n_bytes = (F.zeroifnull(F.octet_length("html")) + 64).alias("n_bytes")
    page_counts_df = df.groupBy("host", "page", n_bytes).count()
    hot_key = F.when(F.col("count") > MAX_DUPLICATE_ROWS, F.col("page")).alias("page")
    sizes_df = page_counts_df.groupBy("host", hot_key).agg(
        F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n_pages")
    )
    sizes_df = materialize_and_release(sizes_df)
    n_shards = F.greatest(
        F.ceil(F.sum("n_bytes") / shard_bytes), F.floor(F.sum("n_pages") / shard_pages)
    )
    hosts_df = sizes_df.groupBy("host").agg(
        F.sum("n_pages").alias("n_pages"), n_shards.alias("n_shards")
    )
    return materialize(hosts_df.where("n_shards > 1")), materialize(
        sizes_df.select("page").where("page IS NOT NULL")
    )


def _parse(pages: pa.Array) -> pa.Array:
    return pa.array(map(parse_blocks, pages.to_pylist()), BLOCKS)


def _extract_shard_texts(
    stream: TokenStream,
    n_sharing: np.ndarray,
    repeats: RepeatedSubstrings,
    template_share: float,
) -> tuple[pa.Array, np.ndarray]:
    blocks = stream.blocks
    bounds = stream.block_bounds
    page_indices = stream.page_of_block
    tokens = stream.tokens
    n_words = tokens.counts[1::2]

    def find_covered_blocks(min_pages: int | np.ndarray) -> np.ndarray:
        starts = np.flatnonzero(n_sharing >= min_pages)
        n_covered = segment_sums(
            coverage_mask(len(tokens), starts, starts + repeats.length), tokens.bounds
        )[1::2]
        return n_covered >= MIN_COVERAGE_RATIO * n_words

    def sum_per_article(block_values: np.ndarray) -> np.ndarray:
        return np.bincount(page_indices, block_values * in_article, stream.n_pages)[
            page_indices
        ]

    min_repeat_pages = repeats.min_pages(stream.n_host_pages)
    is_template = find_covered_blocks(
        max(MIN_TEMPLATE_PAGES, math.ceil(template_share * stream.n_host_pages))
    )
    uniqueness_weights = np.select(
        [is_template, find_covered_blocks(min_repeat_pages)], [0.01, 0.1], 1.0
    )
    is_candidate, in_article, in_family = _select_article_blocks(
        blocks, page_indices, n_words * uniqueness_weights
    )

    # Content repeated no more often than the article itself, such as a copied article's title, is part of the article.
    inverse_frequency_sums = np.bincount(
        tokens.text_of, 1 / n_sharing, 2 * len(blocks)
    )[1::2]
    n_copies = np.rint(
        sum_per_article(n_words)
        / np.maximum(sum_per_article(inverse_frequency_sums), 1e-9)
    )
    is_repeated = find_covered_blocks(
        np.maximum(min_repeat_pages, n_copies + 1)[tokens.text_of // 2]
    )
    is_copy = sum_per_article(
        n_words * is_template
    ) >= MIN_COVERAGE_RATIO * sum_per_article(n_words)
    is_boilerplate = np.where(
        in_article, is_template & ~is_copy, is_template | is_repeated
    )

    # Truncate at the first dropped block after the article's last section to exclude trailing comments and teasers.
    keep_mask = is_candidate & ~is_boilerplate
    block_indices = np.arange(len(blocks))
    n_breaks = lengths_to_offsets(
        ~keep_mask
        & (
            block_indices
            > _max_per_page(block_indices * (keep_mask & in_family), page_indices)
        )
    )
    keep_mask &= n_breaks[1:] == n_breaks[bounds[page_indices]]
    lines = pa.ListArray.from_arrays(
        lengths_to_offsets(keep_mask)[bounds],
        blocks.field("text").filter(keep_mask).cast(pa.string()),
    )
    return pc.binary_join(lines, "\n"), segment_sums(is_boilerplate, bounds)


def _select_article_blocks(
    blocks: pa.StructArray, page_indices: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return block masks for main text candidates (based on markup), the article, and the article's ``family``.

    The article is the candidate container with the highest total of ``scores``, or its entire enclosing ``article``
    element. Text before the page's headline is down-weighted.
    """
    field_names = "container", "family", "role", "is_link"
    container, family, role, is_link = (
        blocks.field(name).to_numpy(zero_copy_only=False) for name in field_names
    )
    best_role = _max_per_page(np.where(role == FURNITURE, UNMARKED, role), page_indices)
    is_headline = pc.ends_with(blocks.field("path"), "<h1>").to_numpy(
        zero_copy_only=False
    )
    is_candidate = (role == best_role) & (~is_link | is_headline | (role == IN_ARTICLE))

    distance_from_end = np.arange(len(blocks), 0, -1)
    is_before_headline = distance_from_end > _max_per_page(
        distance_from_end * (is_headline & is_candidate), page_indices
    )
    _, container_indices = np.unique(
        page_indices << 32 | container, return_inverse=True
    )
    container_scores = np.bincount(
        container_indices, scores * is_candidate * np.where(is_before_headline, 0.1, 1)
    )[container_indices]
    in_top_container = is_candidate & (
        container_scores == _max_per_page(container_scores, page_indices)
    )
    in_family = family == _max_per_page(family * in_top_container, page_indices)
    return (
        is_candidate,
        in_top_container | (is_candidate & in_family & (role == IN_ARTICLE)),
        in_family,
    )


def _max_per_page(values: np.ndarray, page_indices: np.ndarray) -> np.ndarray:
    page_max = np.zeros(page_indices.max(initial=0) + 1, values.dtype)
    np.maximum.at(page_max, page_indices, values)
    return page_max[page_indices]
