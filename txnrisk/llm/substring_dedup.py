"""Deduplicate long repeated substrings across a corpus using recompression.

Shuffling a hash of every window would cost several times the corpus size. Instead, recompression assigns each window a
high-level symbol as its anchor, typically shared by five or six adjacent windows. Two Spark passes follow:

1. Count anchors. Windows whose anchor occurs once cannot be duplicates, which rules out nearly all original text.
2. Verify the windows of repeated anchors by counting 128-bit hashes of their words.

Both passes look for hashes that occur exactly *once*. That needs only an aggregation and no join on the hash, so even
a passage found in a third of the corpus is combined map-side and does not skew the shuffle.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.frames import (
    MAX_DUPLICATE_ROWS,
    materialize_and_release,
    max_rows_per_id,
)
from txnrisk.llm.recompression import select_anchors
from txnrisk.llm.words import (
    Words,
    lengths_to_offsets,
    coverage_mask,
    from_utf8,
    run_start_mask,
    iter_text_slices,
    segment_sums,
)
from txnrisk.operators.sizing import estimate_num_partitions, repartition_small_input
from txnrisk.operators.skew import lookup

KEY_COLUMNS = ["id_key", "text_key"]

# A set of nearby windows is packed into one integer: the high 32 bits hold a word position, and the low 32 bits are a
# bitmask of the windows that start at that word or up to 31 words before it.
BITSET_WIDTH = 32

# Maps a slice of rows, their words and the window length to output rows.
BatchTransform = Callable[[pa.RecordBatch, Words, int], pa.RecordBatch]


def remove_repeated_substrings(
    docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once, within or across documents.

    All occurrences are removed, including the first, so no tie-breaking is needed. Words are compared without
    normalization, and duplicates are detected on the original input. Ids must be integers. Each output row has the id,
    ``n_words``, ``n_removed``, the merged ``removed_spans`` as half-open ranges of zero-based word indices, and the
    remaining ``text`` with its original whitespace.

    Null text is treated as empty, text shorter than a window is unchanged, and there is no length limit. Ids may be
    null or non-unique; identical rows count as duplicates. Other columns are ignored. Empty input gives empty output.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    max_id_count = max_rows_per_id(docs, id_col)
    row_hash = F.xxhash64(id_col, text_col)
    columns = [
        # Ids compress better than hashes, but the 32-bit text key could collide among texts that share an id.
        (
            row_hash
            if max_id_count > 1
            else F.coalesce(F.col(id_col).cast("long"), row_hash)
        ).alias("id_key"),
        F.hash(text_col).alias("text_key"),
        F.col(id_col).cast("long").alias("id"),
        F.col(text_col).alias("text"),
    ]

    def apply_transform(
        transform: BatchTransform, rows: DataFrame, schema: str
    ) -> DataFrame:
        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from (
                    transform(batch[row_slice], Words(texts), window)
                    for row_slice, texts in iter_text_slices(batch["text"])
                )

        return rows.mapInArrow(map_batches, schema)

    occurrence_schema = "id_key long, text_key int, windows long, name long"
    anchor_occurrences = apply_transform(
        _anchor_occurrences,
        repartition_small_input(docs).select(columns),
        occurrence_schema,
    )
    unique_by_anchor = materialize_and_release(
        _find_unique_windows(anchor_occurrences, ["name"])
    )
    keyed_docs = (
        _salt_hot_keys(docs.select(columns))
        if max_id_count > MAX_DUPLICATE_ROWS
        else docs.select(columns)
    )
    # Shuffle the texts only once. Both joins and both consumers of the first join reuse this exchange without sorting.
    texts = keyed_docs.repartition(estimate_num_partitions(docs), *KEY_COLUMNS)
    screened_docs = texts.join(
        unique_by_anchor.hint("shuffle_hash"), KEY_COLUMNS, "left"
    )
    unique_by_words = _find_unique_windows(
        apply_transform(
            _window_occurrences, screened_docs, f"{occurrence_schema}, more_name long"
        ),
        ["name", "more_name"],
    )
    verified_docs = screened_docs.join(
        unique_by_words.toDF(*KEY_COLUMNS, "verified").hint("shuffle_hash"),
        KEY_COLUMNS,
        "left",
    )
    output_schema = "id long, n_words long, n_removed long, removed_spans array<struct<start: long, stop: long>>, text string"
    return apply_transform(
        _remove_repeated_spans, verified_docs, output_schema
    ).withColumnRenamed("id", id_col)


def _salt_hot_keys(keyed_docs: DataFrame) -> DataFrame:
    """Salt hot join keys to avoid skew. Duplicate rows have no unique windows, so their keys need not match anything."""
    hot_keys = materialize_and_release(
        keyed_docs.groupBy(*KEY_COLUMNS)
        .count()
        .filter(F.col("count") > MAX_DUPLICATE_ROWS)
    )
    is_cold_key = F.isnull("count")
    salted_keys = {
        "id_key": F.when(is_cold_key, F.col("id_key")).otherwise(
            F.spark_partition_id()
        ),
        "text_key": F.when(is_cold_key, F.col("text_key")),
    }
    return (
        lookup(keyed_docs, hot_keys, KEY_COLUMNS).withColumns(salted_keys).drop("count")
    )


def _find_unique_windows(occurrences: DataFrame, name: list[str]) -> DataFrame:
    """Collect, per document, the window bitsets whose hash (the ``name`` columns) occurs once in the corpus."""
    hash_counts = occurrences.groupBy(*name).agg(
        F.count("*").alias("n"), *[F.max(c).alias(c) for c in (*KEY_COLUMNS, "windows")]
    )
    return (
        hash_counts.filter("n = 1")
        .repartition(*KEY_COLUMNS)
        .groupBy(*KEY_COLUMNS)
        .agg(F.collect_list("windows").alias("cleared"))
    )


def _build_occurrence_batch(
    rows: pa.RecordBatch,
    words: Words,
    positions: np.ndarray,
    bitmasks: np.ndarray,
    **name,
) -> pa.RecordBatch:
    text_indices = words.text_of[positions]
    windows = (positions - words.bounds[text_indices]) << BITSET_WIDTH | bitmasks
    return pa.record_batch(
        {
            **{key: rows[key].take(text_indices) for key in KEY_COLUMNS},
            "windows": windows,
            **name,
        }
    )


def _anchor_occurrences(
    rows: pa.RecordBatch, words: Words, window: int
) -> pa.RecordBatch:
    """Return one row per anchor occurrence, with a bitset of the windows assigned to it."""
    vocabulary, word_ids = words.encoded
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    starts = words.window_starts(window)
    symbols, anchor_indices = select_anchors(word_hashes[word_ids], starts, window)

    # Windows that start too far before their anchor overflow into additional bitsets, each with its own hash.
    bitset_indices, bit_offsets = np.divmod(
        symbols.first[anchor_indices] - starts, BITSET_WIDTH
    )
    bitset_keys = anchor_indices * window + bitset_indices
    order = np.argsort(bitset_keys, kind="stable")
    group_starts = np.flatnonzero(run_start_mask(bitset_keys[order]))
    bitmasks = np.bitwise_or.reduceat(1 << bit_offsets[order], group_starts)
    first_windows = order[group_starts]
    anchor_hashes = symbols.names[anchor_indices[first_windows]].view(np.int64) ^ (
        bitset_indices[first_windows] << BITSET_WIDTH
    )
    return _build_occurrence_batch(
        rows,
        words,
        starts[first_windows] + bit_offsets[first_windows],
        bitmasks,
        name=anchor_hashes,
    )


def _window_occurrences(
    rows: pa.RecordBatch, words: Words, window: int
) -> pa.RecordBatch:
    """Return one row per window with a repeated anchor, keyed by a 128-bit hash of its words."""
    starts = _find_uncovered_windows(words, window, rows["cleared"])
    digests = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, words.phrases(starts, starts + window))),
        np.int64,
    )
    return _build_occurrence_batch(
        rows,
        words,
        starts,
        np.ones_like(starts),
        name=digests[0::2],
        more_name=digests[1::2],
    )


def _find_uncovered_windows(
    words: Words, window: int, *bitset_columns: pa.ListArray
) -> np.ndarray:
    """Return the start positions of the windows that are not in any of the bitsets."""
    is_covered = np.zeros(len(words), bool)
    for column in bitset_columns:
        bitsets = column.flatten().to_numpy()
        text_starts = np.repeat(
            words.bounds[:-1], pc.fill_null(column.value_lengths(), 0).to_numpy()
        )
        set_bits = np.flatnonzero(
            np.unpackbits(bitsets.astype("<u4").view(np.uint8), bitorder="little").view(
                bool
            )
        )
        is_covered[
            (text_starts + (bitsets >> BITSET_WIDTH))[set_bits // BITSET_WIDTH]
            - set_bits % BITSET_WIDTH
        ] = True
    starts = words.window_starts(window)
    return starts[~is_covered[starts]]


def _remove_repeated_spans(
    rows: pa.RecordBatch, words: Words, window: int
) -> pa.RecordBatch:
    """Merge the repeated windows into spans, and remove each span along with its trailing whitespace."""
    repeated_starts = _find_uncovered_windows(
        words, window, rows["cleared"], rows["verified"]
    )
    is_span_start = run_start_mask(words.text_of[repeated_starts]) | (
        np.diff(repeated_starts, prepend=0) > window
    )
    starts = repeated_starts[is_span_start]
    stops = repeated_starts[np.roll(is_span_start, -1)] + window
    text_indices = words.text_of[starts]
    span_offsets = np.searchsorted(text_indices, np.arange(len(rows) + 1))

    byte_starts = words.byte_starts[starts]
    byte_stops = np.minimum(
        np.append(words.byte_starts, len(words.data))[stops],
        words.byte_bounds[text_indices + 1],
    )
    remaining_bytes = words.data[
        ~coverage_mask(len(words.data), byte_starts, byte_stops)
    ]
    text = from_utf8(
        remaining_bytes,
        words.byte_bounds - lengths_to_offsets(byte_stops - byte_starts)[span_offsets],
    )
    spans = pa.StructArray.from_arrays(
        [starts - words.bounds[text_indices], stops - words.bounds[text_indices]],
        ["start", "stop"],
    )
    results = {
        "id": rows["id"],
        "n_words": words.counts,
        "n_removed": segment_sums(stops - starts, span_offsets),
        "removed_spans": pa.ListArray.from_arrays(span_offsets, spans),
        "text": text.cast(pa.string()),
    }
    return pa.record_batch(results)
