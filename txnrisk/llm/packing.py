"""Pack training examples into sequences subject to three limits: tokens, segments and loss tokens.

This is vector bin packing with the dot-product heuristic (Panigrahy et al., 2011). Each sequence is filled greedily
with the piece that fits and whose demand vector best aligns with the remaining capacity, so pieces with complementary
demands are packed together. Pieces are hash-partitioned into shards of bounded size, which are packed independently.
"""

import math
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.frames import share
from txnrisk.llm.tokens import TOKEN_ID_DTYPE, Encoder
from txnrisk.llm.words import (
    lengths_to_offsets,
    run_start_mask,
    iter_text_slices,
    segment_sums,
)
from txnrisk.operators.sizing import repartition_small_input
from txnrisk.sources.scratch import materialize


class SequenceLimits(NamedTuple):
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048


def tokenize_and_split(
    examples: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    limits: SequenceLimits = SequenceLimits(),
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
) -> DataFrame:
    """Tokenize examples without truncation, splitting oversized ones into the longest pieces that fit a sequence.

    Each example is encoded as its optional prompt, its text, then ``eos_id``. All tokens except the prompt's count
    toward the loss. Returns one row per piece with the example's id, ``start``, ``length``, ``n_loss`` (the number of
    trailing loss tokens), the example's ``doc_tokens``, and the token ``ids`` as little-endian uint32 values.

    A null text or prompt is treated as empty. Every row yields at least one piece, even with a null or duplicate id.
    The tokenizer file is read on the driver. Other columns are not read, and empty input produces empty output.
    """
    if min(limits) < 1:
        raise ValueError("Every limit must be at least 1.")
    shared_encoder = share(
        examples.sparkSession, Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    )
    eos_bytes = np.array(eos_id, TOKEN_ID_DTYPE).tobytes()

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared_encoder.value.encode
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"]):
                pieces = [
                    (row_idx, *piece)
                    for row_idx, (prompt, text) in enumerate(
                        zip(batch["prompt"][row_slice].to_pylist(), texts.to_pylist())
                    )
                    for piece in _split_example(
                        encode(prompt or ""), encode(text) + eos_bytes, limits
                    )
                ]
                row_indices, *columns = map(pa.array, zip(*pieces))
                names = ["id", "start", "length", "n_loss", "doc_tokens", "ids"]
                yield pa.record_batch(
                    [batch["id"][row_slice].take(row_indices), *columns], names
                )

    prompt = F.col(prompt_col) if prompt_col else F.lit("")
    input_df = (
        repartition_small_input(examples)
        .select(id_col, prompt, text_col)
        .toDF("id", "prompt", "text")
    )
    id_type = input_df.schema["id"].dataType.simpleString()
    pieces = input_df.mapInArrow(
        tokenize_batches,
        f"id {id_type}, start long, length long, n_loss long, doc_tokens long, ids binary",
    )
    return pieces.withColumnRenamed("id", id_col)


def pack_pieces(
    pieces: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    shard_pieces: int = 4096,
) -> DataFrame:
    """Assign each piece to exactly one sequence based on its ``length`` and ``n_loss``.

    Returns one row per sequence with ``sequence_id``, ``n_tokens``, ``n_loss_tokens`` and ``segments``. A segment holds
    all of a piece's columns plus its ``offset``, which overwrites any column of that name; segments are contiguous from
    offset 0. A piece that exceeds a limit on its own raises an error.

    Ties are broken by a hash of the piece, so the result does not depend on partitioning. Duplicate pieces are all
    packed, and are salted so they spread across shards. Each task holds about ``shard_pieces`` pieces. Empty input
    produces empty output.
    """
    piece = F.struct("*").withField("offset", F.lit(0).cast("long")).alias("piece")
    piece_counts = materialize(pieces.select(piece).groupBy("piece").count())
    n_shards = math.ceil(
        (piece_counts.agg(F.sum("count")).first()[0] or 1) / shard_pieces
    )
    salted_df = piece_counts.select(
        "piece", F.explode(F.sequence(F.lit(1), "count")).alias("copy")
    )
    sharded_df = salted_df.select("piece", F.xxhash64("piece", "copy").alias("draw"))
    sharded_df = sharded_df.withColumn("shard", F.pmod("draw", F.lit(n_shards)))

    def pack(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, n_shards, limits)

    schema = sharded_df.select(
        *[
            F.col("draw").alias(name)
            for name in ("sequence_id", "n_tokens", "n_loss_tokens")
        ],
        F.array("piece").alias("segments"),
    ).schema
    return sharded_df.groupBy("shard").applyInArrow(pack, schema.toNullable())


def padded_ids(
    segments: Column | str, limits: SequenceLimits = SequenceLimits(), pad_id: int = 0
) -> Column:
    """Concatenate the segments' ``ids`` and pad to the token limit, unless the length is already a power of two."""
    ids = F.aggregate(
        segments, F.lit(b""), lambda acc, segment: F.concat(acc, segment.ids)
    )
    padded = F.rpad(
        ids,
        F.lit(limits.tokens * TOKEN_ID_DTYPE.itemsize),
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return F.when(F.bit_count(F.length(ids)) == 1, ids).otherwise(padded)


def place_by_dot_product(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack items, one per row of ``demands``. Return the item indices in placement order and their bin indices.

    Each dimension is normalized by its capacity and weighted by its mean demand. Ties are broken by the lowest item
    index.
    """
    if not (demands <= capacity).all():
        raise ValueError(
            f"An item is missing a size or exceeds the capacity {capacity.tolist()}."
        )
    demands_by_dim = demands.T.astype(np.int32, order="C")
    min_demand = demands.min(axis=0)
    weighted_demands = (
        demands_by_dim * (demands.mean(axis=0) / capacity.astype(float) ** 3)[:, None]
    )
    unassigned = np.ones(len(demands), bool)
    order, bins = [], []
    # Item scores are the same for every empty bin, so a single sort determines the first item of each bin.
    seed_order = np.argsort(
        -np.einsum("d,di", capacity, weighted_demands), stable=True
    ).tolist()
    for bin_idx, item in enumerate(filter(unassigned.__getitem__, seed_order)):
        remaining = capacity.astype(np.int32)
        while True:
            unassigned[item] = False
            remaining -= demands_by_dim[:, item]
            order.append(item)
            bins.append(bin_idx)
            if (remaining < min_demand).any() or not (
                fits := unassigned & (demands_by_dim <= remaining[:, None]).all(axis=0)
            ).any():
                break
            item = (
                (np.einsum("d,di", remaining.astype(float), weighted_demands) + 1)
                * fits
            ).argmax()
    return np.array(order), np.array(bins)


def _split_example(
    prompt: bytes, completion: bytes, limits: SequenceLimits
) -> Iterator[tuple[int, int, int, int, bytes]]:
    ids = prompt + completion
    itemsize = TOKEN_ID_DTYPE.itemsize
    start, n_tokens = 0, len(ids) // itemsize
    while start < n_tokens:
        loss_start = max(start, len(prompt) // itemsize)
        stop = min(n_tokens, start + limits.tokens, loss_start + limits.loss_tokens)
        yield start, stop - start, max(0, stop - loss_start), n_tokens, ids[
            start * itemsize : stop * itemsize
        ]
        start = stop


def _pack_shard(shard: pa.Table, n_shards: int, limits: SequenceLimits) -> pa.Table:
    pieces = pa.RecordBatch.from_struct_array(
        shard.sort_by("draw")["piece"].combine_chunks()
    )
    lengths, n_loss = (
        pieces[name].to_numpy(zero_copy_only=False) for name in ("length", "n_loss")
    )
    order, bins = place_by_dot_product(
        np.column_stack([lengths, np.ones_like(lengths), n_loss]), np.array(limits)
    )

    bounds = np.append(np.flatnonzero(run_start_mask(bins)), len(bins))
    cumulative_tokens = lengths_to_offsets(lengths[order])
    offsets = cumulative_tokens[:-1] - cumulative_tokens[bounds[bins]]
    segments = pieces.take(order).set_column(
        pieces.schema.get_field_index("offset"), "offset", pa.array(offsets)
    )
    sequences = {
        "sequence_id": np.arange(len(bounds) - 1) * n_shards
        + shard["shard"][0].as_py(),
        "n_tokens": np.diff(cumulative_tokens[bounds]),
        "n_loss_tokens": segment_sums(n_loss[order], bounds),
        "segments": pa.ListArray.from_arrays(bounds, segments.to_struct_array()),
    }
    return pa.table(sequences)
