"""Exact round-trip tests for tokenization, splitting and sequence packing. All texts and chat turns are synthetic."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer
from tokenizers.normalizers import Lowercase

from tests.llm.support import make_documents, random_text, with_conflicting_columns
from tests.support import query_sorted_rows, collect_sorted_rows
from txnrisk.llm import queries, recipe, tokens
from txnrisk.llm.packing import (
    SequenceLimits,
    tokenize_and_split,
    pack_pieces,
    padded_ids,
    place_by_dot_product,
)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], recipe.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encode(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def decode_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


def test_fast_bpe_encoder_matches_reference_tokenizer(tokenizer_file, encode):
    encoder = tokens.Encoder(Tokenizer.from_file(tokenizer_file).to_str())
    rng = random.Random(11)
    fragments = [
        *"    \n\n\t\r\xa0'sdeeaonrt19²é商🙂.,!=-" * 4,
        "the",
        "'ll",
        "x" * 40,
        *"\x00\x1c\x85\u3000\U000105c0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(5000)]
    for text in [*texts, "a  <|endoftext|> b", "ab" * 100_000, " " * 200_000]:
        assert decode_token_ids(encoder.encode(text)) == encode(text)


def test_encoder_falls_back_for_unsupported_tokenizer(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.normalizer = Lowercase()
    assert (
        decode_token_ids(tokens.Encoder(tokenizer.to_str()).encode("Mixed CASE"))
        == tokenizer.encode("mixed case").ids
    )


def test_dot_product_packing_pairs_complementary_items():
    long_prompt = [70, 1, 10]
    long_answer = [30, 1, 30]
    order, bins = place_by_dot_product(
        np.array([long_prompt] * 5 + [long_answer] * 5), np.array([100, 4, 40])
    )
    assert bins.tolist() == [0, 0, 1, 1, 2, 2, 3, 3, 4, 4]
    assert np.sort(order.reshape(5, 2)).tolist() == [[i, i + 5] for i in range(5)]
    with pytest.raises(ValueError, match="exceeds the capacity"):
        place_by_dot_product(np.array([long_answer]), np.array([100, 4, 29]))


def test_instruction_packing_respects_limits_and_preserves_tokens(
    spark, tokenizer_file, encode
):
    rng = random.Random(12)
    limits = SequenceLimits(tokens=96, segments=4, loss_tokens=40)
    pairs = [
        (random_text(rng, rng.randint(0, 40)), random_text(rng, rng.randint(0, 20)))
        for _ in range(120)
    ]
    pairs += [(None, None), ("", ""), (None, random_text(rng, 5000))]
    examples_df = with_conflicting_columns(
        make_documents(
            spark, [{"source": prompt, "text": answer} for prompt, answer in pairs]
        )
    )
    segments_df = tokenize_and_split(
        examples_df, tokenizer_file, 1, limits, prompt_col="source"
    )
    packed_df = pack_pieces(segments_df, limits, shard_pieces=200)
    packed_df = packed_df.withColumn("padded", padded_ids("segments", limits, pad_id=7))

    token_ids, loss_mask = {}, {}
    for sequence in packed_df.collect():
        segments, padded = sequence.segments, decode_token_ids(sequence.padded)
        assert (
            sequence.n_tokens <= 96
            and len(segments) <= 4
            and sum(segment.n_loss for segment in segments) <= 40
        )
        assert [segment.offset for segment in segments] == [
            0,
            *np.cumsum([segment.length for segment in segments[:-1]]),
        ]
        n_padding = 0 if sequence.n_tokens.bit_count() == 1 else 96 - sequence.n_tokens
        assert padded[sequence.n_tokens :] == [7] * n_padding
        for segment in segments:
            for i in range(segment.length):
                assert (segment.doc_id, segment.start + i) not in token_ids
                token_ids[segment.doc_id, segment.start + i] = padded[
                    segment.offset + i
                ]
                loss_mask[segment.doc_id, segment.start + i] = (
                    i >= segment.length - segment.n_loss
                )
    expected = [
        [(token_id, False) for token_id in encode(prompt)]
        + [(token_id, True) for token_id in [*encode(answer), 1]]
        for prompt, answer in pairs
    ]
    assert [
        (token_ids[position], loss_mask[position]) for position in sorted(token_ids)
    ] == [pair for row in expected for pair in row]


def test_packs_all_duplicate_rows_regardless_of_partitioning(spark):
    docs = make_documents(spark, [{"doc_id": None, "text": "the same"}] * 9000)
    manifest = collect_sorted_rows(recipe.build_packing_manifest(docs))
    assert len(set(manifest)) == 9000
    assert (
        collect_sorted_rows(recipe.build_packing_manifest(docs.repartition(3)))
        == manifest
    )


def test_query_packs_every_token_once_with_little_padding(spark, data_dir, encode):
    manifest = queries.packed_documents(spark, data_dir).toPandas()
    segments_by_doc = manifest.sort_values("start").groupby("doc_id")
    for doc_id, text in query_sorted_rows(
        "SELECT doc_id, text FROM documents", data_dir
    ):
        token_ids = np.array([*encode(text), 1], "<u4")
        position = 0
        for segment in segments_by_doc.get_group(doc_id).itertuples():
            assert (segment.start, segment.doc_tokens) == (position, len(token_ids))
            position += segment.length
            assert segment.ids_crc32 == zlib.crc32(token_ids[segment.start : position])
        assert position == len(token_ids)
    sequence_lengths = manifest.groupby("sequence_id").length.sum()
    assert sequence_lengths.max() == 2048 and sequence_lengths.mean() > 0.99 * 2048
