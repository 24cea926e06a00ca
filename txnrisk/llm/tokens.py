"""Encode full texts as token ids using a ``tokenizers`` JSON definition."""

import json
from functools import cached_property

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Ids are stored in the format that training data loaders memory-map: little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# The pre-tokenization regex used by byte-level BPE tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The expensive lookahead is only needed for consecutive whitespace.
SINGLE_SPACED_PATTERN = SPLIT_PATTERN.replace(r"\s+(?!\S)|", "")
# Bytes that a byte-level vocabulary maps to their own code points. The rest map, in order, to code points from 256 up.
VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
LONG_RUN = 2048


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    For plain byte-level BPE tokenizers, typical texts take a ``tiktoken`` fast path that uses the same vocabulary and
    returns identical ids four times as fast. All other texts and tokenizers fall back to ``tokenizers``.
    """

    def __init__(self, definition: str):
        self.definition = definition
        config = json.loads(definition)
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        self._ranks = _byte_ranks(config) if _is_plain_byte_bpe(config) else None

    def encode(self, text: str) -> bytes:
        normalized = (
            text.replace("\n", " ")
            .replace("\r", " ")
            .replace("\t", " ")
            .replace("\xa0", " ")
        )
        if (
            self._ranks
            and _can_use_fast_path(normalized)
            and not any(token in text for token in self._added_tokens)
        ):
            encoding = self._mergers[
                SPLIT_PATTERN if "  " in normalized else SINGLE_SPACED_PATTERN
            ]
            return (
                encoding.encode_to_numpy(text, disallowed_special=())
                .astype(TOKEN_ID_DTYPE)
                .tobytes()
            )
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
        ).tobytes()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _mergers(self) -> dict[str, tiktoken.Encoding]:
        return {
            pattern: tiktoken.Encoding(
                "file", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
            )
            for pattern in (SPLIT_PATTERN, SINGLE_SPACED_PATTERN)
        }


def _can_use_fast_path(normalized: str) -> bool:
    """Check that the text has no very long runs and no new characters that regex engines might classify differently."""
    blocks = (
        normalized[start : start + LONG_RUN]
        for start in range(0, len(normalized) - LONG_RUN, LONG_RUN)
    )
    return normalized.isprintable() and all(
        " " in block and not block.isspace() for block in blocks
    )


def _is_plain_byte_bpe(config: dict) -> bool:
    """Check that the tokenizer only splits on ``SPLIT_PATTERN`` and merges bytes, with ids assigned in merge order."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    if (
        config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or model.get("type") != "BPE"
    ):
        return False
    options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    if (
        any(options)
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merged_ids == sorted(set(merged_ids)) and len(merged_ids) + 256 == len(
        _byte_ranks(config)
    )


def _byte_ranks(config: dict) -> dict[bytes, int]:
    remapped_bytes = sorted(set(range(256)).difference(VISIBLE_BYTES))
    byte_decoder = dict(enumerate(remapped_bytes, start=256))
    added_tokens = {token["content"] for token in config["added_tokens"]}
    vocabulary = config["model"]["vocab"].items()
    return {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in vocabulary
        if token not in added_tokens
    }
