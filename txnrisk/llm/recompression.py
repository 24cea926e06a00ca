"""Locally consistent parsing of word sequences by recompression (Jeż, 2015).

Each round replaces runs of one symbol, or pairs of a "left" and a "right" symbol, with new symbols. A symbol's id and
side are hashes of its content and the round number, so all tasks assign the same ids without a shared dictionary.

Identical passages are parsed identically except near their boundaries. To track exactly where, each symbol stores its
*extent*: the range of words it depends on. A symbol whose extent lies inside a passage is *interior* to it, and also
appears in every other occurrence of that passage.
"""

from typing import NamedTuple

import numpy as np

from txnrisk.llm.words import run_start_mask, mix64

PAIR_ROUNDS_PER_RUN_ROUND = 5


class Symbols(NamedTuple):
    """A sequence of symbol ids (``names``) with extents from word ``first`` to word ``last``, both non-decreasing."""

    names: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def only(self, indices: np.ndarray) -> "Symbols":
        return Symbols(self.names[indices], self.first[indices], self.last[indices])


def select_anchors(
    word_ids: np.ndarray, window_starts: np.ndarray, window_size: int
) -> tuple[Symbols, np.ndarray]:
    """Select each window's anchor: its first interior symbol from the latest possible round, or else its first word.

    Returns the candidate symbols and the index of each window's anchor among them. Selection depends only on the
    window's words, so identical windows get anchors with the same id at the same offset.
    """
    rounds = _symbols_by_round(word_ids, window_size)[::-1]
    anchor_indices = np.empty(len(window_starts), np.int64)
    pending = np.arange(len(window_starts))
    round_offset = 0
    for symbols in rounds:
        starts = window_starts[pending]
        nearest = np.searchsorted(symbols.first, starts)
        is_interior = (
            np.append(symbols.last, len(word_ids))[nearest] < starts + window_size
        )
        anchor_indices[pending[is_interior]] = round_offset + nearest[is_interior]
        pending = pending[~is_interior]
        round_offset = round_offset + len(symbols.names)
    return Symbols(*map(np.concatenate, zip(*rounds))), anchor_indices


def _symbols_by_round(word_ids: np.ndarray, window_size: int) -> list[Symbols]:
    """Return the word-level symbols, followed by each round's new symbols whose extents fit in a window."""
    positions = np.arange(len(word_ids))
    symbols = Symbols(word_ids, positions, positions)
    rounds = [symbols]
    # Each pair round shortens the sequence by about 25%, so few symbols still fit in a window after this many rounds.
    for round_idx in range(2 * window_size.bit_length() if len(word_ids) else 0):
        compress = (
            _compress_pairs
            if round_idx % (PAIR_ROUNDS_PER_RUN_ROUND + 1)
            else _compress_runs
        )
        symbols, is_new = compress(symbols, mix64(symbols.names + round_idx))
        rounds.append(
            symbols.only(
                np.flatnonzero(is_new & (symbols.last - symbols.first < window_size))
            )
        )
    return rounds


def _compress_runs(symbols: Symbols, hashes: np.ndarray) -> tuple[Symbols, np.ndarray]:
    """Collapse each run into one symbol. Its extent includes both neighbors, since they determine its boundaries."""
    run_starts = np.flatnonzero(run_start_mask(symbols.names))
    lengths = np.diff(run_starts, append=len(hashes))
    symbol_ids = np.where(
        lengths > 1,
        hashes[run_starts] + lengths.view(np.uint64),
        symbols.names[run_starts],
    )
    return (
        _derive_symbols(symbols, symbol_ids, run_starts - 1, run_starts + lengths),
        lengths > 1,
    )


def _compress_pairs(symbols: Symbols, hashes: np.ndarray) -> tuple[Symbols, np.ndarray]:
    """Merge adjacent left-right pairs. A left symbol depends on its successor and a right symbol on its predecessor."""
    is_left = hashes >= 2**63
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    starts = np.flatnonzero(~np.roll(is_pair_start, 1))
    symbol_ids = np.where(
        is_pair_start, hashes + np.roll(symbols.names, -1), symbols.names
    )[starts]
    last_dependency = starts + is_left[starts]
    return (
        _derive_symbols(symbols, symbol_ids, last_dependency - 1, last_dependency),
        is_pair_start[starts],
    )


def _derive_symbols(
    symbols: Symbols, symbol_ids: np.ndarray, first: np.ndarray, last: np.ndarray
) -> Symbols:
    """Build new symbols whose extents cover those of the input symbols at indices ``first`` through ``last``.

    If the first or last symbol depends on an out-of-bounds neighbor, its extent extends beyond the word sequence.
    """
    starts = symbols.first.take(first, mode="clip")
    ends = symbols.last.take(last, mode="clip")
    starts[0] -= first[0] < 0
    ends[-1] += last[-1] == len(symbols.names)
    return Symbols(symbol_ids, starts, ends)
