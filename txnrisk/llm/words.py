"""Array views of many texts at once, for the work that runs inside tasks."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 2**19


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Cut texts into runs of about ``max_bytes``, and yield each with its place. Null becomes empty; no text is cut."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, bounds = to_utf8(texts)
    cuts = [
        0,
        *(np.flatnonzero(np.diff(bounds[:-1] // max_bytes)) + 1).tolist(),
        len(texts),
    ]
    for place in map(slice, cuts, cuts[1:]):
        yield place, texts[place]


def to_utf8(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all the texts, and the ``len(texts) + 1`` bounds between them."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_utf8(data: np.ndarray, bounds: np.ndarray) -> pa.LargeStringArray:
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive items of these lengths start, and where the last one ends."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the values between each two neighbouring bounds."""
    return np.diff(lengths_to_offsets(values)[bounds])


def coverage_mask(n: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Which of ``n`` positions lie in at least one of the half-open ranges."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=n + 1) - np.bincount(stops, minlength=n + 1)
        )[:n]
        > 0
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Which values differ from the one before them. The first does."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def mix64(values: np.ndarray) -> np.ndarray:
    """A bijection of unsigned 64-bit integers that spreads each bit over all (the SplitMix64 finaliser)."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class Words:
    """The words of consecutive texts, numbered through. Text ``i`` has the words ``bounds[i]`` to ``bounds[i + 1]``.

    A word is a longest run of characters other than the ASCII ``separators``.
    """

    def __init__(self, texts: pa.LargeStringArray, separators: str = WHITESPACE):
        self.data, self.byte_bounds = to_utf8(texts)
        word_bytes = bytes(byte not in separators.encode() for byte in range(256))
        self._in_word = np.frombuffer(self.data.tobytes().translate(word_bytes), bool)
        continues = np.zeros(len(self.data) + 1, bool)
        continues[1:-1] = self._in_word[1:] & self._in_word[:-1]
        continues[self.byte_bounds] = False
        self.byte_starts = np.flatnonzero(self._in_word & ~continues[:-1])
        self.byte_stops = np.flatnonzero(self._in_word & ~continues[1:]) + 1
        self.bounds = np.searchsorted(self.byte_starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.byte_starts)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The number of the text that each word is in."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def strings(self) -> pa.LargeStringArray:
        return from_utf8(
            self.data[self._in_word],
            lengths_to_offsets(self.byte_stops - self.byte_starts),
        )

    @cached_property
    def encoded(self) -> tuple[pa.LargeStringArray, np.ndarray]:
        """The distinct words, and each word's place among them."""
        coded = self.strings.dictionary_encode()
        return coded.dictionary, coded.indices.to_numpy().astype(np.int64)

    def window_starts(self, length: int) -> np.ndarray:
        """The words at which ``length`` consecutive words of one text begin."""
        return np.flatnonzero(
            np.arange(len(self)) + length <= self.bounds[1:][self.text_of]
        )

    def phrases(self, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
        """The words of each non-empty half-open range, joined by one space."""
        everything = pa.LargeListArray.from_arrays([0, len(self)], self.strings)
        joined = to_utf8(pc.binary_join(everything, pa.scalar(" ", pa.large_string())))[
            0
        ].tobytes()
        edges = lengths_to_offsets(self.byte_stops - self.byte_starts + 1)
        return map(
            joined.__getitem__,
            map(slice, edges[starts].tolist(), (edges[stops] - 1).tolist()),
        )
