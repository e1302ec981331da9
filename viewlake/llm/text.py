"""Words, windows and character n-grams of many texts at once, as arrays for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Tasks work on this much text at a time, or on one longer text.
SLICE_BYTES = 2 << 20

WHITESPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets at which they meet. Null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_buffers(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of `buffers`, without a copy."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the ranges that begin at ``starts``, in order."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins, and where the last one ends."""
    changes = np.ones(len(keys[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(changes)


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive groups of items whose sizes add up to at most ``limit``; a larger item stands alone."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    return slices_by_size(np.diff(buffers(texts)[1]), limit)


def sorted_distinct(numbers: np.ndarray) -> np.ndarray:
    numbers = np.sort(numbers)
    return numbers[run_offsets(numbers)[:-1]]


def hashes(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_bytes_list(values)), np.uint64, len(values)
    )


def to_bytes_list(values: pa.Array) -> list[bytes]:
    return values.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive values."""
    count = max(len(values) - width + 1, 0)
    mixed = np.full(count, width << 32, np.uint64)
    for shift in range(width):
        mixed += values[shift : shift + count]
        mixed *= _HASH_MULTIPLIER
    mixed ^= mixed >> 29
    mixed *= _HASH_MULTIPLIER
    return mixed ^ (mixed >> 32)


def window_starts(owners: np.ndarray, width: int) -> np.ndarray:
    """The positions from which ``width`` consecutive items have the same owner."""
    return np.flatnonzero(
        owners[: max(len(owners) - width + 1, 0)] == owners[width - 1 :]
    )


@cache
def _build_translation_table(separators: bytes, lower: bool) -> bytes:
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower else table


class TokenizedTexts:
    """The words of some texts, numbered across all of them.

    A word is a longest run of bytes that are not ``separators``, which must include the space.
    ``lower`` lower-cases A to Z. Word ``i`` covers the bytes ``starts[i]:ends[i]`` of the texts laid
    end to end, and text ``t`` has the words ``offsets[t]:offsets[t + 1]``.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
    ):
        self.data, self.byte_offsets = buffers(texts)
        self._normal = self.data.tobytes().translate(
            _build_translation_table(separators, lower)
        )
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = np.frombuffer(self._normal, np.uint8) != ord(" ")
        before, after = inside[:-1], inside[1:]
        breaks = before != after
        breaks[self.byte_offsets] = True
        self.starts = np.flatnonzero(breaks & after)
        self.ends = np.flatnonzero(breaks & before)
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def array(self) -> pa.Array:
        return from_buffers(
            self._normal.translate(None, b" "),
            lengths_to_offsets(self.ends - self.starts),
        )

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Each word's index among the distinct words, and those."""
        encoded = self.array.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        codes, distinct = self.encode()
        return hashes(distinct)[codes]

    def joined(self) -> tuple[bytes, np.ndarray]:
        """All words with one space before, between and after them, and the positions of those spaces."""
        together = pa.LargeListArray.from_arrays([0, len(self)], self.array)
        text = pc.binary_join(together, pa.scalar(b" ", pa.large_binary()))[0].as_py()
        return b" " + text + b" ", lengths_to_offsets(self.ends - self.starts + 1)

    def merge(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort ranges of words, and unite those that overlap or touch within one text."""
        order = np.argsort(starts)
        starts = starts[order]
        reach = np.maximum.accumulate(ends[order])
        apart = np.ones(len(starts) + 1, bool)
        apart[1:-1] = (starts[1:] > reach[:-1]) | (np.diff(self.owners[starts]) > 0)
        return starts[apart[:-1]], reach[apart[1:]]

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of each text's words in merged ranges."""
        return np.bincount(self.owners[starts], ends - starts, len(self.counts)).astype(
            np.int64
        )

    def character_spans(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """For each text, its merged ranges of words as character offsets in the original, end excluded."""
        continuations = (
            np.flatnonzero((self.data & 0xC0) == 0x80) if len(starts) else starts
        )

        def characters(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuations, byte_offsets)

        origins = characters(self.byte_offsets[self.owners[starts]])
        bounds = [
            characters(self.starts[starts]) - origins,
            characters(self.ends[ends - 1]) - origins,
        ]
        spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
        return pa.ListArray.from_arrays(np.searchsorted(starts, self.offsets), spans)


class WordCharacters:
    """The characters of some words, each word set between two spaces."""

    def __init__(self, words: pa.Array):
        space = pa.scalar(" ", words.type)
        nothing = pa.scalar("", words.type)
        padded = pc.binary_join_element_wise(space, words, space, nothing)
        self._characters = np.frombuffer(
            buffers(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        self._owners = np.repeat(
            np.arange(len(words), dtype=np.int32), pc.utf8_length(padded).to_numpy()
        )

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The hash of every character n-gram other than a lone space, and the word it belongs to."""
        starts = (
            window_starts(self._owners, length)
            if length > 1
            else np.flatnonzero(self._characters != ord(" "))
        )
        return window_hashes(self._characters, length)[starts], self._owners[starts]
