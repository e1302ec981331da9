"""Fragment-level caching, so that each distinct text fragment is tokenized once.

A tokenizer never merges certain byte pairs. Splitting text between them yields roughly word-sized
fragments, most of which are already in the worker's cache.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viewlake.llm.text import buffers, from_buffers

MAX_REMEMBERED_BYTES = 24 << 20


def read_tokenizer_file(filename: str, directory: str | None = None) -> bytes:
    """Read a vocabulary file. ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename).read_bytes()


def lookup_byte_pairs(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Return a mask over offsets 0 to ``len(data)``: ``table[a, b]`` between bytes ``a`` and ``b``, false at the ends."""
    mask = np.zeros(len(data) + 1, bool)
    mask[1:-1] = table.take((data[:-1].astype(np.uint16) << 8) | data[1:])
    return mask


class FragmentCache:
    """Split texts into fragments and keep a size-bounded cache of the results of ``compute``.

    ``compute`` takes an array of fragments. ``find_boundaries`` returns a mask of the byte offsets where
    text may be split. The cache is stored in two Arrow arrays, which use a fifth of the memory of a dict.
    """

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        compute: Callable[[pa.Array], pa.Array],
    ):
        self._cuts = find_boundaries
        self._compute = compute
        self._fragments = pa.array([], pa.large_string())
        self._answers = compute(self._fragments)

    def apply(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the result for every fragment in order, and the offset where each text's results begin."""
        data, text_offsets = buffers(texts)
        is_boundary = self._cuts(data)
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        fragments = from_buffers(data, offsets).dictionary_encode()
        results = self._look_up(fragments.dictionary.cast(pa.large_string()))
        return results.take(fragments.indices), np.searchsorted(offsets, text_offsets)

    def _look_up(self, unique_fragments: pa.Array) -> pa.Array:
        if self._fragments.nbytes + self._answers.nbytes > MAX_REMEMBERED_BYTES:
            # Frequent fragments are cached early, so evict the newer half.
            half = len(self._fragments) // 2
            self._fragments, self._answers = (
                self._fragments[:half],
                self._answers[:half],
            )
        input_indices = pc.index_in(self._fragments, unique_fragments)
        cache_indices = np.full(len(unique_fragments), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            uncached, cache_indices[misses] = unique_fragments.take(misses), len(
                self._fragments
            ) + np.arange(len(misses))
            self._answers = pa.concat_arrays([self._answers, self._compute(uncached)])
            self._fragments = pa.concat_arrays([self._fragments, uncached])
        return self._answers.take(cache_indices)
