"""Word shingling, MinHash signatures, and Bayesian pruning of candidate pairs.

See Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search"
(VLDB 2012); this is the variant that verifies the remaining candidates exactly.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from viewlake.llm.text import (
    TokenizedTexts,
    expand_ranges,
    from_buffers,
    lengths_to_offsets,
    sorted_distinct,
    window_hashes,
)

# Store only the low bytes of each MinHash value. Collisions can let extra pairs through but never prune one.
VALUE_TYPE = np.dtype("<u2")
VALUES_PER_PRUNING_STEP = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, a pair exactly at the threshold shares no band with probability 3e-6 and is
    pruned with a probability of the same order. Both probabilities fall quickly above the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_values: int = 5
    tolerance: float = 1e-6

    @property
    def values(self) -> int:
        return self.bands * self.band_values

    @cached_property
    def looks(self) -> list[tuple[slice, int]]:
        """The pruning steps, each a signature slice and the minimum cumulative matches needed to pass."""
        starts = range(0, self.values, VALUES_PER_PRUNING_STEP)
        chunks = [
            slice(start, min(start + VALUES_PER_PRUNING_STEP, self.values))
            for start in starts
        ]
        return [(chunk, self.least_matches(chunk.stop)) for chunk in chunks]

    def least_matches(self, n_compared: int) -> int:
        """Return the minimum match count whose posterior probability of meeting the threshold is >= ``tolerance``.

        Under a uniform prior the similarity is Beta(m + 1, n - m + 1) after m matches in n values. Its
        tail beyond t equals the probability of at most m successes in n + 1 trials of probability t.
        """
        trials, t = n_compared + 1, self.threshold
        posteriors = accumulate(
            comb(trials, m) * t**m * (1 - t) ** (trials - m) for m in range(n_compared)
        )
        return next(
            (
                m
                for m, posterior in enumerate(posteriors)
                if posterior >= self.tolerance
            ),
            n_compared,
        )

    def prune(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs that may still meet the threshold. Most others are pruned in the first step."""
        matches = np.zeros(len(left), np.int64)
        for chunk, min_matches in self.looks:
            matches += np.count_nonzero(
                signatures[left, chunk] == signatures[right, chunk], axis=1
            )
            keep_mask = matches >= min_matches
            left = left[keep_mask]
            right = right[keep_mask]
            matches = matches[keep_mask]
        return left, right

    def sketch(self, texts: pa.Array) -> tuple[list[bytes | None], pa.Array]:
        """Return a 128-bit digest of each text's words (null if it has none) and its MinHash signature."""
        words = TokenizedTexts(texts, lower=True)
        word_hashes = words.hashes()
        bounds = zip(words.offsets.tolist(), words.offsets[1:].tolist())
        digests = [
            xxhash.xxh3_128_digest(word_hashes[start:end]) if end > start else None
            for start, end in bounds
        ]

        padded, starts, counts = self._lay_out(words, word_hashes)
        shingles = window_hashes(padded, self.shingle_words)[starts].astype(np.uint32)
        non_empty = np.flatnonzero(counts)
        permuted = np.empty_like(shingles)
        offsets = lengths_to_offsets(counts)[non_empty]
        signatures = np.zeros((len(texts), self.values), VALUE_TYPE)
        for index in range(self.values):
            np.multiply(
                shingles,
                np.uint32(xxhash.xxh32_intdigest(b"", index) | 1),
                out=permuted,
            )
            signatures[non_empty, index] = np.minimum.reduceat(permuted, offsets)
        return digests, _rows_as_binary(signatures)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (shingle id, text index) pairs. Shingle ids are collision-free."""
        words = TokenizedTexts(texts, lower=True)
        padded, starts, counts = self._lay_out(words, words.encode()[0] + 1)
        shingles = _rows_as_binary(
            sliding_window_view(padded, self.shingle_words)[starts]
        )
        shingle_ids = shingles.dictionary_encode().indices.to_numpy().astype(np.int64)
        return np.divmod(
            sorted_distinct(
                shingle_ids * len(texts) + np.repeat(np.arange(len(texts)), counts)
            ),
            len(texts),
        )

    def _lay_out(
        self, words: TokenizedTexts, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word values zero-padded after each text, the shingle start offsets, and shingle counts per text."""
        padding = self.shingle_words - 1
        offsets = lengths_to_offsets(words.counts + padding)
        padded = np.zeros(offsets[-1], values.dtype)
        padded[expand_ranges(offsets[:-1], words.counts)] = values
        counts = np.maximum(words.counts - padding, np.minimum(words.counts, 1))
        return padded, expand_ranges(offsets[:-1], counts), counts


def _rows_as_binary(matrix: np.ndarray) -> pa.Array:
    return from_buffers(
        matrix.reshape(-1).view(np.uint8),
        np.arange(len(matrix) + 1) * matrix[:1].nbytes,
    )
