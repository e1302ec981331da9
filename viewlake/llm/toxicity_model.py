"""Feature extraction, windowing and training loop for the toxicity network.

Each word is represented by its own embedding concatenated with the pooled embeddings of its character
n-grams, so inflected and misspelt forms resemble known words. A text's score is the maximum over its
windows, which lets the network learn from document-level labels.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viewlake.llm import gru
from viewlake.llm.text import (
    ASCII_NON_ALPHANUMERIC,
    WordCharacters,
    TokenizedTexts,
    expand_ranges,
    hashes,
    lengths_to_offsets,
    run_offsets,
)

WINDOW_WORDS = 32
STRIDE_WORDS = 24
NGRAM_LENGTHS = (3, 4, 5, 6, 8)
EMBEDDING_SIZE = 8
HIDDEN_SIZE = 12

WINDOWS_PER_PASS = 512
DOCUMENTS_PER_STEP = {False: 32, True: 16}
LEARNING_RATE = 0.02
WEIGHT_DECAY = 0.05
NGRAM_DROPOUT = 0.1

_FILTER_BITS = 20


def split_words(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray, pa.Array]:
    """Return the tokenized texts, each word's dictionary code and the lowercased dictionary."""
    words = TokenizedTexts(texts, ASCII_NON_ALPHANUMERIC, lower=True)
    codes, distinct_words = words.encode()
    return words, codes, pc.utf8_lower(distinct_words.cast(pa.large_string()))


def word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word and n-gram hashes with their slots: ``2 * i`` for word ``i`` and ``2 * i + 1`` for its n-grams."""
    characters = WordCharacters(words)
    ngrams = [characters.ngrams(length) for length in NGRAM_LENGTHS]
    slots = [
        2 * np.arange(len(words), dtype=np.int32),
        *(2 * word_indices + 1 for _, word_indices in ngrams),
    ]
    return np.concatenate(
        [hashes(words), *(features for features, _ in ngrams)]
    ), np.concatenate(slots)


@dataclass(frozen=True)
class _EncodedTexts:
    """Texts encoded as windows of word ids. The highest id is padding and has no features."""

    windows: np.ndarray
    window_offsets: np.ndarray
    feature_rows: np.ndarray
    slot_offsets: np.ndarray

    def features_of(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the words' embedding row indices and their ascending slots, numbered by position in ``word_ids``."""
        slots = (2 * word_ids[:, None] + [0, 1]).ravel()
        counts = self.slot_offsets[slots + 1] - self.slot_offsets[slots]
        return self.feature_rows[
            expand_ranges(self.slot_offsets[slots], counts)
        ], np.repeat(np.arange(len(slots)), counts)


@dataclass
class ToxicityModel:
    """GRU toxicity classifier. ``vocabulary`` holds the sorted hashes of the words and n-grams with an embedding."""

    vocabulary: np.ndarray
    weights: gru.Weights

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        vocabulary: np.ndarray,
        steps: int,
        seed: int,
    ) -> ToxicityModel:
        """Train a model on stratified mini-batches, using the highest-scoring window of each document."""
        rng = np.random.default_rng(seed)
        weights = gru.init_weights(2 * EMBEDDING_SIZE, HIDDEN_SIZE, rng)
        weights["embeddings"] = np.zeros(
            (len(vocabulary) + 1, EMBEDDING_SIZE), np.float32
        )
        weights["output_bias"] -= 1
        model = cls(np.sort(vocabulary), weights)
        optimiser = gru.AdamOptimiser(weights)
        encoded = model._encode(texts)
        window_counts = np.diff(encoded.window_offsets)
        docs_by_label = {
            label: np.flatnonzero((labels == label) & (window_counts > 0))
            for label in DOCUMENTS_PER_STEP
        }
        docs_by_label = {
            label: indices for label, indices in docs_by_label.items() if len(indices)
        }

        for step in range(steps if docs_by_label else 0):
            batch = np.concatenate(
                [
                    rng.choice(docs_by_label[label], DOCUMENTS_PER_STEP[label])
                    for label in docs_by_label
                ]
            )
            windows = encoded.windows[
                expand_ranges(encoded.window_offsets[batch], window_counts[batch])
            ]
            word_ids, windows = np.unique(windows, return_inverse=True)
            rows, slots = encoded.features_of(word_ids)
            # Apply dropout to n-grams only: dropping a clean word's own embedding would teach
            # the model that a toxic substring of that word is harmless.
            keep_mask = (rng.random(len(vocabulary)) >= NGRAM_DROPOUT)[rows] | (
                slots % 2 == 0
            )
            rows, slots = rows[keep_mask], slots[keep_mask]
            vectors = model._vectors(rows, slots, len(word_ids))
            logit_order = np.lexsort(
                (
                    -model._logits(vectors, windows),
                    np.repeat(np.arange(len(batch)), window_counts[batch]),
                )
            )
            top_windows = windows[
                logit_order[lengths_to_offsets(window_counts[batch])[:-1]]
            ]

            logits, backward = gru.forward(
                weights, vectors[top_windows.T].mT, training=True
            )
            gradients, d_inputs = backward(
                (gru.sigmoid(logits) - labels[batch]) / len(batch)
            )
            d_vectors = np.zeros_like(vectors)
            np.add.at(d_vectors, top_windows.T, d_inputs.mT)
            d_rows = (d_vectors * (1 - vectors**2)).reshape(-1, EMBEDDING_SIZE)[slots]
            sums = [
                np.bincount(rows, column, len(weights["embeddings"]))
                for column in d_rows.T
            ]
            gradients["embeddings"] = np.stack(sums, axis=1)
            optimiser.step(gradients, LEARNING_RATE * (1 - step / steps), WEIGHT_DECAY)
        return model

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the maximum toxicity probability over each text's windows, or 0 if it has no words."""
        encoded = self._encode(texts)
        word_ids = np.arange(len(encoded.slot_offsets) // 2)
        logits = self._logits(
            self._vectors(*encoded.features_of(word_ids), len(word_ids)),
            encoded.windows,
        )
        non_empty = np.flatnonzero(np.diff(encoded.window_offsets))
        scores = np.zeros(len(texts))
        scores[non_empty] = gru.sigmoid(
            np.maximum.reduceat(logits, encoded.window_offsets[non_empty]).astype(float)
        )
        return scores

    @cached_property
    def _may_know(self) -> np.ndarray:
        """A hash-prefix filter that lets most features skip the binary search of the vocabulary."""
        table = np.zeros(1 << _FILTER_BITS, bool)
        table[self.vocabulary >> (64 - _FILTER_BITS)] = True
        return table

    def _encode(self, texts: pa.Array) -> _EncodedTexts:
        words, codes, distinct_words = split_words(texts)
        features, slots = word_features(distinct_words)
        candidates = np.flatnonzero(
            self._may_know[(features >> (64 - _FILTER_BITS)).view(np.int64)]
        )
        rows = np.searchsorted(self.vocabulary, features[candidates], "right") - 1
        in_vocabulary = self.vocabulary[rows] == features[candidates]
        rows = rows[in_vocabulary]
        slots = slots[candidates[in_vocabulary]]
        slot_offsets = lengths_to_offsets(
            np.bincount(slots, minlength=2 * len(distinct_words) + 2)
        )

        window_counts = -(
            -np.maximum(words.counts - WINDOW_WORDS, 0) // STRIDE_WORDS
        ) + (words.counts > 0)
        doc_indices = np.repeat(np.arange(len(texts)), window_counts)
        starts = words.offsets[doc_indices] + STRIDE_WORDS * expand_ranges(
            np.zeros_like(window_counts), window_counts
        )
        positions = starts[:, None] + np.arange(WINDOW_WORDS)
        positions[positions >= words.offsets[doc_indices + 1, None]] = len(codes)
        windows = np.append(codes, np.int32(len(distinct_words)))[positions]
        return _EncodedTexts(
            windows,
            lengths_to_offsets(window_counts),
            rows[np.argsort(slots, kind="stable")],
            slot_offsets,
        )

    def _vectors(self, rows: np.ndarray, slots: np.ndarray, n_words: int) -> np.ndarray:
        slot_starts = run_offsets(slots)[:-1]
        sums = np.zeros((2 * n_words, EMBEDDING_SIZE), np.float32)
        sums[slots[slot_starts]] = np.add.reduceat(
            self.weights["embeddings"][rows], slot_starts
        )
        return np.tanh(sums).reshape(n_words, -1)

    def _logits(self, vectors: np.ndarray, windows: np.ndarray) -> np.ndarray:
        logits = np.empty(len(windows), np.float32)
        for start in range(0, len(windows), WINDOWS_PER_PASS):
            chunk = slice(start, start + WINDOWS_PER_PASS)
            logits[chunk] = gru.forward(
                self.weights, vectors.take(windows[chunk].T, axis=0).mT
            )[0]
        return logits
