"""Language identification that scores words first and backs off to character n-grams.

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary
word gets the mean score of its known n-grams at the longest length with a match. See Jauhiainen et al., "HeLI,
a Word-Based Backoff Method for Language Identification" (VarDial 2016).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlake.llm.frames import (
    Batches,
    annotate,
    map_batches,
    map_texts,
    settle,
    unpack_row_struct,
    sanitize_text,
    row_struct,
)
from viewlake.llm.text import (
    WordCharacters,
    TokenizedTexts,
    expand_ranges,
    hashes,
    lengths_to_offsets,
    run_offsets,
    text_slices,
)

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
# Maximum number of (language, word or n-gram) frequencies in a model, at about 25 bytes each.
MAX_MODEL_ENTRIES = 2_000_000
# Relative frequency assumed for features not seen in a language's training data.
UNSEEN_FREQUENCY = 1e-7
MIN_SCORE = 0.5

_WHOLE_WORD = 0
_ASCII_NON_LETTERS = bytes(byte for byte in range(128) if not chr(byte).isalpha())
_PREDICTION_SCHEMA = "lang_pred string, score double"


@dataclass(frozen=True)
class LanguageModel:
    """Sparse feature-by-language weight matrix in CSR layout.

    Feature ``features[i]`` maps to entries ``offsets[i]:offsets[i + 1]`` of ``speakers`` (indices into
    ``languages``) and ``gains`` (log frequencies in those languages, relative to `UNSEEN_FREQUENCY`).
    """

    languages: tuple[str, ...]
    longest_ngram: int
    features: np.ndarray
    offsets: np.ndarray
    speakers: np.ndarray
    gains: np.ndarray

    def predict(self, texts: pa.Array) -> list:
        codes, unique_words, text_indices = _tokenize_words(texts)
        if not self.languages:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        word_scores, is_known = self._score_words(unique_words)
        totals = np.stack(
            [
                np.bincount(text_indices, scores[codes], len(texts))
                for scores in word_scores.T.copy()
            ],
            axis=1,
        )
        posterior = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
        word_counts = np.bincount(text_indices, minlength=len(texts))
        known_fraction = np.bincount(
            text_indices, is_known[codes], len(texts)
        ) / np.maximum(word_counts, 1)
        lang_indices = np.where(
            word_counts > 0, totals.argmax(axis=1), len(self.languages)
        )
        return [
            pa.array([*self.languages, UNDETERMINED]).take(lang_indices),
            posterior * known_fraction,
        ]

    def _score_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        scores, is_known = self._mean_gains(
            hashes(words), np.arange(len(words)), len(words)
        )
        for length in range(self.longest_ngram, 0, -1):
            unseen = np.flatnonzero(~is_known)
            ngrams = WordCharacters(words.take(unseen)).ngrams(length)
            scores[unseen], is_known[unseen] = self._mean_gains(*ngrams, len(unseen))
        return scores, is_known

    def _mean_gains(
        self, features: np.ndarray, word_indices: np.ndarray, n_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's mean weight per language over its known features, and whether it has any."""
        encoded = pa.array(features).dictionary_encode()
        codes = encoded.indices.to_numpy()
        values = encoded.dictionary.to_numpy()
        starts, ends = (
            self.offsets[np.searchsorted(self.features, values, side)][codes]
            for side in ("left", "right")
        )
        entries = expand_ranges(starts, ends - starts)
        n_languages = len(self.languages)
        flat_indices = (
            np.repeat(word_indices.astype(np.int64), ends - starts) * n_languages
            + self.speakers[entries]
        )
        sums = np.bincount(
            flat_indices, self.gains[entries], n_words * n_languages
        ).reshape(n_words, n_languages)
        known_counts = np.bincount(word_indices[ends > starts], minlength=n_words)
        return sums / np.maximum(known_counts, 1)[:, None], known_counts > 0


def train_language_model(
    labelled_docs: DataFrame,
    longest_ngram: int = MAX_NGRAM_LENGTH,
    max_entries: int = MAX_MODEL_ENTRIES,
) -> LanguageModel:
    """Train a model on the word and n-gram counts of every ``text`` with a ``lang``, including duplicate rows.

    ``max_entries`` is split evenly across the frequency tables: one per language for words and for each n-gram
    length. Each table keeps its most frequent entries; tied entries that straddle the limit are all dropped.
    """
    texts = labelled_docs.select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    ).dropna()
    vocabulary = map_batches(texts, _count_words, "lang string, word string, n long")
    vocabulary = vocabulary.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    schema = "lang string, length int, feature long, n long"
    table_keys = ["lang", "length"]
    counts = map_batches(vocabulary, partial(_count_features, longest_ngram), schema)
    counts = settle(counts.groupBy(*table_keys, "feature").agg(F.sum("n").alias("n")))

    # Rank the distinct counts to find the cut-off, which avoids sorting the far more numerous entries.
    max_per_table = max_entries // max(counts.select(*table_keys).distinct().count(), 1)
    table_window = Window.partitionBy(*table_keys)
    top_frequencies = (
        counts.groupBy(*table_keys, "n")
        .count()
        .withColumn("rank", F.sum("count").over(table_window.orderBy(F.desc("n"))))
        .withColumn(
            "frequency",
            F.col("n") / F.sum(F.col("n") * F.col("count")).over(table_window),
        )
        .filter(F.col("rank") <= max_per_table)
    )
    gain = F.log1p(F.col("frequency") / UNSEEN_FREQUENCY).cast("float")
    entries = (
        counts.join(top_frequencies, [*table_keys, "n"])
        .select("lang", "feature", gain.alias("gain"))
        .toArrow()
    )

    languages = tuple(sorted(entries["lang"].unique().to_pylist()))
    lang_indices = pc.index_in(
        entries["lang"], pa.array(languages, entries["lang"].type)
    ).to_numpy()
    features = entries["feature"].to_numpy().view(np.uint64)
    order = np.lexsort((lang_indices, features))
    offsets = run_offsets(features[order])
    gains = entries["gain"].to_numpy()[order]
    return LanguageModel(
        languages,
        longest_ngram,
        features[order][offsets[:-1]],
        offsets,
        lang_indices[order],
        gains,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, computed solely from each row's full ``text``.

    Words are lower-cased runs of letters and combining marks. The score, from 0 to 1, is the language's
    posterior times the fraction of words with at least one known feature. Ties go to the first language
    by name. Null texts and texts without letters are `UNDETERMINED` with score 0, as is every text if
    the model is empty. Duplicate rows get the same prediction.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return annotate(
        docs, lambda texts: broadcast_model.value.predict(texts), _PREDICTION_SCHEMA
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter to the rows for which `identify_languages` predicts a language with at least ``min_score``.

    Rows are returned unchanged. If the model is empty, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(sanitize_text().rlike(r"\p{L}"))
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    prediction = map_texts(
        docs,
        lambda texts: broadcast_model.value.predict(texts),
        _PREDICTION_SCHEMA,
        sanitize_text(),
    )
    scored = docs.select(row_struct(), prediction.alias("found"))
    return unpack_row_struct(
        scored.filter(
            (F.col("found.lang_pred") != UNDETERMINED)
            & (F.col("found.score") >= min_score)
        )
    )


def _tokenize_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Split texts into words and return their dictionary codes, the dictionary, and each word's text index.

    The texts are split at ASCII non-letters, and Unicode rules are applied to the distinct tokens only.
    """
    tokens = TokenizedTexts(texts, _ASCII_NON_LETTERS, lower=True)
    token_codes, unique_tokens = tokens.encode()
    parts = pc.split_pattern_regex(
        pc.utf8_lower(unique_tokens.cast(pa.large_string())), r"[^\pL\pM]+"
    )
    has_letter = pc.match_substring_regex(parts.values, r"\pL")
    words = parts.values.filter(has_letter).dictionary_encode()
    word_counts = np.bincount(
        parts.value_parent_indices().filter(has_letter).to_numpy(),
        minlength=len(unique_tokens),
    )
    codes = words.indices.to_numpy()[
        expand_ranges(
            lengths_to_offsets(word_counts)[token_codes], word_counts[token_codes]
        )
    ]
    return codes, words.dictionary, np.repeat(tokens.owners, word_counts[token_codes])


def _group_by_language(batches: Batches) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in batches:
        for lang in batch["lang"].unique():
            yield lang, batch.filter(pc.equal(batch["lang"], lang))


def _sum_by_key(keys: pa.Array, counts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    encoded = keys.dictionary_encode()
    return encoded.dictionary, np.bincount(encoded.indices.to_numpy(), counts).astype(
        np.int64
    )


def _count_words(batches: Batches) -> Iterator[list]:
    for lang, batch in _group_by_language(batches):
        tokenized = (
            _tokenize_words(batch["text"][text_slice])
            for text_slice in text_slices(batch["text"])
        )
        words, counts = zip(
            *(
                (vocab, np.bincount(codes, minlength=len(vocab)))
                for codes, vocab, _ in tokenized
            )
        )
        words, counts = _sum_by_key(pa.concat_arrays(words), np.concatenate(counts))
        yield [pa.repeat(lang, len(words)), words, counts]


def _count_features(longest_ngram: int, batches: Batches) -> Iterator[list]:
    for lang, batch in _group_by_language(batches):
        word_chars = WordCharacters(batch["word"])
        counts = batch["n"].to_numpy()
        for length in range(longest_ngram + 1):
            is_word = length == _WHOLE_WORD
            features, word_indices = (
                (hashes(batch["word"]), np.arange(len(batch)))
                if is_word
                else word_chars.ngrams(length)
            )
            features, sums = _sum_by_key(
                pa.array(features.view(np.int64)), counts[word_indices]
            )
            yield [
                pa.repeat(lang, len(sums)),
                np.full(len(sums), length),
                features,
                sums,
            ]
