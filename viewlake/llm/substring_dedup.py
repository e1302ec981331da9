"""Exact substring deduplication using super-k-mer partitioning, as in k-mer counters.

A window's minimiser is its smallest phrase (short word n-gram) under a fixed ordering, so equal
windows share a minimiser. Consecutive windows with the same minimiser are shuffled to its bucket as
one compressed super-k-mer, so each word is shuffled about three times rather than once per window.
Each bucket sorts the windows by content, so hash collisions cannot cause false matches. See
Deorowicz et al., "KMC 2" (Bioinformatics 2015).

Three measures limit skew from very common passages. The most frequent phrases rank last in the
ordering. A task sends the text of a repeated super-k-mer at most twice. Buckets are processed in
bounded chunks, with only their distinct windows carried over between chunks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake.llm import frames
from viewlake.llm.frames import DOCUMENT_KEY, SPANS, Batches
from viewlake.llm.text import (
    TokenizedTexts,
    to_bytes_list,
    expand_ranges,
    from_buffers,
    lengths_to_offsets,
    run_offsets,
    slices_by_size,
    text_slices,
    window_hashes,
    window_starts,
)
from viewlake.session import cached

WINDOW_WORDS = 35
PHRASE_WORDS = 4
# A phrase is frequent if it accounts for at least 1/N of repeated phrase occurrences, so at most N qualify.
MAX_FREQUENT_PHRASES = 1 << 16
MAX_WINDOWS_PER_STRING = 256
MAX_CACHED_STRINGS = 50_000
WINDOWS_PER_SORT = 200_000

_PHRASE_TABLE_BITS = 22
_RANGES_SCHEMA = "doc_id long, text_hash long, start int, end int"
_SUPER_KMER_SCHEMA = "doc_id long, text_hash long, start int, windows int, minimiser long, is_periodic boolean, packed binary"
_RESULT_SCHEMA = f"text string, n_words long, n_removed long, removed_spans {SPANS}"


def remove_repeated_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalisation. Duplicates are detected
    in the original input, and all occurrences are removed, including those within one document.
    Replaces ``text``, dropping each removed word and its trailing whitespace, and adds ``n_words``,
    ``n_removed`` and ``removed_spans`` (end-exclusive character offsets into the original text).

    Null texts have no words and remain null. Texts shorter than a window are unchanged. Windows in
    duplicate rows count as repeats. Rows with a null or duplicate id are evaluated on their own text.
    """
    texts = docs.select(*frames.document_key(), frames.sanitize_text().alias("text"))
    phrase_length = min(PHRASE_WORDS, window)
    scheme = _DedupConfig(
        window,
        phrase_length,
        _find_frequent_phrases(texts, phrase_length),
        _build_compression_dictionary(texts),
    )
    super_kmers = frames.map_batches(
        texts, partial(_build_super_kmers, scheme), _SUPER_KMER_SCHEMA
    )
    fallback_key = F.xxhash64(*DOCUMENT_KEY, "start")
    buckets = super_kmers.repartition(
        F.when(F.col("packed").isNull(), fallback_key).otherwise(F.col("minimiser"))
    )
    ranges = frames.map_batches(
        buckets.sortWithinPartitions("minimiser"),
        partial(_find_repeated_ranges, scheme),
        _RANGES_SCHEMA,
    )
    ranges_by_doc = ranges.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("ranges")
    )

    rows = frames.join_document_results(docs, frames.settle(ranges_by_doc))
    edited = frames.map_texts(
        rows,
        _remove_ranges,
        _RESULT_SCHEMA,
        frames.sanitize_text("row.text"),
        F.col("ranges"),
    )
    text = F.when(F.col("row.text").isNotNull(), F.col("edited.text")).alias("text")
    rows = rows.select("row", edited.alias("edited"))
    return frames.unpack_row_struct(
        rows, text, "edited.n_words", "edited.n_removed", "edited.removed_spans"
    )


@dataclass(frozen=True)
class _DedupConfig:
    """Settings shared by tasks on both sides of the shuffle. Only ``window`` affects the result."""

    window: int
    phrase: int
    frequent: np.ndarray
    dictionary: bytes

    def codec(self, factory: type):
        return factory(
            dict_data=(
                zstandard.ZstdCompressionDict(self.dictionary)
                if self.dictionary
                else None
            )
        )


def _find_frequent_phrases(texts: DataFrame, phrase_length: int) -> np.ndarray:
    """Return the hashes of the phrases that repeat most often within individual batch slices."""

    def count_repeated_phrases(batches: Batches) -> Iterator[list]:
        for batch in batches:
            for chunk in text_slices(batch["text"]):
                phrase_hashes = np.sort(
                    window_hashes(
                        TokenizedTexts(batch["text"][chunk]).hashes(), phrase_length
                    )
                )
                runs = run_offsets(phrase_hashes)
                frequent_runs = np.flatnonzero(np.diff(runs) >= 8)
                yield [
                    phrase_hashes[runs[frequent_runs]].view(np.int64),
                    np.diff(runs)[frequent_runs],
                ]

    partial_counts = frames.map_batches(
        texts.select("text"), count_repeated_phrases, "phrase long, n long"
    )
    with cached(partial_counts.groupBy("phrase").agg(F.sum("n").alias("n"))) as counts:
        total = counts.agg(F.sum("n")).first()[0] or 0
        frequent = (
            counts.filter(F.col("n") >= total / MAX_FREQUENT_PHRASES)
            .select("phrase")
            .toArrow()
        )
    return frequent["phrase"].to_numpy().view(np.uint64)


def _build_compression_dictionary(texts: DataFrame) -> bytes:
    """Train a Zstandard dictionary, which compresses strings of a few dozen words to about half their size."""
    samples = texts.select(F.substring("text", 1, 500).cast("binary")).take(4000)
    try:
        return zstandard.train_dictionary(
            1 << 15, [bytes(row[0]) for row in samples], k=200, d=6, level=1
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data; fall back to compressing without a dictionary.
        return b""


def _compute_minimisers(
    words: TokenizedTexts, scheme: _DedupConfig, is_frequent: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's start index and the position and hash of its minimiser (leftmost on ties)."""
    phrase_hashes = window_hashes(words.hashes(), scheme.phrase)
    frequency_penalty = is_frequent[
        (phrase_hashes >> (64 - _PHRASE_TABLE_BITS)).view(np.int64)
    ].astype(np.uint64)
    min_keys = (
        (frequency_penalty << 63)
        | ((phrase_hashes & 0x7FFFFFFF) << 32)
        | np.arange(len(phrase_hashes), dtype=np.uint64)
    )
    width = 1
    phrases_per_window = scheme.window - scheme.phrase + 1
    while width < phrases_per_window:
        step = min(width, phrases_per_window - width)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        width += step
    starts = window_starts(words.owners, scheme.window)
    positions = (min_keys[starts] & 0xFFFFFFFF).view(np.int64)
    return starts, positions, phrase_hashes[positions].view(np.int64)


def _build_super_kmers(scheme: _DedupConfig, batches: Batches) -> Iterator[list]:
    """Yield `_SUPER_KMER_SCHEMA` columns, omitting the text of known duplicates that the task has already sent twice."""
    compress = scheme.codec(
        partial(zstandard.ZstdCompressor, level=1, write_dict_id=False)
    ).compress
    is_frequent = np.zeros(1 << _PHRASE_TABLE_BITS, bool)
    is_frequent[scheme.frequent >> (64 - _PHRASE_TABLE_BITS)] = True
    seen_counts: Counter[bytes] = Counter()
    for docs in (
        batch[chunk] for batch in batches for chunk in text_slices(batch["text"])
    ):
        words = TokenizedTexts(docs["text"])
        starts, positions, minimisers = _compute_minimisers(words, scheme, is_frequent)
        doc_indices = words.owners[starts]
        runs = run_offsets(minimisers, doc_indices)
        long_runs = np.flatnonzero(np.diff(runs) > MAX_WINDOWS_PER_STRING)
        split_points = [
            np.arange(runs[run], runs[run + 1], MAX_WINDOWS_PER_STRING)[1:]
            for run in long_runs
        ]
        runs = np.sort(np.concatenate([runs, *split_points]))
        first, last = runs[:-1], runs[1:] - 1

        text, space_offsets = words.joined()
        compressed = []
        for start, end in zip(
            space_offsets[starts[first]].tolist(),
            space_offsets[starts[last] + scheme.window].tolist(),
        ):
            super_kmer = text[start:end]
            count = seen_counts[super_kmer] = seen_counts.get(super_kmer, 0) + 1
            compressed.append(compress(super_kmer) if count <= 2 else None)
        seen_counts = Counter(
            {
                super_kmer: n
                for super_kmer, n in seen_counts.most_common(MAX_CACHED_STRINGS)
                if n > 1
            }
        )

        keys = docs.select(DOCUMENT_KEY).take(doc_indices[first]).columns
        start_in_text = starts[first] - words.offsets[doc_indices[first]]
        yield [
            *keys,
            start_in_text,
            np.diff(runs),
            minimisers[first],
            positions[first] != positions[last],
            compressed,
        ]


def _find_repeated_ranges(scheme: _DedupConfig, batches: Batches) -> Iterator[list]:
    """Yield the word ranges of repeated windows as `_RANGES_SCHEMA` columns. Input must be sorted by minimiser."""
    decompress = scheme.codec(zstandard.ZstdDecompressor).decompress
    carryover = []
    for batch in batches:
        known_duplicates = batch.filter(batch["packed"].is_null())
        range_ends = (
            known_duplicates["start"].to_numpy()
            + known_duplicates["windows"].to_numpy()
            + scheme.window
            - 1
        )
        yield [
            known_duplicates["doc_id"],
            known_duplicates["text_hash"],
            known_duplicates["start"],
            range_ends,
        ]

        batch = batch.filter(batch["packed"].is_valid())
        for chunk in slices_by_size(batch["windows"].to_numpy(), WINDOWS_PER_SORT):
            super_kmers = _drop_singleton_minimisers(
                pa.concat_batches([*carryover, batch[chunk]])
            )
            words = TokenizedTexts(
                pa.array(
                    map(decompress, to_bytes_list(super_kmers["packed"])),
                    pa.large_binary(),
                )
            )
            starts = window_starts(words.owners, scheme.window)
            codes = words.encode()[0]
            windows = sliding_window_view(codes, scheme.window)[starts].view(
                f"V{codes.itemsize * scheme.window}"
            )
            _, first_indices, inverse, counts = np.unique(
                windows[:, 0], True, True, True
            )

            repeated_starts = starts[counts[inverse] > 1]
            range_starts, range_ends = words.merge(
                repeated_starts, repeated_starts + scheme.window
            )
            row_indices = words.owners[range_starts]
            shift = (
                super_kmers["start"].to_numpy()[row_indices]
                - words.offsets[row_indices]
            )
            yield [
                *super_kmers.select(DOCUMENT_KEY).take(row_indices).columns,
                range_starts + shift,
                range_ends + shift,
            ]

            minimisers = super_kmers["minimiser"].to_numpy()
            first_seen_rows = np.unique(words.owners[starts[first_indices]])
            carryover = [
                super_kmers.take(
                    first_seen_rows[minimisers[first_seen_rows] == minimisers[-1]]
                )
            ]


def _drop_singleton_minimisers(super_kmers: pa.RecordBatch) -> pa.RecordBatch:
    """Drop super-k-mers whose minimiser occurs only once. Keep the last row, which may match the next chunk."""
    run_lengths = np.diff(run_offsets(super_kmers["minimiser"].to_numpy()))
    keep_mask = np.repeat(run_lengths > 1, run_lengths) | super_kmers[
        "is_periodic"
    ].to_numpy(zero_copy_only=False)
    keep_mask[-1] = True
    return super_kmers.filter(keep_mask)


def _remove_ranges(texts: pa.Array, ranges: pa.Array) -> list:
    """Remove the given word ranges from each text and return the `_RESULT_SCHEMA` columns."""
    words = TokenizedTexts(texts)
    base_offsets = np.repeat(
        words.offsets[:-1], ranges.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = words.merge(
        *(base_offsets + bound.to_numpy() for bound in ranges.flatten().flatten())
    )
    byte_starts = words.starts[starts]
    next_word_starts = np.append(words.starts, len(words.data))[ends]
    lengths = (
        np.minimum(next_word_starts, words.byte_offsets[words.owners[starts] + 1])
        - byte_starts
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[expand_ranges(byte_starts, lengths)] = False
    offsets = (
        words.byte_offsets
        - lengths_to_offsets(lengths)[np.searchsorted(byte_starts, words.byte_offsets)]
    )
    deduplicated_texts = from_buffers(words.data[keep_mask], offsets)
    return [
        deduplicated_texts,
        words.counts,
        words.covered(starts, ends),
        words.character_spans(starts, ends),
    ]
