"""Benchmark contamination detection using an Aho-Corasick automaton.

The automaton holds every word n-gram of the normalised benchmark items. Each task normalises its texts,
scans them once, and maps the matches back to offsets in the original. The corpus is never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake.llm.frames import (
    SPANS,
    map_texts,
    settle,
    unpack_row_struct,
    sanitize_text,
    row_struct,
)
from viewlake.llm.text import ASCII_NON_ALPHANUMERIC, TokenizedTexts

WINDOW_WORDS = 13
# A document is contaminated if at least 1 / CONTAMINATED_ONE_IN of its words match the benchmark.
CONTAMINATED_ONE_IN = 20
# Maximum benchmark text per automaton. The automaton uses up to 500 times as much memory in each worker.
AUTOMATON_TEXT_BYTES = 512 << 10

_MATCHES_SCHEMA = f"n_words long, n_hit long, item_ids array<string>, hit_spans {SPANS}, hit_words {SPANS}"

BenchmarkItems = tuple[tuple[str | None, str], ...]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    max_words_per_hit: int = CONTAMINATED_ONE_IN,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids``, ``hit_spans`` and ``contaminated``.

    ``benchmark`` has an ``item_id`` and the text columns ``fields``, such as a question and its
    answer. Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
    An n-gram is ``window`` consecutive words of a field, or the whole field if it is shorter. A word in
    a document is a hit if it is part of a matching n-gram. ``item_ids`` are the sorted, distinct ids
    of the matched items, as strings. ``hit_spans`` are end-exclusive character offsets.

    Null and empty texts have no words in either input. An item with a null id produces hits but is not
    listed. Duplicate documents are each scanned, and duplicate items count once. A benchmark larger than
    ``automaton_text_bytes`` is split into chunks and takes one pass per chunk, with the same result.
    """
    scanned = _scan_documents(
        docs, benchmark, fields, window, max_words_per_hit, automaton_text_bytes
    )
    return unpack_row_struct(
        scanned,
        "found.n_words",
        "found.n_hit",
        "found.item_ids",
        "found.hit_spans",
        "contaminated",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    max_words_per_hit: int = CONTAMINATED_ONE_IN,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated and return the rest unchanged."""
    return unpack_row_struct(
        _scan_documents(
            docs, benchmark, fields, window, max_words_per_hit, automaton_text_bytes
        ).filter("not contaminated")
    )


def _scan_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str],
    window: int,
    max_words_per_hit: int,
    max_bytes: int,
) -> DataFrame:
    sc = docs.sparkSession.sparkContext
    df = docs.select(
        row_struct(), F.lit(None).cast(f"struct<{_MATCHES_SCHEMA}>").alias("found")
    )
    for chunk_index, items in enumerate(_chunk_benchmark(benchmark, fields, max_bytes)):
        df = settle(df) if chunk_index else df
        inputs = (
            sanitize_text("row.text"),
            F.col("found.item_ids"),
            F.col("found.hit_words"),
        )
        scan = partial(_scan_texts, sc.broadcast(items), window)
        df = df.withColumn("found", map_texts(df, scan, _MATCHES_SCHEMA, *inputs))
    n_hit = F.col("found.n_hit")
    return df.withColumn(
        "contaminated",
        (n_hit > 0) & (max_words_per_hit * n_hit >= F.col("found.n_words")),
    )


def _chunk_benchmark(
    benchmark: DataFrame, fields: Sequence[str], max_bytes: int
) -> Iterator[BenchmarkItems]:
    """Yield at least one chunk of items, each with at most ``max_bytes`` of text or a single oversized item."""
    texts = benchmark.select(
        F.col("item_id").cast("string"), F.explode(F.array(*map(sanitize_text, fields)))
    )
    chunk, chunk_bytes = [], 0
    for item_id, text in texts.distinct().toLocalIterator():
        item_bytes = len(text.encode()) + 1
        if chunk and chunk_bytes + item_bytes > max_bytes:
            yield tuple(chunk)
            chunk, chunk_bytes = [], 0
        chunk.append((item_id, text))
        chunk_bytes += item_bytes
    yield tuple(chunk)


def _normalise(texts: pa.Array) -> tuple[TokenizedTexts, str, np.ndarray]:
    """Return the tokenized words, their joined text with one character per byte, and the offsets of its spaces."""
    words = TokenizedTexts(texts, ASCII_NON_ALPHANUMERIC, lower=True)
    joined, space_offsets = words.joined()
    return words, joined.decode("latin-1"), space_offsets


@lru_cache(maxsize=1)
def _automaton(items: BenchmarkItems, window: int) -> ahocorasick.Automaton:
    """Map each n-gram to its word count and item ids. Patterns are space-padded so that only whole words match."""
    words, text, space_offsets = _normalise(
        pa.array([text for _, text in items], pa.string())
    )
    automaton = ahocorasick.Automaton()
    for (item_id, _), first_word, word_count in zip(
        items, words.offsets.tolist(), words.counts.tolist()
    ):
        ngram_size = min(word_count, window)
        for start in (
            range(first_word, first_word + word_count - ngram_size + 1)
            if word_count
            else ()
        ):
            pattern = text[space_offsets[start] : space_offsets[start + ngram_size] + 1]
            if pattern not in automaton:
                automaton.add_word(pattern, (ngram_size, set()))
            automaton.get(pattern)[1].add(item_id)
    automaton.make_automaton()
    return automaton


def _scan_texts(
    items: Broadcast,
    window: int,
    texts: pa.Array,
    known_items: pa.Array,
    known_words: pa.Array,
) -> list:
    """Return the columns of `_MATCHES_SCHEMA`, merging in the matches from earlier passes."""
    automaton = _automaton(items.value, window)
    words, text, space_offsets = _normalise(texts)
    matches = list(automaton.iter(text)) if len(automaton) else []
    ends = np.searchsorted(space_offsets, [end for end, _ in matches])
    starts = ends - np.array([ngram_size for _, (ngram_size, _) in matches], np.int64)
    within_text = np.flatnonzero(words.owners[starts] == words.owners[ends - 1])
    starts = starts[within_text]
    ends = ends[within_text]

    item_ids_by_row = defaultdict(
        set, {row: set(ids) for row, ids in enumerate(known_items.to_pylist()) if ids}
    )
    for row, match_index in zip(words.owners[starts].tolist(), within_text.tolist()):
        item_ids_by_row[row] |= matches[match_index][1][1]

    base_offsets = np.repeat(
        words.offsets[:-1], known_words.value_lengths().fill_null(0).to_numpy()
    )
    known_starts, known_ends = (
        base_offsets + bound.to_numpy() for bound in known_words.flatten().flatten()
    )
    starts, ends = words.merge(
        np.concatenate([starts, known_starts]), np.concatenate([ends, known_ends])
    )
    base_offsets = words.offsets[words.owners[starts]]
    word_spans = pa.StructArray.from_arrays(
        [starts - base_offsets, ends - base_offsets], ["start", "end"]
    )
    return [
        words.counts,
        words.covered(starts, ends),
        [
            sorted(item_ids_by_row[row] - {None}) if row in item_ids_by_row else []
            for row in range(len(texts))
        ],
        words.character_spans(starts, ends),
        pa.ListArray.from_arrays(np.searchsorted(starts, words.offsets), word_spans),
    ]
