"""Tests for substring deduplication against a brute-force Python count of every word window."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    row_multiset,
    make_docs_df,
    random_words,
    split_on_whitespace,
)
from viewlake.llm import substring_dedup
from viewlake.llm.substring_dedup import remove_repeated_substrings


def brute_force(rows, window):
    words_per_doc = [split_on_whitespace(text) for _, text in rows]
    ngrams_per_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in words_per_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, words_per_doc, ngrams_per_doc):
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def outcome(spark, rows, window):
    result = remove_repeated_substrings(make_docs_df(spark, rows), window).collect()
    return row_multiset(
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            " ".join(split_on_whitespace(row.text)),
        )
        for row in result
    )


def test_preserves_whitespace_and_reports_spans_in_original_text(spark):
    rows = [(1, "é\ta b  c\nz"), (2, " a\nb c"), (3, "a B c"), (4, None)]
    result = {
        row.doc_id: row
        for row in remove_repeated_substrings(make_docs_df(spark, rows), 3).collect()
    }
    assert [result[doc_id].text for doc_id in (1, 2, 3, 4)] == [
        "é\tz",
        " ",
        "a B c",
        None,
    ]
    assert list(map(tuple, result[1].removed_spans)) == [(2, 8)]


def test_matches_brute_force_around_the_window_length(spark, sample_rows):
    rng, synthetic_docs = random.Random(3), []
    for length in (34, 35, 36, 120):
        passage = random_words(rng, length)
        synthetic_docs += [
            random_words(rng, rng.randint(0, 50))
            + passage
            + random_words(rng, rng.randint(0, 50))
            for _ in "ab"
        ]
    synthetic_docs += [
        random_words(rng, 20) + passage + random_words(rng, 20) for _ in range(100)
    ]
    synthetic_docs += [
        random_words(rng, period) * repeats
        for period, repeats in ((1, 35), (1, 36), (7, 5), (7, 6), (40, 2))
    ]
    rows = (
        sample_rows
        + EDGE_CASE_ROWS
        + [(10_000 + n, " ".join(words)) for n, words in enumerate(synthetic_docs)]
    )
    assert outcome(spark, rows, 35) == row_multiset(brute_force(rows, 35))


@pytest.mark.parametrize("window, vocabulary", [(1, 3000), (7, 3)])
def test_buckets_larger_than_a_batch_are_counted_exactly(
    spark, tiny_batches, window, vocabulary
):
    rng = random.Random(window)
    rows = [
        (n, " ".join(random_words(rng, rng.randint(0, 40), vocabulary)))
        for n in range(60)
    ] + EDGE_CASE_ROWS[:9]
    assert outcome(spark, rows, window) == row_multiset(brute_force(rows, window))


def test_shared_boilerplate_does_not_cause_bucket_skew(spark):
    rng = random.Random(4)
    boilerplate = random_words(rng, 30)
    rows = [
        (n, " ".join(random_words(rng, 40) + boilerplate + random_words(rng, 40)))
        for n in range(300)
    ]
    docs_df = make_docs_df(spark, rows).selectExpr("*", "0L as text_hash")
    config = substring_dedup._DedupConfig(
        35, 4, substring_dedup._find_frequent_phrases(docs_df, 4), b""
    )
    minimisers = [
        columns[4]
        for columns in substring_dedup._build_super_kmers(
            config, docs_df.toArrow().to_batches()
        )
    ]
    assert np.unique(np.concatenate(minimisers), return_counts=True)[1].max() < 10
