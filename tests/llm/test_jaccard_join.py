"""Test the Jaccard similarity join against a brute-force all-pairs comparison in Python."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    row_multiset,
    make_docs_df,
    random_words,
    split_on_whitespace,
)
from viewlake.llm import frames, jaccard_join
from viewlake.llm.jaccard_join import drop_near_duplicates, mark_near_duplicates
from viewlake.llm.minhash import VALUE_TYPE, SimilarityConfig
from viewlake.llm.text import buffers


def brute_force(rows):
    tokenized = [split_on_whitespace(ascii_lower(text)) for _, text in rows]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}
        for words in tokenized
    ]
    components = [{index} for index in range(len(rows))]
    degrees = [0] * len(rows)
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(left & right)) and 5 * overlap >= 4 * (
            len(left) + len(right) - overlap
        ):
            degrees[a], degrees[b], merged = (
                degrees[a] + 1,
                degrees[b] + 1,
                components[a] | components[b],
            )
            for member in merged:
                components[member] = merged
    for (doc_id, _), members, degree in zip(rows, components, degrees):
        yield doc_id, min(
            {rows[member][0] for member in members} - {None}, default=None
        ), len(members), degree


def make_near_duplicates():
    rng = random.Random(6)
    base = random_words(rng, 120)
    chain = random_words(rng, 200)
    borderline = random_words(rng, 104)
    texts = [
        [word if rng.random() > 0.015 else f"x{n}" for word in base] for n in range(60)
    ]
    texts += [chain[start : start + 100] for start in range(0, 100, 8)]
    texts += [
        borderline,
        borderline[:84],
        borderline[21:],
        [word.upper() for word in borderline],
        ["too", "short"],
        ["TOO", "short"],
        ["too"],
    ]
    return [(10_000 + n, " ".join(words)) for n, words in enumerate(texts)]


def test_matches_brute_force(spark, sample_rows):
    rows = sample_rows + EDGE_CASE_ROWS + make_near_duplicates()
    assert row_multiset(
        mark_near_duplicates(make_docs_df(spark, rows)).collect()
    ) == row_multiset(brute_force(rows))


def test_matches_brute_force_with_small_blocks_and_no_broadcast(
    spark, monkeypatch, tiny_batches
):
    monkeypatch.setattr(jaccard_join, "BLOCK_SIGNATURES", 6)
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 5)
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    rows = make_near_duplicates()
    assert row_multiset(
        mark_near_duplicates(make_docs_df(spark, rows)).collect()
    ) == row_multiset(brute_force(rows))


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    duplicates = make_near_duplicates()
    canonical_ids = {class_id for _, class_id, _, _ in brute_force(duplicates)}
    # Document 9007 differs from 9006 only in ASCII case.
    expected = [row for row in duplicates if row[0] in canonical_ids] + [
        row for row in set(EDGE_CASE_ROWS) if row[0] != 9007
    ]
    assert row_multiset(
        drop_near_duplicates(
            make_docs_df(
                spark, duplicates + EDGE_CASE_ROWS + [(None, duplicates[0][1])]
            )
        ).collect()
    ) == row_multiset(expected)


def test_minimum_match_counts_agree_with_beta_posterior():
    config = SimilarityConfig(tolerance=1e-3)
    grid = np.linspace(0, 1, 200_001)

    def posterior(num_matches, num_compared):
        density = grid**num_matches * (1 - grid) ** (num_compared - num_matches)
        return density[grid >= 0.8].sum() / density.sum()

    for hash_slice, min_matches in config.looks:
        assert (
            posterior(min_matches - 1, hash_slice.stop)
            < 1e-3
            <= posterior(min_matches, hash_slice.stop)
        )


def test_pruning_keeps_pairs_at_threshold_and_drops_pairs_at_half_threshold():
    rng, config = random.Random(7), SimilarityConfig()
    base_docs = [random_words(rng, 104, 10**6) for _ in range(2000)]
    texts = pa.array(
        [" ".join(words[:length]) for length in (104, 84, 44) for words in base_docs]
    )
    signatures = buffers(config.sketch(texts)[1])[0].view(VALUE_TYPE).reshape(6000, -1)
    base_indices = np.arange(2000)
    assert abs((signatures[:2000] == signatures[2000:4000]).mean() - 0.8) < 0.005
    assert len(config.prune(signatures, base_indices, base_indices + 2000)[0]) == 2000
    assert len(config.prune(signatures, base_indices, base_indices + 4000)[0]) == 0
