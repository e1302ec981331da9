"""Test decontamination against a brute-force n-gram lookup in Python. Benchmark items are synthetic."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    row_multiset,
    make_docs_df,
    random_words,
)
from viewlake.llm.decontamination import drop_contaminated, find_contamination


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + 13])].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = split(text)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if (ngram := tuple(words[start : start + size])) in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        ids = ",".join(sorted(map(str, matched_ids - {None})))
        yield doc_id, len(words), len(hit_positions), ids, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("automaton_text_bytes", [1 << 20, 700])
def test_single_and_multi_pass_match_brute_force(spark, automaton_text_bytes):
    rng = random.Random(5)
    items = [
        (n, " ".join(random_words(rng, length)))
        for n, length in enumerate([2, 5, 12, 13, 14, 40] * 3)
    ]
    items += [
        (30, items[5][1]),
        items[4],
        (None, "any ID"),
        (31, None),
        (32, " ?! "),
        (33, "猫が好き 🙂"),
    ]
    rows = list(EDGE_CASE_ROWS)
    for n in range(200):
        words = random_words(rng, rng.choice([0, 5, 250]))
        for _ in range(rng.randint(0, 3)):
            words += (
                items[rng.randrange(18)][1]
                .upper()
                .split()[rng.randint(0, 1) : rng.choice([9, 20, 40])]
            )
        rows.append((10_000 + n, rng.choice([" ", ", ", "\n_"]).join(words)))
    result = find_contamination(
        make_docs_df(spark, rows),
        benchmark(spark, items),
        automaton_text_bytes=automaton_text_bytes,
    )
    result = result.selectExpr(
        "doc_id", "n_words", "n_hit", "array_join(item_ids, ',')", "contaminated"
    )
    assert row_multiset(result.collect()) == row_multiset(brute_force(rows, items))


def test_question_and_answer_matches_use_original_offsets(spark):
    items = spark.createDataFrame(
        [("q1", "Wie groß ist's?", "Sehr groß")], "item_id string, q string, a string"
    )
    text = "Ähm… also: WIE groß,\nist's? Nun, sehr   groß! Sehr große Frage."
    row = find_contamination(
        make_docs_df(spark, [(1, text)]), items, fields=["q", "a"]
    ).first()
    assert [text[start:end] for start, end in row.hit_spans] == [
        "WIE groß,\nist's",
        "sehr   groß",
    ]
    assert row.item_ids == ["q1"]


def test_matches_do_not_cross_document_boundaries(spark):
    docs = spark.createDataFrame(
        [(1, "so one"), (2, "two then")], "doc_id long, text string"
    ).coalesce(1)
    assert [
        row.n_hit
        for row in find_contamination(
            docs, benchmark(spark, [(1, "one two")])
        ).collect()
    ] == [0, 0]


def test_five_percent_contamination_threshold_is_inclusive(spark):
    rows = [(1, "key" + " other" * 19), (2, "key" + " other" * 20), (3, None)]
    assert row_multiset(
        drop_contaminated(
            make_docs_df(spark, rows), benchmark(spark, [(1, "key")])
        ).collect()
    ) == row_multiset(rows[1:])
    assert (
        drop_contaminated(make_docs_df(spark, rows), benchmark(spark, [])).count() == 3
    )
