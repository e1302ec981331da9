"""Test line deduplication against a sequential, single-pass reference implementation."""

from __future__ import annotations

import random

from tests.llm.corpora import EDGE_CASE_ROWS, row_multiset, make_docs_df
from viewlake.llm.line_dedup import remove_repeated_lines


def brute_force(rows):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        lines, removed_indices = text.split("\n") if text else [], set()
        non_blank_lines = [
            (i, line.strip(" \t\r"))
            for i, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        for first, second, third in zip(
            non_blank_lines, non_blank_lines[1:], non_blank_lines[2:]
        ):
            if (first[1], second[1], third[1]) in seen:
                removed_indices.update(range(first[0], third[0] + 1))
            seen.add((first[1], second[1], third[1]))
        deduped_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results[doc_id, text] = (doc_id, deduped_text, len(lines), len(removed_indices))
    return [results[row] for row in rows]


def test_removes_later_duplicate_windows_and_merges_ranges(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\n\nb \r\nc\nd\ny\nb\nc\nd"), (3, "a\nb\nz")]
    result = {
        row.doc_id: row
        for row in remove_repeated_lines(make_docs_df(spark, rows)).collect()
    }
    assert [result[doc_id].text for doc_id in (1, 2, 3)] == [
        "a\nb\nc\nd",
        "x\ny",
        "a\nb\nz",
    ]
    assert list(map(tuple, result[2].removed_lines)) == [(1, 6), (7, 10)]


def test_matches_brute_force(spark, sample_rows):
    rng = random.Random(2)
    lines = ["", " ", "a", "b", "c", " c", "d", "e", "f", "g", "h", "ab"]
    random_rows = [
        (10_000 + n, "\n".join(rng.choices(lines, k=rng.randint(0, 25))))
        for n in range(150)
    ]
    rows = sample_rows + EDGE_CASE_ROWS + random_rows + [(20_000, "again\n" * 20_000)]
    result = remove_repeated_lines(make_docs_df(spark, rows)).select(
        "doc_id", "text", "n_lines", "n_removed"
    )
    assert row_multiset(result.collect()) == row_multiset(brute_force(rows))
