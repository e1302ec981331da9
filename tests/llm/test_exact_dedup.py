"""Test exact deduplication against a brute-force group-by in Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_ROWS, ascii_lower, row_multiset, make_docs_df
from viewlake.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from viewlake.llm.ranges import RangeBoundaries


def brute_force(rows, select_id):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[ascii_lower(text)].append(doc_id)
    for text, ids in ids_by_text.items():
        canonical_id = select_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        for i, doc_id in enumerate(ids):
            yield doc_id, canonical_id, len(ids), i == ids.index(
                canonical_id
            ), hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("keep, best", [("smallest", min), ("largest", max)])
def test_matches_brute_force_when_hot_keys_span_range_partitions(
    spark, sample_rows, keep, best
):
    hot_key_rows = [
        (10_000 + n, "Hot Text" if n % 2 else "hot TEXT") for n in range(300)
    ] + [(None, "hot text")]
    shared_prefix_rows = [(20_000 + n, "p" * 200 + str(n % 40)) for n in range(200)]
    rows = (
        sample_rows
        + EDGE_CASE_ROWS
        + hot_key_rows
        + shared_prefix_rows
        + [hot_key_rows[0], hot_key_rows[299]]
    )
    assert row_multiset(
        mark_exact_duplicates(make_docs_df(spark, rows), keep).collect()
    ) == row_multiset(brute_force(rows, best))


def test_drop_exact_duplicates_keeps_one_unchanged_row_per_text(spark):
    rows = [(3, "Ab"), (1, "aB"), (1, "aB"), (2, "É"), (4, "é"), (5, None), (6, "")]
    assert row_multiset(
        drop_exact_duplicates(make_docs_df(spark, rows)).collect()
    ) == row_multiset([(1, "aB"), (2, "É"), (4, "é"), (5, None)])


def test_range_boundaries_balance_partitions_under_key_skew(spark):
    df = spark.range(20_000).withColumn(
        "key", F.expr("if(id % 2 = 0, 'hot', md5(string(id)))")
    )
    boundaries = RangeBoundaries.sample(df, F.col("key"), F.col("id"))
    sizes = [
        row["count"]
        for row in df.groupBy(boundaries.range_of(F.col("key"), F.col("id")))
        .count()
        .collect()
    ]
    assert len(sizes) == 8 and max(sizes) < 1.6 * 20_000 / 8
