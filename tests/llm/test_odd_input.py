"""Test every operator and pipeline stage with nulls, duplicate rows, column name collisions and empty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    row_multiset,
    make_docs_df,
)
from viewlake.llm.decontamination import find_contamination
from viewlake.llm.exact_dedup import mark_exact_duplicates
from viewlake.llm.fragments import read_tokenizer_file
from viewlake.llm.jaccard_join import mark_near_duplicates
from viewlake.llm.language_id import identify_languages, train_language_model
from viewlake.llm.line_dedup import remove_repeated_lines
from viewlake.llm.substring_dedup import remove_repeated_substrings
from viewlake.llm.token_counts import count_tokens
from viewlake.llm.toxicity import score_toxicity, train_toxicity_model
from viewlake.llm.url_filter import classify_urls

RESULT_COLUMNS = [
    "SCORE",
    "n_words",
    "n_removed",
    "n_tokens",
    "verdict",
    "kept",
    "class_id",
    "contaminated",
]

ANNOTATORS = {
    "urls": lambda docs: classify_urls(
        docs.withColumn("url", F.concat(F.lit("x://"), "text")),
        docs.selectExpr("text as host", "lang as path", "'block' as verdict"),
    ),
    "toxicity": lambda docs: score_toxicity(
        docs,
        train_toxicity_model(
            docs, docs.selectExpr("doc_id", "doc_id % 2 as toxic"), steps=2
        ),
    ),
    "passages": remove_repeated_substrings,
    "contamination": lambda docs: find_contamination(
        docs, docs.selectExpr("doc_id as item_id", "lang as text")
    ),
    "lines": remove_repeated_lines,
    "languages": lambda docs: identify_languages(docs, train_language_model(docs)),
    "tokens": lambda docs: count_tokens(
        docs, read_tokenizer_file("piece_bpe_32k.model")
    ),
}
OPERATORS = {
    **ANNOTATORS,
    "exact copies": mark_exact_duplicates,
    "near copies": mark_near_duplicates,
}


@pytest.fixture(scope="module")
def docs(spark):
    # Deliberately invalid UTF-8.
    malformed_df = spark.sql(
        "select 9100L as doc_id, cast(x'6f6b20ff20c3' as string) as text"
    )
    df = (
        make_docs_df(spark, EDGE_CASE_ROWS)
        .unionByName(malformed_df)
        .withColumn("lang", F.expr("if(doc_id < 9011, 'en', null)"))
    )
    return df.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in CONFLICTING_COLUMN_NAMES + RESULT_COLUMNS
        ),
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_one_row_per_input_row(docs, name):
    result = OPERATORS[name](docs)
    rows = result.collect()
    assert row_multiset([row.doc_id] for row in rows) == row_multiset(
        docs.select("doc_id").collect()
    )
    assert len({column.lower() for column in result.columns}) == len(result.columns)
    if name in ANNOTATORS:
        assert {row[column] for row in rows for column in CONFLICTING_COLUMN_NAMES} == {
            "mine"
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_no_rows_for_empty_input(docs, name):
    assert OPERATORS[name](docs.limit(0)).collect() == []


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("language_id", [9001, 9002, 9003, None, 9009]),
        ("exact_dedup", [9001, None, 9004, 9006]),
        ("jaccard_join", [9004, 9007]),
        ("decontamination", []),
    ],
)
def test_filter_stage_returns_retained_rows_unchanged(
    spark, docs, sample_dir, name, dropped
):
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, sample_dir)
    before = row_multiset(docs.collect())
    after = row_multiset(result.collect())
    assert result.dtypes == docs.dtypes and not after - before
    assert row_multiset(row[:1] for row in (before - after).elements()) == row_multiset(
        [doc_id] for doc_id in dropped
    )


def test_packing_stage_includes_every_row(spark, docs, sample_dir):
    first_pieces = corpus_pipeline.pack_documents(spark, docs, sample_dir).filter(
        "start = 0"
    )
    assert row_multiset(first_pieces.select("doc_id").collect()) == row_multiset(
        docs.select("doc_id").collect()
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_returns_no_rows_for_empty_input(spark, docs, sample_dir, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](spark, docs.limit(0), sample_dir).collect()
        == []
    )
