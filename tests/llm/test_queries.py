"""Tests for the corpus queries and pipeline on the sample tables."""

from __future__ import annotations

import zlib
from itertools import groupby

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparison import assert_same_table
from tests.llm.corpora import EDGE_CASE_ROWS
from viewlake.llm import queries, sql
from viewlake.llm.fragments import read_tokenizer_file

TABLES = {
    "documents": ("doc_id", "text"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url"),
}


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory, data_root) -> str:
    """Copy the smallest tables, appending null, blank and other edge-case texts and URLs with new IDs."""
    data_dir = tmp_path_factory.mktemp("odd")
    edge_case_texts = [text for _, text in EDGE_CASE_ROWS if len(text or "") < 10_000]
    for name, (id_column, text_column) in TABLES.items():
        table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        extra_rows = [
            {id_column: 9000 + i, text_column: text}
            for i, text in enumerate(edge_case_texts)
        ]
        pq.write_table(
            pa.Table.from_pylist(table.to_pylist() + extra_rows, table.schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLES:
        connection.sql(f"create table {name} as from '{data_dir}/{name}.parquet'")
    return connection


@pytest.mark.parametrize(
    "name",
    [
        "exact_copies",
        "url_verdicts",
        "repeated_passages",
        "benchmark_overlap",
        "near_copy_classes",
    ],
)
@pytest.mark.parametrize("dataset", ["sample_dir", "odd_dir"])
def test_query_matches_sql(spark, request, dataset, name):
    data_dir = request.getfixturevalue(dataset)
    expected = connect_duckdb(data_dir).sql(getattr(sql, name.upper())).to_arrow_table()
    assert_same_table(getattr(queries, name)(spark, data_dir).toArrow(), expected)


def test_pipeline_packs_exactly_the_deduplicated_and_decontaminated_documents(
    spark, sample_dir
):
    connection = connect_duckdb(sample_dir)
    for rejected_sql in (
        f"({sql.EXACT_COPIES}) where not kept",
        f"({sql.NEAR_COPY_CLASSES}) where doc_id != class_id",
        f"({sql.BENCHMARK_OVERLAP}) where contaminated",
    ):
        assert connection.execute(
            f"delete from documents where doc_id in (select doc_id from {rejected_sql})"
        ).fetchone()[0]
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(queries.PACKING_TOKENIZER))
    texts = dict(connection.sql("select doc_id, text from documents").fetchall())

    chunks = sorted(corpus_pipeline.run(spark, sample_dir).collect())
    assert {chunk.doc_id for chunk in chunks} == set(texts)
    for doc_id, doc_chunks in groupby(chunks, lambda chunk: chunk.doc_id):
        token_ids = np.array(
            [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 0], "<u4"
        )
        offset = 0
        for chunk in doc_chunks:
            assert (chunk.start, chunk.doc_tokens) == (offset, len(token_ids))
            offset += chunk.length
            assert (chunk.ids, chunk.ids_crc32) == (
                token_ids[chunk.start : offset].tobytes(),
                zlib.crc32(chunk.ids),
            )
        assert offset == len(token_ids)


def test_failed_pipeline_resumes_after_last_completed_stage(
    spark, sample_dir, tmp_path
):
    def make_filter(condition):
        return lambda spark, docs_df, data_dir: docs_df.filter(condition)

    failing_filter = make_filter(
        "if(doc_id < 500, true, raise_error('stopped halfway'))"
    )
    first_stage = ("even", make_filter("doc_id % 2 = 0"))
    second_stage = ("threefold", make_filter("doc_id % 3 = 0"))
    with pytest.raises((PySparkException, Py4JJavaError), match="stopped halfway"):
        corpus_pipeline.write_stages(
            spark,
            sample_dir,
            str(tmp_path),
            [first_stage, ("threefold", failing_filter)],
        )
    assert [stage_dir.name for stage_dir in tmp_path.iterdir()] == ["even"]

    result_df = corpus_pipeline.write_stages(
        spark, sample_dir, str(tmp_path), [("even", failing_filter), second_stage]
    )
    doc_ids = pq.read_table(f"{sample_dir}/documents.parquet")["doc_id"].to_pylist()
    assert sorted(row.doc_id for row in result_df.collect()) == sorted(
        doc_id for doc_id in doc_ids if doc_id % 6 == 0
    )
