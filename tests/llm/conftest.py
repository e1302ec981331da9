"""Fixtures for the corpus operators."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from viewlake.session import temporary_settings


@pytest.fixture(scope="session")
def sample_rows(data_root) -> list[tuple[int, str]]:
    documents = pq.read_table(data_root / "sf0.001" / "documents.parquet")
    return list(zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist()))


@pytest.fixture
def tiny_batches(spark):
    """Reduce the Arrow batch size so that groups span batch boundaries."""
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        yield
