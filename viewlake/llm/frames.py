"""Spark helpers shared by the operators: document keys, column passthrough and Arrow UDF execution."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewlake.llm.text import text_slices
from viewlake.operators.joins import lookup_join
from viewlake.session import materialize, temporary_settings, distribute_package

# Composite key that identifies a document. The text hash matters only when ids are null or duplicated.
DOCUMENT_KEY = ["doc_id", "text_hash"]
SPANS = "array<struct<start: long, end: long>>"

# Maximum row count for broadcasting a narrow numeric table; larger tables are shuffled.
BROADCAST_ROWS = 1_000_000

# Maximum Arrow batch size sent to Python. Spark's default 64 MB batches are copied several times in both the JVM and Python.
BATCH_BYTES = 8 << 20

Batches = Iterator[pa.RecordBatch]


def document_key() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def sanitize_text(name: str = "text") -> Column:
    """Return a text column with nulls converted to empty strings and malformed UTF-8 replaced."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only. All-ASCII text uses ``lower``, which is equivalent there and much faster."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, letters.upper(), letters)
    )


def row_struct() -> Column:
    """Pack all columns into one struct to avoid name collisions with an operator's own columns."""
    return F.struct("*").alias("row")


def unpack_row_struct(rows: DataFrame, *results: Column | str) -> DataFrame:
    """Select the columns packed by `row_struct`, followed by ``results``, which replace any of the same name."""
    rows = rows.select("row", *results)
    result_columns = rows.columns[1:]
    input_columns = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return rows.select(
        *(F.col("row")[name] for name in input_columns), *result_columns
    ).toDF(*input_columns, *result_columns)


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Pack ``docs`` with `row_struct` and left-join ``results`` on `DOCUMENT_KEY`, using null-safe equality."""
    return lookup_join(
        docs.select(row_struct(), *document_key()),
        results,
        DOCUMENT_KEY,
        match_nulls=True,
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Broadcast ``rows``, a materialized numeric table, if it is small enough, to avoid shuffling the other join side."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def settle(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory and immediately clean up the upstream shuffle files."""
    with temporary_settings(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        with_shuffle_cleanup = rows.select("*")
    return materialize(with_shuffle_cleanup)


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def prepare_workers(spark: SparkSession) -> None:
    """Distribute the package to the workers, and limit the Arrow batch size if the session has not set a limit."""
    distribute_package(spark)
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(config_key, spark.conf.get(config_key, str(BATCH_BYTES)))


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields the columns of ``schema`` as lists or arrays."""
    prepare_workers(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if len(batch)):
            yield _to_record_batch(columns, arrow_schema)
        # The worker is reused and would otherwise retain this task's peak memory.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(run, schema)


def map_texts(
    rows: DataFrame, func: Callable[..., Sequence], schema: str, *inputs: Column
) -> Column:
    """Build a struct column by applying ``func`` to size-bounded slices of ``inputs``. The first input must be text."""
    prepare_workers(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(*arrays: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(func(*(array[chunk] for array in arrays)), arrow_schema)
            for chunk in text_slices(arrays[0])
        ]
        return pa.concat_arrays(
            [
                pa.array([], pa.struct(arrow_schema)),
                *(batch.to_struct_array() for batch in batches),
            ]
        )

    # Marked non-deterministic only to stop the optimizer from re-evaluating the UDF in a downstream filter.
    return F.arrow_udf(run, schema).asNondeterministic()(*inputs)


def annotate(
    docs: DataFrame, func: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Add the columns of ``schema``, computed from each document's full text, without a shuffle."""
    annotations_struct = map_texts(docs, func, schema, sanitize_text()).alias("found")
    return unpack_row_struct(docs.select(row_struct(), annotations_struct), "found.*")
