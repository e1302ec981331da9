"""Helpers for starting streaming queries with exactly-once batch writes."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from viewlake.session import cached, temporary_settings
from viewlake.sources.files import Location
from viewlake.sources.store import Store, Transaction

DEFAULT_TRIGGER_INTERVAL = timedelta(minutes=1)
# Number of batches between merges of a job's pending rows: six hours at the default trigger interval.
MAINTENANCE_INTERVAL_BATCHES = 360

_STREAM_SETTINGS = {
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
    # Keep state on disk instead of the heap, and upload only its changelog with each batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # No job waits for the watermark to emit rows, so no-data micro-batches are unnecessary.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
# A query copies the session config at startup, so the overrides apply only under this lock. Batch jobs do not read them.
_START_LOCK = threading.Lock()


def start_stream(
    stream_df: DataFrame,
    checkpoint: Location,
    process_batch: Callable[[DataFrame, str], None],
    interval: timedelta | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch, batch_name)`` for each batch. Names are stable across retries."""
    spark = stream_df.sparkSession

    def process_named_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        process_batch(batch, f"{query_id}-{batch_id:010d}")

    trigger = (
        {"availableNow": True}
        if interval is None
        else {"processingTime": f"{interval.total_seconds()} seconds"}
    )
    writer = stream_df.writeStream.outputMode(output_mode).trigger(**trigger)
    with _START_LOCK, temporary_settings(spark, _STREAM_SETTINGS):
        return writer.foreachBatch(process_named_batch).start(
            checkpointLocation=str(checkpoint)
        )


def start_stream_to_store(
    stream_df: DataFrame,
    store: Store,
    job: str,
    process_batch: Callable[[Transaction, DataFrame], None],
    interval: timedelta | None,
    *,
    stateful: bool = False,
    reads_once: bool = False,
    upkeep: Callable[[Transaction], object] | None = None,
    upkeep_every: int = MAINTENANCE_INTERVAL_BATCHES,
) -> StreamingQuery:
    """Write each batch to a store in one transaction, running ``upkeep`` every ``upkeep_every`` batches.

    Writes are idempotent: the batch name is committed with its changes, so a committed batch that Spark
    replays after a failure is skipped. A ``stateful`` stream runs in update output mode. Set ``reads_once``
    to skip caching when ``process_batch`` reads each row at most once.
    """

    def process_idempotently(batch: DataFrame, batch_name: str) -> None:
        batch_context = (
            _materialize_batch(batch, store)
            if stateful
            else nullcontext(batch) if reads_once else cached(batch)
        )
        with batch_context as batch_df, store.transaction() as txn:
            if txn.marks.get(job) != batch_name and (reads_once or batch_df.count()):
                txn.marks[job] = batch_name
                process_batch(txn, batch_df)
                batch_count = txn.marks[f"{job}-batches"] = (
                    txn.marks.get(f"{job}-batches", 0) + 1
                )
                if upkeep and batch_count % upkeep_every == 0:
                    upkeep(txn)

    return start_stream(
        stream_df,
        get_checkpoint_location(store, job),
        process_idempotently,
        interval,
        "update" if stateful else "append",
    )


def get_checkpoint_location(store: Store, job: str) -> Location:
    """Return a job's checkpoint location, kept inside its output store so both are copied and restored together."""
    return store.root / "_checkpoints" / job


@contextmanager
def _materialize_batch(batch: DataFrame, store: Store) -> Iterator[DataFrame]:
    """Materialize a batch to Parquet so that it updates stream state exactly once, even if the batch is skipped.

    Caching cannot guarantee a single evaluation. Reading back through the store's session also restores
    adaptive query execution, which Spark disables for stateful streams.
    """
    with store.root.draft() as temp_dir:
        batch.write.parquet(str(temp_dir / "batch"))
        yield store.spark.read.schema(batch.schema).parquet(str(temp_dir / "batch"))
