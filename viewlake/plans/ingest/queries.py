"""Entry points that run the ingest jobs on a dataset directory. All writes go to a new scratch folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake.plans.ingest import audits, landing
from viewlake.plans.ingest.publish import publish_folders
from viewlake.session import create_scratch_folder, temporary_folder
from viewlake.sources.broker import BULK_SEGMENT_ROWS, OFFSET_COLUMNS, FolderBroker
from viewlake.sources.bronze import IMPORTED_LOAD, Bronze, bronze_table, is_imported
from viewlake.sources.dataset import Dataset
from viewlake.sources.folders import write_lines
from viewlake.sources.store import Store
from viewlake.streaming.folder_watcher import landed_files, start_folder_watcher
from viewlake.streaming.loader import BATCH_ROWS, FLUSH_INTERVAL, Loader

SEGMENTS_PER_BATCH = 8


@contextmanager
def event_folders(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Unpack the archived ``event_file_lines`` into a temporary folder tree, and yield its root."""
    with temporary_folder(spark, "event-folders") as root:
        write_lines(Dataset(spark, data_dir)["event_file_lines"], root)
        yield root


def publish_event_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the event files, keyed by session, and return the resulting topic messages."""
    broker = FolderBroker(
        spark, create_scratch_folder(spark, "topics"), BULK_SEGMENT_ROWS
    )
    with event_folders(spark, data_dir) as root:
        publish_folders(spark, root, broker)
    return broker.read().selectExpr(
        "src_topic",
        "src_offset as send_order",
        "file_path",
        "cast(msg_key as string)",
        "cast(msg_value as string)",
    )


def bronze_land_stream(
    spark: SparkSession,
    data_dir: str,
    batch_rows: int = BATCH_ROWS,
    interval: timedelta | None = FLUSH_INTERVAL,
) -> DataFrame:
    """Stream the message log into empty bronze tables and return their rows.

    Each micro-batch contains at most ``batch_rows`` messages. Batches run back to back while there
    is a backlog, then once per ``interval``.
    """
    bronze = Bronze(spark, create_scratch_folder(spark, "bronze"))
    with temporary_folder(spark, "topics") as topics_dir:
        broker = FolderBroker(
            spark, topics_dir, max(1, batch_rows // SEGMENTS_PER_BATCH)
        )
        broker.restore(Dataset(spark, data_dir)["topic_messages"])
        loader = Loader(broker, bronze, batch_rows)
        loader.start(interval).processAllAvailable()
        loader.stop()
    return bronze.read().select(
        *OFFSET_COLUMNS, bronze_table().alias("bronze_table"), "data", "ingested_at"
    )


def bronze_land_folders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event files directly into bronze and return the line counts for each file."""
    bronze = Bronze(spark, create_scratch_folder(spark, "bronze"))
    with event_folders(spark, data_dir) as root:
        start_folder_watcher(root, bronze, interval=None).awaitTermination()
    return landed_files(bronze)


def bronze_resume_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of bronze from the message log and return one row per topic, partition and offset."""
    tables = Dataset(spark, data_dir)
    bronze = Bronze(spark, create_scratch_folder(spark, "bronze"))
    bronze.append(tables["bronze_events"], load=IMPORTED_LOAD)
    landing.resume_load(tables["topic_messages"], bronze)
    return (
        bronze.read()
        .groupBy(*OFFSET_COLUMNS)
        .agg(
            F.bool_or(~is_imported()).alias("appended"),
            F.count("*").alias("copies"),
            F.max_by("data", "ingested_at").alias("data"),
        )
    )


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages and return their offsets, rejection reasons and payload sizes."""
    quarantine = Store(spark, create_scratch_folder(spark, "quarantine"))
    landing.quarantine_rejects(Dataset(spark, data_dir)["topic_messages"], quarantine)
    payload_size = F.octet_length("msg_value").cast("long")
    return quarantine.read(landing.REJECTED_TABLE).select(
        *OFFSET_COLUMNS, "reason", payload_size.alias("value_bytes")
    )


def topic_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message counts per topic partition, reconciled with bronze."""
    tables = Dataset(spark, data_dir)
    return audits.reconcile_topics(tables["topic_messages"], tables["bronze_events"])


def bronze_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and ingestion time range of each bronze table."""
    return audits.summarize_table_sizes(Dataset(spark, data_dir)["bronze_events"])


def bronze_newest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently ingested row of each bronze table."""
    return audits.get_latest_rows(Dataset(spark, data_dir)["bronze_events"])


def bronze_duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate events with their counts of distinct offsets and payload versions."""
    return audits.find_duplicate_events(Dataset(spark, data_dir)["bronze_events"])


def bronze_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and unparseable timestamp, numeric and boolean values per topic and field."""
    return audits.profile_field_quality(Dataset(spark, data_dir)["bronze_events"])


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields and JSON types observed in producer payloads."""
    return audits.profile_field_types(Dataset(spark, data_dir)["bronze_events"])
