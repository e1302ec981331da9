"""Incremental ingestion of event files directly into bronze, without a message broker."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewlake.functions.measures import totals, translate
from viewlake.plans.ingest.publish import filter_well_formed, with_send_order
from viewlake.sources.bronze import Bronze
from viewlake.sources.folders import read_lines_stream
from viewlake.sources.store import Store, Transaction
from viewlake.sources.upserts import compact_partitions
from viewlake.streaming.runner import start_stream_to_store

POLL_INTERVAL = timedelta(minutes=1)

# File records use a partition ID that no broker uses, so their offsets never collide with message offsets.
FILE_PARTITION = -1

_JOB_NAME = "folder-watcher"
_AUDIT_TABLE = "landed_files"
_AUDIT_SCHEMA = (
    "file_path string, src_topic string, "
    "total_lines bigint, blank_lines bigint, landed_lines bigint, malformed_lines bigint"
)


def start_folder_watcher(
    root: str,
    bronze: Bronze,
    interval: timedelta | None = POLL_INTERVAL,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append the well-formed lines of new event files under ``root`` to bronze, recording line counts for auditing."""
    bronze.create_tables()
    audit_store = _ledger(bronze)
    with audit_store.transaction() as setup_txn:
        setup_txn.declare(_AUDIT_TABLE, _AUDIT_SCHEMA)

    def ingest_batch(txn: Transaction, batch_df: DataFrame) -> None:
        next_offsets = dict(
            txn[_AUDIT_TABLE].groupBy("src_topic").sum("landed_lines").collect()
        )
        first_offset = F.coalesce(translate(F.col("src_topic"), next_offsets), F.lit(0))
        offset_columns = {
            "src_partition": F.lit(FILE_PARTITION),
            "src_offset": first_offset + F.col("send_order"),
        }
        bronze_df = (
            with_send_order(filter_well_formed(batch_df))
            .withColumns(offset_columns)
            .withColumnRenamed("text", "data")
        )
        bronze.append(bronze_df, load=txn.marks[_JOB_NAME])
        txn.append(_AUDIT_TABLE, _count_lines_per_file(batch_df))

    lines_df = read_lines_stream(bronze.spark, root, files_per_batch).withColumn(
        "ingested_at", F.current_timestamp()
    )
    return start_stream_to_store(
        lines_df,
        audit_store,
        _JOB_NAME,
        ingest_batch,
        interval,
        upkeep=lambda txn: compact_partitions(txn, _AUDIT_TABLE),
    )


def landed_files(bronze: Bronze) -> DataFrame:
    """Return one row per ingested file, with its total, blank, landed and malformed line counts."""
    audit_df = _ledger(bronze).read(_AUDIT_TABLE)
    return audit_df.groupBy("file_path", "src_topic").agg(
        *totals(*audit_df.columns[2:])
    )


def _ledger(bronze: Bronze) -> Store:
    return Store(bronze.spark, str(bronze.folder / "_ledger"))


def _count_lines_per_file(lines_df: DataFrame) -> DataFrame:
    defect = F.col("defect")
    return lines_df.groupBy("file_path", "src_topic").agg(
        F.count("*").alias("total_lines"),
        F.count_if(defect == "blank").alias("blank_lines"),
        F.count_if(defect.isNull()).alias("landed_lines"),
        F.count_if(defect == "malformed").alias("malformed_lines"),
    )
