"""Message validation for bronze ingestion, and the batch jobs that use it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake.events import TOPICS
from viewlake.functions.json_text import decode_utf8, defect, strip_whitespace
from viewlake.operators.frames import with_column_evaluated_once
from viewlake.sources.broker import OFFSET_COLUMNS
from viewlake.sources.bronze import BRONZE_COLUMNS, Bronze
from viewlake.sources.store import Store

REJECTED_TABLE = "rejected_messages"


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add the decoded, trimmed payload as ``data`` and a rejection ``reason``, which is null for valid messages."""
    decoded = with_column_evaluated_once(
        messages, "data", strip_whitespace(decode_utf8(F.col("msg_value")))
    )
    reason = F.when(~F.col("src_topic").isin(TOPICS), "unknown_topic").otherwise(
        defect(F.col("data"))
    )
    return with_column_evaluated_once(decoded, "reason", reason)


def to_bronze_rows(messages: DataFrame, clock: str | None = None) -> DataFrame:
    """Convert the valid messages of a batch or streaming DataFrame to bronze rows.

    ``ingested_at`` comes from the ``clock`` column if given, and is the current timestamp otherwise.
    """
    valid_messages = validate_messages(messages).filter(F.col("reason").isNull())
    return valid_messages.withColumn(
        "ingested_at", F.col(clock) if clock else F.current_timestamp()
    ).select(*BRONZE_COLUMNS)


def resume_load(messages: DataFrame, bronze: Bronze, clock: str | None = None) -> int:
    """Append valid messages whose offsets are missing from bronze, including gaps, and return the count.

    No checkpoint is required, so this also recovers a table whose loader has lost its offsets.
    """
    loaded_offsets = bronze.read().select(*OFFSET_COLUMNS).distinct()
    return bronze.append(
        to_bronze_rows(
            messages.join(loaded_offsets, list(OFFSET_COLUMNS), "left_anti"), clock
        )
    )


def quarantine_rejects(messages: DataFrame, quarantine: Store) -> None:
    """Quarantine rejected messages with their raw bytes, skipping offsets that are already quarantined."""
    rejected = (
        validate_messages(messages).filter(F.col("reason").isNotNull()).drop("data")
    )
    with quarantine.transaction() as txn:
        txn.declare(REJECTED_TABLE, rejected.schema)
        txn.append(
            REJECTED_TABLE,
            rejected.join(txn[REJECTED_TABLE], list(OFFSET_COLUMNS), "left_anti"),
        )
