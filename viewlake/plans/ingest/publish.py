"""Publish hourly NDJSON folders to the event topics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake.functions.json_text import extract_id_field
from viewlake.operators.joins import lookup_join
from viewlake.operators.numbering import with_chunked_row_number
from viewlake.session import cached
from viewlake.sources.broker import Broker
from viewlake.sources.folders import read_lines

log = logging.getLogger(__name__)

KEY_FIELDS = ("session_id", "user_id", "content_id")
NO_KEY = "none"


def publish_folders(
    spark: SparkSession,
    root: str,
    broker: Broker,
    key_field: str = "session_id",
    max_per_second: float | None = None,
) -> int:
    """Publish each well-formed line under ``root`` to its file's topic and return the number sent.

    Messages are keyed by ``key_field``, one of `KEY_FIELDS` or ``"none"``. Files already sent to
    the broker are skipped, so the job can be rerun incrementally as new hourly folders arrive.
    """
    if key_field not in (*KEY_FIELDS, NO_KEY):
        raise ValueError(
            f"The key field must be one of {[*KEY_FIELDS, NO_KEY]}, not {key_field!r}."
        )
    key = (
        F.lit(None).cast("string")
        if key_field == NO_KEY
        else extract_id_field(F.col("text"), key_field)
    )

    unsent_lines = lookup_join(
        filter_well_formed(read_lines(spark, root)),
        broker.sent_files(),
        ["file_path"],
        "left_anti",
    )
    with cached(unsent_lines) as lines:
        messages = with_send_order(lines).select(
            "src_topic",
            "send_order",
            "file_path",
            key.alias("msg_key"),
            F.col("text").alias("msg_value"),
        )
        sent_count = lines.count()
        if sent_count:
            broker.send(messages, max_per_second)
    log.info("Sent %d records from %s", sent_count, root)
    return sent_count


def filter_well_formed(lines: DataFrame) -> DataFrame:
    """Return the well-formed lines, adding ``reading_order`` before a shuffle can reorder them."""
    return lines.filter(F.col("defect").isNull()).withColumn(
        "reading_order", F.monotonically_increasing_id()
    )


def with_send_order(lines: DataFrame) -> DataFrame:
    """Add a zero-based ``send_order`` per topic to the output of `filter_well_formed`.

    Rows are ordered by file path and line, and each task numbers one file block.
    """
    numbered = with_chunked_row_number(
        lines, ["src_topic"], ["file_path", "block"], ["reading_order"], "send_order"
    )
    return numbered.withColumn("send_order", F.col("send_order") - 1)
