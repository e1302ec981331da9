"""Watermarking and state expiry for events that may arrive up to six hours late."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake.events import ALLOWED_LATENESS, is_on_time
from viewlake.functions.times import HOUR, MINUTE, to_micros, units_since_epoch
from viewlake.sources.store import Transaction


def filter_late_and_watermark(
    events_df: DataFrame, column: str = "occurred_at", lag: timedelta = timedelta()
) -> DataFrame:
    """Drop late events and apply a watermark that expires state without dropping any on-time event.

    ``events_df`` must arrive in ``received_at`` order, and ``column`` may be up to ``lag`` earlier than
    ``occurred_at``. A standard watermark follows the maximum event time, so one device with a fast clock
    would make all other events appear late. A second branch therefore tracks load time without emitting
    any rows, and Spark uses the minimum of the two watermarks.
    """
    delay = f"{int((ALLOWED_LATENESS + lag + MINUTE).total_seconds())} seconds"
    load_time_df = events_df.withColumn(column, F.col("received_at")).withWatermark(
        column, delay
    )
    on_time_df = events_df.filter(is_on_time()).withWatermark(column, delay)
    return on_time_df.unionByName(load_time_df.filter(F.col(column).isNull()))


def create_recent_events_table(txn: Transaction, table: str, schema: str) -> None:
    """Create a table for `update_recent_events`, partitioned by the hour of ``occurred_at``."""
    txn.declare(table, f"{schema}, hour bigint", "hour")


def update_recent_events(
    txn: Transaction,
    table: str,
    events_df: DataFrame,
    max_load_micros: int | None,
    lookback: timedelta,
) -> None:
    """Append to a recent-events table and drop hourly partitions outside the ``lookback`` of any future event.

    ``max_load_micros`` is the latest load time, in microseconds, of the stream delivering those future events, if known.
    """
    events_df = events_df.withColumn("hour", units_since_epoch("occurred_at", HOUR))
    if max_load_micros is not None:
        cutoff_hour = (
            max_load_micros - to_micros(ALLOWED_LATENESS + lookback)
        ) // to_micros(HOUR)
        txn.drop(table, {hour for hour in txn.partitions(table) if hour < cutoff_hour})
        events_df = events_df.filter(F.col("hour") >= cutoff_hour)
    txn.append(table, events_df)
