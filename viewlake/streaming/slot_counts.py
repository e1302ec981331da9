"""Streaming hourly slot counts computed directly from bronze, where a correction retracts the previous version."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewlake.events import TILE
from viewlake.functions.measures import alias_columns, totals
from viewlake.functions.times import hour_start
from viewlake.operators.frames import union_by_name
from viewlake.operators.latest import get_latest_records
from viewlake.plans.kpis.discovery import FUNNEL_COUNTS, SLOT_KEY, funnel_counts
from viewlake.plans.silver.parsing import get_latest_events, parse
from viewlake.plans.silver.tables import LOAD_ORDER
from viewlake.session import cached
from viewlake.sources.store import Snapshot, Store, Transaction
from viewlake.sources.upserts import KeyedTable, count_rows_per_day
from viewlake.streaming.runner import (
    DEFAULT_TRIGGER_INTERVAL,
    MAINTENANCE_INTERVAL_BATCHES,
    start_stream_to_store,
)

SLOT_COUNTS = "hourly_slot_counts"

# The version of each event included in the counts. Pending rows are not yet reflected in the stored counts.
COUNTED_VERSIONS = KeyedTable(
    "counted_tile_versions",
    "event_id string, received_at timestamp, src_partition int, src_offset bigint, hr timestamp, row_id string, "
    "position bigint, clicked boolean, conversion_flag boolean, occurred_date date",
    "event_id",
    LOAD_ORDER,
)

_GROUP_COLUMNS = ["hr", *SLOT_KEY, "occurred_date"]
_COUNTS_SCHEMA = (
    "hr timestamp, row_id string, position bigint, impressions bigint, clicks bigint, conversions bigint, "
    "occurred_date date"
)


def start_slot_counts(
    bronze_df: DataFrame,
    store: Store,
    interval: timedelta | None = DEFAULT_TRIGGER_INTERVAL,
    fold_every: int = MAINTENANCE_INTERVAL_BATCHES,
) -> StreamingQuery:
    """Start a stream that maintains the counts returned by `read_slot_counts`. Bronze rows may arrive in any order.

    An event can be corrected at any time, so its counted version is stored in a table instead of in
    expiring stream state. Each batch only appends its event versions. Every ``fold_every`` batches, the
    superseded versions are looked up and the counts in the affected date partitions are rewritten.
    """

    def append_versions(change: Transaction, batch_df: DataFrame) -> None:
        versions_df = get_latest_events(parse(batch_df, [TILE], drop_late=True), TILE)
        COUNTED_VERSIONS.revise(
            change, versions_df.withColumn("hr", hour_start("occurred_at"))
        )

    with store.transaction() as txn:
        txn.declare(SLOT_COUNTS, _COUNTS_SCHEMA, "occurred_date")
        COUNTED_VERSIONS.declare(txn)
    tiles_df = bronze_df.filter(F.col("src_topic") == TILE.topic)
    return start_stream_to_store(
        tiles_df,
        store,
        SLOT_COUNTS,
        append_versions,
        interval,
        reads_once=True,
        upkeep=_merge_pending,
        upkeep_every=fold_every,
    )


def read_slot_counts(store: Store) -> DataFrame:
    """Return one row per hour and slot, including pending batches."""
    snapshot = store.snapshot()
    counts_df = snapshot[SLOT_COUNTS]
    if snapshot.folders(COUNTED_VERSIONS.pending):
        counts_df = _apply_count_deltas(counts_df, _build_signed_changes(snapshot))
    return counts_df.drop("occurred_date")


def compact_slot_counts(store: Store) -> None:
    """Merge pending batches into the stored counts immediately, for example after the stream has stopped."""
    with store.transaction() as txn:
        _merge_pending(txn)


def _merge_pending(change: Transaction) -> None:
    if change.folders(COUNTED_VERSIONS.pending):
        with cached(_build_signed_changes(change)) as signed_df:
            days = count_rows_per_day(signed_df, "occurred_date")
            change.replace(
                SLOT_COUNTS,
                days,
                _apply_count_deltas(change.read(SLOT_COUNTS, days), signed_df),
            )
            COUNTED_VERSIONS.upsert(change, signed_df.filter("sign > 0"), days)
        change.drop(COUNTED_VERSIONS.pending)


def _build_signed_changes(snapshot: Snapshot) -> DataFrame:
    """Return the previously counted version (``sign`` -1) and latest version (``sign`` 1) of events with pending rows."""
    pending_df = COUNTED_VERSIONS.newest_pending(snapshot)
    previous_df = COUNTED_VERSIONS.replaced_by(snapshot, pending_df)
    latest_df = get_latest_records(
        previous_df.unionByName(pending_df), ["event_id"], LOAD_ORDER
    )
    return union_by_name(
        [
            latest_df.withColumn("sign", F.lit(1)),
            previous_df.withColumn("sign", F.lit(-1)),
        ]
    )


def _apply_count_deltas(counts_df: DataFrame, signed_df: DataFrame) -> DataFrame:
    deltas_df = signed_df.groupBy(*_GROUP_COLUMNS).agg(
        *alias_columns(funnel_counts("sign"))
    )
    return (
        counts_df.unionByName(deltas_df)
        .groupBy(*_GROUP_COLUMNS)
        .agg(*totals(*FUNNEL_COUNTS))
        .filter("impressions > 0")
    )
