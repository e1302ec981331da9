"""Streaming join of tiles to the browse events that identify the surface they were shown on.

Each micro-batch is joined with itself and with a state table of events from the last few hours.
Spark's native stream-stream outer join would delay an unmatched tile until the watermark passes it,
hours later, and would concentrate a high-volume visit's state in a single task.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewlake.events import is_on_time
from viewlake.functions.times import utc_date
from viewlake.operators.frames import union_by_name
from viewlake.operators.intervals import interval_join
from viewlake.operators.joins import lookup_join
from viewlake.plans.kpis.discovery import SLOT_KEY, SURFACE_WINDOW, VISIT_KEY
from viewlake.sources.store import Snapshot, Store, Transaction
from viewlake.sources.upserts import Days, compact_partitions
from viewlake.streaming.lateness import create_recent_events_table, update_recent_events
from viewlake.streaming.runner import (
    DEFAULT_TRIGGER_INTERVAL,
    MAINTENANCE_INTERVAL_BATCHES,
    start_stream_to_store,
)

TILE_SURFACES = "tile_surfaces"
PENDING_MATCHES = "later_tile_surfaces"
RECENT_EVENTS = "recent_tiles_and_browses"

_SCHEMA = (
    "tile_event_id string, browse_event_id string, occurred_at timestamp, "
    "row_id string, position bigint, clicked boolean, surface string, occurred_date date"
)
_LOAD_PROGRESS_KEYS = {True: "tiles-loaded-up-to", False: "browses-loaded-up-to"}


def start_tile_surface(
    tiles: DataFrame,
    browses: DataFrame,
    store: Store,
    trigger_interval: timedelta | None = DEFAULT_TRIGGER_INTERVAL,
    fold_every: int = MAINTENANCE_INTERVAL_BATCHES,
) -> StreamingQuery:
    """Start the query that maintains the tables behind `read_tile_surfaces`. Both streams must be in load order.

    Each tile is written immediately, matched or not. Matches that arrive in a later batch are staged in
    `PENDING_MATCHES`, where they supersede the tile's unmatched row on read until they are merged.
    """
    common_columns = ["event_id", *VISIT_KEY, "occurred_at", "received_at"]
    streams = [
        tiles.selectExpr(*common_columns, "true as is_tile", *SLOT_KEY, "clicked"),
        browses.selectExpr(*common_columns, "false as is_tile", "surface"),
    ]
    events = union_by_name(streams).filter(is_on_time())
    with store.transaction() as txn:
        for table in (TILE_SURFACES, PENDING_MATCHES):
            txn.declare(table, _SCHEMA, "occurred_date")
        create_recent_events_table(txn, RECENT_EVENTS, events.schema.toDDL())
    return start_stream_to_store(
        events,
        store,
        TILE_SURFACES,
        _process_batch,
        trigger_interval,
        upkeep=_merge_pending,
        upkeep_every=fold_every,
    )


def read_tile_surfaces(store: Store) -> DataFrame:
    """Return one row per tile-browse match, plus one per unmatched tile."""
    return _read_current(store.snapshot()).drop("occurred_date")


def _read_current(snapshot: Snapshot, days: Days | None = None) -> DataFrame:
    base = snapshot.read(TILE_SURFACES, days)
    pending = snapshot[PENDING_MATCHES]
    unmatched = base.filter(F.isnull("browse_event_id")).join(
        pending, "tile_event_id", "left_anti"
    )
    return union_by_name(
        [base.filter(F.isnotnull("browse_event_id")), unmatched, pending]
    )


def _merge_pending(change: Transaction) -> None:
    days = change.partitions(PENDING_MATCHES)
    change.replace(TILE_SURFACES, days, _read_current(change, days))
    change.drop(PENDING_MATCHES)
    compact_partitions(change, TILE_SURFACES)


def _process_batch(change: Transaction, batch: DataFrame) -> None:
    recent_events = lookup_join(
        change[RECENT_EVENTS].drop("hour"),
        batch.select(*VISIT_KEY).distinct(),
        VISIT_KEY,
        "left_semi",
    )
    if change.folders(RECENT_EVENTS):
        change.append(PENDING_MATCHES, _pairs(recent_events, batch, "inner"))
    change.append(
        TILE_SURFACES, _pairs(batch, recent_events.unionByName(batch), "left")
    )

    # Retain events for as long as the slower stream can still deliver a match.
    for is_tile, max_received_micros in (
        batch.groupBy("is_tile").agg(F.max(F.unix_micros("received_at"))).collect()
    ):
        change.marks[_LOAD_PROGRESS_KEYS[is_tile]] = max_received_micros
    load_progress = [change.marks.get(key) for key in _LOAD_PROGRESS_KEYS.values()]
    update_recent_events(
        change,
        RECENT_EVENTS,
        batch,
        None if None in load_progress else min(load_progress),
        SURFACE_WINDOW.before,
    )


def _pairs(tile_source: DataFrame, browse_source: DataFrame, how: str) -> DataFrame:
    tiles = tile_source.filter("is_tile").selectExpr(
        "event_id tile_event_id", *VISIT_KEY, "occurred_at", *SLOT_KEY, "clicked"
    )
    browses = browse_source.filter("not is_tile").selectExpr(
        "event_id browse_event_id", *VISIT_KEY, "occurred_at", "surface"
    )
    joined = interval_join(tiles, browses, VISIT_KEY, SURFACE_WINDOW, how)
    return joined.withColumn("occurred_date", utc_date("occurred_at"))
