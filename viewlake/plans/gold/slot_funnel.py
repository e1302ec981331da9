"""Daily slot funnel table, refreshed incrementally from silver by recomputing only the affected day partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake.events import BROWSE, TILE, EventKind, fill_unknown
from viewlake.functions.measures import alias_columns
from viewlake.functions.times import DAY, to_micros, units_since_epoch
from viewlake.operators.frames import union_by_name
from viewlake.operators.joins import lookup_join
from viewlake.plans.kpis.discovery import (
    SLOT_KEY,
    SURFACE_WINDOW,
    day_date,
    funnel_counts,
    tiles_with_surface,
)
from viewlake.plans.silver.tables import SilverSnapshot, typed_table
from viewlake.sources.store import Partition, Snapshot, Store
from viewlake.sources.upserts import REVISION, Days

SLOT_FUNNEL = "daily_slot_funnel"
FUNNEL_KEY = ("day_date", "surface", *SLOT_KEY)

_SOURCES = [
    name for kind in (TILE, BROWSE) for name in (kind.table, typed_table(kind).pending)
]
_SOURCES_CHECKPOINT_KEY = "slot-funnel-sources"


def daily_slot_funnel(tiles_df: DataFrame, browses_df: DataFrame) -> DataFrame:
    """Count impressions, clicks and conversions per day, surface and slot."""
    joined_df = tiles_with_surface(tiles_df, browses_df)
    return joined_df.groupBy(day_date(), fill_unknown("surface"), *SLOT_KEY).agg(
        *alias_columns(funnel_counts())
    )


def refresh_slot_funnel(silver: Store, gold: Store) -> None:
    """Incrementally refresh the funnel from the latest silver snapshot; the first call does a full build.

    The silver source folders are checkpointed with the funnel, so a refresh is idempotent and covers
    any number of merges and cleanups.
    """
    snapshot = silver.snapshot()
    with gold.transaction() as txn:
        affected_days = (
            find_affected_days(txn, snapshot) if SLOT_FUNNEL in txn else None
        )
        if affected_days is None or affected_days:
            browse_days = (
                None if affected_days is None else _with_adjacent_days(affected_days)
            )
            funnel_df = daily_slot_funnel(
                SilverSnapshot(snapshot, affected_days)[TILE.table],
                SilverSnapshot(snapshot, browse_days)[BROWSE.table],
            )
            txn.declare(SLOT_FUNNEL, funnel_df.schema, "day_date")
            txn.replace(SLOT_FUNNEL, affected_days, funnel_df)
        txn.marks[_SOURCES_CHECKPOINT_KEY] = {
            "version": snapshot.version,
            **{name: snapshot.folders(name) for name in _SOURCES},
        }


def find_affected_days(gold: Snapshot, silver: Snapshot) -> set[Partition]:
    """Return the day partitions that gained or lost events since the last refresh.

    The result has at most one entry per calendar day. A browse event near midnight affects the days
    on both sides of it. ``None`` is the partition for tile impressions with a null timestamp.
    """
    checkpoint = gold.marks[_SOURCES_CHECKPOINT_KEY]

    def find_rewritten_days(kind: EventKind) -> set[Partition]:
        pending_table = typed_table(kind).pending
        changed_base_folders = (
            checkpoint[kind.table].items() ^ silver.folders(kind.table).items()
        )
        return {
            day
            for _, day in changed_base_folders
            | (
                checkpoint[pending_table].items()
                - silver.folders(pending_table).items()
            )
        }

    def get_merged_event_versions(kind: EventKind) -> DataFrame:
        pending_df = silver[typed_table(kind).pending]
        merged_ids_df = pending_df.filter(
            F.col(REVISION) > checkpoint["version"]
        ).select("event_id")
        return lookup_join(
            union_by_name([silver[kind.table], pending_df]),
            merged_ids_df,
            ["event_id"],
            "left_semi",
        )

    event_micros = F.unix_micros("occurred_at")
    window_micros = to_micros(SURFACE_WINDOW.before)
    window_days = F.array(
        *(
            units_since_epoch(F.timestamp_micros(bound), DAY)
            for bound in (event_micros - window_micros, event_micros + window_micros)
        )
    )
    browse_days_df = (
        get_merged_event_versions(BROWSE).select(F.explode(window_days)).dropna()
    )
    tile_days_df = get_merged_event_versions(TILE).select(
        units_since_epoch("occurred_at", DAY)
    )
    merged_days = {
        day for (day,) in tile_days_df.union(browse_days_df).distinct().collect()
    }
    return (
        merged_days
        | find_rewritten_days(TILE)
        | _with_adjacent_days(find_rewritten_days(BROWSE))
    )


def _with_adjacent_days(days: Days) -> set[int]:
    return {day + offset for day in days if day is not None for offset in (-1, 0, 1)}
