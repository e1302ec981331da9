"""Merge bronze into silver incrementally, and refresh attribution with late-arriving evidence.

A merge appends deduplicated events to each table's pending rows and reads only the history needed for attribution,
so its cost scales with the batch size. Readers see the result immediately; `settle` compacts pending rows daily.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from functools import partial
from operator import call

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewlake.events import ENGAGEMENT, KINDS, EventKind
from viewlake.functions.times import DAY, units_since_epoch
from viewlake.operators.frames import union_by_name
from viewlake.plans.silver.attribution import (
    EVIDENCE_KINDS,
    attribute_full_rows,
    gather_evidence,
    is_source_missing,
)
from viewlake.plans.silver.parsing import get_latest_events, parse, quarantine
from viewlake.plans.silver.tables import (
    LOAD_ORDER,
    UNPROCESSED_EVIDENCE_KEY,
    SilverSnapshot,
    create_missing_tables,
    typed_table,
)
from viewlake.plans.silver.task_log import MERGE, REFRESH, SETTLE, record_run
from viewlake.session import cached, run_concurrently
from viewlake.sources.bronze import Bronze
from viewlake.sources.dataset import Tables
from viewlake.sources.store import Store, Transaction
from viewlake.streaming.runner import (
    get_checkpoint_location,
    start_stream_to_store,
    start_stream,
)

MERGE_INTERVAL = timedelta(minutes=5)

# Metadata key for the latest ingestion time, in microseconds, of any bronze row loaded into the typed tables.
_HIGH_WATER_MARK_KEY = "loaded-up-to"


def start_merge(
    bronze: Bronze,
    silver: Store,
    interval: timedelta | None = MERGE_INTERVAL,
    *,
    run_time: datetime | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start a stream that merges new bronze rows into all typed tables, resuming from the last checkpoint.

    ``run_time`` is recorded in the task log and defaults to each batch's processing time.
    """
    stream_df = bronze.read_stream(files_per_batch)
    process_batch = partial(merge_batch, run_time=run_time)
    return start_stream_to_store(
        stream_df,
        silver,
        _get_job_name(bronze),
        process_batch,
        interval,
        reads_once=True,
    )


def run_merge(bronze: Bronze, silver: Store, run_time: datetime) -> None:
    """Merge the rows that have landed since the last run and wait for completion."""
    start_merge(bronze, silver, None, run_time=run_time).awaitTermination()


def initialize_merge_checkpoint(bronze: Bronze, silver: Store) -> None:
    """Advance the merge checkpoint past the existing bronze files, unless it already has a commit."""
    checkpoint = get_checkpoint_location(silver, _get_job_name(bronze))
    if not (checkpoint / "commits").count_children("[0-9]*"):
        start_stream(
            bronze.read_stream(), checkpoint, lambda batch_df, batch_name: None, None
        ).awaitTermination()


def merge_batch(
    change: Transaction,
    bronze_rows: DataFrame,
    kinds: Sequence[EventKind] = KINDS,
    run_time: datetime | None = None,
) -> None:
    """Merge one batch of bronze rows.

    Late rows and rows missing an id or timestamp are quarantined. The rest are deduplicated to the latest
    version of each event, including across batches, so batch order and size do not affect the result.
    Engagements are merged last so that attribution can also use evidence from the same batch.
    """
    create_missing_tables(change, kinds)
    high_water_mark = change.marks.get(_HIGH_WATER_MARK_KEY)
    with cached(parse(bronze_rows, kinds, drop_late=True)) as parsed_df:
        stats_by_kind = record_batch_stats(change, parsed_df)
        kinds_to_merge = [
            kind for kind, stats in stats_by_kind.items() if stats.accepted_rows
        ]

        def merge_events(kind: EventKind) -> None:
            events_df = get_latest_events(parsed_df, kind)
            stats = stats_by_kind[kind]
            if high_water_mark is not None and stats.first_load <= high_water_mark:
                existing_df = union_by_name(
                    [change[kind.table], change[typed_table(kind).pending]]
                )
                events_df = _drop_stale_events(events_df, existing_df, stats.first_load)
            if kind is ENGAGEMENT:
                events_df = attribute_full_rows(
                    events_df,
                    gather_evidence(
                        SilverSnapshot(change, _extend_days(stats.days, -1))
                    ),
                )
            typed_table(kind).revise(change, events_df)

        tasks = [
            partial(merge_events, kind)
            for kind in kinds_to_merge
            if kind is not ENGAGEMENT
        ]
        if quarantine_days := {
            day for stats in stats_by_kind.values() for day in stats.dropped_on
        }:
            tasks.append(partial(quarantine, change, parsed_df, quarantine_days))
        run_concurrently(change.spark, call, tasks)
        if ENGAGEMENT in kinds_to_merge:
            merge_events(ENGAGEMENT)

    counts = {
        kind.label: stats_by_kind[kind].asDict() if kind in stats_by_kind else {}
        for kind in kinds
    }
    record_run(change, MERGE, run_time or datetime.now(timezone.utc), counts)


def record_batch_stats(
    change: Transaction, parsed_df: DataFrame
) -> dict[EventKind, Row]:
    """Compute per-kind batch statistics in one pass, and update the high-water mark and unprocessed evidence days."""
    is_valid = F.col("reason").isNull()
    ingested_micros = F.unix_micros("ingested_at")
    topic_stats_df = parsed_df.groupBy("src_topic").agg(
        F.count_if(is_valid).alias("accepted_rows"),
        F.count("reason").alias("dropped_rows"),
        F.min(ingested_micros).alias("first_load"),
        F.max(ingested_micros).alias("last_load"),
        F.collect_set(F.when(is_valid, units_since_epoch("occurred_at", DAY))).alias(
            "days"
        ),
        F.collect_set(F.when(~is_valid, units_since_epoch("ingested_at", DAY))).alias(
            "dropped_on"
        ),
    )
    stats_by_kind = {
        kind: row
        for row in topic_stats_df.collect()
        for kind in KINDS
        if kind.topic == row.src_topic
    }
    for kind, stats in stats_by_kind.items():
        change.marks[_HIGH_WATER_MARK_KEY] = max(
            stats.last_load, change.marks.get(_HIGH_WATER_MARK_KEY, stats.last_load)
        )
        if kind in EVIDENCE_KINDS and UNPROCESSED_EVIDENCE_KEY in change.marks:
            change.marks[UNPROCESSED_EVIDENCE_KEY] = sorted(
                {*change.marks[UNPROCESSED_EVIDENCE_KEY], *stats.days}
            )
    return stats_by_kind


def settle(change: Transaction, run_time: datetime | None = None) -> None:
    """Compact pending rows into their date partitions, and log the updated and inserted row counts."""
    pending_kinds = [
        kind for kind in KINDS if change.folders(typed_table(kind).pending)
    ]
    if pending_kinds:
        results = run_concurrently(
            change.spark, lambda kind: typed_table(kind).fold(change), pending_kinds
        )
        counts = {
            kind.label: {"updated_rows": updated, "inserted_rows": inserted}
            for kind, (updated, inserted) in zip(pending_kinds, results)
        }
        record_run(change, SETTLE, run_time or datetime.now(timezone.utc), counts)


def refresh_attribution(
    silver: Store, run_time: datetime, evidence_tables: Tables | None = None
) -> int:
    """Reattribute stored engagements with a null or unknown source, and return the number changed.

    A known source is kept, even if higher-precedence evidence has arrived since. Only the dates affected by
    evidence loaded since the last refresh are read, unless ``evidence_tables`` is provided.
    """
    with silver.transaction() as change:
        engagement_days = evidence_days = None
        if evidence_tables is None and UNPROCESSED_EVIDENCE_KEY in change.marks:
            engagement_days = _extend_days(change.marks[UNPROCESSED_EVIDENCE_KEY], 1)
            evidence_days = _extend_days(engagement_days, -1)
        attributed_count = 0
        if engagement_days is None or engagement_days:
            unattributed_df = SilverSnapshot(change, engagement_days)[
                ENGAGEMENT.table
            ].filter(is_source_missing())
            evidence_by_rule = gather_evidence(
                evidence_tables or SilverSnapshot(change, evidence_days)
            )
            with cached(
                attribute_full_rows(
                    unattributed_df, evidence_by_rule, only_changed=True
                )
            ) as changed_df:
                if attributed_count := changed_df.count():
                    typed_table(ENGAGEMENT).revise(change, changed_df, amends=True)
        change.marks[UNPROCESSED_EVIDENCE_KEY] = []
        record_run(
            change,
            REFRESH,
            run_time,
            {ENGAGEMENT.label: {"attributed_rows": attributed_count}},
        )
    return attributed_count


def _drop_stale_events(
    events_df: DataFrame, existing_df: DataFrame, batch_start_micros: int
) -> DataFrame:
    """Drop out-of-order events already stored at the same or a newer version. Predicate pushdown skips older data."""
    is_recent = F.col("src_offset").isNotNull() & (
        F.col("received_at") >= F.timestamp_micros(F.lit(batch_start_micros))
    )
    load_order = F.struct(*LOAD_ORDER)
    versions_df = existing_df.filter(is_recent).select(
        F.col("event_id").alias("rival"), load_order.alias("rival_order")
    )
    is_stale = (F.col("rival") == F.col("event_id")) & (
        F.col("rival_order") >= load_order
    )
    return events_df.join(versions_df.hint("merge"), is_stale, "left_anti")


def _extend_days(days: Iterable[int], day_offset: int) -> set[int]:
    """Return ``days`` plus each day shifted by ``day_offset``. Evidence never applies beyond the next day."""
    return {day + offset for day in days for offset in (0, day_offset)}


def _get_job_name(bronze: Bronze) -> str:
    """Return a job name per bronze generation, so truncating bronze starts a new stream with its own checkpoint."""
    return f"merge-{bronze.generation}"
