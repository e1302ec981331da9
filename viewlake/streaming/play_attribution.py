"""Streaming attribution of engagement events, whether their evidence arrives before or after them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewlake.events import ENGAGEMENT, UNKNOWN, is_on_time
from viewlake.functions.times import DAY, units_since_epoch, utc_date
from viewlake.operators.frames import union_by_name
from viewlake.operators.joins import lookup_join
from viewlake.plans.silver import attribution
from viewlake.session import cached
from viewlake.sources.dataset import Tables
from viewlake.sources.store import Store, Transaction
from viewlake.sources.upserts import KeyedTable
from viewlake.streaming.lateness import create_recent_events_table, update_recent_events
from viewlake.streaming.runner import (
    DEFAULT_TRIGGER_INTERVAL,
    MAINTENANCE_INTERVAL_BATCHES,
    start_stream_to_store,
)

ATTRIBUTED_ENGAGEMENT = KeyedTable(
    "attributed_engagement",
    "event_id string, user_id string, content_id string, occurred_at timestamp, play_source string, occurred_date date",
    "event_id",
    dates_move=False,
)
RECENT_EVIDENCE = "recent_evidence"

_EVIDENCE_SCHEMA = (
    "evidence string, user_id string, content_id string, occurred_at timestamp"
)
_SOURCE_PRECEDENCE = [*attribution.FLAG_TO_SOURCE.values(), UNKNOWN]


def start_play_attribution(
    streams: Tables,
    store: Store,
    interval: timedelta | None = DEFAULT_TRIGGER_INTERVAL,
    fold_every: int = MAINTENANCE_INTERVAL_BATCHES,
) -> StreamingQuery:
    """Start attribution from the engagement, search, notification and tile ``streams``, keyed by table name.

    Each engagement is written immediately with the best known source, and updated if higher-priority evidence arrives.
    The engagement stream must be in load order, but the streams may advance at different rates.

    Recent evidence is stored in a table to avoid skewed stream-stream joins, which would compare every
    engagement of a high-volume account with all of its evidence in a single task.
    """
    engagements_df = (
        streams[ENGAGEMENT.table]
        .withColumn("by_tile_click", attribution.is_tile_click())
        .select(
            "event_id",
            "user_id",
            "content_id",
            "occurred_at",
            "received_at",
            "by_tile_click",
        )
    )
    evidence_dfs = [
        df.withColumn("evidence", F.lit(rule.source))
        for rule, df in attribution.gather_evidence(streams).items()
    ]
    with store.transaction() as txn:
        ATTRIBUTED_ENGAGEMENT.declare(txn)
        create_recent_events_table(txn, RECENT_EVIDENCE, _EVIDENCE_SCHEMA)
    events_df = union_by_name([engagements_df, *evidence_dfs]).filter(is_on_time())
    return start_stream_to_store(
        events_df,
        store,
        ATTRIBUTED_ENGAGEMENT.name,
        _process_batch,
        interval,
        upkeep=ATTRIBUTED_ENGAGEMENT.fold,
        upkeep_every=fold_every,
    )


def read_attributed_engagement(store: Store) -> DataFrame:
    """Return each engagement with the highest-priority play source found so far."""
    return ATTRIBUTED_ENGAGEMENT.read(store.snapshot()).select(
        "event_id", "user_id", "occurred_at", "play_source"
    )


def _process_batch(change: Transaction, batch: DataFrame) -> None:
    is_evidence = F.col("evidence").isNotNull()
    evidence_day = F.when(is_evidence, units_since_epoch("occurred_at", DAY))
    engagement_load_micros = F.when(~is_evidence, F.unix_micros("received_at"))
    evidence_days, max_load_micros = batch.agg(
        F.collect_set(evidence_day), F.max(engagement_load_micros)
    ).first()

    def filter_to_batch_users(df: DataFrame) -> DataFrame:
        return lookup_join(
            df, batch.select("user_id").distinct(), ["user_id"], "left_semi"
        )

    # Find stored engagements that the new evidence could affect. The two highest-priority sources are final.
    candidates_df = ATTRIBUTED_ENGAGEMENT.read(
        change, {day + offset for day in evidence_days for offset in (0, 1)}
    )
    updatable_df = filter_to_batch_users(
        candidates_df.filter(F.col("play_source").isin(_SOURCE_PRECEDENCE[2:]))
    )
    engagements_df = union_by_name(
        [
            batch.filter(~is_evidence),
            updatable_df.withColumnRenamed("play_source", "earlier_source"),
        ]
    )

    with cached(
        union_by_name(
            [filter_to_batch_users(change[RECENT_EVIDENCE]), batch.filter(is_evidence)]
        )
    ) as evidence_df:
        evidence_by_rule = {
            rule: evidence_df.filter(F.col("evidence") == rule.source)
            for rule in attribution.EVIDENCE_RULES
        }
        is_new_or_improved = F.col("earlier_source").isNull() | (
            _rank("play_source") < _rank("earlier_source")
        )
        updates_df = attribution.attribute_play_source(
            engagements_df, evidence_by_rule
        ).filter(is_new_or_improved)
        ATTRIBUTED_ENGAGEMENT.revise(
            change, updates_df.withColumn("occurred_date", utc_date("occurred_at"))
        )
    update_recent_events(
        change,
        RECENT_EVIDENCE,
        batch.filter(is_evidence),
        max_load_micros,
        attribution.MAX_LOOKBACK,
    )


def _rank(source_column: str) -> Column:
    return F.array_position(F.lit(_SOURCE_PRECEDENCE), F.col(source_column))
