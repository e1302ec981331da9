"""Convenience views over the silver tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlake.events import ENGAGEMENT, KINDS, SEARCH, SESSION, TILE
from viewlake.functions.measures import percent
from viewlake.functions.times import (
    as_utc,
    timestamp_literal,
    count_minute_boundaries,
    utc_date,
    utc_hour,
)
from viewlake.functions.typed_values import register_time_function
from viewlake.operators.frames import union_by_name
from viewlake.operators.numbering import with_row_number
from viewlake.plans.silver.attribution import attributed_engagement
from viewlake.plans.silver.retention import get_policy_status
from viewlake.sources.dataset import RETENTION_TABLE, Tables

LATE_AFTER_MINUTES = 30
LATE_REPORT_WINDOW = timedelta(days=7)


def session_friction_inputs(sessions: DataFrame) -> DataFrame:
    """Return startup and rebuffering metrics for sessions with a non-null join time."""
    return sessions.filter(F.col("join_time_ms").isNotNull()).select(
        "user_id",
        "content_id",
        "occurred_at",
        *_date_and_hour_columns(),
        "join_time_ms",
        "rebuffer_sec",
        "rebuffer_count",
    )


def with_exposure_seq(tiles: DataFrame, *extra_columns: str) -> DataFrame:
    """Number impressions per user and title as ``exposure_seq``, keeping the requested tile columns.

    Impressions are ordered by event time, nulls last, with the event ID as the tiebreaker.
    """
    partition_keys = ["user_id", "content_id"]
    impressions = tiles.select(
        *partition_keys, "occurred_at", "event_id", *extra_columns
    )
    return with_row_number(
        impressions,
        partition_keys,
        [F.asc_nulls_last("occurred_at"), "event_id"],
        "exposure_seq",
    )


def exposure_sequence(tiles: DataFrame) -> DataFrame:
    """Return impressions numbered in event time order per user and title."""
    return with_exposure_seq(tiles).select(
        "user_id",
        "content_id",
        "occurred_at",
        *_date_and_hour_columns(),
        "exposure_seq",
    )


def hourly_engagement(attributed_df: DataFrame) -> DataFrame:
    """Count events and exact distinct users and sessions per hour, action and play source."""
    return attributed_df.groupBy(
        *_date_and_hour_columns(), "action", "play_source"
    ).agg(
        F.count("*").alias("event_count"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("session_id").alias("unique_sessions"),
    )


def late_arrivals(
    engagements: DataFrame, searches: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the percentage of events ingested over 30 minutes late, per day and event type, for the last week."""
    events = union_by_name(
        df.select("occurred_at", "received_at", F.lit(event_type).alias("event_type"))
        for event_type, df in {"ENGAGEMENT": engagements, "SEARCH": searches}.items()
    )
    is_late = count_minute_boundaries("occurred_at", "received_at") > LATE_AFTER_MINUTES
    return (
        events.filter(
            F.col("occurred_at")
            >= timestamp_literal(as_utc(run_time).date() - LATE_REPORT_WINDOW)
        )
        .groupBy(utc_date("occurred_at").alias("occurred_date"), "event_type")
        .agg(
            F.count("*").alias("total_events"),
            F.count_if(is_late).alias("late_arrivals"),
        )
        .withColumn("late_arrival_pct", percent("late_arrivals", "total_events"))
    )


def register_silver_views(silver: Tables, run_time: datetime) -> None:
    """Register the silver tables, retention policy and derived views as temp views, and ``tolerant_timestamp`` for SQL."""
    tables = {
        name: silver[name]
        for name in (*(kind.table for kind in KINDS), RETENTION_TABLE)
    }
    engagements = tables[ENGAGEMENT.table] = attributed_engagement(silver)
    views = {
        "session_friction_inputs": session_friction_inputs(tables[SESSION.table]),
        "exposure_sequence": exposure_sequence(tables[TILE.table]),
        "hourly_engagement": hourly_engagement(engagements),
        "late_arrivals": late_arrivals(engagements, tables[SEARCH.table], run_time),
        "retention_status": get_policy_status(tables[RETENTION_TABLE], run_time),
    }
    for name, df in (tables | views).items():
        df.createOrReplaceTempView(name)
    register_time_function(engagements.sparkSession)


def _date_and_hour_columns() -> tuple[Column, Column]:
    return utc_date("occurred_at").alias("occurred_date"), utc_hour(
        "occurred_at"
    ).alias("occurred_hour")
