"""Live hourly counts of events, users and sessions per player action."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewlake.functions.times import HOUR, hour_start, utc_date
from viewlake.operators.joins import lookup_join
from viewlake.sources.store import Store, Transaction
from viewlake.sources.upserts import count_rows_per_day
from viewlake.streaming.lateness import filter_late_and_watermark
from viewlake.streaming.runner import DEFAULT_TRIGGER_INTERVAL, start_stream_to_store

HOURLY_COUNTS = "hourly_engagement"

_KEY_COLUMNS = ["hour_start", "action"]
_COUNT_COLUMNS = ["event_count", "unique_users", "unique_sessions"]


def start_hourly_engagement(
    engagements: DataFrame,
    store: Store,
    interval: timedelta | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Keep `HOURLY_COUNTS` current, open hours included, from a stream of engagement in load order.

    Distinct counts are exact. Each user and session of an hour is its own entry in the deduplication
    state, so the busiest hour is spread over all tasks, and entries expire once their hour has closed.
    The first start fixes the state's partitions at the shuffle partitions of the stream's session.
    """
    events = filter_late_and_watermark(
        engagements.withColumn("hour_start", hour_start("occurred_at")),
        "hour_start",
        HOUR,
    )
    user_and_session = "stack(2, 'unique_users', user_id, 'unique_sessions', session_id) as (tally, id)"
    members = events.selectExpr(*_KEY_COLUMNS, user_and_session)
    first_sightings = (
        members.filter(F.col("id").isNotNull()).dropDuplicates().drop("id")
    )
    counts = (
        first_sightings.unionByName(
            events.selectExpr(*_KEY_COLUMNS, "'event_count' as tally")
        )
        .groupBy(*_KEY_COLUMNS)
        .agg(
            *(F.count_if(F.col("tally") == name).alias(name) for name in _COUNT_COLUMNS)
        )
    )

    def record(change: Transaction, updated: DataFrame) -> None:
        updated = updated.withColumn("day_date", utc_date("hour_start"))
        days = count_rows_per_day(updated, "day_date")
        others = lookup_join(
            change.read(HOURLY_COUNTS, days),
            updated.select(_KEY_COLUMNS),
            _KEY_COLUMNS,
            "left_anti",
            match_nulls=True,
        )
        change.replace(HOURLY_COUNTS, days, others.unionByName(updated))

    with store.transaction() as setup:
        setup.declare(
            HOURLY_COUNTS, f"{counts.schema.toDDL()}, day_date date", "day_date"
        )
    return start_stream_to_store(
        counts, store, HOURLY_COUNTS, record, interval, stateful=True
    )


def read_hourly_engagement(store: Store) -> DataFrame:
    return store.read(HOURLY_COUNTS).drop("day_date")
