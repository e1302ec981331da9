"""A nearest-timestamp join that scales linearly for hot keys."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlake.functions.times import to_micros
from viewlake.operators.frames import union_by_name
from viewlake.operators.joins import MAX_COLD_KEY_EVENTS, join_by_key_size, lookup_join

# Bucket width as a multiple of the tolerance; about a quarter of the events are replicated to a second bucket.
_BUCKET_FACTOR = 8

_EVENT_TIME_MICROS = "unix_micros(occurred_at)"


def with_nearest_event(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta,
    column: str,
    quiet_limit: int = MAX_COLD_KEY_EVENTS,
) -> DataFrame:
    """Add ``column`` from the event with matching keys and the nearest ``occurred_at`` within ``max_gap``.

    Ties are broken by earliest timestamp, then lowest ``event_id``. Each row is compared with only a few
    candidates: all events for a cold key, or the previous and next events for a hot key.
    """
    tolerance = to_micros(max_gap)
    valid_events = events.dropna(subset=[*keys, "occurred_at"]).selectExpr(
        *keys,
        "occurred_at",
        f"struct({_EVENT_TIME_MICROS} as at, event_id, {column} as value) as _event",
    )
    cold_join = partial(_with_collected_events, keys=keys)
    hot_join = partial(_with_adjacent_events, keys=keys, tolerance=tolerance)
    nearest_expr = f"""array_min(transform(
        filter(_candidates, event -> abs(event.at - {_EVENT_TIME_MICROS}) <= {tolerance}),
        event -> struct(abs(event.at - {_EVENT_TIME_MICROS}) as gap, event as event)
    )).event.value"""
    joined = join_by_key_size(
        rows, [valid_events], keys, cold_join, hot_join, quiet_limit
    )
    return joined.withColumn(column, F.expr(nearest_expr)).drop("_candidates")


def _with_collected_events(
    rows: DataFrame, events: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Collect each key's events into ``_candidates``. Safe only for cold keys, whose event counts are bounded."""
    return lookup_join(
        rows,
        events.groupBy(*keys).agg(F.collect_list("_event").alias("_candidates")),
        keys,
    )


def _with_adjacent_events(
    rows: DataFrame, events: DataFrame, keys: Sequence[str], tolerance: int
) -> DataFrame:
    """Add each row's previous and next events as ``_candidates``.

    The distinct timestamps of both inputs are sorted per key and second, then scanned in both directions.
    Each second also includes the nearest events before and after it within its time bucket.
    """

    def bucket_expr(offset: int) -> str:
        return (
            f"floor(({_EVENT_TIME_MICROS} + {offset}) / {_BUCKET_FACTOR * tolerance})"
        )

    probes = rows.selectExpr(
        *keys, "occurred_at", f"{bucket_expr(0)} as _bucket", "true as _asked"
    )
    replicated = events.selectExpr(
        "*",
        f"explode(sequence({bucket_expr(-tolerance)}, {bucket_expr(tolerance)})) as _bucket",
    )
    timeline = (
        union_by_name([probes.dropna(), replicated])
        .groupBy(*keys, "_bucket", "occurred_at")
        .agg(F.max("_asked").alias("_asked"), F.min("_event").alias("_event"))
    )

    bucket_keys = [*keys, "_bucket"]
    timeline = timeline.withColumn("_second", F.unix_seconds("occurred_at"))
    per_second = timeline.groupBy(*bucket_keys, "_second").agg(
        F.max("_event").alias("_last"), F.min("_event").alias("_first")
    )

    def get_adjacent_event(column: str, sort_fn) -> Column:
        preceding = (
            Window.partitionBy(*bucket_keys)
            .orderBy(sort_fn("_second"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.last(column, ignorenulls=True).over(preceding)

    adjacent = per_second.withColumn(
        "_event",
        F.array(
            get_adjacent_event("_last", F.asc), get_adjacent_event("_first", F.desc)
        ),
    )
    adjacent = adjacent.select(
        *bucket_keys, "_second", F.explode(F.array_compact("_event")).alias("_event")
    )
    timeline = union_by_name(
        [timeline, adjacent.withColumn("occurred_at", F.timestamp_micros("_event.at"))]
    )

    window = Window.partitionBy(*bucket_keys, "_second")
    last_event = F.last("_event", ignorenulls=True)
    candidates = F.array(
        *(
            last_event.over(window.orderBy(sort_fn("occurred_at")))
            for sort_fn in (F.asc, F.desc)
        )
    )
    lookup_df = timeline.withColumn("_candidates", candidates).filter("_asked")
    return lookup_join(
        rows,
        lookup_df.select(*keys, "occurred_at", "_candidates"),
        [*keys, "occurred_at"],
    )
