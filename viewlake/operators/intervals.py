"""Time interval joins that avoid generating every row-event pair for a hot key.

Each event matches the rows in one time interval, and all intervals have the same length. Bucketing
time by that length splits each interval into two parts: a suffix of one bucket and a prefix of the
next. A bucket's earliest interval start and latest interval end then determine whether a row has
any matching event, and a running sum within the bucket gives the number of matches.

Both inputs use ``occurred_at`` as their timestamp column. Bounds are inclusive, and null keys or
timestamps never match.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlake.functions.times import to_micros
from viewlake.operators.frames import union_by_name
from viewlake.operators.joins import MAX_COLD_KEY_EVENTS, join_by_key_size, lookup_join
from viewlake.session import materialize


@dataclass(frozen=True)
class TimeWindow:
    """The time range before and after a row's timestamp in which events match that row."""

    before: timedelta = timedelta()
    after: timedelta = timedelta()

    @classmethod
    def around(cls, length: timedelta) -> TimeWindow:
        return cls(length, length)

    @property
    def width(self) -> int:
        """The window length in microseconds, including both bounds."""
        return to_micros(self.before + self.after) + 1


def flag_events_in_window(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    window: TimeWindow,
    flag_col: str,
    as_of: str | None = None,
) -> DataFrame:
    """Add a non-null flag indicating whether any event with the same keys falls in the row's window.

    Events are aggregated to one row per key and bucket first, so the join never fans out.
    ``as_of`` names a coarse logical clock column in both DataFrames, such as the load run number.
    If set, an event matches only rows whose ``as_of`` value is at least its own, and each aggregated
    row holds one entry per distinct ``as_of`` value, regardless of the number of events.
    """
    bucket_keys = [*keys, "_bucket"]
    width = window.width
    as_of_exprs = [f"{as_of} as _tick"] if as_of else []
    segments = _with_time_bucket(
        events.dropna(subset=[*keys, "occurred_at"]), window, window.after
    ).selectExpr(
        *keys,
        *as_of_exprs,
        f"stack(2, _bucket, _at, null, _bucket + {width}, null, _at + {width}) as (_bucket, _opens, _closes)",
    )
    bound_aggs = F.min("_opens").alias("_opens"), F.max("_closes").alias("_closes")
    if as_of:
        per_tick = segments.groupBy(*bucket_keys, "_tick").agg(*bound_aggs)
        bounds = per_tick.groupBy(*bucket_keys).agg(
            F.expr("collect_list(struct(_tick, _opens, _closes)) as _ticks")
        )
        has_match = f"exists(_ticks, t -> t._tick <= {as_of} and (t._opens <= _at or _at < t._closes))"
    else:
        bounds = segments.groupBy(*bucket_keys).agg(*bound_aggs)
        has_match = "_opens <= _at or _at < _closes"

    flagged = lookup_join(
        _with_time_bucket(rows, window), bounds, bucket_keys
    ).withColumn(flag_col, F.expr(f"({has_match}) is true"))
    return flagged.drop("_at", "_bucket", "_opens", "_closes", "_ticks")


@dataclass(frozen=True)
class IntervalJoinSpec:
    """An interval join that groups matching events by ``by``, counts them into ``count`` and totals ``sums``."""

    events: DataFrame
    reach: TimeWindow
    count: str
    by: Sequence[str] = ()
    sums: Sequence[str] = ()


def weighted_interval_join(
    rows: DataFrame,
    keys: Sequence[str],
    *specs: IntervalJoinSpec,
    quiet_limit: int = MAX_COLD_KEY_EVENTS,
) -> DataFrame:
    """Apply left interval joins in sequence, returning weighted rows for downstream aggregation.

    Each output row represents ``count`` matches between one input row and events with the same ``by``
    values, with those events' totals in the ``sums`` columns. An unmatched row appears once, with nulls
    in all of these columns. No matches are dropped: cold keys are joined directly, while hot keys are
    separated once for all the joins and aggregated in linear time.
    """
    event_dfs = [
        spec.events.select(
            *keys,
            "occurred_at",
            *spec.by,
            *spec.sums,
            F.lit(1).cast("long").alias(spec.count),
        )
        for spec in specs
    ]

    def join_cold_keys(joined: DataFrame, *cold_events: DataFrame) -> DataFrame:
        for spec, events in zip(specs, cold_events):
            joined = _direct_interval_join(joined, events, keys, spec.reach, "left")
        return joined

    def join_hot_keys(hot_rows: DataFrame, *hot_events: DataFrame) -> DataFrame:
        joined = hot_rows
        for spec, events in zip(specs, hot_events):
            window_totals = _compute_running_totals(
                hot_rows, events, keys, spec.reach, spec.by, [*spec.sums, spec.count]
            )
            joined = lookup_join(
                joined, materialize(window_totals), [*keys, "occurred_at"]
            )
        return joined

    valid_event_dfs = [df.dropna(subset=[*keys, "occurred_at"]) for df in event_dfs]
    return join_by_key_size(
        rows, valid_event_dfs, keys, join_cold_keys, join_hot_keys, quiet_limit
    )


def interval_join(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    window: TimeWindow,
    how: str = "left",
) -> DataFrame:
    """Join each row to the individual events in its window, comparing only within the row's time bucket."""
    bucketed_events = _with_time_bucket(
        events.dropna(subset=[*keys, "occurred_at"]), window, window.after
    ).drop("_at")
    replicated = bucketed_events.withColumn(
        "_bucket", F.expr(f"explode(array(_bucket, _bucket + {window.width}))")
    )
    bucketed_rows = _with_time_bucket(rows, window).drop("_at")
    return _direct_interval_join(
        bucketed_rows, replicated, [*keys, "_bucket"], window, how
    ).drop("_bucket")


def _with_time_bucket(
    rows: DataFrame, window: TimeWindow, offset: timedelta = timedelta()
) -> DataFrame:
    """Add ``_at`` (the timestamp minus ``offset``, in microseconds) and ``_bucket`` (the start of its bucket)."""
    micros = f"(unix_micros(occurred_at) - {to_micros(offset)})"
    return rows.selectExpr(
        "*", f"{micros} as _at", f"{micros} - pmod({micros}, {window.width}) as _bucket"
    )


def _direct_interval_join(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    window: TimeWindow,
    how: str,
) -> DataFrame:
    aliases = {column: f"_event_{column}" for column in [*keys, "occurred_at"]}
    keys_match = " and ".join(f"{key} = {aliases[key]}" for key in keys)
    time_diff = F.unix_micros(aliases["occurred_at"]) - F.unix_micros("occurred_at")
    condition = F.expr(keys_match) & time_diff.between(
        -to_micros(window.before), to_micros(window.after)
    )
    return rows.join(events.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _compute_running_totals(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    window: TimeWindow,
    by: Sequence[str],
    sums: Sequence[str],
) -> DataFrame:
    """Sum the events in the window of each distinct key and timestamp in ``rows``.

    The last column in ``sums`` must be the event count.

    An event is added at its interval start, carried into the next bucket, and subtracted at its interval
    end. Timestamps are deduplicated before the window functions run, and each second is summed separately,
    offset by the total of the preceding seconds. This caps a window partition at one million distinct
    timestamps, even during a burst.
    """
    bucket_keys = [*keys, "_bucket"]
    width = window.width
    endpoints = _with_time_bucket(events, window, window.after).selectExpr(
        *keys,
        *by,
        *sums,
        f"""stack(3, _bucket, _at, 1, _bucket + {width}, _bucket + {width}, 1, _bucket + {width}, _at + {width}, -1)
            as (_bucket, _at, _sign)""",
    )
    deltas = endpoints.groupBy(*bucket_keys, *by, "_at").agg(
        *(F.expr(f"sum(_sign * {name}) as {name}") for name in sums)
    )
    timestamps = _with_time_bucket(rows.select(*keys, "occurred_at").distinct(), window)
    probes = lookup_join(
        timestamps, endpoints.select(*bucket_keys, *by).distinct(), bucket_keys, "inner"
    )

    partition_cols = [*bucket_keys, *by]
    second = F.expr("_at - pmod(_at, 1000000)")
    timeline = union_by_name([deltas, probes]).withColumn("_second", second)
    preceding = (
        Window.partitionBy(*partition_cols)
        .orderBy("_second")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = timeline.groupBy(*partition_cols, "_second").agg(
        *(F.sum(name).alias(name) for name in sums)
    )
    offsets = offsets.withColumns(
        {
            "_at": F.col("_second"),
            **{name: F.sum(name).over(preceding) for name in sums},
        }
    )

    cumulative = Window.partitionBy(*partition_cols, "_second").orderBy("_at")
    totals = union_by_name([timeline, offsets]).withColumns(
        {name: F.sum(name).over(cumulative) for name in sums}
    )
    return totals.filter(f"occurred_at is not null and {sums[-1]} > 0").drop(
        "_at", "_bucket", "_second"
    )
